"""Loading survey deliveries as a stream of arriving files.

Each micro-batch runs the same incremental refresh as a weekly replay, one
delivery week at a time in ascending order: new dimension members first,
then facts dated after the watermark, each table published atomically.
Progress lives in two places that agree: the stream's checkpoint records
which files were taken, and the labels of the fact table's batches record the
week, stream and micro-batch that published them.

A week may arrive in pieces.  Each piece is loaded past the dates of earlier
weeks, not of the week's own first piece, so the facts are those of a week that
arrives at once.  A micro-batch replayed after a crash skips the weeks that it
has published itself.  A stream with a new checkpoint reads old files again;
their lines are known by file and line number and are not loaded twice.  Files
with an unusable name or malformed lines are set aside.

:func:`run_complete_stream` keeps every delivered line instead, however late or
out of order it comes.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstar.plans import incremental as inc
from shelfstar.plans import survey as sv
from shelfstar.plans.warehouse import MissingLoad, Warehouse

log = logging.getLogger(__name__)


def delivery_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Survey lines of the delivery files landing under ``landing_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Spark gave the stream with this checkpoint; it survives restarts."""
    line = spark.read.text(f"{checkpoint_dir}/metadata").first()[0]
    return json.loads(line)["id"].replace("-", "")


def _week_batches(wh: Warehouse) -> list[tuple[str | None, str, str]]:
    """Each fact batch's delivery week, if its label has one, its label and its folder's value."""
    batches = [(re.match("[0-9]{8}(?=-|$)", label), label, name.removeprefix("batch=")) for _, label, name in wh.table("f_pesquisa").batches()]
    return [(week and week[0], label, name) for week, label, name in batches]


def _batches_from_elsewhere(wh: Warehouse, week: str, stream: str) -> list[str]:
    """The week's batches that another stream or load published."""
    return [name for own, label, name in _week_batches(wh) if own == week and not label.startswith(f"{week}-{stream}-")]


def _latest_before(wh: Warehouse, week: str) -> dt.date | None:
    """The latest date of the weeks before, if this or later ones are loaded too."""
    batches = _week_batches(wh)
    if all(own is None or own < week for own, _, _ in batches):
        return None
    before = [name for own, _, name in batches if own is None or own < week]
    latest = wh.table("f_pesquisa").read_partitions(F.col("batch").isin(before)).agg(F.max("dt_pesquisa")).first()[0]
    return latest or sv.NO_WATERMARK


def load_micro_batch(wh: Warehouse, catalogue: DataFrame, lines: DataFrame, batch_id: int,
                     load_ts: dt.datetime | None = None, stream: str = "") -> list[inc.BatchLog]:
    """Load the delivery weeks of one micro-batch, skipping those that this micro-batch has published.

    Weeks up to the latest loaded one are loaded one by one, each past the dates of the weeks before it."""
    fact = wh.table("f_pesquisa")
    done = {label for _, label, _ in fact.batches()}
    latest = max((week for week, _, _ in _week_batches(wh) if week), default=None)
    lines = inc.accept_files(wh, lines, f"{stream}-{batch_id}")

    def name(week: str) -> str:
        return f"{week}-{stream}-{batch_id}"

    def missing(week: str, week_lines: DataFrame) -> DataFrame:
        others = _batches_from_elsewhere(wh, week, stream)
        if not others:
            return week_lines
        loaded = fact.read_partitions(F.col("batch").isin(others), with_provenance=True)
        return week_lines.join(loaded.select("src_file", "src_line").distinct(), ["src_file", "src_line"], "left_anti")

    logs = []
    if latest is not None:
        known = inc.split_by_week(lines.where(inc.delivery_week_label() <= latest))
        for week, week_lines in inc.written_ahead(wh, ((week, missing(week, rows)) for week, rows in known if name(week) not in done)):
            logs.append(inc.batch_log(week, *inc.load_batch(wh, week_lines, catalogue, name(week), load_ts, _latest_before(wh, week))))
        lines = lines.where(inc.delivery_week_label() > latest)
    return logs + inc.load_weeks(wh, lines, catalogue, load_ts, name)


def load_every_line(wh: Warehouse, catalogue: DataFrame, lines: DataFrame, label: str,
                    load_ts: dt.datetime | None = None) -> MissingLoad:
    """Add the lines of one micro-batch that the fact table lacks, each once, after the members that they need."""
    staged = wh.stage_survey(inc.accept_files(wh, lines, label))
    wh.load_dimensions(staged, catalogue, label)
    return wh.load_missing_lines(staged, label, load_ts, copies=False)


def run_delivery_stream(spark: SparkSession, landing_dir: str, schema: StructType, wh: Warehouse,
                        catalogue_lines: DataFrame, checkpoint_dir: str,
                        load_ts: dt.datetime | None = None, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Start the stream into ``wh``; with ``available_now`` drain it and return.

    Returns the streaming query (already finished when draining)."""
    catalogue = wh.stage_catalogue(catalogue_lines)

    def process(batch: DataFrame, batch_id: int) -> None:
        for week in load_micro_batch(wh, catalogue, batch, batch_id, load_ts, stream_id(spark, checkpoint_dir)):
            log.info("micro-batch %d: %s", batch_id, week)

    return _start(delivery_stream(spark, landing_dir, schema, max_files_per_trigger), process, checkpoint_dir, available_now)


def run_complete_stream(spark: SparkSession, landing_dir: str, schema: StructType, wh: Warehouse,
                        catalogue_lines: DataFrame, checkpoint_dir: str,
                        load_ts: dt.datetime | None = None, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Like :func:`run_delivery_stream`, but every delivered line enters the fact table exactly once.

    Neither the order nor the splitting of the arrivals changes the result, and
    streaming the same files again adds nothing."""
    catalogue = wh.stage_catalogue(catalogue_lines)

    def process(batch: DataFrame, batch_id: int) -> None:
        added = load_every_line(wh, catalogue, batch, f"lines-{stream_id(spark, checkpoint_dir)}-{batch_id}", load_ts)
        log.info("micro-batch %d: %s", batch_id, added.months)

    return _start(delivery_stream(spark, landing_dir, schema, max_files_per_trigger), process, checkpoint_dir, available_now)


def _start(lines: DataFrame, process, checkpoint_dir: str, available_now: bool):
    writer = (lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
              .queryName(f"deliveries_{abs(hash(checkpoint_dir)) % 10**8}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
