"""The price-survey warehouse: staging, dimension loads, fact loads and the star.

A :class:`Warehouse` is a folder of tables on shared storage::

    stage/stg_survey      replaced on every run (versioned)
    stage/stg_catalogue   replaced on every run (versioned)
    stage/rejected_lines  lines of files that could not be loaded
    d_data ... d_unidade_medida   insert-only dimensions (one batch per load)
    f_pesquisa            insert-only fact, batch=<seq>-<label>/month=<yyyy-MM>
    star                  the joined reporting snapshot (versioned)
    star_standard         the same with standard labels (versioned)

Load state is derived from the tables themselves: whether a dimension
exists, its largest key, and the latest loaded survey date.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfstar.functions import cleanse as cl
from shelfstar.operators.dimension import (UNKNOWN_KEY, DimensionLoad, DimensionSpec, PendingMembers, count_new_members, keys_of_all,
                                           load_dimension, lookup_map, natural_keys, new_members, new_members_of_all, stored_extent, write_all_members)
from shelfstar.operators.lookup import broadcast_limit, lookup_key
from shelfstar.plans import survey as sv
from shelfstar.plans.labels import relabelled, standard_labels
from shelfstar.sources.storage import RESTATED, Table
from shelfstar.workspace import built_once

log = logging.getLogger(__name__)

STAR_DIMENSIONS = [sv.DIM_DATE, sv.DIM_NEIGHBOURHOOD, sv.DIM_PACKAGING, sv.DIM_STORE,
                   sv.DIM_PRODUCT, sv.DIM_UNIT]
WAREHOUSE_TABLES = ["d_data", "d_bairro", "d_embalagem", "d_estabelecimento", "d_produto",
                    "d_unidade_medida", "f_pesquisa"]


def _fact_columns():
    return [f.name for f in sv.F_PESQUISA.fields]


def star_columns() -> list[str]:
    """The fact's columns, then every non-key dimension column."""
    cols = _fact_columns()
    for spec in STAR_DIMENSIONS:
        cols += spec.attributes
    return cols


@dataclass
class CheckedLines:
    """Survey lines written for staging: their folder and number, and how many break each (column, rule)."""
    pending: str
    rows: int
    broken: dict[tuple[str, str], int]


@dataclass
class AddedMembers:
    """New members of a dimension, numbered and written but not published: their folder, and each group's folder and number."""
    pending: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)


@dataclass
class FactLoad:
    staged_rows: int
    loaded_rows: int
    skipped_rows: int
    watermark_before: dt.date
    watermark_after: dt.date
    published: str | None = None


@dataclass
class MissingLoad:
    """Rows added for each survey month, and the batch that holds them."""
    months: dict[str, int]
    published: str | None


@dataclass
class RefreshResult:
    dimensions: dict[str, DimensionLoad] = field(default_factory=dict)
    facts: FactLoad | None = None


class StagedDataError(ValueError):
    """Raised when staged lines break the load's format rules."""


@dataclass
class _DimensionState:
    """A dimension as published, cached with its size for the current run.

    Dimensions are small next to the fact and change only when a batch adds
    members, so each published version is read once, cached, and counted;
    its row count then decides broadcasting without another job.  The
    cache is keyed by the list of published batches and dropped when a new
    batch appears."""
    signature: tuple
    rows: DataFrame
    n_rows: int
    max_key: int
    keys: DataFrame
    maps: dict = field(default_factory=dict)


def staged_form(lines: DataFrame, schema: StructType) -> DataFrame:
    """Delivered lines as a staging table holds them: typed columns, blank text as NULL."""
    return lines.select(*_staged_columns(schema))


@built_once
def _staged_columns(schema: StructType) -> list[Column]:
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        cols.append((cl.blank_to_null(c) if f.dataType.typeName() == "string" else c).alias(f.name))
    return cols


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, before_publish=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.before_publish = before_publish
        self._dims: dict[str, _DimensionState] = {}
        self._loaded_from = None
        # The staged survey lines and their number, which the format check counts.
        self._staged: tuple[DataFrame, int] | None = None
        self._known: tuple[list[_DimensionState], DataFrame] | None = None
        # The fact table's batches and the latest survey date in them.
        self._watermark: tuple[tuple, dt.date] | None = None

    # -- tables ------------------------------------------------------------
    def table(self, name: str) -> Table:
        if name == "f_pesquisa":
            return Table(self.spark, f"{self.root}/f_pesquisa", sv.F_PESQUISA, partition_cols=("month",),
                         before_publish=self.before_publish, provenance=sv.FACT_PROVENANCE)
        if name == "stg_survey":
            return Table(self.spark, f"{self.root}/stage/stg_survey", sv.STAGED_SURVEY_SCHEMA)
        if name == "stg_catalogue":
            return Table(self.spark, f"{self.root}/stage/stg_catalogue", sv.STAGED_CATALOGUE_SCHEMA)
        if name == "rejected_lines":
            return Table(self.spark, f"{self.root}/stage/rejected_lines", StructType(sv.STAGED_SURVEY_SCHEMA.fields + [StructField("reason", StringType())]))
        if name in ("star", "star_standard"):
            return Table(self.spark, f"{self.root}/{name}", StructType(
                [f for f in sv.F_PESQUISA.fields]
                + [f for spec in STAR_DIMENSIONS for f in spec.schema.fields[1:]]))
        for spec in sv.DIMENSIONS:
            if spec.name == name:
                return Table(self.spark, f"{self.root}/{spec.name}", spec.schema,
                             before_publish=self.before_publish)
        raise KeyError(name)

    def read(self, name: str) -> DataFrame:
        if name in self._dimension_names():
            return self.dimension_state(name).rows
        return self.table(name).read()

    @staticmethod
    def _dimension_names():
        return {spec.name for spec in sv.DIMENSIONS}

    def dimension_state(self, name: str) -> _DimensionState:
        table = self.table(name)
        signature = tuple(table.batches())
        state = self._dims.get(name)
        if state is not None and state.signature == signature:
            return state
        if state is not None:
            state.rows.unpersist()
            state.keys.unpersist()
            for m in state.maps.values():
                m.unpersist()
        spec = next(s for s in sv.DIMENSIONS if s.name == name)
        rows = table.read().cache()
        n_rows, max_key = stored_extent(rows, spec)
        keys = self._together(n_rows, natural_keys(rows, spec)).cache()
        state = _DimensionState(signature, rows, n_rows, max_key, keys)
        self._dims[name] = state
        return state

    def refresh_dimension_states(self, names) -> None:
        """Bring several dimensions' cached states up to date side by side."""
        with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
            list(pool.map(self.dimension_state, names))

    def _small(self, n_rows: int, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if n_rows <= broadcast_limit(self.spark) else df

    def _together(self, n_rows: int, df: DataFrame) -> DataFrame:
        """Rows that are few enough to broadcast in one part, which reads faster."""
        return df.coalesce(1) if n_rows <= broadcast_limit(self.spark) else df

    def lookup(self, spec, names: list[str], added: AddedMembers | None = None) -> DataFrame:
        """The natural key -> smallest surrogate key map of a dimension, cached unless members are still to be ``added``."""
        state = self.dimension_state(spec.name)
        if added is not None and added.pending:
            rows = state.rows.unionByName(self.table(spec.name).read_pending(added.pending, "_group").drop("_group"))
            return self._small(state.n_rows + sum(added.counts.values()), lookup_map(rows, spec, names))
        key = tuple(names)
        if key not in state.maps:
            state.maps[key] = self._together(state.n_rows, lookup_map(state.rows, spec, names)).cache()
        return self._small(state.n_rows, state.maps[key])

    # -- staging -----------------------------------------------------------
    def stage_survey(self, lines: DataFrame, check: bool = False) -> DataFrame:
        """Replace the survey staging table with ``lines`` (text columns).

        With ``check`` the load's format rules are counted while the lines
        are written (no second pass); a breach fails the load and leaves the
        staging table as it was."""
        if check:
            return self.stage_checked(self.write_checked(lines))
        return self._stage("stg_survey", lines, sv.STAGED_SURVEY_SCHEMA)

    def write_checked(self, lines: DataFrame) -> CheckedLines:
        """Write survey lines for the staging table, which stays as it is, and count those that break the load's format rules."""
        from shelfstar.plans.quality import load_rule_counts
        rules, counts = load_rule_counts()
        obs = Observation()
        rows = staged_form(lines, sv.STAGED_SURVEY_SCHEMA).observe(obs, F.count(F.lit(1)).alias("rows"), *counts)
        pending = self.table("stg_survey").stage_write(rows)
        return CheckedLines(pending, obs.get["rows"], {rule: obs.get[f"c{i}"] for i, rule in enumerate(rules) if obs.get[f"c{i}"]})

    def stage_checked(self, lines: CheckedLines) -> DataFrame:
        """Make written lines the staging table's content, unless some break the rules."""
        table = self.table("stg_survey")
        if lines.broken:
            table.discard(lines.pending)
            detail = ", ".join(f"{c} {r}: {n}" for (c, r), n in lines.broken.items())
            raise StagedDataError(f"staged survey lines break the load rules ({detail})")
        table.publish_version(lines.pending)
        staged = table.read()
        self._staged = staged, lines.rows
        return staged

    def stage_catalogue(self, lines: DataFrame) -> DataFrame:
        return self._stage("stg_catalogue", lines, sv.STAGED_CATALOGUE_SCHEMA)

    def _stage(self, name, lines, schema):
        table = self.table(name)
        table.replace(staged_form(lines, schema))
        return table.read()

    # -- dimensions --------------------------------------------------------
    def load_dimensions(self, staged: DataFrame, catalogue: DataFrame, label: str = "load",
                        calendar: tuple[dt.date, dt.date] = (sv.CALENDAR_START, sv.CALENDAR_END)
                        ) -> dict[str, DimensionLoad]:
        # The calendar and the catalogue's products are loaded again only if they may have changed.
        known = self._loaded_from is not None and self._loaded_from[0] == calendar and self._loaded_from[1] is catalogue
        surveyed = [sv.DIM_NEIGHBOURHOOD, sv.DIM_PACKAGING, sv.DIM_STORE, sv.DIM_UNIT]
        others = [] if known else [(sv.DIM_DATE, sv.calendar_members(self.spark, *calendar)), (sv.DIM_PRODUCT, sv.product_members(catalogue))]
        unchanged = [sv.DIM_DATE, sv.DIM_PRODUCT] if known else []
        self.refresh_dimension_states([spec.name for spec in surveyed + [spec for spec, _ in others]])
        states = {spec.name: self.dimension_state(spec.name) for spec in surveyed + [spec for spec, _ in others]}

        def pending(spec: DimensionSpec, fresh: DataFrame) -> PendingMembers:
            state = states[spec.name]
            return PendingMembers(spec, self.table(spec.name), state.n_rows == 0, fresh, state.max_key)

        # The new members of one load are few and are read several times
        # (count, numbering), so they are cached for the load and then released.
        fresh = new_members_of_all(sv.survey_dimension_members(staged), surveyed, self._known_keys([states[spec.name] for spec in surveyed], surveyed)).cache()
        try:
            found = dict(map(tuple, fresh.groupBy("_dimension").count().collect()))
            counts = {spec.name: found.get(spec.name, 0) for spec in surveyed}
            loads = [pending(spec, fresh.where(F.col("_dimension") == spec.name).select(*spec.attributes)) for spec in surveyed]
            if others:
                more = [pending(spec, new_members(rows.select(*spec.attributes), self._small(states[spec.name].n_rows, states[spec.name].keys), spec))
                        for spec, rows in others]
                counts |= count_new_members(more)
                loads += more
            written = write_all_members(self.spark, loads, counts, label)
            self._loaded_from = calendar, catalogue
            return written | {spec.name: DimensionLoad(spec.name, 0, False) for spec in unchanged}
        finally:
            fresh.unpersist()

    def _known_keys(self, states: list[_DimensionState], specs: list[DimensionSpec]) -> DataFrame:
        """The natural keys of several dimensions, put together again only when one has grown."""
        if self._known is None or any(a is not b for a, b in zip(self._known[0], states)):
            keys = keys_of_all([(spec, state.keys) for spec, state in zip(specs, states)])
            self._known = states, self._small(sum(state.n_rows for state in states), keys)
        return self._known[1]

    # -- facts -------------------------------------------------------------
    def high_watermark(self) -> dt.date:
        """Latest loaded survey date, or 1900-01-01 for an absent or empty fact.

        Only the newest month partition is read: the month comes from folder
        names, so the scan is pruned to that month's files."""
        fact = self.table("f_pesquisa")
        batches = tuple(fact.batches())
        if self._watermark is None or self._watermark[0] != batches:
            self._watermark = batches, self._latest_date(fact)
        return self._watermark[1]

    @staticmethod
    def _latest_date(fact) -> dt.date:
        for month in reversed(fact.partition_values("month")):
            row = fact.read_partitions(f"month = '{month}'").agg(F.max("dt_pesquisa").alias("m")).first()
            if row["m"] is not None:
                return row["m"]
        return sv.NO_WATERMARK

    def resolve_keys(self, typed: DataFrame, added: dict[str, AddedMembers] | None = None) -> DataFrame:
        """Attach the six surrogate keys to typed observations.

        Every lookup is a left join to a one-row-per-natural-key map, so no
        observation is lost or duplicated; misses take the unknown member.
        ``added`` names members that are published along with the observations."""
        self.refresh_dimension_states([spec.name for spec in sv.DIMENSIONS])
        facts = typed.select("src_file", "src_line", "dt_pesquisa", "vl_preco_pesquisado", "cd_produto", "cd_bairro",
                             "cd_rede", "cd_filial", "cd_embalagem", "cd_unidade_medida")
        lookups = [(sv.DIM_DATE, ["dt_pesquisa"]), (sv.DIM_PRODUCT, ["cd_produto"]),
                   (sv.DIM_NEIGHBOURHOOD, ["cd_bairro"]), (sv.DIM_STORE, ["cd_rede", "cd_filial"]),
                   (sv.DIM_UNIT, ["cd_unidade_medida"]), (sv.DIM_PACKAGING, ["cd_embalagem"])]
        for spec, names in lookups:
            facts = lookup_key(facts, self.lookup(spec, names, (added or {}).get(spec.name)), names, spec.key, UNKNOWN_KEY, checked=True)
        return facts

    def load_facts(self, staged: DataFrame, label: str = "load",
                   load_ts: dt.datetime | None = None, after: dt.date | None = None) -> FactLoad:
        """Append observations dated after the watermark, all at once or not at all.

        ``after`` takes the watermark's place; ``load_ts`` is stored as it is,
        whatever the session's time zone.  Nothing is written if nothing is new."""
        wm = self.high_watermark() if after is None else after
        n_staged = self._staged[1] if self._staged and self._staged[0] is staged else staged.count()
        if not n_staged:
            return FactLoad(0, 0, 0, wm, wm)
        table = self.table("f_pesquisa")
        before = tuple(table.batches())
        # The rows are counted while they are written, so the lines are read once.
        extent = Observation()
        newer = sv.typed_observations(staged).where(F.col("dt_pesquisa") > F.lit(wm))
        pending = table.stage_write(self.fact_rows(newer, load_ts).observe(
            extent, F.count(F.lit(1)).alias("loaded"), F.max("dt_pesquisa").alias("latest")))
        loaded = extent.get["loaded"]
        skipped = n_staged - loaded
        log.info("%s: %d of %d staged rows are dated up to %s and skipped", label, skipped, n_staged, wm)
        if not loaded:
            table.discard(pending)
            return FactLoad(n_staged, 0, skipped, wm, wm)
        published = table.publish_batch(pending, label)
        batches, latest = tuple(table.batches()), extent.get["latest"]
        if self._watermark and self._watermark[0] == before and len(batches) == len(before) + 1:
            # Nobody else has published since the watermark was read.
            self._watermark = batches, max(latest, self._watermark[1])
        return FactLoad(n_staged, loaded, skipped, wm, latest, published)

    def fact_rows(self, typed: DataFrame, load_ts: dt.datetime | None, added: dict[str, AddedMembers] | None = None) -> DataFrame:
        """Typed observations as the fact table stores them."""
        loaded_at = (load_ts or dt.datetime.now()).replace(tzinfo=None).isoformat(sep=" ")
        return self.resolve_keys(typed, added).select(
            *sv.FACT_KEYS, "dt_pesquisa", "vl_preco_pesquisado", F.lit(loaded_at).cast("timestamp_ntz").alias("dt_carga"),
            *sv.FACT_PROVENANCE.names, F.date_format("dt_pesquisa", "yyyy-MM").alias("month"))

    def load_missing_lines(self, lines: DataFrame, label: str = "missing", load_ts: dt.datetime | None = None,
                           copies: bool = True) -> MissingLoad:
        """Append the delivered lines that the fact table lacks, however late their date.

        A line is known by its file and line number.  With ``copies`` the fact
        table gets as many rows of a line as ``lines`` has, so a file delivered
        twice counts twice; otherwise each line counts once.  All rows are
        published together, and a rerun finds nothing missing."""
        table = self.table("f_pesquisa")
        stored = (table.read_partitions("true", with_provenance=True).groupBy(*sv.FACT_PROVENANCE.names).agg(F.count(F.lit(1)).alias("_stored"))
                  .withColumnsRenamed({name: f"_{name}" for name in sv.FACT_PROVENANCE.names}))
        same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in sv.FACT_PROVENANCE.names]
        copy = F.row_number().over(Window.partitionBy(*sv.FACT_PROVENANCE.names).orderBy("dt_pesquisa", "vl_preco_pesquisado"))
        typed = sv.typed_observations(staged_form(lines, sv.STAGED_SURVEY_SCHEMA)).withColumn("_copy", copy)
        if not copies:
            typed = typed.where("_copy = 1")
        missing = typed.join(stored, same, "left").where(F.col("_copy") > F.coalesce("_stored", F.lit(0)))
        counts = Observation()
        pending = table.stage_write(self.fact_rows(missing, load_ts).observe(counts, F.count(F.lit(1)).alias("rows")))
        if not counts.get["rows"]:
            table.discard(pending)
            return MissingLoad({}, None)
        published = table.publish_batch(pending, label)
        months = self.batch_rows(published).groupBy(F.date_format("dt_pesquisa", "yyyy-MM").alias("month")).count().orderBy("month").collect()
        for month, n in months:
            log.info("%s: %d missing lines added for %s", label, n, month)
        return MissingLoad({month: n for month, n in months}, published)

    def batch_rows(self, published: str | None) -> DataFrame:
        """The fact rows that one load published (none if it published nothing)."""
        name = published.rsplit("batch=", 1)[1] if published else ""
        return self.table("f_pesquisa").read_partitions(F.col("batch") == name)

    # -- repairs -------------------------------------------------------------
    def extend_calendar(self, label: str = "calendar") -> DimensionLoad:
        """Add the missing days of all years from the first to the last survey date in the fact table."""
        extent = self.read("f_pesquisa").agg(F.min("dt_pesquisa").alias("first"), F.max("dt_pesquisa").alias("last")).first()
        if extent["first"] is None:
            return DimensionLoad(sv.DIM_DATE.name, 0, False)
        days = sv.calendar_members(self.spark, dt.date(extent["first"].year, 1, 1), dt.date(extent["last"].year, 12, 31))
        return load_dimension(self.spark, self.table(sv.DIM_DATE.name), sv.DIM_DATE, days, label)

    def repair_dates(self, label: str = "dates") -> list[str]:
        """Give facts under the unknown date the key of their day, where the calendar now has it.

        Only months with such facts are written again, all in one batch that
        takes their place at once.  Returns those months."""
        table, key = self.table("f_pesquisa"), sv.DIM_DATE.key
        days = self.lookup(sv.DIM_DATE, ["dt_pesquisa"]).withColumnRenamed(key, "_day")
        stored = table.read_partitions("true", with_batch=True, with_provenance=True)
        wrong = stored.where(F.col(key) == UNKNOWN_KEY).select("month", "dt_pesquisa").distinct().join(days, "dt_pesquisa")
        months = sorted(row["month"] for row in wrong.select("month").distinct().collect())
        if months:
            repaired = F.when(F.col(key) == UNKNOWN_KEY, F.coalesce("_day", key)).otherwise(F.col(key))
            rows = stored.where(F.col("month").isin(months)).join(days, "dt_pesquisa", "left").withColumn(key, repaired)
            table.append(rows, RESTATED + label)
        return months

    # -- whole refresh -----------------------------------------------------
    def refresh(self, survey_lines: DataFrame, catalogue_lines: DataFrame, label: str = "load",
                load_ts: dt.datetime | None = None,
                calendar: tuple[dt.date, dt.date] = (sv.CALENDAR_START, sv.CALENDAR_END)) -> RefreshResult:
        """Stage both files, load the six dimensions, then the fact."""
        staged = self.stage_survey(survey_lines, check=True)
        catalogue = self.stage_catalogue(catalogue_lines)
        result = RefreshResult()
        result.dimensions = self.load_dimensions(staged, catalogue, label, calendar)
        result.facts = self.load_facts(staged, label, load_ts)
        return result

    def dimension_growth(self) -> DataFrame:
        """Members each published batch added to each dimension.

        The batch label is read from the batch folder names, so the result
        comes from the stored tables alone; sentinels are not counted."""
        parts = []
        for spec in sv.DIMENSIONS:
            table = self.table(spec.name)
            if not table.batches():
                continue
            rows = table.read_partitions("true", with_batch=True)
            parts.append(rows.where(F.col(spec.key) > 0).groupBy("batch").agg(
                F.count(F.lit(1)).alias("n_members"), F.min(spec.key).alias("first_key"),
                F.max(spec.key).alias("last_key")).select(
                F.regexp_extract("batch", r"^[0-9]+-(.*)$", 1).alias("batch_label"),
                F.lit(spec.name).alias("dimension"), "n_members", "first_key", "last_key"))
        if not parts:
            return self.spark.createDataFrame(
                [], "batch_label string, dimension string, n_members bigint, first_key bigint, last_key bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def table_counts(self) -> DataFrame:
        rows = [(name, self.dimension_state(name).n_rows if name in self._dimension_names()
                 else self.read(name).count()) for name in WAREHOUSE_TABLES]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    # -- star --------------------------------------------------------------
    def star(self) -> DataFrame:
        """The fact inner-joined to all six dimensions on surrogate keys.

        Sentinel members join like any other, so unknown members appear.
        Dimensions are broadcast after a size check; the fact is not shuffled."""
        out = self.read("f_pesquisa")
        for spec in STAR_DIMENSIONS:
            state = self.dimension_state(spec.name)
            out = out.join(self._small(state.n_rows, state.rows), spec.key, "inner")
        return out.select(*star_columns())

    def materialize_star(self) -> DataFrame:
        """Store the star as a new snapshot that replaces the previous one.

        Rows keep the fact table's order: sorting the joined rows, which are
        several times wider, would spill most of the snapshot to disk."""
        table = self.table("star")
        table.replace(self.star())
        return table.read()

    def materialize_standard_star(self, lines: DataFrame) -> DataFrame:
        """Store a second star with each label's standard spelling among ``lines``; return those spellings."""
        labels = standard_labels(lines).checkpoint()
        self.table("star_standard").replace(relabelled(self.read("star"), labels))
        return labels
