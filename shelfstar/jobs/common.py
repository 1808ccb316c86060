"""Shared steps of the jobs: reading the raw tables and building the warehouse.

Raw inputs arrive as tables holding the delivered file lines (text columns
plus ``src_file``/``src_line``).  Report jobs of one session share one
warehouse and one star snapshot built from the same source folder, the way
a dashboard shares one extract.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfstar.plans.warehouse import Warehouse
from shelfstar.sources.storage import files_state, spread_input
from shelfstar.workspace import CACHE, ensure_checkpoint_dir, new_run_dir

SURVEY = "survey_raw"
EXPORT = "survey_export"
CATALOGUE = "catalogue_raw"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, spread over the session's cores if it is small and coarsely split."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    return spread_input(spark.read.parquet(path), files_state(spark, path)[1])


def fresh_warehouse(spark: SparkSession, kind: str = "warehouse", **kwargs) -> Warehouse:
    ensure_checkpoint_dir(spark)
    return Warehouse(spark, new_run_dir(spark, kind), **kwargs)


def refresh_from(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> Warehouse:
    """A new warehouse fully refreshed from the survey and catalogue tables."""
    wh = fresh_warehouse(spark)
    wh.refresh(read_source(spark, source_dir, SURVEY), read_source(spark, source_dir, CATALOGUE),
               label="refresh", load_ts=load_ts)
    return wh


def source_state(spark: SparkSession, source_dir: str) -> tuple[int, ...]:
    """Sizes and times of the raw tables' files: it changes when a table does."""
    return tuple(state for name in (SURVEY, CATALOGUE) for state in files_state(spark, f"{source_dir.rstrip('/')}/{name}.parquet"))


def refreshed_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The session's refreshed warehouse for ``source_dir``, built anew when its tables change."""
    return CACHE.get_or_build(spark, ("refresh", source_dir, *source_state(spark, source_dir)), lambda: refresh_from(spark, source_dir))


def star(spark: SparkSession, source_dir: str) -> DataFrame:
    """The session's star snapshot for ``source_dir``, built anew when its tables change."""
    def build():
        wh = refreshed_warehouse(spark, source_dir)
        wh.materialize_star()
        return wh
    wh = CACHE.get_or_build(spark, ("star", source_dir, *source_state(spark, source_dir)), build)
    return wh.read("star")
