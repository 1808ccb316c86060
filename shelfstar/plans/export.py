"""Cutting a date range out of the raw multi-year export.

The export writes dates in three forms (day first, ISO, day first with a
midnight time).  The cut reads all three, keeps one date range, and writes
the rows as a day-first ``;``-delimited file that the survey loader reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.cleanse import mixed_date
from shelfstar.plans.survey import SURVEY_COLUMNS
from shelfstar.sources.delimited import read_delimited, write_delimited


def cut_period(export: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Rows dated from ``lo`` to ``hi`` (both included), dates rewritten as dd/MM/yyyy.

    Every row's date is parsed, so an unreadable date anywhere fails the job."""
    dated = export.select(mixed_date("DATA_PESQUISA", "DATA_PESQUISA").alias("_d"), *SURVEY_COLUMNS)
    kept = dated.where(F.col("_d").between(F.lit(lo), F.lit(hi)))
    return kept.select(F.date_format("_d", "dd/MM/yyyy").alias("DATA_PESQUISA"),
                       *[c for c in SURVEY_COLUMNS if c != "DATA_PESQUISA"])


def write_period_file(rows: DataFrame, path: str) -> None:
    """Write the cut as ``;``-delimited text with a header, values unchanged."""
    write_delimited(rows, path)


def read_period_file(spark: SparkSession, path: str, with_position: bool = True) -> DataFrame:
    """Read a period file back as survey lines (text columns)."""
    lines = read_delimited(spark, path, with_position=with_position)
    cols = (["src_file", "src_line"] if with_position else []) + SURVEY_COLUMNS
    return lines.select(*cols)
