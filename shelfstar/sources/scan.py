"""Scanning a stored table with an optional projection, filter and de-duplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfstar.operators.projection import select_rename


def scan(spark: SparkSession, source: str | DataFrame, columns: Sequence[str] | Mapping[str, str] | None = None,
         where: str | None = None, distinct: bool = False, fmt: str = "parquet") -> DataFrame:
    """Read a table: a path (``fmt``), a catalog table name, or a frame.

    ``columns`` keeps a list of columns or renames through a mapping;
    ``where`` is any SQL condition (pushed down to the scan where the format
    allows); ``distinct`` drops full-row duplicates."""
    if isinstance(source, DataFrame):
        df = source
    elif "/" in source or ":" in source:
        df = spark.read.format(fmt).load(source)
    else:
        df = spark.table(source)
    if where:
        df = df.where(where)
    if columns is not None:
        df = select_rename(df, columns)
    return df.distinct() if distinct else df
