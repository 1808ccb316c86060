"""Selecting and renaming columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_rename(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Keep, order and rename columns; names the frame lacks are skipped.

    ``columns`` is a list of names, or a mapping of source name to output
    name whose order is the output order."""
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    present = set(df.columns)
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items() if src in present])
