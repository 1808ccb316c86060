"""Joining large fact-side frames to dimension-side frames.

A dimension-side frame is broadcast only after counting it under a row
limit; beyond the limit the join is left to a shuffle join, where adaptive
execution splits skewed keys.  Dimensions here are bounded by the number of
stores, products and days, far below the fact, so the broadcast path is the
normal one and the fact is never shuffled for a lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_limit(spark) -> int:
    return int(spark.conf.get("shelfstar.broadcast.maxRows", str(BROADCAST_ROW_LIMIT)))


def sized_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``."""
    limit = max_rows if max_rows is not None else broadcast_limit(df.sparkSession)
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def lookup_key(facts: DataFrame, key_map: DataFrame, on: Sequence[str], key: str,
               fallback: int, max_rows: int | None = None, checked: bool = False) -> DataFrame:
    """Left-join ``key_map`` (natural key columns + ``key``) and fill misses.

    Facts whose natural key is not in the map get ``fallback`` (the unknown
    member); no fact row is lost or duplicated because the map has one row
    per natural key.  ``checked`` means the caller already sized the map."""
    side = key_map if checked else sized_broadcast(key_map, max_rows)
    joined = facts.join(side, list(on), "left")
    return joined.withColumn(key, F.coalesce(F.col(key), F.lit(fallback)).cast("long"))
