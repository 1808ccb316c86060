"""Gap-free, reproducible row numbers without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task, and ``monotonically_increasing_id`` leaves gaps.  Instead the rows are
range-partitioned and sorted on the full ordering, checkpointed (range
bounds are sampled, so the layout must be fixed before it is counted), and
each partition's row count becomes an offset.  Only one small row per
partition travels to the offsets table, which is broadcast back: its size
is bounded by the partition count, not by the data.

The ordering must be total (a unique sort key) for numbers to be
reproducible; every caller passes one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.workspace import ensure_checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _target_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


# Row count up to which a proven-small frame is numbered in one ordered task.
SMALL_ROWS = 1_000_000


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str,
                start: int | Column = 1, partitions: int | None = None,
                known_rows: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (NULLs first).

    ``start`` may be a literal or a one-row scalar column expression; it is
    added to every row.  When the caller has counted the rows
    (``known_rows``) and they are few, one ordered task numbers them
    directly; otherwise the range-partitioned method below is used."""
    if known_rows is not None and known_rows <= SMALL_ROWS:
        order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
        start_col = start if isinstance(start, Column) else F.lit(int(start))
        position = F.row_number().over(Window.orderBy(*order_cols))
        return df.select((start_col - 1 + position).cast("long").alias(name), *df.columns)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or _target_partitions(df)
    laid_out = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)

    rid = F.monotonically_increasing_id()
    tagged = laid_out.select("*", rid.alias("_rid"))
    tagged = tagged.select(
        *[c for c in laid_out.columns],
        F.shiftright("_rid", _POS_BITS).alias("_part"),
        F.col("_rid").bitwiseAND((1 << _POS_BITS) - 1).alias("_pos"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (start_col + F.col("_offset") + F.col("_pos")).cast("long").alias(name),
        *laid_out.columns)


def add_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Positions 1..n in a total order, as an ``int`` column."""
    out = number_rows(df, order, "_position")
    return out.select(*df.columns, F.col("_position").cast("int").alias(name))
