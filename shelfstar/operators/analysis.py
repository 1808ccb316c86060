"""Building blocks for reports over a star: filters, measures, ranking.

Aggregates use Spark's partial (map-side) aggregation, so a hot group such
as one very common product is combined inside each task before the shuffle.
Windows only ever run over aggregated rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.operators.numbering import add_position
from shelfstar.workspace import ensure_checkpoint_dir


def keep_members(df: DataFrame, column: str, values: Sequence | None) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values``; ``None`` keeps all."""
    if values is None:
        return df
    return df.where(F.col(column).isin(list(values)))


def exclude_members(df: DataFrame, column: str, values: Sequence | None) -> DataFrame:
    """Drop rows whose ``column`` is one of ``values``; NULL is kept."""
    if not values:
        return df
    return df.where(~F.coalesce(F.col(column).isin(list(values)), F.lit(False)))


def contains_text(column: str, text: str) -> Column:
    """Case-insensitive substring match (Unicode lower case on both sides)."""
    return F.lower(F.col(column)).contains(F.lower(F.lit(text)))


def mean_price(price: str = "vl_preco_pesquisado") -> Column:
    """Exact decimal sum of non-NULL prices over their count, as a double.

    Summing exact decimals keeps the result independent of row order and
    partitioning; NULL when the group has no price."""
    return (F.sum(price).cast("double") / F.count(price)).alias("avg_price")


def group_average(df: DataFrame, keys: Sequence[str | Column], price: str = "vl_preco_pesquisado") -> DataFrame:
    return df.groupBy(*keys).agg(mean_price(price))


def group_count_distinct(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count_distinct(value).alias(name))


def group_approx_distinct(df: DataFrame, keys: Sequence[str], value: str, name: str,
                          rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct estimate per group: one small sketch per group."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(name))


def extreme(column: str, mode: int) -> Column:
    """MAX for mode 1 (highest), MIN for mode 2 (lowest); other values fail."""
    if mode == 1:
        return F.max(column)
    if mode == 2:
        return F.min(column)
    raise ValueError(f"mode must be 1 (highest) or 2 (lowest), not {mode!r}")


def reference_average(df: DataFrame, measure: str, name: str = "reference_avg") -> DataFrame:
    """Add the plain mean of ``measure`` over all rows of an aggregated result.

    Computed as a scalar subquery rather than an unpartitioned window, so the
    aggregated rows stay distributed and only one value is shared."""
    return df.withColumn(name, df.agg(F.avg(measure)).scalar())


def flag_extremes(df: DataFrame, series: Sequence[str], measure: str) -> DataFrame:
    """Flag rows holding their series' lowest and highest value (ties all flagged)."""
    w = Window.partitionBy(*series)
    lo = F.min(measure).over(w)
    hi = F.max(measure).over(w)
    return df.select("*", F.coalesce(F.col(measure) == lo, F.lit(False)).alias("is_lowest"),
                     F.coalesce(F.col(measure) == hi, F.lit(False)).alias("is_highest"))


def rank_by(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Gap-free positions 1..n in a total order, computed without one-task windows."""
    return add_position(df, order, name)


def extreme_group(df: DataFrame, measure: str, tie_keys: Sequence[str], lowest: bool) -> DataFrame:
    """The single group with the lowest (or highest) non-NULL measure.

    Ties go to the smallest tie keys.  A global ``min_by`` over a struct is
    a partial aggregate: each task keeps one candidate."""
    m = F.col(measure) if lowest else -F.col(measure)
    keyed = df.where(F.col(measure).isNotNull())
    best = keyed.agg(F.min_by(F.struct(*df.columns), F.struct(m, *[F.col(k) for k in tie_keys])).alias("b"))
    return best.where(F.col("b").isNotNull()).select("b.*")


def grouped_together(df: DataFrame, groupings: Mapping[str, tuple[Column, Sequence[str]]], measures: Mapping[str, Column],
                     value: str) -> dict[str, DataFrame]:
    """Several groupings of ``df``, each with its own filter and keys, from one scan and one shuffle.

    ``groupings`` maps a name to a condition and key columns; ``measures`` are
    aggregates of ``value``.  Rows are combined inside each task before the
    shuffle.  The grouped rows are checkpointed, as every grouping reads them."""
    ensure_checkpoint_dir(df.sparkSession)
    keys = list(dict.fromkeys(k for _, own in groupings.values() for k in own))
    types = {field.name: field.dataType for field in df.schema}
    copies = F.array(*[
        F.when(condition, F.struct(F.lit(name).alias("_grouping"), *[
            (F.col(k) if k in own else F.lit(None).cast(types[k])).alias(k) for k in keys]))
        for name, (condition, own) in groupings.items()])
    rows = df.select(F.explode(F.array_compact(copies)).alias("_copy"), value).select("_copy.*", value)
    grouped = rows.groupBy("_grouping", *keys).agg(*[measure.alias(name) for name, measure in measures.items()]).checkpoint()
    return {name: grouped.where(F.col("_grouping") == name).select(*own, *measures) for name, (_, own) in groupings.items()}


def crosstab(df: DataFrame, rows: Sequence[str], column: str, measure: Column) -> DataFrame:
    """Rows x one column per value of ``column``; empty cells are NULL.

    The column values become the output schema, so the Spark driver gets them
    all."""
    values = sorted((r[0] for r in df.select(column).distinct().collect()), key=lambda v: (v is None, v))
    return df.groupBy(*rows).pivot(column, values).agg(measure)


def group_median(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """``keys`` and the exact median of a decimal column's non-NULL values; of an even number, the mean of the middle two.

    Equal values are counted first, so a hot group brings one row per distinct
    value to its task, not one per row."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    placed = counts.select(*keys, value, "_n", F.sum("_n").over(group.orderBy(value)).alias("_until"), F.sum("_n").over(group).alias("_all"))
    middle = [F.min(F.when(F.col("_until") >= F.floor((F.col("_all") + i) / 2), F.col(value))) for i in (1, 2)]
    return placed.groupBy(*keys).agg(((middle[0] + middle[1]) / 2).alias(name))
