"""Insert-only dimension loading with gap-free surrogate keys.

One spec-driven loader serves every dimension:

1. candidate members are derived from staged rows (distinct rows, or the
   first row per natural key);
2. members whose natural key is already stored are dropped (anti-join);
3. the rest are numbered from the stored maximum key + 1, in a fixed order
   over the natural key and the attributes, so keys are gap-free and the
   same on every run;
4. on the first load the three sentinel members are added;
5. the new rows are published in one atomic step.

Stored members never change (changed attributes of a known member are
ignored), and a rerun on the same input finds nothing new and writes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstar.operators.numbering import number_rows
from shelfstar.sources.storage import Table
from shelfstar.workspace import built_once

# Sentinel members present in every dimension: key and label.
SENTINELS = [(-1, "Não informado"), (-2, "Não aplicável"), (-3, "Desconhecido")]
UNKNOWN_KEY = -3


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is keyed, ordered and seeded.

    ``natural_key`` maps a frame in stored form to the columns that identify a
    member (for example chain and branch as integers).  ``order`` lists the
    numbering order.  ``sentinel`` builds the stored values of the sentinel
    with a given key and label."""

    name: str
    key: str
    schema: StructType
    natural_key: Callable[[DataFrame], list[Column]]
    order: Callable[[DataFrame], list[Column]]
    sentinel: Callable[[int, str], dict]

    @property
    def attributes(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name != self.key]


def distinct_members(df: DataFrame) -> DataFrame:
    """Drop full-row duplicates; NULLs compare equal."""
    return df.distinct()


def first_per_key(df: DataFrame, key: Sequence[str], position: str) -> DataFrame:
    """The row with the smallest ``position`` for each key.

    ``dropDuplicates`` would keep an arbitrary row; this keeps the first in
    source order whatever the partitioning."""
    others = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.min_by(F.struct(*others), F.col(position)).alias("_first"))
    return picked.select(*key, *[F.col(f"_first.{c}").alias(c) for c in others])


def natural_keys(stored: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct natural keys of stored members, as ``_nk0.._nkN``."""
    keys = spec.natural_key(stored)
    return stored.select(*[k.alias(f"_nk{i}") for i, k in enumerate(keys)]).distinct()


def new_members(candidates: DataFrame, stored_keys: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Candidates whose natural key is not stored yet (left anti-join).

    ``stored_keys`` comes from :func:`natural_keys`; the caller decides whether
    it is small enough to broadcast."""
    cand_keys = spec.natural_key(candidates)
    names = [f"_nk{i}" for i in range(len(cand_keys))]
    left = candidates.select("*", *[k.alias(n) for k, n in zip(cand_keys, names)])
    return left.join(stored_keys, names, "left_anti").drop(*names)


def keys_of_all(stored_keys: Sequence[tuple[DimensionSpec, DataFrame]]) -> DataFrame:
    """The natural keys of several dimensions with integer keys, with the dimension's name as ``_dimension``."""
    width = max(len(keys.columns) for _, keys in stored_keys)
    return reduce(DataFrame.union, [keys.select(F.lit(spec.name), *_padded([F.col(c) for c in keys.columns], width)) for spec, keys in stored_keys]) \
        .toDF("_dimension", *[f"_nk{i}" for i in range(width)])


def _padded(keys: list[Column], width: int) -> list[Column]:
    return [key.cast("long") for key in keys] + [F.lit(0).cast("long")] * (width - len(keys))


@built_once
def _own_keys(specs: tuple[DimensionSpec, ...], width: int) -> list[Column]:
    # Natural keys only name columns, so the same ones fit every frame of candidates.
    keys = [(spec.name, _padded(spec.natural_key(None), width)) for spec in specs]
    return [F.coalesce(*[F.when(F.col("_dimension") == name, own[i]) for name, own in keys]).alias(f"_nk{i}") for i in range(width)]


def new_members_of_all(candidates: DataFrame, specs: Sequence[DimensionSpec], stored: DataFrame) -> DataFrame:
    """:func:`new_members` of several dimensions in one join.

    ``candidates`` has the columns of all of them and each row's dimension in
    ``_dimension``; ``stored`` comes from :func:`keys_of_all`."""
    names = stored.columns
    return candidates.select("*", *_own_keys(tuple(specs), len(names) - 1)).join(stored, names, "left_anti").select(*candidates.columns)


def sentinel_rows(spark: SparkSession, spec: DimensionSpec) -> DataFrame:
    rows = []
    for key, label in SENTINELS:
        values = spec.sentinel(key, label)
        rows.append(tuple([key] + [values[c] for c in spec.attributes]))
    return spark.createDataFrame(rows, spec.schema)


@dataclass
class DimensionLoad:
    table: str
    added: int
    first_load: bool


@dataclass
class PendingMembers:
    """New members of one dimension, found but not yet numbered or written."""
    spec: DimensionSpec
    table: Table
    first: bool
    fresh: DataFrame
    max_key: int


def stored_extent(stored: DataFrame, spec: DimensionSpec) -> tuple[int, int]:
    """(row count, largest key) of a stored dimension; one small job."""
    row = stored.agg(F.count(F.lit(1)).alias("n"), F.max(spec.key).alias("m")).first()
    return int(row["n"]), max(int(row["m"] or 0), 0)


def count_new_members(pending: Sequence[PendingMembers]) -> dict[str, int]:
    """Number of new members per dimension.

    The counts are independent small jobs, submitted together so Spark runs
    them side by side."""
    with ThreadPoolExecutor(max_workers=max(1, len(pending))) as pool:
        counts = list(pool.map(lambda p: p.fresh.count(), pending))
    return {p.spec.name: n for p, n in zip(pending, counts)}


def write_all_members(spark: SparkSession, pending: Sequence[PendingMembers], counts: dict[str, int],
                      label: str) -> dict[str, DimensionLoad]:
    """Number and publish the new members of several dimensions side by side.

    Each dimension is its own table and its own atomic publish; the call
    returns only when all of them are published."""
    with ThreadPoolExecutor(max_workers=max(1, len(pending))) as pool:
        loads = list(pool.map(lambda p: write_members(spark, p, counts[p.spec.name], label), pending))
    return {load.table: load for load in loads}


def write_members(spark: SparkSession, p: PendingMembers, n_new: int, label: str) -> DimensionLoad:
    """Number the new members after the stored maximum and publish them atomically.

    The first load also writes the three sentinels, even with no members."""
    if not p.first and n_new == 0:
        return DimensionLoad(p.spec.name, 0, False)
    start = 1 if p.first else p.max_key + 1
    rows = None
    if n_new:
        rows = number_rows(p.fresh, p.spec.order(p.fresh), p.spec.key, start=start, known_rows=n_new) \
            .select(p.spec.key, *p.spec.attributes)
    if p.first:
        sentinels = sentinel_rows(spark, p.spec)
        rows = sentinels if rows is None else sentinels.unionByName(rows)
    p.table.publish_batch(p.table.stage_write(rows), label)
    return DimensionLoad(p.spec.name, n_new, p.first)


def load_dimension(spark: SparkSession, table: Table, spec: DimensionSpec, candidates: DataFrame,
                   label: str) -> DimensionLoad:
    """Append the unseen members of ``candidates`` (in stored form) to a dimension."""
    stored = table.read()
    n_rows, max_key = stored_extent(stored, spec)
    fresh = new_members(candidates.select(*spec.attributes), natural_keys(stored, spec), spec)
    pending = PendingMembers(spec, table, n_rows == 0, fresh, max_key)
    return write_members(spark, pending, count_new_members([pending])[spec.name], label)


def lookup_map(dim: DataFrame, spec: DimensionSpec, names: Sequence[str]) -> DataFrame:
    """Natural key -> the smallest surrogate key among members holding it.

    A code stored with two spellings has two members; every lookup uses the
    first, so facts are never duplicated."""
    keys = spec.natural_key(dim)
    return dim.select(*[k.alias(n) for k, n in zip(keys, names)], F.col(spec.key)) \
        .groupBy(*names).agg(F.min(spec.key).alias(spec.key))
