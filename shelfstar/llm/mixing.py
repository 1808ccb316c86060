"""Mix sources to target weights with whole token blocks.

Each source is cut into shards of documents at random.  Sainte-Laguë
apportionment deals equal blocks of words to all shards by highest quotients,
each weighing its share of the source's target, so a source wins the blocks of
its shards.  A shard fills its quota from its documents in a seeded order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.workspace import ensure_checkpoint_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Blocks that even the smallest target has, so that whole ones can meet it.
LEAST_BLOCKS = 64
#: Passes over the shards at most to find the common quotient; each narrows it down seventeenfold.
ROUNDS = 12


def capped_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> np.ndarray:
    """Shares of all sizes by weight, none above ``most`` times its source's size; the excess is shared again."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, free, left = np.zeros(len(sizes)), sizes > 0, float(sizes.sum())
    while free.any():
        share = left * weights / weights[free].sum()
        over = free & (share > most * sizes)
        if not over.any():
            targets[free] = share[free]
            break
        targets[over] = most * sizes[over]
        left -= targets[over].sum()
        free &= ~over
    return targets


def _deal_blocks(shards: DataFrame, seats: int, total: float) -> DataFrame:
    """``shards`` with the blocks (``_blocks``) that each wins by its ``_weight``, ``seats`` in all.

    The common quotient is narrowed down by sums over all shards, a few trial
    quotients at a time.  Shards whose next quotients are equal to within its
    precision take the last blocks by source and shard.
    """
    def won(quotient: float) -> Column:
        return F.floor((F.col("_weight") / F.lit(quotient) + 1) / 2).cast("long")

    if not seats:
        return shards.withColumn("_blocks", F.lit(0).cast("long"))
    # A seat costs about twice the quotient; single shards can't move it further than these bounds.
    low, high, dealt = 0.0, max(total, 1.0) * 2, 0
    guess = total / max(1, seats) / 2
    trials = [guess * (1 + i / 64) for i in range(-8, 9)]
    for _ in range(ROUNDS):
        sums = shards.agg(*[F.coalesce(F.sum(won(q)), F.lit(0)) for q in trials]).first()
        for quotient, count in zip(trials, sums):
            if count > seats:
                low = max(low, quotient)
            elif quotient < high:
                high, dealt = quotient, count
        if dealt == seats or high - low <= 1e-12 * high:
            break
        trials = [low + (high - low) * i / 17 for i in range(1, 17)]
    shards = shards.withColumn("_blocks", won(high))
    if dealt == seats:
        return shards
    last = shards.orderBy(F.desc(F.col("_weight") / (2 * F.col("_blocks") + 1)), "_source", "_shard").limit(seats - dealt)
    last = last.select("_source", "_shard", F.lit(1).alias("_more"))
    return shards.join(last, ["_source", "_shard"], "left").withColumn(
        "_blocks", F.col("_blocks") + F.coalesce("_more", F.lit(0))).drop("_more")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, block: int = 64,
                shard_words: int = 200_000, seed: int = 7) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target and taken (words the mix takes, repeats counted).

    Sources in code-point order, null last, take ``weights`` in turn.  Sizes
    count words (null text: 0).  Every shard's taken words come within a block
    of its share of the source's target, and no document is taken more than
    ``most`` times its size.  All blocks have ``block`` words, or fewer if the
    smallest target is below ``LEAST_BLOCKS`` of them.  The same rows and seed
    give the same mix.  Rows that repeat a doc_id and text are told apart by
    nothing, so they share what the mix takes of them in any order.  Only one
    row per source reaches the Spark driver.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("~")).alias("_source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("_place")).checkpoint()
    totals = sized.groupBy("_source").agg(F.sum("size").alias("n"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: r["_source"].encode("utf-8"))
    targets = capped_targets([r.n for r in totals], [weights[i % len(weights)] for i in range(len(totals))], most)
    block = int(min(block, max(1, min(targets[targets > 0], default=0) // LEAST_BLOCKS)))
    sources = F.broadcast(docs.sparkSession.createDataFrame(
        [(r["_source"], r.n, t, max(1, (r.n + r.rows) // shard_words)) for r, t in zip(totals, targets.tolist())],
        "_source string, source_size long, target double, _shards long"))

    sized = sized.join(sources, "_source").withColumn("_shard", F.pmod("_place", "_shards"))
    shards = sized.groupBy("_source", "_shard").agg(
        F.sum("size").alias("_held"), (F.first("target") * F.sum("size") / F.greatest(F.first("source_size"), F.lit(1))).alias("_weight"))
    total = float(targets.sum())
    quotas = _deal_blocks(shards.checkpoint(), round(total / block), total).select(
        "_source", "_shard", "_held", F.least(F.col("_blocks") * block, F.col("_held") * most).alias("_words"),
        (F.pmod(F.xxhash64(F.lit(seed), "_source", "_shard"), F.greatest(F.floor(F.col("_held") / block), F.lit(1))) * block).alias("_from"))

    # A shard's documents lie in a ring in a seeded order; its blocks follow each other from a seeded one on.
    order = Window.partitionBy("_source", "_shard").orderBy(F.xxhash64("_place"), "doc_id", "size")
    laid = sized.withColumn("_end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    laid = laid.join(quotas, ["_source", "_shard"]).withColumn("_start", F.col("_end") - F.col("size"))

    def overlap(low: Column, high: Column) -> Column:
        return F.greatest(F.lit(0), F.least("_end", high) - F.greatest("_start", low))

    held = F.greatest("_held", F.lit(1))
    stop = F.col("_from") + F.col("_words") % held
    taken = F.floor(F.col("_words") / held) * F.col("size") + overlap(F.col("_from"), stop) + overlap(F.lit(0), stop - F.col("_held"))
    return laid.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
