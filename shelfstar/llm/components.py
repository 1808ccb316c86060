"""Connected components of a graph of long ids by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.workspace import ensure_checkpoint_dir


def merged_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The labels after linking each a to its b; a label is the place of its group's first member."""
    while True:
        one, two = labels[a], labels[b]
        differ = one != two
        if not differ.any():
            return labels
        a, b, one, two = a[differ], b[differ], one[differ], two[differ]
        np.minimum.at(labels, np.maximum(one, two), np.minimum(one, two))
        while not np.array_equal(labels, nearer := labels[labels]):
            labels = nearer


def _star(links: DataFrame, least: DataFrame) -> DataFrame:
    # The inverted key makes the join shuffle both sides, so adaptive execution can split a node with many links.
    return links.withColumn("_key", F.bitwise_not("u")).join(least.select(F.bitwise_not("u").alias("_key"), "m"), "_key")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest id it is connected to) of every id in ``links`` (a, b).

    Each round hangs larger neighbours on a node's smallest one, then smaller
    ones likewise, until nothing changes; the rounds grow with the logarithm of
    the longest chain.  Links of an id to itself and repeated links are
    harmless; ids without links may be missing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    mark = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = _star(both, least).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        pairs = _star(edges, least)
        edges = (pairs.select(F.explode(F.array(F.struct(F.col("u"), F.col("m")), F.struct(F.col("v").alias("u"), F.col("m")))).alias("e"))
                 .select(F.col("e.u").alias("u"), F.col("e.m").alias("v")).where("u <> v").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = now
