"""Near-duplicate groups by SimHash fingerprints and vantage-point trees.

A fingerprint has a bit set where over half of the text's shingle hashes have
it.  To link fingerprints that differ in few bits, a vantage-point tree built
on a bounded sample cuts the fingerprints into shards by their Hamming
distance to chosen points.  Each fingerprint also visits those shards that, by
the triangle inequality, can hold one within the allowed distance.  Inside a
shard a tree of its own does the same down to small leaves, where pairs are
compared exactly.  Every shard returns the groups it finds as links to one
member, and connected components join them across shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.components import connected_components, merged_labels
from shelfstar.llm.text import bounded
from shelfstar.workspace import ensure_checkpoint_dir

SEED = 42
#: Fingerprints that the tree over all shards is built from at most; it only deals them out, so no link depends on it.
MOST_PIVOTS = 1 << 18


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of the text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        parts = [b" ".join(words)]
    else:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255):
        votes += np.unpackbits(hashes[at:at + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint8)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and its text's ``bits``, the fingerprint as a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch):
                found = np.array([fingerprint(t, shingle) for t in part.column("text").to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, bits long")


class VantageTree:
    """A binary tree over 64-bit points: near a vantage point on one side, farther ones on the other."""

    def __init__(self, points: np.ndarray, leaf: int, seed: int = 0):
        self._nodes: list[tuple] = []
        self.leaves = 0
        self._grow(points, leaf, np.random.default_rng(seed))

    def _grow(self, points: np.ndarray, leaf: int, random: np.random.Generator) -> int:
        at = len(self._nodes)
        self._nodes.append(())
        best = None
        if len(points) > leaf:
            for vantage in random.choice(points, 8):
                distance = np.bitwise_count(points ^ vantage)
                limit = int(np.median(distance))
                if distance.max() == limit:
                    limit -= 1
                near = int((distance <= limit).sum())
                # The fewer points lie about the limit, the fewer queries go both ways.
                about = int((np.abs(distance.astype(int) - limit) <= 2).sum()) + abs(2 * near - len(points))
                if 0 < near < len(points) and (best is None or about < best[0]):
                    best = about, vantage, limit, distance <= limit
        if best is None:
            self._nodes[at] = (self.leaves,)
            self.leaves += 1
        else:
            _, vantage, limit, near = best
            self._nodes[at] = (vantage, limit, self._grow(points[near], leaf, random), self._grow(points[~near], leaf, random))
        return at

    def visits(self, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each leaf, in order, the places of the points that may have one within the radius in it."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            at, who = stack.pop()
            if len(self._nodes[at]) == 1:
                yield self._nodes[at][0], who
                continue
            vantage, limit, near, far = self._nodes[at]
            distance = np.bitwise_count(points[who] ^ vantage).astype(np.int64)
            stack.append((far, who[distance + radius > limit]))
            stack.append((near, who[distance - radius <= limit]))

    def homes(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        out = np.zeros(len(points), np.int64)
        for leaf, who in self.visits(points, 0):
            out[who] = leaf
        return out


def linked_groups(points: np.ndarray, others: np.ndarray, radius: int, leaf: int = 256) -> np.ndarray:
    """A label per point and then per other: those linked through pairs with a member of ``points`` share one."""
    everyone = np.concatenate([points, others])
    labels = np.arange(len(everyone))
    tree = VantageTree(points, leaf)
    home = tree.homes(points)
    order = np.argsort(home, kind="stable")
    edges = np.searchsorted(home[order], np.arange(tree.leaves + 1))
    for at, who in tree.visits(everyone, radius):
        own = order[edges[at]:edges[at + 1]]
        for begin in range(0, len(own), 1024):
            some = own[begin:begin + 1024]
            for start in range(0, len(who), 1024):
                guests = who[start:start + 1024]
                a, b = np.nonzero(np.bitwise_count(everyone[guests][:, None] ^ everyone[some]) <= radius)
                a, b = guests[a], some[b]
                labels = merged_labels(labels, a[a != b], b[a != b])
    return labels


def _packed(*columns: np.ndarray) -> list[bytes]:
    return [np.ascontiguousarray(c).tobytes() for c in columns]


def near_links(points: DataFrame, radius: int, shard: int = 4096, sample: int = 64) -> DataFrame:
    """Links a, b between ids whose distinct ``bits`` are within ``radius``, enough to connect each group.

    ``points`` has id and bits, both long and without repeated bits.  The tree
    that makes the shards is built from about ``sample`` points per shard.
    """
    spark = points.sparkSession
    count = points.count()
    shards = max(1, count // shard)
    share = min(1.0, min(shards * sample, MOST_PIVOTS) / max(1, count))
    chosen = points.where(F.abs(F.xxhash64("bits") / F.lit(2.0 ** 63)) <= share) if share < 1 else points
    pivots = np.array([r.bits for r in chosen.select("bits").collect()], np.int64).view(np.uint64)
    tree = spark.sparkContext.broadcast(VantageTree(np.sort(pivots), max(1, len(pivots) // shards)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bits = (batch.column(c).to_numpy() for c in ("id", "bits"))
            home, rows = tree.value.homes(bits.view(np.uint64)), []
            for leaf, who in tree.value.visits(bits.view(np.uint64), radius):
                own, guests = who[home[who] == leaf], who[home[who] < leaf]  # the other half finds the same pairs
                if len(own) or len(guests):
                    rows.append((leaf, *_packed(ids[own], bits[own], ids[guests], bits[guests])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["leaf", "own", "own_bits", "guests", "guest_bits"])

    def join(shard: pa.Table) -> pa.Table:
        ids, bits, guests, guest_bits = (np.frombuffer(b"".join(shard.column(c).to_pylist()), np.int64)
                                         for c in ("own", "own_bits", "guests", "guest_bits"))
        labels = linked_groups(bits.view(np.uint64), guest_bits.view(np.uint64), radius)
        everyone = np.concatenate([ids, guests])
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table({"a": everyone[linked], "b": everyone[labels[linked]]})

    dealt = points.select("id", "bits").mapInArrow(deal, "leaf long, own binary, own_bits binary, guests binary, guest_bits binary")
    return dealt.groupBy("leaf").applyInArrow(join, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, ``bits`` and component_id, the smallest doc_id that links of up to ``radius`` bits reach.

    Lower-cases A-Z; words are runs without ASCII white space.  A text with
    fewer words than a shingle is one shingle, one without words (or null) has
    fingerprint 0 and is linked like any other.  Repeated rows stay.  A null
    doc_id gets its group's smallest known doc_id, or null if there is none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = with_fingerprints(docs, shingle).checkpoint()
    distinct = found.groupBy("bits").agg(F.min("doc_id").alias("id")).checkpoint()
    known = distinct.where("id is not null")
    components = connected_components(near_links(known, radius))
    groups = (distinct.join(components, distinct["id"] == components["node"], "left")
              .select(F.bitwise_not("bits").alias("_key"), F.coalesce("component", "id").alias("component_id")))
    # The key is new on both sides, so the join shuffles both and adaptive execution can split a common text.
    return found.withColumn("_key", F.bitwise_not("bits")).join(groups, "_key").select("doc_id", "bits", "component_id")
