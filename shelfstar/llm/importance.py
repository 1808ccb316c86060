"""Draw documents that resemble a target, by importance weights over hashed word runs.

Every run of one or two words falls into one of a fixed number of buckets by
its CRC-32.  A bucket's gain says how much likelier the target is to use it
than the documents are; a document's weight is the mean gain of its runs.

A text is scanned once, words joined by one space each, and the running CRC
before and after each word is kept.  The CRC of any run follows from two of
them: the one before the run, moved on by the run's length, cancels out of the
one after it.  Moving a CRC on is multiplication by a power of x over GF(2).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.fill_in_middle import seeded_draws
from shelfstar.llm.text import bounded
from shelfstar.operators.numbering import number_rows
from shelfstar.workspace import ensure_checkpoint_dir

BUCKETS = 10_000
#: Words whose runs are hashed at once.
BLOCK_WORDS = 1 << 17
#: Bytes of a long text that are split into words at once.
BLOCK_BYTES = 1 << 20

#: A-Z become a-z; ASCII characters other than letters and digits separate words.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _moves() -> np.ndarray:
    """Tables that move a CRC on by 1, 2, 4, ... bytes: one entry for each value of each of its four bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    single = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    out = [(single >> np.uint32(8)) ^ step[single & 255]]
    for _ in range(31):
        out.append(_moved(out[-1], out[-1]))
    return np.array(out)


def _moved(crcs: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


MOVES = _moves()


def move_on(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each CRC-32 adds to the CRC-32 of its text followed by so many more bytes."""
    out = crcs.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        some = np.flatnonzero(lengths >> bit & 1)
        out[some] = _moved(out[some], MOVES[bit])
    return out


@dataclass
class Runs:
    """CRC-32 of word runs, and the place of the text that each is from."""

    crc: np.ndarray
    owner: np.ndarray


def _word_blocks(texts: Iterable[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """The place of each text with some of its words at a time."""
    for place, text in enumerate(texts):
        at = 0
        while at < len(text):
            end = len(text)
            if end - at > BLOCK_BYTES:
                edge = text.find(b" ", at + BLOCK_BYTES)
                end = edge if edge >= 0 else end
            yield place, text[at:end].split()
            at = end


def word_runs(texts: Iterable[str | None], longest: int = 2) -> Iterator[tuple[Runs, np.ndarray]]:
    """All runs of 1 to ``longest`` words of the texts, with the owners of the words themselves, in blocks."""
    normal = ((text or "").encode().translate(NORMAL) for text in texts)
    crc, before, after, sizes, owners = 0, [], [], [], []
    old = 0  # words at the front that an earlier block has counted

    def runs() -> tuple[Runs, np.ndarray]:
        start, end = np.array(before, np.uint32), np.array(after, np.uint32)
        size, owner = np.array(sizes, np.int64), np.repeat(*np.array(owners, np.int64).reshape(-1, 2).T)
        last = np.cumsum(size + 1)
        crcs, places = [], []
        for n in range(longest):
            # Runs of n + 1 words that end in a new word, all of one text.
            tail = np.arange(max(old, n), len(end))
            head = tail - n
            same = owner[head] == owner[tail]
            head, tail = head[same], tail[same]
            crcs.append(end[tail] ^ move_on(start[head], last[tail] - last[head] + size[head]))
            places.append(owner[tail])
        return Runs(np.concatenate(crcs), np.concatenate(places)), owner[old:]

    for place, words in _word_blocks(normal):
        for word in words:
            crc = crc32(b" ", crc)
            before.append(crc)
            crc = crc32(word, crc)
            after.append(crc)
        sizes.extend(map(len, words))
        owners.append((place, len(words)))
        if len(after) >= BLOCK_WORDS:
            yield runs()
            old = min(longest - 1, len(after))
            kept = np.repeat(*np.array(owners, np.int64).T)[len(after) - old:].tolist()
            before, after, sizes, owners = before[len(before) - old:], after[len(after) - old:], sizes[len(sizes) - old:], [(p, 1) for p in kept]
    yield runs()


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of the ``text`` column fall into each bucket.

    Each task sends one number per bucket at most, and so does the driver get."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in bounded(batch):
                for runs, _ in word_runs(part.column("text").to_pylist()):
                    total += np.bincount(runs.crc % buckets, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch({"bucket": some, "runs": total[some]})

    out = np.zeros(buckets, np.int64)
    counted = texts.select("text").mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs"))
    for row in counted.collect():
        out[row.bucket] = row.runs
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the documents, one added to every count."""
    size, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_documents + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the mean gain of the document's word runs rounded down (without any: 0)."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            for part in bounded(batch):
                words, features, total = np.zeros((3, part.num_rows), np.int64)
                for runs, owners in word_runs(part.column("text").to_pylist()):
                    words += np.bincount(owners, minlength=part.num_rows)
                    features += np.bincount(runs.owner, minlength=part.num_rows)
                    np.add.at(total, runs.owner, gains[runs.crc % len(gains)])
                yield pa.record_batch({"doc_id": part.column("doc_id").cast(pa.int64()), "n_words": words, "n_features": features,
                                       "weight": total // np.maximum(features, 1)})

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: str = "7") -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; those drawn have a rank, from 1 on.

    Draws ``percent`` of the documents with at least ``least_words`` words
    without replacement, each with a chance by its weight: the score is the
    weight plus seeded Gumbel noise, and the highest scores are drawn.  Equal
    scores go to the smaller doc_id, a null one first.  Repeated rows are
    documents of their own with equal scores.  A null text has no words.  An
    empty target leaves weights that only tell common runs from rare ones.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    draw, = seeded_draws(seed, F.col("doc_id"), 1)
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    scored = document_weights(docs, gains).withColumn("score", F.col("weight") + noise).checkpoint()
    able = F.col("n_words") >= least_words
    most = scored.where(able).count() * percent // 100
    ranked = number_rows(scored.where(able), [F.desc("score"), F.asc("doc_id"), F.asc("n_features")], "_place")
    rank = F.when(F.col("_place") <= most, F.col("_place")).alias("rank")
    rest = scored.where(~able).withColumn("_place", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", rank)
