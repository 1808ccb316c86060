"""Score texts with a bigram model by deleted interpolation.

The probability of a token mixes its maximum-likelihood estimates after the
previous token, on its own, and equal odds for all tokens.  The mixture weights
depend on how often the previous token was seen, and expectation-maximisation
learns them on counts of a tuning fold that the first estimates leave out.

No table of counts has to fit anywhere.  Documents are packed into chunks of
about a million tokens.  Each chunk asks for the counts of its distinct unigrams
and bigrams, dealt out by hash; each part of the hash space adds up what all
chunks hold and answers every chunk.  A frequent n-gram is thus one entry per
chunk, however many documents have it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.text import Words, bounded, from_planes, mixed, ranges, split_words, text_bytes, to_planes
from shelfstar.workspace import new_run_dir

CHUNK_TOKENS = 1_000_000
#: Distinct n-grams that a part of the hash space gets, about.
PART_NGRAMS = 2_000_000
#: What a document is used for: counts and tuning are training.
COUNTS, TUNING, HELD_OUT = 0, 1, 2
END = np.uint64(0x1D8E4E27C47D124F)
_PAIR = np.uint64(0x9FB21C651E98DF25)
#: Contexts are put together by the power of two of their frequency, up to this one.
BUCKETS = 24
#: Steps per power of two in the grid of estimates that the tuning works on.
GRID = 8


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and where each text starts."""
    first = words.first + np.arange(len(words.first))
    out = np.full(int(first[-1]), END)
    out[np.arange(len(words.hash)) + np.repeat(np.arange(len(first) - 1), np.diff(words.first))] = words.hash
    return out, first


_CHUNK = "chunk long, tuning boolean, n long, trained long, docs binary, valid binary, kinds binary, first binary, words binary, tokens binary"


def _chunks(docs: DataFrame) -> DataFrame:
    """Documents with their ``kind`` as chunks; documents for tuning get chunks of their own."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: dict[bool, list] = {False: [], True: []}

        def packed(tuning: bool) -> pa.RecordBatch:
            nonlocal number
            keys, valid, kinds, tokens, sizes = map(np.concatenate, zip(*held[tuning]))
            held[tuning] = []
            words, place, counts = np.unique(tokens, return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            trained = int(sizes[kinds != HELD_OUT].sum())
            row = (number, tuning, len(tokens), trained, keys.tobytes(), valid.tobytes(), kinds.tobytes(), sizes.tobytes(),
                   words[order].tobytes(), to_planes(rank[place]))
            number += 1
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], [c.split()[0] for c in _CHUNK.split(", ")])

        for batch in batches:
            for part in bounded(batch):
                tokens, first = _tokens(split_words(text_bytes(part.column("text"))))
                keys, kinds = part.column("doc_id"), part.column("kind").to_numpy()
                for tuning in (False, True):
                    own = np.flatnonzero((kinds == TUNING) == tuning)
                    if len(own):
                        sizes = np.diff(first)[own]
                        held[tuning].append((keys.fill_null(0).to_numpy()[own], keys.is_valid().to_numpy(zero_copy_only=False)[own],
                                             kinds[own].astype(np.uint8), tokens[ranges(first[own], sizes)], sizes))
                        if sum(len(x[3]) for x in held[tuning]) >= CHUNK_TOKENS:
                            yield packed(tuning)
        for tuning in (False, True):
            if held[tuning]:
                yield packed(tuning)

    return docs.mapInArrow(pack, _CHUNK)


class _Chunk:
    """A chunk's tokens and its distinct n-grams: words first, then pairs of words, each in a fixed order."""

    def __init__(self, row: dict):
        self.sizes = np.frombuffer(row["first"], np.int64)
        self.kinds = np.frombuffer(row["kinds"], np.uint8)
        self.words = np.frombuffer(row["words"], np.uint64)
        self.tokens = from_planes(row["tokens"], np.uint32).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        before = np.empty_like(self.tokens)
        before[1:] = self.tokens[:-1]
        # A text starts after an end, as if the last text had just ended.
        before[self.starts] = self.tokens[-1]
        self.before = before
        self.pairs, self.pair = np.unique(before << 32 | self.tokens, return_inverse=True)
        first, second = self.words[self.pairs >> 32], self.words[self.pairs & 0xFFFFFFFF]
        self.grams = np.concatenate([self.words, mixed(first * _PAIR ^ second)])

    def counts(self) -> np.ndarray:
        """How often each n-gram occurs in documents that train."""
        trains = np.repeat(self.kinds != HELD_OUT, self.sizes)
        return np.concatenate([np.bincount(self.tokens[trains], minlength=len(self.words)),
                               np.bincount(self.pair[trains], minlength=len(self.pairs))]).astype(np.uint32)


def _rows(table: pa.RecordBatch | pa.Table) -> Iterator[dict]:
    for at in range(table.num_rows):
        yield {name: table.column(name)[at].as_py() for name in table.schema.names}


def _answers(chunks: DataFrame, parts: int) -> DataFrame:
    """For each chunk and part of the hash space, the counts of the chunk's n-grams there, in the order of their hashes."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                chunk = _Chunk(row)
                order = np.argsort(chunk.grams)
                grams, counts = chunk.grams[order], chunk.counts()[order]
                word = order < len(chunk.words)
                edges = np.searchsorted(grams, np.array([(p << 64) // parts for p in range(parts)], np.uint64)).tolist() + [len(grams)]
                asked = [(p, row["chunk"], row["tuning"], to_planes(grams[a:b]), to_planes(counts[a:b]), np.packbits(word[a:b]).tobytes())
                         for p, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*asked)], ["part", "chunk", "tuning", "grams", "counts", "words"])

    def answer(table: pa.Table) -> pa.Table:
        rows = sorted(_rows(table), key=lambda r: r["chunk"])
        grams = [from_planes(r["grams"], np.uint64) for r in rows]
        counts = np.concatenate([from_planes(r["counts"], np.uint32) for r in rows]).astype(np.int64)
        tuned = np.repeat([r["tuning"] for r in rows], [len(g) for g in grams])
        word = np.concatenate([np.unpackbits(np.frombuffer(r["words"], np.uint8), count=len(g)) for r, g in zip(rows, grams)])
        distinct, place = np.unique(np.concatenate(grams), return_inverse=True)
        trained = np.bincount(place, counts, len(distinct)).astype(np.uint32)
        tuning = np.bincount(place, counts * tuned, len(distinct)).astype(np.uint32)
        seen = np.zeros(len(distinct), bool)
        seen[place[(word > 0) & (trained[place] > 0)]] = True
        ends = np.cumsum([len(g) for g in grams])
        own = [place[a:b] for a, b in zip(np.append(0, ends), ends)]
        return pa.table({
            "chunk": [r["chunk"] for r in rows], "part": [r["part"] for r in rows], "tuning": [r["tuning"] for r in rows],
            "trained": pa.array([to_planes(trained[x]) for x in own], pa.binary()),
            "left_out": pa.array([to_planes(tuning[x]) if r["tuning"] else b"" for r, x in zip(rows, own)], pa.binary()),
            "kinds": [int(seen.sum())] + [0] * (len(rows) - 1)})

    asked = chunks.mapInArrow(ask, "part long, chunk long, tuning boolean, grams binary, counts binary, words binary")
    return asked.groupBy("part").applyInArrow(answer, "chunk long, part long, tuning boolean, trained binary, left_out binary, kinds long")


def _answered(chunk: _Chunk, answers: pa.Table, column: str) -> np.ndarray:
    """The chunk's counts from all parts, in the order of its n-grams."""
    order = np.argsort(chunk.grams)
    parts = sorted(_rows(answers.select(["part", column])), key=lambda r: r["part"])
    out = np.empty(len(order), np.int64)
    out[order] = np.concatenate([from_planes(r[column], np.uint32) for r in parts])
    return out


def _estimates(chunk: _Chunk, counts: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per distinct pair: the bucket of its first word's count, and the estimates with and without that word."""
    single, double = counts[:len(chunk.words)], counts[len(chunk.words):]
    context = single[chunk.pairs >> 32]
    bucket = np.minimum(np.frexp(context)[1], BUCKETS - 1)
    return bucket, double / np.maximum(context, 1), single[chunk.pairs & 0xFFFFFFFF] / max(total, 1)


def _tune(chunks: DataFrame, answers: DataFrame, total: int, kinds: int, rounds: int = 100) -> np.ndarray:
    """Mixture weights per bucket: pair, single token, any token."""
    def grid(_, left: pa.Table, right: pa.Table) -> pa.Table:
        chunk = _Chunk(next(_rows(left)))
        counts = _answered(chunk, right, "trained") - _answered(chunk, right, "left_out")
        bucket, double, single = _estimates(chunk, counts, total)
        levels = [np.where(x > 0, np.round(GRID * np.log2(np.maximum(x, 1e-30))), -9999).astype(np.int64) for x in (double, single)]
        frame = pd.DataFrame({"bucket": bucket, "double": levels[0], "single": levels[1], "n": np.bincount(chunk.pair)})
        return pa.Table.from_pandas(frame.groupby(["bucket", "double", "single"], as_index=False).sum().astype("int64"), preserve_index=False)

    cells = (chunks.groupBy("chunk").cogroup(answers.groupBy("chunk"))
             .applyInArrow(grid, "bucket long, double long, single long, n long")
             .groupBy("bucket", "double", "single").agg(F.sum("n").alias("n")).toPandas())
    weights = np.tile([0.5, 0.4, 0.1], (BUCKETS, 1))
    weights[0] = [0, 0.9, 0.1]
    for bucket, own in cells.groupby("bucket"):
        odds = np.stack([np.where(own[c] > -9999, np.exp2(own[c] / GRID), 0) for c in ("double", "single")] + [np.full(len(own), 1 / (kinds + 1))], 1)
        mix, n = weights[bucket], own["n"].to_numpy(float)
        for _ in range(rounds):
            shares = odds * mix
            mix = (shares / shares.sum(1, keepdims=True) * n[:, None]).sum(0) + 1e-3
            mix /= mix.sum()
        weights[bucket] = mix
    return weights


def score_texts(docs: DataFrame, held_out: Column, tuning: Column) -> DataFrame:
    """Score every document by a model of those that are not ``held_out``.

    Tokens are a text's words (runs without ASCII white space, A-Z as a-z) and
    one end; a null text is only an end.  Returns doc_id, held_out, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (log10
    probability from single counts plus one) and score (the model's log10
    probability).  ``tuning`` picks the training documents on which the mixture
    weights are learned; their counts serve the scores too.  Null conditions
    count as false; repeated rows count and are scored each.
    """
    spark = docs.sparkSession
    kind = F.when(held_out, HELD_OUT).when(tuning, TUNING).otherwise(COUNTS)
    folder = new_run_dir(spark, "ngrams")
    _chunks(docs.select("doc_id", "text", kind.cast("int").alias("kind"))).write.parquet(f"{folder}/chunks", compression="zstd")
    chunks = spark.read.parquet(f"{folder}/chunks")
    tokens, total = chunks.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("trained"), F.lit(0))).first()
    _answers(chunks, 1 + tokens // PART_NGRAMS).write.parquet(f"{folder}/answers", compression="zstd")
    answers = spark.read.parquet(f"{folder}/answers")
    kinds = answers.agg(F.coalesce(F.sum("kinds"), F.lit(0))).first()[0]
    weights = _tune(chunks.where("tuning"), answers.where("tuning"), total - (chunks.where("tuning").agg(F.sum("trained")).first()[0] or 0), kinds)

    def score(_, left: pa.Table, right: pa.Table) -> pa.Table:
        row = next(_rows(left))
        chunk = _Chunk(row)
        counts = _answered(chunk, right, "trained")
        bucket, double, single = _estimates(chunk, counts, total)
        mix = weights[bucket]
        model = np.log10(mix[:, 0] * double + mix[:, 1] * single + mix[:, 2] / (kinds + 1))[chunk.pair]
        known = counts[:len(chunk.words)][chunk.tokens]
        base = np.log10((known + 1) / (total + kinds + 1))
        keys = pa.array(np.frombuffer(row["docs"], np.int64), mask=~np.frombuffer(row["valid"], bool))
        return pa.table({"doc_id": keys, "held_out": chunk.kinds == HELD_OUT, "n_tokens": chunk.sizes,
                         "n_known": np.add.reduceat((known > 0).astype(np.int64), chunk.starts),
                         "train_tokens": np.full(len(keys), total), "base_score": np.add.reduceat(base, chunk.starts),
                         "score": np.add.reduceat(model, chunk.starts)})

    return (chunks.groupBy("chunk").cogroup(answers.select("chunk", "part", "trained").groupBy("chunk"))
            .applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
