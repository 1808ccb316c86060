"""Language identification by prediction by partial matching over bytes.

For each language a tree of byte contexts up to three bytes long is counted
once and then frozen.  A byte that its longest context has not seen costs an
escape and is coded in the next shorter context, down to equal odds for all 256
bytes.  The language whose statistics give a text the shortest exact code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.text import Bytes, bounded, text_bytes

ORDER = 3
UNDETERMINED = "und"
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


def byte_grams(texts: Bytes) -> np.ndarray:
    """For each byte (A-Z as a-z), itself and the three before it in its text, line feeds before the start."""
    data = _FOLD[texts.data]
    out = data.copy()
    starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    for back in range(1, ORDER + 1):
        before = np.full(len(data), 10, np.uint32)
        before[back:] = data[:-back]
        for ahead in range(back):
            at = starts + ahead
            before[at[at < len(data)]] = 10
        out |= before << np.uint32(8 * back)
    return out


class _Index:
    """Places of unsigned 32-bit keys, by open addressing."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._bits = max(4, int(4 * len(keys)).bit_length())
        self._slots = np.full(1 << self._bits, -1, np.int32)
        left, slots = np.arange(len(keys), dtype=np.int32), self._hash(keys)
        while len(left):
            free = self._slots[slots] < 0
            self._slots[slots[free]] = left[free]
            lost = self._slots[slots] != left
            left, slots = left[lost], slots[lost] + 1 & len(self._slots) - 1

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint32(0x9E3779B1) >> np.uint32(32 - self._bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for those unknown."""
        slots = self._hash(keys)
        out = self._slots[slots]
        left = np.flatnonzero((out >= 0) & (self.keys[out] != keys))
        slots = slots[left]
        while len(left):
            slots = slots + 1 & len(self._slots) - 1
            out[left] = found = self._slots[slots]
            more = (found >= 0) & (self.keys[found] != keys[left])
            left, slots = left[more], slots[more]
        return out


@dataclass
class LanguageModel:
    """Frozen statistics; levels run from the longest context to the empty one."""

    languages: list[str]
    levels: list[tuple[_Index, np.ndarray, _Index, np.ndarray]]

    def code_lengths(self, texts: Bytes) -> np.ndarray:
        """Bits that each language's statistics need for each text."""
        grams = byte_grams(texts)
        bits = np.zeros((len(self.languages), len(grams)), np.float32)
        left = np.arange(len(grams))
        for level, (index, costs, contexts, escapes) in enumerate(self.levels):
            keys = grams if level == 0 else grams[left] & np.uint32((1 << 8 * (ORDER + 1 - level)) - 1)
            place = index.find(keys)
            known = place >= 0
            if level == 0 and known.all():
                bits[:] = costs[:, place]
                left = left[:0]
                break
            bits[:, left[known]] += costs[:, place[known]]
            left, keys = left[~known], keys[~known]
            context = contexts.find(keys >> np.uint32(8))
            bits[:, left[context >= 0]] += escapes[:, context[context >= 0]]
        bits[:, left] += 8
        sums = np.zeros((len(self.languages), len(grams) + 1))
        np.cumsum(bits, axis=1, dtype=float, out=sums[:, 1:])
        return sums[:, texts.offsets[1:]] - sums[:, texts.offsets[:-1]]


def _model(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    languages = sorted(counts)
    keys = np.unique(np.concatenate([counts[x][0] for x in languages]))
    seen = np.zeros((len(languages), len(keys)))
    for row, language in zip(seen, languages):
        np.add.at(row, np.searchsorted(keys, counts[language][0]), counts[language][1])
    tables = [(keys, seen)]
    for order in range(ORDER, 0, -1):
        shorter, place = np.unique(tables[-1][0] & np.uint32((1 << 8 * order) - 1), return_inverse=True)
        merged = np.zeros((len(languages), len(shorter)))
        for row, longer in zip(merged, tables[-1][1]):
            np.add.at(row, place, longer)
        tables.append((shorter, merged))
    levels, below = [], None
    for keys, seen in reversed(tables):
        contexts, place = np.unique(keys >> np.uint32(8), return_inverse=True)
        total, kinds = np.zeros((len(languages), len(contexts))), np.zeros((len(languages), len(contexts)))
        for i in range(len(languages)):
            np.add.at(total[i], place, seen[i])
            np.add.at(kinds[i], place, seen[i] > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escapes = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
            own = np.log2((total + kinds)[:, place] / seen)
        if below is None:
            rest = 8.0
        else:
            rest = below[1][:, np.searchsorted(below[0], keys & np.uint32((1 << 8 * len(levels)) - 1))]
        costs = np.where(seen > 0, own, escapes[:, place] + rest)
        below = keys, costs
        levels.append((_Index(keys), costs.astype(np.float32), _Index(contexts), escapes.astype(np.float32)))
    return LanguageModel(languages, levels[::-1])


def learn_languages(labelled: DataFrame, sample_bytes: int = 4_000_000) -> LanguageModel:
    """Count byte contexts per ``lang`` of rows with text and lang.

    Learns from a random sample of about ``sample_bytes`` bytes of whole texts
    per language, chosen by a hash of the text and doc_id; this bounds the
    model that the Spark driver builds.  Rows without text or lang are left out.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("n")).collect()}
    if not any(sizes.values()):
        return LanguageModel([], [])
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_bytes / max(1, n)))])
    chosen = labelled.where(F.abs(F.xxhash64("text", "doc_id") / F.lit(2.0 ** 63)) <= shares[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch):
                languages = part.column("lang").to_pylist()
                for language in dict.fromkeys(languages):
                    own = part.filter(pa.array([x == language for x in languages]))
                    keys, counts = np.unique(byte_grams(text_bytes(own.column("text"))), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([language]), pa.array([keys.tobytes()], pa.binary()),
                                                      pa.array([counts.tobytes()], pa.binary())], ["lang", "keys", "counts"])

    found: dict[str, list] = {}
    for r in chosen.mapInArrow(count, "lang string, keys binary, counts binary").toLocalIterator():
        found.setdefault(r["lang"], []).append((np.frombuffer(r["keys"], np.uint32), np.frombuffer(r["counts"], np.int64)))
    return _model({k: tuple(map(np.concatenate, zip(*v))) for k, v in found.items()})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every row, from its whole text alone.

    ``score`` is the winner's share of the odds that the code lengths give.  A
    text that is null or has no letter, and any text if nothing was learned,
    is ``und`` with score 0.  Ties go to the first language in code-point order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    has_letter: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for part in bounded(batch):
                known = part.column("has_letter").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
                best, score = np.full(len(known), len(names) - 1), np.zeros(len(known))
                if known.any():
                    bits = model.code_lengths(text_bytes(part.column("text")))
                    odds = np.exp2(np.maximum(bits.min(0) - bits, -1000))
                    best[known], score[known] = bits.argmin(0)[known], (1 / odds.sum(0))[known]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text", has_letter.alias("has_letter")).mapInArrow(predict, "doc_id long, lang_pred string, score double")
