"""Find benchmark items in documents, edited copies included.

Texts are sequences of words.  A CGK random walk reads a window word by word
and, at each step, stays or moves on by a random bit of the word: windows at a
small edit distance then agree in most steps.  Repeated bit-sampling LSH
compares a few steps of each walk between windows of the size of the items and
the items' own.  The number of repetitions is raised until edited copies are
found at the target recall, also those of the lengths that are hardest to find.
An exact edit distance decides each hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfstar.llm.text import bounded, mixed, ranges, split_words, text_bytes

#: All ASCII characters but letters and digits part words, so punctuation does not hide a copy.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_WORD = re.compile(f"[^{re.escape(SEPARATORS.decode())}]+")
SAMPLES = 4
#: Edited copies made to measure recall, of each length tried: as many as have so many words, within these bounds.
TRIAL_WORDS, LEAST_TRIALS, MOST_TRIALS = 1 << 16, 40, 200
#: Words compared at once when hits are checked.
CELLS = 1 << 19
_BEYOND = np.uint64(0x5851F42D4C957F2D)


@dataclass
class _Class:
    """Items of about one length, the window size and spacing for them, and one table of keys per repetition."""

    size: int
    stride: int
    items: np.ndarray
    steps: list[np.ndarray]
    tables: list[tuple[np.ndarray, ...]]


def _shift(table: np.ndarray) -> np.uint64:
    """Bits to drop from a key so that the rest is a place in the table."""
    return np.uint64(65 - len(table).bit_length())


def _walk_keys(words: np.ndarray, starts: np.ndarray, seed: int, steps: np.ndarray,
               filters: list[np.ndarray] | None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the walks from the starts, and the starts; walks that no item's can equal are given up early."""
    moves = mixed(words ^ np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64)))
    at, keys, last = starts, np.full(len(starts), seed, np.uint64), 0
    for number, step in enumerate(steps.tolist()):
        for j in range(last, step if len(at) else last):
            at = at + (moves[at] >> np.uint64(j % 64) & np.uint64(1)).astype(np.int64)
        last = step
        keys = mixed(keys ^ words[at])
        if filters is not None:
            alive = filters[number][keys >> _shift(filters[number])]
            starts, at, keys = starts[alive], at[alive], keys[alive]
    return keys, starts


class ItemIndex:
    """The benchmark's items as word hashes, with the keys of their windows."""

    def __init__(self, ids: list, texts: list[str], similarity: float = 0.8, recall: float = 0.98):
        split = split_words(text_bytes(pa.array([(t or "").lower() for t in texts], pa.large_string())), SEPARATORS)
        items = [(i, split.hash[a:b]) for i, a, b in zip(ids, split.first, split.first[1:]) if b > a]
        self.ids, self.similarity = [i for i, _ in items], similarity
        self.lengths = np.array([len(w) for _, w in items], np.int64)
        self.edits = np.floor((1 - similarity) * self.lengths + 1e-9).astype(np.int64)
        # Each item is followed by a gap of its own length, as no window of its class is longer.
        self.words = np.concatenate([part for _, words in items for part in (words, np.full(len(words), _BEYOND))] or [np.zeros(0, np.uint64)])
        self.first = 2 * (np.cumsum(self.lengths) - self.lengths)
        self._holds = np.zeros((len(items), 4096), bool)
        for holds, (_, words) in zip(self._holds, items):
            holds[words & np.uint64(4095)] = True
        self.classes = []
        length_bits = np.frexp(self.lengths)[1]
        for bits in np.unique(length_bits).tolist():
            # The shortest item of the class still has a whole window, wherever documents' windows start.
            members, shortest = np.flatnonzero(length_bits == bits), 1 << bits - 1
            stride = max(1, min(shortest // 4, isqrt(shortest)))
            self.classes.append(self._class(members, shortest - stride + 1, stride, recall))

    def _class(self, members: np.ndarray, size: int, stride: int, recall: float) -> _Class:
        random = np.random.default_rng(size)
        out = _Class(size, stride, members, [], [])
        # Item windows start at every word; documents' windows start a stride apart, at other words in each repetition.
        lengths = self.lengths[members]
        rows, offsets = np.repeat(members, lengths), ranges(np.zeros(len(members), np.int64), lengths)
        starts = self.first[rows] + offsets
        # The share of edits goes up and down with the length, but the hardest length is among the five shortest.
        trials = int(np.clip(TRIAL_WORDS // lengths.min(), LEAST_TRIALS, MOST_TRIALS))
        tried = [self._edited(i, n, stride, random) for n in np.unique(lengths)[:5].tolist()
                 for i in random.choice(members[lengths == n], trials).tolist()]
        longest = max(map(len, tried)) + size
        tried = np.stack([np.concatenate([t, random.integers(1 << 62, size=longest - len(t)).astype(np.uint64)]) for t in tried])
        found = np.zeros(len(tried), bool)
        while not out.steps or found.reshape(-1, trials).mean(1).min() < recall:
            # Early steps outlive more edits than late ones, so they are drawn more often; the first is always
            # compared, to drop most walks at once.
            late = np.arange(1, size)
            steps = np.concatenate([[0], np.sort(random.choice(
                late, min(SAMPLES, size) - 1, False, 1 / late / (1 / late).sum() if size > 1 else None))]).astype(np.int64)
            filters = [np.zeros(1 << (16 * len(rows)).bit_length(), bool) for _ in steps]
            for n in range(1, len(steps) + 1):
                partial, _ = _walk_keys(self.words, starts, len(out.steps) + 1, steps[:n], None)
                filters[n - 1][partial >> _shift(filters[n - 1])] = True
            order = np.argsort(partial, kind="stable")
            out.tables.append((partial[order], rows[order], offsets[order], filters))
            out.steps.append(steps)
            first = np.arange(len(tried))[:, None] * tried.shape[1] + np.arange(len(out.steps) % stride, tried.shape[1] - size, stride)
            keys, begins = _walk_keys(tried.ravel(), first.ravel(), len(out.steps), steps, filters)
            found[begins[np.isin(keys, partial)] // tried.shape[1]] = True
        return out

    def _edited(self, item: int, length: int, stride: int, random: np.random.Generator) -> np.ndarray:
        """The item's first words with as many random word edits as are allowed, after up to a stride of other words."""
        words = self.words[self.first[item]:self.first[item] + length].tolist()
        for _ in range(int((1 - self.similarity) * length + 1e-9)):
            at, kind = int(random.integers(len(words))), int(random.integers(3))
            words[at:at + (kind != 0)] = [int(random.integers(1 << 62))] * (kind != 1)
        return np.array(random.integers(1 << 62, size=int(random.integers(stride))).tolist() + words, np.uint64)

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, item, distance) for each text that has an item within its allowed edits; text i is words[first[i]:first[i + 1]]."""
        none = np.zeros(0, np.int64)
        if not len(self.ids) or not len(words):
            return none, none, none
        longest = 2 * max(c.size for c in self.classes)
        padded = np.concatenate([words, np.full(longest, _BEYOND)])
        hits = []
        for group in self.classes:
            for seed, (steps, (keys, rows, offsets, filters)) in enumerate(zip(group.steps, group.tables), 1):
                skipped = seed % group.stride
                counts = np.maximum(-((skipped - np.diff(first)) // group.stride), 0)
                starts = np.repeat(first[:-1] + skipped, counts) + ranges(np.zeros(len(counts), np.int64), counts) * group.stride
                mine, begins = _walk_keys(padded, starts, seed, steps, filters)
                low, high = np.searchsorted(keys, mine, "left"), np.searchsorted(keys, mine, "right")
                place = ranges(low, high - low)
                hits.append(np.stack([rows[place], np.repeat(begins, high - low) - offsets[place], np.repeat(begins, high - low)], 1))
        hits = np.concatenate(hits)
        text = np.searchsorted(first, hits[:, 2], "right") - 1
        slack = self.edits[hits[:, 0]] + 1
        # Guesses of an item's start that lie close together are checked at once.
        hits = np.unique(np.stack([text, hits[:, 0], hits[:, 1] // slack], 1), axis=0)
        hits = hits[np.argsort(-self.lengths[hits[:, 1]], kind="stable")]
        best: dict[tuple[int, int], int] = {}
        at = 0
        while at < len(hits):
            # The first hit's item is the longest of those that follow.
            count = max(1, CELLS // int(self._reach(hits[at, 1])))
            text, item, near = hits[at:at + count].T
            at += count
            start = np.maximum(near * (self.edits[item] + 1) - self.edits[item] - 1, first[text])
            likely = self._shares_words(words, item, start, first[text + 1])
            text, item, start = text[likely], item[likely], start[likely]
            distance = self._distances(words, item, start, first[text + 1])
            for key, d in zip(zip(text.tolist(), item.tolist()), distance.tolist()):
                if d <= self.edits[key[1]]:
                    best[key] = min(d, best.get(key, d))
        found = np.array([(*k, d) for k, d in sorted(best.items())], np.int64).reshape(-1, 3)
        return found[:, 0], found[:, 1], found[:, 2]

    def _reach(self, item: np.ndarray) -> np.ndarray:
        """Words after a guessed start within which an item's copy ends."""
        return self.lengths[item] + 4 * self.edits[item] + 4

    def _shares_words(self, words: np.ndarray, item: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Whether as many words are the item's as a copy within the allowed edits must have."""
        ahead = np.arange(int(self._reach(item).max(initial=0)))
        at = start[:, None] + ahead
        place = (words[np.minimum(at, len(words) - 1)] & np.uint64(4095)).astype(np.int64)
        own = self._holds[item[:, None], place] & (at < np.minimum(stop, start + self._reach(item))[:, None])
        return own.sum(1) >= self.lengths[item] - self.edits[item]

    def _distances(self, words: np.ndarray, item: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The least edit distance of each item to any run of words that begins near its start."""
        lengths = self.lengths[item]
        place = np.arange(int(lengths.max(initial=0)) + 1)
        own = self.words[np.minimum(self.first[item][:, None] + place[:-1], len(self.words) - 1)]
        rows = np.broadcast_to(place, (len(item), len(place))).astype(np.int64)
        best, who = lengths.copy(), np.arange(len(item))
        for ahead in range(int(self._reach(item).max(initial=0))):
            at = start + ahead
            word = np.where(at < stop, words[np.minimum(at, len(words) - 1)], _BEYOND)
            new = np.empty_like(rows)
            new[:, 0] = 0
            new[:, 1:] = np.minimum(rows[:, :-1] + (own != word[:, None]), rows[:, 1:] + 1)
            rows = np.minimum.accumulate(new - place, axis=1) + place
            best = np.minimum(best, rows[who, lengths])
        return best


def item_blocks(items: Iterable[Row], most_items: int, most_words: int) -> Iterator[list[Row]]:
    """The items in order, in blocks of at most so many items and words; an item with more words has its own block."""
    block, held = [], 0
    for item in items:
        words = sum(1 for _ in _WORD.finditer(item["text"]))
        if block and (len(block) == most_items or held + words > most_words):
            yield block
            block, held = [], 0
        block.append(item)
        held += words
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.98,
               block_items: int = 10_000, block_words: int = 1 << 18) -> DataFrame:
    """doc_id, item_id, edits and similarity of every benchmark item that a document contains.

    An item is contained if some run of the document's words is within
    ``1 - similarity`` word edits per item word.  Case and ASCII punctuation do
    not count.  Items of fewer than five words allow no edit.  Items without
    words (null and empty ones included) are in no document, and a null text
    contains nothing.  The
    benchmark is the stated query set: it is gone through in blocks of up to
    ``block_items`` items and ``block_words`` words, each against all documents.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null").distinct().orderBy("item_id", "text")
    lower = docs.select("doc_id", F.lower("text").alias("text"))
    found = spark.createDataFrame([], "doc_id long, item_id long, edits long, similarity double")
    for number, block in enumerate(item_blocks(items.toLocalIterator(), block_items, block_words)):
        shared = spark.sparkContext.broadcast(ItemIndex([r["item_id"] for r in block], [r["text"] for r in block], similarity, recall))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                for part in bounded(batch, most=4 << 20):
                    split = split_words(text_bytes(part.column("text")), SEPARATORS)
                    text, item, edits = index.search(split.hash, split.first)
                    if len(text):
                        yield pa.RecordBatch.from_arrays(
                            [part.column("doc_id").take(pa.array(text)), pa.array([index.ids[i] for i in item.tolist()], pa.int64()),
                             pa.array(edits), pa.array(1 - edits / index.lengths[item])], ["doc_id", "item_id", "edits", "similarity"])

        block_found = lower.mapInArrow(search, "doc_id long, item_id long, edits long, similarity double")
        found = block_found if number == 0 else found.union(block_found)
    return found
