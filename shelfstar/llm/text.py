"""Vectorised word splitting over Arrow string columns, shared by the operators.

Words are maximal runs of bytes other than the ASCII white space
``\\x20 \\x09-\\x0D``; letters A-Z count as a-z.  A word's 64-bit hash is the
same in every process, so hashes from different tasks can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once: the arrays over them stay near the CPU's caches.
SLICE_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Bytes:
    """The UTF-8 bytes of some texts end to end; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


def text_bytes(column: pa.Array) -> Bytes:
    """The column's bytes without a copy; a null text is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Bytes(data[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64))


def bounded(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batch, in order, with about ``most`` bytes of text each (or one longer text)."""
    if not batch.num_rows:
        return
    offsets = text_bytes(batch.column(column)).offsets
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@lru_cache(1)
def _slice_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(SLICE_BYTES)


@lru_cache(8)
def _tables(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return values, inside


@dataclass
class Words:
    """All words of some texts in order; text i has words first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def split_words(texts: Bytes, separators: bytes = WHITE_SPACE) -> Words:
    """Positions and hashes of the words; a word never spans two texts."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.view(np.uint64), np.zeros(len(offsets), np.int64))
    values, inside = _tables(separators)
    word = inside[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    opens[edges] = word[edges]
    closes[edges[1:] - 1] = word[edges[1:] - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    found, at = np.empty(len(start), np.uint64), 0
    while at < len(start):
        # A long text takes many rounds, so that the arrays stay small; only a longer word needs more.
        to = max(at + 1, int(np.searchsorted(end, start[at] + SLICE_BYTES, "right")))
        begin = start[at]
        part = values[data[begin:end[to - 1]]]
        powers, inverses = _slice_powers() if len(part) <= SLICE_BYTES else _powers(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers[:len(part)], out=sums[1:])
        found[at:to] = (sums[end[at:to] - begin] - sums[start[at:to] - begin]) * inverses[start[at:to] - begin]
        at = to
    return Words(start, end, mixed(found), np.searchsorted(start, offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every input bit spread over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges start, start + 1, ... of the given lengths, end to end."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


def to_planes(values: np.ndarray) -> bytes:
    """The values' bytes, all first ones, then all second ones and so on: these compress far better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def from_planes(planes: bytes, kind) -> np.ndarray:
    """The values of the kind whose planes these are."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()
