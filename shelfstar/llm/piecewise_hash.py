"""Context-triggered piecewise hashing: fingerprints of texts that survive local edits.

A rolling hash over seven bytes cuts a text into chunks wherever its value
fits the block size; each chunk's hash gives one character of a signature.  A
fingerprint ``size:signature:signature:signature`` holds the signatures at a
block size, at twice and at four times that size.  Two fingerprints are
compared by the edit distance (insertions and deletions) of signatures of one
block size.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
LENGTH = 64
LEAST_BLOCK = 3
WINDOW = 7
#: Signatures that share no run of so many characters are unrelated.
COMMON_RUN = 4
#: Block sizes that a fingerprint has, as multiples of its smallest.
STEPS = (1, 2, 4)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(1)
def _weights(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


_VALUES = np.random.default_rng(4).integers(1, 1 << 63, 256, np.uint64)


def fingerprint(text: bytes) -> str:
    """The text's fingerprint; equal texts have equal ones, and an empty text has ``3:::``."""
    data = np.frombuffer(text, np.uint8)
    n = len(data)
    if not n:
        return f"{LEAST_BLOCK}:::"
    powers, inverses = _weights(1 << max(16, n.bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers[:n], out=sums[1:])

    def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (sums[ends] - sums[starts]) * inverses[starts]
        return (found ^ (found >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)

    ends = np.arange(1, n + 1)
    rolling = hashes(np.maximum(ends - WINDOW, 0), ends)
    size = LEAST_BLOCK
    while size * LENGTH < n:
        size *= 2
    # Cuts at a block size are cuts at half that size too, so each pass looks at the last one's cuts only.
    levels, cuts, at = {}, ends[rolling % np.uint64(LEAST_BLOCK) == LEAST_BLOCK - 1], LEAST_BLOCK
    while at <= 4 * size:
        cuts = cuts[rolling[cuts - 1] % np.uint64(at) == at - 1]
        levels[at] = cuts
        at *= 2
    while size > LEAST_BLOCK and len(levels[size]) < LENGTH // 2:
        size //= 2

    def signature(cuts: np.ndarray) -> str:
        cuts = cuts[:LENGTH - 1]
        stops = np.append(cuts, n) if not len(cuts) or cuts[-1] < n else cuts
        return LETTERS[hashes(np.append(0, stops[:-1]), stops) & np.uint64(63)].tobytes().decode()

    return ":".join([str(size), *(signature(levels[size * k]) for k in STEPS)])


def _common(a: str, b: str) -> int:
    """Length of the longest common subsequence, 64 characters of ``a`` at a time in one integer."""
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for c in b:
        hit = row & where.get(c, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _likeness(a: str, b: str) -> float:
    if not a or not b:
        return float(a == b)
    run = min(COMMON_RUN, len(a), len(b))
    runs = {a[i:i + run] for i in range(len(a) - run + 1)}
    if not any(b[i:i + run] in runs for i in range(len(b) - run + 1)):
        return 0.0
    return 2 * _common(a, b) / (len(a) + len(b))


def likeness(a: str, b: str) -> float:
    """1 minus the edit distance over both lengths, the best over shared block sizes; 0 if they share none."""
    if a == b:
        return 1.0
    (x, *own), (y, *other) = a.split(":"), b.split(":")
    signatures = {int(x) * k: s for k, s in zip(STEPS, own)}
    pairs = [(signatures[size], s) for k, s in zip(STEPS, other) if (size := int(y) * k) in signatures]
    return max((_likeness(*pair) for pair in pairs), default=0.0)
