"""Byte-pair encoding and decoding in time linear in the text.

A text's merges are found without merging.  Two tokens can stand side by side
in an encoding only if no merge ever joins bytes across their border, and a row
of tokens is the encoding exactly if all its neighbours can.  So a piece of
text takes the longest token that matches at each place (an Aho-Corasick
automaton finds them all in one scan), tries its shorter prefixes where the
neighbours don't fit, and steps back over places that no token can leave.

Ids are decoded through a table of offsets into the tokens' bytes.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shelfstar.llm.text import bounded, ranges

#: How byte-level tokenizers cut a text before any merge.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of text that are cut into pieces at once.
CHUNK = 1 << 20
#: Pieces whose ids are looked up at once.
MOST_PIECES = 1 << 18
#: Pieces remembered, and the longest among them: some 50 MB in all.
MOST_KNOWN, LONGEST_KNOWN = 1 << 18, 64
#: Bytes of a piece that is searched together with others.
SHORT = 1024
#: A byte that UTF-8 never has; it keeps pieces apart in a scan.
GAP = b"\xff"
NEVER = np.iinfo(np.int64).max


def byte_characters() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a vocabulary file: printable ones for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level vocabulary file of the ``tokenizers`` library, whose ids ascend in the order of the merges."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        characters, vocabulary = byte_characters(), content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(map(characters.__getitem__, token))
        known = {token: i for i, token in enumerate(tokens) if token}
        self._sizes = array("i", map(len, tokens))
        self._shorter = array("i", (next((known[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in known), -1) for t in tokens))
        self._size_of, self._shorter_than = np.array(self._sizes, np.int64), np.array(self._shorter, np.int64)
        self._compatible = PairTable(content["model"]["merges"], vocabulary)
        # Every byte is a token too; the automaton need not find those.
        self._single = np.array([known[bytes([i])] for i in range(256)])
        self._matches = ahocorasick.Automaton()
        for token, i in known.items():
            if len(token) > 1:
                self._matches.add_word(token.decode("latin-1"), i)
        self._matches.make_automaton()
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self._offsets = np.cumsum([0, *map(len, tokens)])
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._pieces = regex.compile(PIECES)
        self._edge = regex.compile(r"(?<=\S)\s")
        self._specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._cutter = Tokenizer.from_file(path).pre_tokenizer
        self._settled: set[str] = set()
        self._ids: dict[str, bytes] = {}

    # -- encoding ------------------------------------------------------------
    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a special token's string is that token."""
        out, waiting, size = [], [], 0
        for text in texts:
            out.append([])
            for i, part in enumerate(self._specials.split(text) if self._specials else [text]):
                if i % 2:
                    waiting.append((out[-1], [part]))
                    continue
                for pieces in self._cut(part):
                    waiting.append((out[-1], pieces))
                    size += len(pieces)
                    if size > MOST_PIECES:
                        self._settle(waiting)
                        waiting, size = [], 0
        self._settle(waiting)
        return [b"".join(parts) for parts in out]

    def _cut(self, text: str) -> Iterator[list[str]]:
        """The text's pieces, some at a time: none spans white space after another character."""
        at = 0
        while at < len(text):
            edge = self._edge.search(text, at + CHUNK) if len(text) - at > CHUNK else None
            end = edge.start() if edge else len(text)
            part = text[at:end]
            if part.isascii() or self._all_settled(part):
                yield self._pieces.findall(part)
            else:
                yield [part[a:b] for _, (a, b) in self._cutter.pre_tokenize_str(part)]
            at = end

    def _all_settled(self, text: str) -> bool:
        """Whether all characters are old enough for every Unicode version to agree on which are letters.

        Python's tables are older than those of the libraries, so what has a
        category there is settled; for others the library's own cutter decides."""
        fresh = set(text) - self._settled
        recent = {c for c in fresh if unicodedata.category(c) == "Cn"}
        self._settled |= fresh - recent
        return not recent

    def _settle(self, waiting: list[tuple[list[bytes], list[str]]]) -> None:
        """Add the ids of the waiting pieces to their texts."""
        known = self._ids
        new = list(set().union(*(pieces for _, pieces in waiting)).difference(known))
        known.update(zip(new, self._piece_ids(new)))
        for ids, pieces in waiting:
            ids.append(b"".join(map(known.__getitem__, pieces)))
        if len(known) > MOST_KNOWN:
            known.clear()
        for piece in new:
            if len(piece) > LONGEST_KNOWN:
                known.pop(piece, None)

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces, which merges never leave."""
        raw = [piece.encode() for piece in pieces]
        out = [b"" if len(piece) <= SHORT else self.search(piece).tobytes() for piece in raw]
        short = [i for i, piece in enumerate(raw) if len(piece) <= SHORT]
        for i, ids in zip(short, self.search_many([raw[i] for i in short])):
            out[i] = ids
        for i, piece in enumerate(pieces):
            if piece in self.special:
                out[i] = self.special[piece].to_bytes(4, "little")
        return out

    def search_many(self, pieces: list[bytes]) -> list[bytes]:
        """:meth:`search` for many short pieces, one step of each at a time."""
        if not pieces:
            return []
        sizes, shorter, check = self._size_of, self._shorter_than, self._compatible.check
        data = GAP.join(pieces)
        ends = np.cumsum([len(piece) + 1 for piece in pieces]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        found = np.fromiter(chain.from_iterable(self._matches.iter(data.decode("latin-1"))), np.int64).reshape(-1, 2)
        longest = self._single[np.frombuffer(data + GAP, np.uint8)]
        longest[found[:, 0] + 1 - sizes[found[:, 1]]] = found[:, 1]  # of one place's matches the longest ends last
        # What comes before a place has one encoding only, so its last token can be kept by place.
        is_open, last = np.ones(len(data) + 1, bool), np.zeros(len(data) + 1, np.int64)
        who, at = np.arange(len(pieces)), starts
        token = longest[at]
        while len(who):
            end = at + sizes[token]
            fits = is_open[end]
            inner = np.flatnonzero(fits & (at > starts[who]))
            fits[inner] = check(last[at[inner]], token[inner])
            last[end[fits]] = token[fits]
            at = np.where(fits, end, at)
            token = np.where(fits, longest[at], shorter[token])
            back = np.flatnonzero(~fits & (token < 0))
            while len(back):
                is_open[at[back]] = False
                before = last[at[back]]
                at[back] -= sizes[before]
                token[back] = shorter[before]
                back = back[token[back] < 0]
            on = at < ends[who]
            who, at, token = who[on], at[on], token[on]
        places, tokens, who, at = [], [], np.arange(len(pieces)), ends
        while len(who):
            places.append(at)
            tokens.append(last[at])
            at = at - sizes[tokens[-1]]
            on = at > starts[who]
            who, at = who[on], at[on]
        places, tokens = np.concatenate(places), np.concatenate(tokens)
        order = np.argsort(places)
        packed = tokens[order].astype("<u4").tobytes()
        edges = (4 * np.searchsorted(places[order], ends, "right")).tolist()
        return [packed[a:b] for a, b in zip([0, *edges], edges)]

    def search(self, piece: bytes) -> array:
        """The ids of a piece: the longest match at each place, or a shorter one, or a step back, until all neighbours are compatible."""
        sizes, shorter, apart = self._sizes, self._shorter, self._compatible.apart
        longest, size = array("i", self._single[np.frombuffer(piece, np.uint8)].astype("i").tobytes()), len(piece)
        for end, token in self._matches.iter(piece.decode("latin-1")):
            longest[end + 1 - sizes[token]] = token
        is_open = bytearray(b"\1") * (size + 1)
        ids, at = array("I"), 0
        token = longest[0]
        while at < size:
            while token >= 0:
                end = at + sizes[token]
                if is_open[end] and (not ids or apart(ids[-1], token)):
                    break
                token = shorter[token]
            if token >= 0:
                ids.append(token)
                at = end
                token = longest[at] if at < size else -1
            else:
                is_open[at] = 0
                token = ids.pop()
                at -= sizes[token]
                token = shorter[token]
        return ids

    # -- decoding ------------------------------------------------------------
    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are not UTF-8 become replacement characters."""
        ids = np.frombuffer(ids, "<u4").astype(np.int64)
        out = []
        for at in range(0, len(ids), CHUNK):
            own = ids[at:at + CHUNK]
            out.append(self._bytes[ranges(self._offsets[own], self._offsets[own + 1] - self._offsets[own])].tobytes())
        return b"".join(out).decode("utf-8", "replace")


class PairTable:
    """Which tokens can stand side by side in an encoding."""

    def __init__(self, merges: list, vocabulary: dict[str, int]):
        size = max(vocabulary.values()) + 1
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in merges]
        halves = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], np.int64).reshape(-1, 3)
        self._first, self._last = np.full((2, size), -1)
        self._first[halves[:, 2]], self._last[halves[:, 2]] = halves[:, 0], halves[:, 1]
        order = np.lexsort((halves[:, 1], halves[:, 0]))
        self._keys, self._wholes = (halves[order, 0] << 32) | halves[order, 1], halves[order, 2]
        # Most pairs never merge; a small table of hashes tells so at once.
        self._maybe = np.zeros(1 << 22, bool)
        self._maybe[self._slot(halves[:, 0], halves[:, 1])] = True
        self._known: dict[tuple[int, int], bool] = {}

    @staticmethod
    def _slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * 40503 + right * 2654435761) & ((1 << 22) - 1)

    def _whole(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into; a huge number for those that never merge."""
        out = np.full(len(left), NEVER)
        some = np.flatnonzero(self._maybe[self._slot(left, right)])
        key = (left[some] << 32) | right[some]
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        same = self._keys[at] == key
        out[some[same]] = self._wholes[at[same]]
        return out

    def check(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging keeps each left token apart from the right one that follows it.

        The merges that made both tokens are undone, latest first.  At every
        stage the two tokens at the border must not merge before the next
        merge takes either of them away from it; of equal merges the leftmost
        comes first."""
        apart = np.ones(len(left), bool)
        who = np.arange(len(left))
        next_left = next_right = np.full(len(left), NEVER)
        while len(who):
            across = self._whole(left, right)
            stay = (across >= next_left) | (across > next_right) | (across == NEVER)
            apart[who[~stay]] = False
            undo_left = left > right
            next_left, next_right = np.where(undo_left, left, next_left), np.where(undo_left, next_right, right)
            left, right = np.where(undo_left, self._last[left], left), np.where(undo_left, right, self._first[right])
            go_on = stay & (left >= 0) & (right >= 0)
            who, left, right, next_left, next_right = (a[go_on] for a in (who, left, right, next_left, next_right))
        return apart

    def apart(self, left: int, right: int) -> bool:
        """:meth:`check` for one pair, remembered."""
        known = self._known.get((left, right))
        if known is None:
            if len(self._known) >= MOST_KNOWN:
                self._known.clear()
            known = self._known[left, right] = bool(self.check(np.array([left]), np.array([right]))[0])
        return known


_shared: dict[str, BytePairs] = {}


def byte_pairs(path: str) -> BytePairs:
    """This process's tables for the file, made once."""
    if path not in _shared:
        _shared[path] = BytePairs(path)
    return _shared[path]


def encode_texts(docs: DataFrame, path: str, decode: bool = False) -> DataFrame:
    """doc_id and ``ids`` (little-endian unsigned 32-bit integers) of every row; with ``decode`` also ``decoded``, their text.

    ``path`` is a byte-level vocabulary file, which every worker reads.  A null
    or empty text has no ids.  Repeated rows stay.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(path)
        for batch in batches:
            for part in bounded(batch):
                ids = coder.encode(text or "" for text in part.column("text").to_pylist())
                columns = {"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.binary())}
                if decode:
                    columns["decoded"] = pa.array(map(coder.decode, ids), pa.string())
                yield pa.record_batch(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, ids binary" + (", decoded string" if decode else ""))
