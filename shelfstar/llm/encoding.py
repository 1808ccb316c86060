"""Encode texts with a tokenizer of the ``tokenizers`` library, remembering each word's ids.

For tokenizers that drop white space and never join characters across it, a
text's ids are those of its words end to end.  Encoding each distinct word once
per worker is many times faster than encoding whole texts.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfstar.llm.text import ranges

MARK = b"\x01"
#: Words of small Latin letters, accents included, in UTF-8.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}
#: ASCII punctuation other than the apostrophe.
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'")
#: Words whose ids are laid end to end at once.
SLICE_WORDS = 1 << 19
#: Bytes of text to encode at once: a word that comes again in them is looked up once.
BATCH_BYTES = 1 << 22
#: Words that a worker remembers between batches, about 200 bytes each.
MOST_WORDS = 300_000


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, most_words: int = MOST_WORDS):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._most = most_words
        self._ids: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._mark, = self._encode(MARK)
        self._plain = Tokenizer(self._tokenizer.model)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._direct = self._letters()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end; text i has ids bounds[i] to bounds[i + 1].  A null text has none."""
        ids, sizes, words, bounds = self._words(texts)
        starts, out = np.cumsum(sizes) - sizes, np.empty(bounds[-1], "<u4")
        filled = 0
        for at in range(0, len(words), SLICE_WORDS):
            part = words[at:at + SLICE_WORDS]
            places = ranges(starts[part], sizes[part])
            out[filled:filled + len(places)] = ids[places]
            filled += len(places)
        return out, bounds

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        return np.diff(self._words(texts)[3])

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the distinct words end to end, how many each has, the texts' words as places among them, and the texts' bounds in ids."""
        split = pc.ascii_split_whitespace(self._lowered(pc.fill_null(texts, "")))
        edges = split.offsets.to_numpy()
        found = split.flatten().dictionary_encode()
        own = self._lookup(found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
        words = found.indices.to_numpy()
        before = np.zeros(len(words) + 1, np.int64)
        np.cumsum(sizes[words], out=before[1:])
        return np.frombuffer(b"".join(own), "<u4"), sizes, words, before[edges - edges[0]]

    def _lowered(self, texts: pa.Array) -> pa.Array:
        """The texts with A-Z as a-z, except in what only then would become a special token."""
        lower = pc.ascii_lower(texts)
        for special in self._special:
            held = pc.match_substring(lower, special)
            if pc.any(held).as_py():
                part = re.compile(f"({re.escape(special)})", re.IGNORECASE | re.ASCII)
                own = ["".join(x if i % 2 else x.translate(LOWER) for i, x in enumerate(part.split(text))) for text in texts.filter(held).to_pylist()]
                lower = pc.replace_with_mask(lower, held, pa.array(own, lower.type))
        return lower

    def _lookup(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word.  Of the words remembered, those not met for long are forgotten."""
        known, older = self._ids, self._older
        own = list(map(known.get, words))
        if None in own:
            places = [i for i, ids in enumerate(own) if ids is None]
            missing = [words[i] for i in places]
            known.update((w, older[w]) for w in missing if w in older)
            self._learn([w for w in missing if w not in known])
            for i, word in zip(places, missing):
                own[i] = known[word]
        if len(known) > self._most // 2:
            self._ids, self._older = {}, known if len(known) <= self._most else {}
        return own

    def _learn(self, words: list[bytes]) -> None:
        known, ended, others = self._ids, [], []
        stems = {w.rstrip(PUNCTUATION) for w in words} if self._direct else set()
        stems = {w for w in stems if w.isalpha() or LETTERS.fullmatch(w)}
        self._learn_letters([w for w in stems if w not in known])
        for word in words:
            if word in known:
                continue
            stem = word.rstrip(PUNCTUATION)
            if not word:
                known[word] = b""
            elif stem in stems:
                ended.append((word, stem))
            elif MARK in word:
                known[word] = self._encode(word).tobytes()
            else:
                others.append(word)
        # Punctuation never joins the letters before it.
        for word, stem in ended:
            end = word[len(stem):]
            if end not in known:
                known[end] = self._encode(end).tobytes()
            known[word] = known[stem] + known[end]
        # Many words are encoded as one text; a mark between them, a token of its own, tells their ids apart.
        for at in range(0, len(others), 256):
            part = others[at:at + 256]
            ids = self._encode(b" \x01 ".join(part))
            packed, begin = ids.tobytes(), 0
            for word, end in zip(part, [*(np.flatnonzero(ids == self._mark) * 4).tolist(), len(packed)]):
                known[word] = packed[begin:end]
                begin = end + 4

    def _learn_letters(self, words: list[bytes]) -> None:
        """Learn words of small letters, which go to the tokenizer's model as they are."""
        if not words:
            return
        found = self._plain.encode([w.decode() if w.isascii() else w.decode().translate(self._direct) for w in words],
                                   is_pretokenized=True, add_special_tokens=False)
        packed, owners = np.array(found.ids, "<u4").tobytes(), np.array(found.word_ids)
        begin = 0
        for word, end in zip(words, (4 * np.searchsorted(owners, np.arange(len(words)), "right")).tolist()):
            self._ids[word] = packed[begin:end]
            begin = end

    def _letters(self) -> dict[int, str]:
        """What the tokenizer's model sees for each small Latin letter; nothing if plain words need more than that."""
        letters = "".join(map(chr, [*range(97, 123), *range(0xDF, 0xF7), *range(0xF8, 0x100)]))
        split = self._tokenizer.pre_tokenizer
        if split is None:
            return {}
        direct = {ord(c): "".join(part for part, _ in split.pre_tokenize_str(c)) for c in letters}
        if any(direct[ord(c)] != c for c in letters[:26]):
            return {}
        probes = [letters, letters[::-1], *(letters[i:i + n] for n in (1, 3, 8) for i in range(len(letters)))]
        same = all([t.id for t in self._tokenizer.model.tokenize(p.translate(direct))] == self._encode(p.encode()).tolist() for p in probes)
        ends = [chr(c) * n for c in PUNCTUATION for n in (1, 3)]
        apart = all(self._encode(f"{a}{e}".encode()).tolist() == [*self._encode(a.encode()), *self._encode(e.encode())]
                    for a in ("a", "the", "\xe9") for e in ends)
        return direct if same and apart else {}

    def _encode(self, text: bytes) -> np.ndarray:
        return np.array(self._tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4")


def word_encoder(path: str, most_words: int = MOST_WORDS) -> WordEncoder:
    """This process's encoder for the file, made once."""
    key = (path, most_words)
    if key not in _shared:
        _shared[key] = WordEncoder(path, most_words)
    return _shared[key]


_shared: dict[tuple[str, int], WordEncoder] = {}
