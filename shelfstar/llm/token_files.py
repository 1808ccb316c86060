"""Token ids in binary files with direct access to every token.

A file holds a run of documents in ascending doc_id order as directly
addressable codes.  Ids are split into 8-bit chunks: level 0 has the lowest
chunk of every id, and a bitmap marks the ids that go on in the next level.  A
directory of set bits before every 512 gives the place of an id's next chunk,
so any token is found without decoding others.

Layout, little-endian: magic, header, doc_ids (int64), doc_id validity
(uint8), document ends in tokens (int64), then per level its chunks (uint8),
bitmap (uint8) and directory (uint32); each part is padded to 8 bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.encoding import BATCH_BYTES, word_encoder
from shelfstar.llm.text import bounded, from_planes, to_planes

MAGIC = b"TOKDAC1\n"
#: Partition, number of the file in it, documents, tokens, levels.
HEADER = "<8s5q"
HEADER_BYTES = struct.calcsize(HEADER)
RANK_BITS = 512
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").sum(1).astype(np.uint8)


def _padded(array: np.ndarray) -> bytes:
    raw = array.tobytes()
    return raw + bytes(-len(raw) % 8)


def pack_tokens(ids: np.ndarray, doc_ids: list[int | None], ends: np.ndarray, place: tuple[int, int] = (0, 0)) -> bytes:
    """A file with the ids (unsigned 32-bit) of documents that end at the given token counts."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(_BITS[bitmap].astype(np.uint32), np.arange(0, len(bitmap), RANK_BITS // 8))
        ranks = np.cumsum(blocks, dtype=np.uint32) - blocks.astype(np.uint32)
        levels += [rest.astype(np.uint8), bitmap, ranks]
        rest = rest[more] >> 8
    head = struct.pack(HEADER, MAGIC, *place, len(doc_ids), len(ids), len(levels) // 3)
    parts = [np.array([d or 0 for d in doc_ids], "<i8"), np.array([d is not None for d in doc_ids], np.uint8),
             np.asarray(ends, "<i8"), *levels]
    return head + b"".join(map(_padded, parts))


class TokenFile:
    """Reads a packed file in place."""

    def __init__(self, raw: bytes | memoryview | pa.Buffer):
        magic, self.partition, self.number, self.n_docs, self.n_tokens, levels = struct.unpack_from(HEADER, raw)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self._raw, self._at = raw, HEADER_BYTES
        doc_ids, valid = self._part("<i8", self.n_docs), self._part(np.uint8, self.n_docs)
        self.doc_ids = [d if v else None for d, v in zip(doc_ids.tolist(), valid.tolist())]
        self.ends = self._part("<i8", self.n_docs)
        self._levels, size = [], self.n_tokens
        for _ in range(levels):
            chunks, bitmap = self._part(np.uint8, size), self._part(np.uint8, -(-size // 8))
            ranks = self._part("<u4", -(-size // RANK_BITS))
            self._levels.append((chunks, bitmap, ranks))
            size = int(ranks[-1]) + int(_BITS[bitmap[(len(ranks) - 1) * RANK_BITS // 8:]].sum())

    def _part(self, kind, count: int) -> np.ndarray:
        out = np.frombuffer(self._raw, kind, count, self._at)
        self._at += out.nbytes + -out.nbytes % 8
        return out

    def _rank(self, level: int, at: int) -> int:
        _, bitmap, ranks = self._levels[level]
        block = at // RANK_BITS
        inside = _BITS[bitmap[block * RANK_BITS // 8:at // 8]].sum()
        return int(ranks[block]) + int(inside) + (int(bitmap[at // 8]) & (1 << at % 8) - 1).bit_count()

    def token(self, at: int) -> int:
        """The id at this place of the file."""
        if not 0 <= at < self.n_tokens:
            raise IndexError(at)
        value = 0
        for level, (chunks, bitmap, _) in enumerate(self._levels):
            value |= int(chunks[at]) << 8 * level
            if not bitmap[at // 8] >> at % 8 & 1:
                break
            at = self._rank(level, at)
        return value

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The ids from start to before end."""
        out, places = np.zeros(max(0, end - start), "<u4"), np.arange(max(0, end - start))
        for level, (chunks, bitmap, _) in enumerate(self._levels):
            if not len(places):
                break
            out[places] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            low = start // 8 * 8
            more = np.unpackbits(bitmap[low // 8:-(-end // 8)], bitorder="little")[start - low:end - low].astype(bool)
            start = self._rank(level, start)
            places = places[more]
            end = start + len(places)
        return out


def _cuts(docs: DataFrame, parts: int) -> list[int]:
    """doc_ids that cut the documents into ``parts`` ranges of about as many documents."""
    shares = [i / parts for i in range(1, parts)]
    return sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] or [])) if shares else []


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, cuts: list[int]) -> DataFrame:
    """doc_id, ids (unsigned 32-bit as byte planes, ``end_id`` last) and the doc_id range ``part`` of each row."""
    last = np.array([end_id], "<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for part in bounded(batch, most=BATCH_BYTES):
                found, bounds = encoder.encode(part.column("text"))
                ids = [to_planes(np.concatenate([found[a:b], last])) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                keys = part.column("doc_id").cast(pa.int64())
                ranges = np.searchsorted(np.array(cuts, np.int64), keys.fill_null(-1 << 63).to_numpy(), "right")
                yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.binary()), pa.array(ranges, pa.int32())],
                                                 ["doc_id", "ids", "part"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, part int")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, file_tokens: int = 8_000_000) -> None:
    """Encode all documents and write them in ascending doc_id order into the new folder ``path``.

    A null doc_id comes first, a null text is empty, and rows with one doc_id
    follow each other in the order of their ids.  A file has up to
    ``file_tokens`` tokens, or one longer document.
    """
    spark = docs.sparkSession
    cuts = _cuts(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, size, keys = TaskContext.get().partitionId(), 0, [], 0, []

        def packed() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in held])
            raw = pack_tokens(np.concatenate(held), keys, ends, (part, number))
            return pa.RecordBatch.from_arrays([pa.array([raw], pa.binary())], ["value"])

        for batch in batches:
            for key, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                if held and size + len(ids) // 4 > file_tokens:
                    yield packed()
                    number, held, size, keys = number + 1, [], 0, []
                held.append(from_planes(ids, "<u4"))
                keys.append(key)
                size += len(ids) // 4
        if held:
            yield packed()

    ordered = (encode_documents(docs, tokenizer, end_id, cuts).repartitionById(len(cuts) + 1, "part")
               .sortWithinPartitions(F.asc_nulls_first("doc_id"), "ids").select("doc_id", "ids"))
    # Spark's text writer stores the bytes as they are and ends each file, one row, with a line feed.
    (ordered.mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and ids of each document in the files.

    The Spark driver gets one small row per file, to number the tokens through.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [struct.unpack(HEADER, x) for x in batch.column("head").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in (1, 2, 4)], ["part", "number", "n"])

    head = files.select(F.substring("content", 1, HEADER_BYTES).alias("head")).where(F.length("head") == HEADER_BYTES)
    starts, total = {}, 0
    for r in sorted(head.mapInArrow(heads, "part long, number long, n long").collect()):
        starts[r.part, r.number] = total
        total += r.n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                if len(content.as_buffer()) < HEADER_BYTES:
                    continue
                file = TokenFile(content.as_buffer())
                begin, first = 0, 0
                while first < file.n_docs:
                    last = max(first + 1, int(np.searchsorted(file.ends, begin + (1 << 20), "right")))
                    ends = file.ends[first:last]
                    ids = file.tokens(begin, int(ends[-1])).tobytes()
                    edges = np.concatenate([[begin], ends])
                    own = [ids[4 * (a - begin):4 * (b - begin)] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[first:last], pa.int64()), pa.array(starts[file.partition, file.number] + edges[:-1]),
                         pa.array(np.diff(edges)), pa.array(own, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                    begin, first = int(ends[-1]), last

    return files.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
