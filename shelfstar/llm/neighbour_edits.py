"""Fingerprint documents and copies whose second half comes from the next document."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.piecewise_hash import fingerprint, likeness
from shelfstar.llm.text import bounded

_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_BEFORE = -(1 << 63)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint, an edited text's, and their likeness to each other and to the next document's.

    Documents follow each other by descending doc_id, null last, then by text;
    the first one follows the last.  The edited text has the last half of the
    characters (rounded down) replaced by the first as many, or all, of the next
    document.  A null text is empty.  A lone document is its own next one.

    The documents are dealt out by ranges of doc_id; the document that starts
    the next range is dealt to both, so every task finds its neighbours itself.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce("doc_id", F.lit(_BEFORE)).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    last, cuts = rows.agg(F.max("key"), F.percentile_approx("key", [i / parts for i in range(1, parts + 1)], 100 * parts)).first()
    if last is None:
        return spark.createDataFrame([], _RESULT)
    # Each range of keys is known by its highest one, which some document has.
    cuts = sorted({*cuts, last}, reverse=True)
    tops = F.array(*map(F.lit, cuts))
    own = F.size(F.filter(tops, lambda top: top >= F.col("key"))) - 1
    before = F.when(F.array_contains(tops, F.col("key")), (own + len(cuts) - 1) % len(cuts))
    places = F.array_compact(F.array(F.struct(own.alias("part"), F.lit(False).alias("guest")),
                                     F.when(before.isNotNull(), F.struct(before.alias("part"), F.lit(True).alias("guest")))))
    dealt = (rows.select("key", "text", F.explode(places).alias("at")).select("key", "text", "at.part", "at.guest")
             .repartitionById(len(cuts), "part").sortWithinPartitions("guest", F.desc("key"), "text"))
    return dealt.select("key", "text", "guest").mapInArrow(_compare, _RESULT)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _RESULT.split(", ")]
    last = None
    for batch in batches:
        for part in bounded(batch):
            found = []
            for key, text, guest in zip(*(part.column(c).to_pylist() for c in ("key", "text", "guest"))):
                if guest and last is None:
                    break  # further documents with the first guest's key
                current = key, text, fingerprint(text.encode())
                if last is not None:
                    found.append(_pair(last, current))
                last = None if guest else current
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)


def _pair(document: tuple[int, str, str], following: tuple[int, str, str]) -> tuple:
    (key, text, own), (_, other, other_print) = document, following
    half = len(text) // 2
    edited = (text[:len(text) - half] + other[:half]).encode()
    edited_print = fingerprint(edited)
    return (None if key == _BEFORE else key, len(text), hashlib.sha256(edited).hexdigest(), own, edited_print,
            likeness(own, edited_print), likeness(own, other_print))
