"""Fill-in-the-middle training texts: a document's middle is moved behind its end.

Cut points are code points.  To find the byte after the k-th code point, the
UTF-8 bytes are viewed as 64-bit words.  Arithmetic on a whole word marks each
byte that ends a code point; a running count of the marks leads to the word
that holds the k-th, and the place inside the word comes from the word's own
running count, all eight bytes at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfstar.llm.text import bounded, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

ONES = np.uint64(0x0101010101010101)
HIGHS = np.uint64(0x8080808080808080)

CUT = ["n", "first", "second", "first_byte", "second_byte"]


class CodePoints:
    """Counts and finds the code points in some UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros((len(data) // 8 + 1) * 8, np.uint8)
        padded[:len(data)] = data
        words = padded.view("<u8")
        # A byte 10xxxxxx goes on with a code point; the byte before any other one ends it.
        begins = ONES & ~((words >> np.uint64(7)) & ~(words >> np.uint64(6)))
        self._ends = begins >> np.uint64(8)
        self._ends[:-1] |= begins[1:] << np.uint64(56)
        self._until = np.cumsum(np.bitwise_count(self._ends), dtype=np.int64)

    def before(self, offsets: np.ndarray) -> np.ndarray:
        """How many code points end before each byte offset."""
        word, bits = offsets >> 3, (offsets & 7).astype(np.uint64) * np.uint64(8)
        inside = np.bitwise_count(self._ends[word] & ((np.uint64(1) << bits) - np.uint64(1)))
        return np.where(word > 0, self._until[word - 1], 0) + inside

    def after(self, numbers: np.ndarray) -> np.ndarray:
        """The byte offset after each so many code points, counted from the first byte."""
        word = np.searchsorted(self._until, numbers)
        marks = self._ends[word]
        rest = (numbers - (self._until[word] - np.bitwise_count(marks))).astype(np.uint64)
        # Byte i of the product counts the marks up to byte i; its high bit stays where that reaches the rest.
        reached = ((marks * ONES | HIGHS) - rest * ONES) & HIGHS
        return np.where(numbers > 0, 8 * word + 9 - np.bitwise_count(reached), 0)


def cut_texts(texts: pa.Array, draws: tuple[np.ndarray, np.ndarray]) -> pa.StructArray:
    """Each text's length in code points and two cuts, the smaller first, in code points and in bytes.

    A text of n code points is cut after draw % (n + 1) of them."""
    found = text_bytes(texts)
    points = CodePoints(found.data)
    edges = points.before(found.offsets)
    n = np.diff(edges)
    cuts = np.sort([draw % (n + 1) for draw in draws], axis=0)
    places = [points.after(edges[:-1] + cut) - found.offsets[:-1] for cut in cuts]
    # Nothing taken of a text is its own start, wherever the code point before it ended.
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in (n, *cuts, *places)], CUT)


@F.arrow_udf(StructType([StructField(name, LongType()) for name in CUT]))
def _cuts(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    rows = pa.record_batch({"text": texts, "one": one, "two": two})
    parts = [cut_texts(p["text"], (p["one"].to_numpy(), p["two"].to_numpy())) for p in bounded(rows)]
    return pa.concat_arrays(parts) if parts else cut_texts(texts, (np.zeros(0, np.int64),) * 2)


def seeded_draws(seed: str, key: Column, count: int) -> list[Column]:
    """``count`` (up to 8) reproducible draws below 2**32 for a key; a null key draws like an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def fill_in_middle(docs: DataFrame, seed: str = "1", rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """doc_id, n (code points), form, prefix_chars, middle_chars and output, one row per document.

    ``rate`` percent of the documents are rearranged: of these ``suffix_first``
    percent as ``<S>suffix<P>prefix<M>middle`` (form spm), the others as
    ``<P>prefix<S>suffix<M>middle`` (psm).  The rest, and every text that is
    empty, null or holds one of the markers, stay as they are (plain, without
    character counts).  Cuts depend on the seed, the doc_id and the text's
    length only: repeated rows give the same output, and so do reruns.
    """
    one, two, three, four = seeded_draws(seed, F.col("doc_id"), 4)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"), one.alias("_one"), two.alias("_two"),
                       (three % 100 < rate).alias("_moved"), (four % 100 < suffix_first).alias("_suffix_first"))
    text = F.col("_text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | ~F.col("_moved"), "plain").when(F.col("_suffix_first"), "spm").otherwise("psm")
    rows = rows.select("doc_id", text.cast("binary").alias("_raw"), form.alias("form"), _cuts("_text", "_one", "_two").alias("_cut"))
    raw, first, second = F.col("_raw"), F.col("_cut.first_byte").cast("int"), F.col("_cut.second_byte").cast("int")
    prefix, middle = F.substring(raw, F.lit(1), first), F.substring(raw, first + 1, second - first)
    suffix = F.substring(raw, second + 1, F.length(raw))
    p, s, m = (F.lit(mark).cast("binary") for mark in (PREFIX, SUFFIX, MIDDLE))
    output = (F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
              .when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(raw))
    moved = F.col("form") != "plain"
    return rows.select("doc_id", "_cut.n", "form", F.when(moved, F.col("_cut.first")).alias("prefix_chars"),
                       F.when(moved, F.col("_cut.second") - F.col("_cut.first")).alias("middle_chars"), output.cast("string").alias("output"))


def with_restored(rows: DataFrame) -> DataFrame:
    """The rows with ``restored``, each document's text rebuilt from its ``output`` and ``form`` alone."""
    parts = F.when(F.col("form") != "plain", F.split("output", f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1))
    rows = rows.select("*", parts.alias("_parts"))
    part = [F.col("_parts")[i] for i in range(4)]
    restored = (F.when(F.col("form") == "psm", F.concat(part[1], part[3], part[2]))
                .when(F.col("form") == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col("output")))
    return rows.withColumn("restored", restored).drop("_parts")
