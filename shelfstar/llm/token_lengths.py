"""Exact histogram of encoded document lengths, and what it answers for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.llm.encoding import BATCH_BYTES, word_encoder
from shelfstar.llm.text import bounded
from shelfstar.workspace import ensure_checkpoint_dir

#: Neighbouring lengths that one window task sums.
SPAN = 1024


def document_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``length``: number of token ids of each document's whole text; 0 for a null text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for part in bounded(batch, most=BATCH_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array(encoder.count(part.column("text")))], ["length"])

    return docs.select("text").mapInArrow(count, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct length with the totals that it closes as a context limit.

    * ``documents``: documents of just this length
    * ``documents_within``, ``tokens_within``: documents up to this length, and their tokens
    * ``documents_beyond``: longer documents
    * ``tokens_truncated``: tokens left if every document is cut to this length
    * ``quantile``: share of documents up to this length

    No documents give no rows.  Sums run inside spans of ``SPAN`` lengths, then
    over the spans, so one task never gets all lengths.  The histogram is
    checkpointed, since both need it and encoding is the main cost.
    """
    ensure_checkpoint_dir(lengths.sparkSession)
    counts = lengths.groupBy("length").agg(F.count("*").alias("documents")).checkpoint()
    counts = counts.withColumn("_span", F.floor(F.col("length") / SPAN))
    spans = counts.groupBy("_span").agg(F.sum("documents").alias("n"), F.sum(F.col("documents") * F.col("length")).alias("t"))
    everything = Window.orderBy("_span")
    earlier = everything.rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "_span", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_n"), F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("_t"),
        F.sum("n").over(Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_all"))
    inside = Window.partitionBy("_span").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    within = F.col("_n") + F.sum("documents").over(inside)
    tokens = F.col("_t") + F.sum(F.col("documents") * F.col("length")).over(inside)
    summed = counts.join(spans, "_span").select("length", "documents", within.alias("documents_within"),
                                                tokens.alias("tokens_within"), "_all")
    beyond = F.col("_all") - F.col("documents_within")
    return summed.select("length", "documents", "documents_within", "tokens_within", beyond.alias("documents_beyond"),
                         (F.col("tokens_within") + F.col("length") * beyond).alias("tokens_truncated"),
                         (F.col("documents_within") / F.col("_all")).alias("quantile"))


def length_at_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least this share of the documents does not exceed; None without documents."""
    return histogram.where(F.col("quantile") >= share).agg(F.min("length")).first()[0]


def tokens_kept(histogram: DataFrame, limit: int) -> int:
    """Tokens left if every document is cut to ``limit`` tokens, for any limit of 0 or more."""
    row = histogram.where(F.col("length") <= limit).agg(
        F.max(F.struct("length", "tokens_within", "documents_beyond")).alias("r")).first()["r"]
    if row is None:
        return limit * (histogram.agg(F.sum("documents")).first()[0] or 0)
    return row["tokens_within"] + limit * row["documents_beyond"]
