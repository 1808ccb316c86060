"""Prepare a training corpus from the ``documents`` table, one operator after another.

Each stage takes (spark, docs, folder) and returns the documents that it keeps,
with their columns as they were; the last one returns where each kept
document's token ids lie.  ``run`` writes every stage's result as Parquet and
reads it again for the next one, so a lost executor repeats one stage at most.

A stage decides by a row's doc_id and text together: rows that share a doc_id
but not the text, or have none, are judged apart.  Equal rows count as near
duplicates, so one stays.  A null text has no letters and goes.  A table without
rows gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm import decontaminate, jobs, language_id, mixing, simhash, token_files
from shelfstar.workspace import new_run_dir


def _row_key() -> Column:
    """Tells rows apart by doc_id and text."""
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with each row's key in place of its doc_id."""
    return docs.withColumn("doc_id", _row_key())


def _by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``docs`` with (left_semi) or without (left_anti) the rows whose keys are the doc_ids in ``keys``."""
    keys = keys.select(F.col("doc_id").alias("_key")).distinct()
    return docs.join(keys, _row_key() == F.col("_key"), how)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which a language is recognised; those without text or letters go.

    Without any ``lang`` value there is no language to recognise, and all documents with letters stay."""
    model = language_id.learn_languages(docs)
    found = language_id.identify_languages(_keyed(docs), model)
    kept = _by_key(docs, found.where(F.col("lang_pred") == language_id.UNDETERMINED), "left_anti")
    return kept if docs.where("lang is not null").take(1) else docs.where(F.col("text").rlike(r"\p{L}"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, one row of it if rows repeat."""
    groups = simhash.near_duplicate_groups(_keyed(docs), shingle=3, radius=2)
    kept = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("n")).checkpoint()
    once = _by_key(docs, kept.where("n = 1"), "left_semi")
    repeated = kept.where("n > 1")
    if repeated.isEmpty():
        return once
    return once.union(_by_key(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _by_key(docs, decontaminate.find_leaks(_keyed(docs), benchmark), "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it: its words taken over its size, rounded by a seeded draw."""
    mixed = mixing.mix_sources(_keyed(docs)).where("taken > 0").groupBy("doc_id").agg(
        F.max("size").alias("size"), F.max("taken").alias("taken"))
    share = F.col("taken") / F.col("size")
    draw = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1 << 20)) / F.lit(1 << 20)
    copies = mixed.select(F.col("doc_id").alias("_key"), F.floor(share + draw).cast("int").alias("_copies")).where("_copies > 0")
    joined = docs.join(copies, _row_key() == F.col("_key"))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[c] for c in docs.columns])


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents: doc_id, start and n_tokens of each, and the folder that holds them."""
    path = new_run_dir(spark, "corpus")
    token_files.write_token_files(docs, path, jobs.word_tokenizer())
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.lit(path).alias("files"))


STAGES = [
    ("language ID", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``; the last one's result."""
    docs, path = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
