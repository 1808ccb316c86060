"""One job per operator over a folder of tables: ``documents``, ``pages`` and ``benchmark`` as Parquet.

Each function takes (spark, folder) and applies its operator to the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm import (byte_pairs, decontaminate, fill_in_middle, importance, interpolation, language_id, mixing, simhash,
                           token_files, token_lengths, url_filter, warc)
from shelfstar.llm.neighbour_edits import compare_with_edits
from shelfstar.workspace import new_run_dir

#: Host and path rules with their verdicts.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """File of the lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokenizer() -> str:
    """File of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(folds: int) -> Column:
    """A document's fold, from its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under an interpolated bigram model of six folds of seven."""
    return interpolation.score_texts(_table(spark, folder, "documents"), held_out=_fold(7) == 2, tuning=_fold(7) == 3)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with up to a fifth of their words edited."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into directly addressable token files; return where each document's ids are, with a checksum."""
    path = new_run_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, word_tokenizer())
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Piecewise fingerprints of every document and of a half-replaced copy, and how alike they are."""
    return compare_with_edits(_table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as deduplicated WARC archives and list the records read back."""
    path = new_run_dir(spark, "warc")
    warc.write_warc(warc.resolve_revisits(_table(spark, folder, "pages")), path)
    return warc.read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 5, 2 and 1 in turn takes of each document."""
    return mixing.mix_sources(_table(spark, folder, "documents")).drop("source")


def length_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of the documents' token counts, with totals for every context limit."""
    return token_lengths.length_histogram(token_lengths.document_lengths(_table(spark, folder, "documents"), word_tokenizer()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two folds of three."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by two differing bits or fewer."""
    found = simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fill-in-the-middle form, with digests of the output and of the text rebuilt from it."""
    rows = fill_in_middle.with_restored(fill_in_middle.fill_in_middle(_table(spark, folder, "documents")))
    digests = [F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def byte_pair_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of byte-pair tokens, with digests of the ids and of the text decoded from them."""
    rows = byte_pairs.encode_texts(_table(spark, folder, "documents"), byte_tokenizer(), decode=True)
    return rows.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark texts."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
