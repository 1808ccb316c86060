"""Write web pages as deduplicated WARC archives and read them back.

Record headers alone are shuffled by payload digest to find, for each payload,
the page that keeps it; the others become ``revisit`` records that point to
it.  Records are built from DataFrame expressions and written by Spark's text
writer, whose line separator is the blank line that ends a WARC record, so the
archives can lie on any file system that Spark reaches.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of the payload in base 32, 40 bits at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def _uri(url: Column) -> Column:
    """The URL on one line: white space and control characters would end the header."""
    return F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "%20")


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with payload, payload_bytes, payload_digest, record_type and refers_to.

    Of the pages with one payload of at least ``least_bytes`` bytes, that with
    the largest page_id is the response; the others revisit it.  Smaller
    payloads are all responses.  A null html is an empty payload.  Rows that
    repeat the response's page_id are responses too; a null page_id only keeps
    a payload that no numbered page has.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    records = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"),
                           payload_digest(payload).alias("payload_digest"))
    headers = records.select("page_id", "payload_digest", "payload_bytes").where(F.col("payload_bytes") >= least_bytes)
    originals = headers.groupBy("payload_digest").agg(F.max("page_id").alias("_kept"), F.count("*").alias("_n"))
    # Keys of their own make the join shuffle both sides, so adaptive execution can split a common payload.
    originals = originals.where("_n > 1").select(F.reverse("payload_digest").alias("_key"), "_kept")
    revisits = (headers.withColumn("_key", F.reverse("payload_digest")).join(originals, "_key")
                .where(~F.col("page_id").eqNullSafe(F.col("_kept")))
                .select(F.col("page_id").alias("_page"), F.col("payload_digest").alias("_digest"),
                        F.col("_kept").alias("refers_to")).distinct())
    return (records.join(revisits, records["page_id"].eqNullSafe(revisits["_page"])
                         & (records["payload_digest"] == revisits["_digest"]), "left")
            .withColumn("record_type", F.when(F.col("_digest").isNull(), "response").otherwise("revisit"))
            .drop("_page", "_digest"))


def _utc_now() -> Column:
    return F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())


def warc_records(resolved: DataFrame) -> DataFrame:
    """One column ``value``: each record without the blank line that ends it."""
    revisit = F.col("record_type") == "revisit"
    block = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    identity = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), identity, F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(_utc_now(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), _uri(F.col("url"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.concat(F.lit("X-Payload-Length: "), "payload_bytes"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "refers_to", F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: " + PROFILE)),
        F.when(~revisit, F.lit("Content-Type: text/html; charset=utf-8")),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    return resolved.select(F.concat(F.concat_ws("\r\n", *lines), F.lit(RECORD_END), block).alias("value"))


def write_warc(resolved: DataFrame, path: str, records_per_file: int = 20_000) -> None:
    """Write gzipped archives of at most ``records_per_file`` records into the new folder ``path``."""
    (warc_records(resolved).write.option("lineSep", RECORD_END).option("maxRecordsPerFile", records_per_file)
     .option("compression", "gzip").text(path))


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, by Content-Length; only one record is held at a time."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {version[:40]!r}")
        fields = {}
        while line := archive.readline().rstrip(b"\r\n").decode():
            name, value = line.split(": ", 1)
            fields[name] = value
        block = archive.read(int(fields["Content-Length"]))
        yield fields, block
        if archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields['WARC-Record-ID']} has another length than it says")


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                     ("payload", pa.binary())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def number(field: str | None) -> int | None:
        found = re.search(r":(-?\d+)>", field or "")
        return int(found[1]) if found else None

    for batch in batches:
        for archive in batch.column("content"):
            rows, size = [], 0
            for fields, block in parse_records(gzip.open(pa.BufferReader(archive.as_buffer()))):
                rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
                             int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                             number(fields.get("WARC-Refers-To")), block))
                size += len(block)
                if size > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _RECORD.types)], schema=_RECORD)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _RECORD.types)], schema=_RECORD)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``; ``payload`` is empty for revisits."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(_read, "page_id long, url string, record_type string, payload_bytes long, "
                                   "payload_digest string, refers_to long, payload binary")
