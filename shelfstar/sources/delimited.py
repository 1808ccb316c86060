"""Reading and writing headed, delimited text files.

Files are read with quoting disabled, so a bare or unbalanced double quote
stays part of its value and never swallows the next field; an empty field
is NULL; nothing is trimmed.

Each line keeps its provenance: the file name and its line number (the first
line is line 1, blank lines count).  Large files are split across tasks, so the
number is rebuilt from the split layout: lines are counted per (file, split),
the counts are turned into per-file offsets (one small row per split), and each
line adds its position inside its split.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_NO_QUOTE = "\u0000"

#: Texts that other systems write for missing values.
NULL_MARKERS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
                "NaN", "n/a", "nan", "null")


def read_delimited(spark: SparkSession, path: str | Sequence[str], sep: str = ";", encoding: str = "UTF-8",
                   with_position: bool = True, null_values: Sequence[str] = ()) -> DataFrame:
    """All columns as text, plus ``src_file`` and ``src_line`` when asked.

    A field that equals one of ``null_values`` as a whole is NULL; case matters.
    A line with another number of fields than the header fails the job."""
    paths = [path] if isinstance(path, str) else list(path)
    reader = (spark.read.option("header", True).option("sep", sep).option("quote", _NO_QUOTE)
              .option("escape", _NO_QUOTE).option("encoding", encoding)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("mode", "FAILFAST").option("inferSchema", False))
    raw = reader.csv(paths)
    columns = raw.columns
    if not with_position:
        return raw.select(*[_field(raw[name], null_values).alias(name) for name in columns])
    tagged = spark.read.text(paths).select(
        "value",
        F.col("_metadata.file_name").alias("src_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"))
    filled = F.col("value").rlike(r"[^\x00-\x20]")
    # A split's rows are contiguous within one task, in file order.
    splits = tagged.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"),
                                                   F.min(F.when(filled, F.col("_rid"))).alias("_filled"))
    per_file = Window.partitionBy("_path")
    before = F.sum("_n").over(per_file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("_path", "_block", "_first", "_filled", F.coalesce(before, F.lit(0)).alias("_offset"))
    # The first line with text is the header.
    header = F.min(F.col("_offset") + F.col("_filled") - F.col("_first")).over(per_file)
    offsets = offsets.select("_path", "_block", "_first", "_offset", header.alias("_header"))
    place = F.col("_offset") + F.col("_rid") - F.col("_first")
    # One small row per split, so the lines themselves are not shuffled.
    lined = tagged.join(F.broadcast(offsets), ["_path", "_block"]).where(filled & (place > F.col("_header")))
    text = F.col("value") if encoding.upper() in ("UTF-8", "UTF8") else F.decode(F.col("value").cast("binary"), encoding)
    fields = lined.select("src_file", (place + 1).alias("src_line"), F.split(text, re.escape(sep), -1).alias("_fields"))
    wrong = F.raise_error(F.format_string("%s, line %d: not as many fields as in the header", "src_file", "src_line"))
    fields = fields.select("src_file", "src_line", F.when(F.size("_fields") == len(columns), F.col("_fields")).otherwise(wrong).alias("_fields"))
    return fields.select("src_file", "src_line", *[_field(F.col("_fields")[i], null_values).alias(name) for i, name in enumerate(columns)])


def _field(value: Column, null_values: Sequence[str]) -> Column:
    return F.when(~value.isin("", *null_values), value)


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write text columns as ``sep``-delimited files with a header.

    Values are written as they are: no trimming, and a quote inside a value
    is written unchanged (quoting is off, so the reader above gets the same
    text back).  NULL is written as an empty field."""
    (df.write.mode("errorifexists").option("header", True).option("sep", sep)
     .option("quote", _NO_QUOTE).option("escape", _NO_QUOTE).option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", "")
     .csv(path))
