"""Judge URLs against host and path rules by hashed lookup expressions.

Each URL is expanded into host-suffix and path-prefix expressions, only of
the shapes that the rules have (labels in the host, characters in the path).
The expressions are equi-joined with the rules on a short hash prefix, the
full digests confirm each hit, and the longest rule decides.  The work is done
once per distinct URL and needs DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest that the join compares.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule (host and path of the deciding rule, or null) and verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's path.  The longest rule
    wins, counted over host and path together; of equally long ones the longer
    host, and of two verdicts for one rule ``block``.  A URL that no rule fits,
    a null one included, gets ``default``.  Repeated rows are each judged;
    columns of ``pages`` named like a new one are replaced.
    """
    rules = (rules.where(F.col("host").isNotNull())
             .groupBy(F.lower("host").alias("_host"), F.coalesce("path", F.lit("")).alias("_start"))
             .agg(F.max("verdict").alias("_verdict")))
    shapes = [tuple(r) for r in rules.select(F.size(F.split("_host", r"\.")), F.length("_start")).distinct().collect()]
    keyed = rules.withColumn("_digest", _digest(F.col("_host"), F.col("_start"))).withColumn(
        "_prefix", F.substring("_digest", 1, PREFIX_DIGITS))

    urls = pages.select(F.col(url).alias("_url")).where(F.col("_url").isNotNull()).distinct()
    urls = urls.withColumns({"_h": url_host(F.col("_url")), "_p": url_path(F.col("_url"))})
    labels = F.size(F.split("_h", r"\."))
    expressions = [
        F.when((labels >= n) & (F.length("_p") >= size),
               _digest(F.substring_index("_h", ".", -n), F.substring("_p", 1, size)))
        for n, size in sorted(shapes)]
    expanded = (urls.select("_url", F.explode(F.array_compact(F.array(*expressions))).alias("_full"))
                if expressions else urls.select("_url", F.lit("").alias("_full")).where("false"))
    expanded = expanded.withColumn("_prefix", F.substring("_full", 1, PREFIX_DIGITS))
    hits = expanded.join(keyed, "_prefix").where(F.col("_full") == F.col("_digest"))
    name = F.concat("_host", "_start")
    best = hits.groupBy("_url").agg(F.max(F.struct(
        F.length(name).alias("size"), F.length("_host").alias("host"), name.alias("rule"),
        F.col("_verdict").alias("verdict"))).alias("_best"))
    # A key of its own makes the join shuffle both sides, so adaptive execution can split a common URL.
    best = best.select(F.concat(F.lit("="), "_url").alias("_key"), "_best")
    return (pages.withColumn("_key", F.concat(F.lit("="), F.col(url)))
            .join(best, "_key", "left")
            .withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)), "rule": F.col("_best.rule"),
                          "verdict": F.coalesce("_best.verdict", F.lit(default))})
            .drop("_key", "_best"))
