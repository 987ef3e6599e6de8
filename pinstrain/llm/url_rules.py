"""Judges URLs by rules for hosts and paths, looked up by hash.

A rule names a host and the beginning of a path. It fits the host and all its
subdomains. Every URL is expanded into the host endings and path beginnings that a
rule could name; these meet the rules on the first HASH_CHARS characters of their
digests, and the full digest confirms. The longest rule that fits decides.

Empty cases: a URL that is null or has no `://` has an empty host and path,
which no rule fits. URLs without a fitting rule get the default verdict.
Repeated rows get equal answers; a rule with a null field is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinstrain.sources.tables import read_table

HASH_CHARS = 8
#: The house rules: host, path and verdict.
HOUSE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the path, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Adds host, path, rule (host and path of the deciding rule, or null) and verdict to `pages` by its url.

    `rules` has the columns host, path and verdict. The expansion covers just the numbers of host labels
    and the path lengths that occur in the rules.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"])
    rule = F.concat("host", "path")
    known = rules.select(
        rule.alias("rule"), F.col("verdict").alias("ruled"), F.length("host").alias("_host_length"), F.sha2(rule.cast("binary"), 256).alias("digest")
    ).withColumn("short", F.left("digest", F.lit(HASH_CHARS)))
    shape = rules.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"), F.array_sort(F.collect_set(F.length("path"))).alias("lengths")
    ).first()
    labels = F.split("host", r"\.")
    most = F.least(F.size(labels), F.lit(shape.labels or 0))
    endings = F.transform(F.when(most > 0, F.sequence(F.lit(1), most)), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    beginnings = F.transform(F.filter(F.array(*map(F.lit, shape.lengths)), lambda n: n <= F.length("path")), lambda n: F.substring("path", 1, n)) if shape.lengths else F.array().cast("array<string>")
    named = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    places = named.select("host", "path").where("host != ''").distinct()
    expressions = places.select("host", "path", F.explode(endings).alias("ending"), beginnings.alias("beginnings")).select(
        "host", "path", F.explode(F.transform("beginnings", lambda b: F.sha2(F.concat("ending", b).cast("binary"), 256))).alias("full")
    )
    fitting = expressions.withColumn("short", F.left("full", F.lit(HASH_CHARS))).join(known, "short").where("full = digest")
    best = fitting.groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "_host_length", "rule", "ruled")).alias("best"))
    return named.join(best, ["host", "path"], "left").select(
        *(F.col(f"`{c}`") for c in named.columns), F.col("best.rule").alias("rule"), F.coalesce("best.ruled", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the house rules on every page."""
    rules = spark.createDataFrame(HOUSE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")
