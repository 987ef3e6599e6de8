"""Feed cleaning and quality jobs over the feed tables in a folder: `fn(spark, tables_dir) -> DataFrame`.

The per-value jobs (dates, names, pincodes, counts) count rows per distinct
raw text first and apply the column function to the distinct texts, so the
expensive expressions run once per value and the shuffle carries one partial
count per value and partition.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinstrain.functions.dates import month_label as month_of
from pinstrain.functions.dates import parse_dayfirst_date as parse_date
from pinstrain.functions.dates import utc_date, year_month
from pinstrain.functions.keys import clean_pincode, is_valid_pincode
from pinstrain.functions.numbers import coerce_count, is_plain_number
from pinstrain.functions.text import canonical_district as district_of
from pinstrain.functions.text import canonical_state as state_of
from pinstrain.functions.text import alias_nulls, is_missing
from pinstrain.functions.text import normalize_name as name_of
from pinstrain.operators import aliases
from pinstrain.operators import feeds as ops
from pinstrain.plans.scoring import feed_rows
from pinstrain.session import smaller_splits, source_path
from pinstrain.settings import FEED_COUNT_WEIGHTS
from pinstrain.sources import files
from pinstrain.sources.tables import read_post_offices

log = logging.getLogger(__name__)

#: Rows whose load times one task compares.
ROWS_PER_TASK = 500_000
#: Bytes of feed files that one task reads and sorts in memory. Read back as rows, they take many times as much.
SORTED_BYTES = 32 * 1024 * 1024


def _value_counts(rows: DataFrame, column: str, name: str) -> DataFrame:
    return rows.groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias("rows"))


def parse_dayfirst_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw date text of the feeds with its day-first calendar date and row count."""
    counts = _value_counts(feed_rows(spark, tables_dir), "date", "date_text")
    return counts.select("date_text", parse_date("date_text").alias("date_value"), "rows")


def month_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw date text with the month name scoring uses and its row count."""
    counts = _value_counts(feed_rows(spark, tables_dir), "date", "date_text")
    return counts.select("date_text", month_of(parse_date("date_text")).alias("Month"), "rows")


def normalize_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw state and district text with its trimmed, title-cased form."""
    rows = feed_rows(spark, tables_dir)
    names = rows.select(F.lit("state").alias("name_column"), F.col("state").alias("raw_value")).unionAll(
        rows.select(F.lit("district").alias("name_column"), F.col("district").alias("raw_value"))
    )
    counts = names.groupBy("name_column", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("name_column", "raw_value", name_of("raw_value").alias("name"), "rows")


def canonical_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw state text with its canonical state name and row count."""
    counts = _value_counts(feed_rows(spark, tables_dir), "state", "raw_value")
    return counts.select("raw_value", state_of("raw_value").alias("state"), "rows")


def canonical_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw district text with its canonical district name and row count."""
    counts = _value_counts(feed_rows(spark, tables_dir), "district", "raw_value")
    return counts.select("raw_value", district_of("raw_value").alias("district"), "rows")


def normalize_pincode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw pincode text with its digits and whether it is a valid six-digit code."""
    counts = _value_counts(feed_rows(spark, tables_dir), "pincode", "raw_value")
    cleaned = counts.withColumn("pincode_clean", clean_pincode("raw_value"))
    return cleaned.select("raw_value", "pincode_clean", is_valid_pincode("pincode_clean").alias("is_valid"), "rows")


def coerce_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw count text of the feeds with its number (junk counts as 0)."""
    rows = feed_rows(spark, tables_dir)
    # Each feed contributes only its own count columns.
    parts = []
    for feed, spec in FEED_COUNT_WEIGHTS.items():
        mine = rows.where(F.col("feed") == feed)
        for c in spec:
            parts.append(mine.select(F.col(c).alias("raw_value")))
    texts = parts[0]
    for p in parts[1:]:
        texts = texts.unionAll(p)
    counts = texts.groupBy("raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_value", coerce_count("raw_value").alias("count_value"), "rows")


def weighted_row_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with its weighted age-group score."""
    return ops.weighted_row_score(feed_rows(spark, tables_dir))


def filter_valid_pincode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with a valid six-digit pincode, with that cleaned code."""
    return ops.filter_valid_pincode(feed_rows(spark, tables_dir))


def quarantine_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every row scoring drops, with its reason, and returns them."""
    path = source_path(spark, tables_dir, "quarantine")
    files.write_table(ops.quarantine_rows(feed_rows(spark, tables_dir)), path)
    return spark.read.parquet(path)


def write_cleaned_feeds(cleaned: DataFrame, base: str) -> int:
    """Writes one CSV output folder per (feed, source_file), the feed's own columns, Month first.

    No shuffle: each task sorts its rows by source file and writes them into
    that file's folder. Tasks read small splits, so what they sort stays small. Each feed folder is replaced whole; the three feeds
    are written as concurrent jobs so a feed with few input splits does not
    leave the cluster idle. Counts may be empty texts, so nulls are written
    as the marker \\N. Cleaning removes no row, so the rows written are the
    input rows.
    """

    def write(feed: str, spec: dict[str, float]) -> None:
        mine = cleaned.where(F.col("feed") == feed).select(
            "source_file", "Month", "row_no", "received_at", "state", "district", "pincode", *spec
        )
        (
            mine.sortWithinPartitions("source_file")
            .write.mode("overwrite")
            .options(**files.csv_write_options(files.NULL_MARKER))
            .partitionBy("source_file")
            .csv(f"{base}/{feed}")
        )

    with smaller_splits(cleaned.sparkSession, SORTED_BYTES), ThreadPoolExecutor(max_workers=len(FEED_COUNT_WEIGHTS)) as pool:
        for done in [pool.submit(write, feed, spec) for feed, spec in FEED_COUNT_WEIGHTS.items()]:
            done.result()
    total = cleaned.count()
    log.info("wrote %d cleaned rows under %s", total, base)
    return total


def cleaned_file_counts(rows: DataFrame) -> DataFrame:
    """Rows per (feed, source_file), the row count of each cleaned output (reads two columns)."""
    return rows.groupBy("feed", "source_file").agg(F.count(F.lit(1)).alias("rows"))


def failed_files(cleaned: DataFrame) -> DataFrame:
    """Files of cleaned rows that no later step can use: feed, source_file, rows and reason.

    That is the case when not a single row has a month, or none has a pincode.
    """
    counted = cleaned.groupBy("feed", "source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count("Month").alias("_months"), F.count_if(is_valid_pincode(clean_pincode("pincode"))).alias("_pincodes")
    )
    reason = F.when(F.col("_months") == 0, F.lit("no_date")).when(F.col("_pincodes") == 0, F.lit("no_pincode"))
    return counted.select("feed", "source_file", "rows", reason.alias("reason")).where("reason IS NOT NULL")


def clean_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole cleaning job: cleaned rows of all feeds, written per source file, returned whole.

    Files that could not be cleaned are listed beside the outputs. Rows are cleaned
    once and stored; the outputs, the list and the result are read from there.
    """
    store = source_path(spark, tables_dir, "clean_feed_rows")
    ops.clean_feed(feed_rows(spark, tables_dir)).write.mode("overwrite").parquet(store)
    cleaned = spark.read.parquet(store)
    write_cleaned_feeds(cleaned, source_path(spark, tables_dir, "clean_feed"))
    path = source_path(spark, tables_dir, "clean_feed_failed_files")
    log.info("%d feed files could not be cleaned; listed in %s", files.write_table(failed_files(cleaned), path), path)
    return cleaned


def write_clean_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes cleaned rows per source file and reports the rows of each output."""
    rows = feed_rows(spark, tables_dir)
    write_cleaned_feeds(ops.clean_feed(rows), source_path(spark, tables_dir, "written_feed"))
    return cleaned_file_counts(rows)


def feed_quality_by_file_of(rows: DataFrame) -> DataFrame:
    """Per feed file: rows, deliveries and the rows or cells cleaning and scoring cannot use.

    Nearly every row has its own load time, so these are compared apart from the
    other counts, by as many tasks as the rows need.
    """
    keyed = ops.with_row_keys(rows)
    missing = None
    junk = None
    for feed, spec in FEED_COUNT_WEIGHTS.items():
        in_feed = F.col("feed") == feed
        m = sum((F.when(in_feed & is_missing(c), 1).otherwise(0) for c in spec), F.lit(0))
        j = sum((F.when(in_feed & ~is_missing(c) & ~is_plain_number(c), 1).otherwise(0) for c in spec), F.lit(0))
        missing = m if missing is None else missing + m
        junk = j if junk is None else junk + j
    keys = ["feed", "source_file"]
    counts = keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(0).cast("long").alias("deliveries"),
        F.count_if(~F.col("pincode_valid")).alias("invalid_pincode"),
        F.count_if(F.col("Month").isNull()).alias("invalid_date"),
        F.count_if(alias_nulls("state")).alias("null_state"),
        F.sum(missing).cast("long").alias("missing_counts"),
        F.sum(junk).cast("long").alias("junk_counts"),
    )
    times = rows.select(*keys, "received_at").repartition(rows.count() // ROWS_PER_TASK + 1, *keys, "received_at").distinct()
    deliveries = times.groupBy(*keys).agg(F.count("received_at").alias("deliveries"))
    both = counts.unionByName(deliveries, allowMissingColumns=True)
    return both.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in counts.columns if c not in keys))


def feed_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the per-file quality table and returns it."""
    path = source_path(spark, tables_dir, "feed_quality")
    files.write_table(feed_quality_by_file_of(feed_rows(spark, tables_dir)), path)
    return spark.read.parquet(path)


def late_rows_by_delivery(spark: SparkSession, tables_dir: str, late_days: int = 14) -> DataFrame:
    """Per delivery: rows, dated rows, rows dated more than `late_days` before it, longest delay."""
    rows = feed_rows(spark, tables_dir)
    dated = rows.withColumn("_delay", F.datediff(utc_date("received_at"), parse_date("date")))
    return dated.groupBy("feed", "source_file", "received_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_delay").alias("dated_rows"),
        F.count_if(F.col("_delay") > late_days).alias("late_rows"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def feed_month_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and calendar month (with year): scored rows, summed score, distinct pincodes.

    Unusable rows are grouped too and dropped after the aggregate, so each
    date is parsed once per row.
    """
    keyed = ops.with_row_keys(feed_rows(spark, tables_dir))
    usable = F.col("pincode_valid") & F.col("Month").isNotNull()
    flagged = keyed.select(
        "feed",
        year_month(parse_date("date")).alias("year_month"),
        usable.alias("_usable"),
        F.when(usable, ops.row_score()).alias("_score"),
        F.when(usable, F.col("pincode_clean")).alias("_pincode"),
    )
    volume = flagged.groupBy("feed", "year_month").agg(
        F.count_if("_usable").alias("rows"),
        F.coalesce(F.sum("_score"), F.lit(0.0)).alias("score"),
        F.count_distinct("_pincode").alias("pincodes"),
    )
    return volume.where(F.col("rows") > 0)


def suggest_name_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed state and district names the directory does not know, each with its closest directory name."""
    return aliases.suggest_name_aliases(feed_rows(spark, tables_dir), read_post_offices(spark, tables_dir))
