"""Landing delivered files: stored cleaned rows, a report per file, scores of files cleaned earlier."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinstrain.functions.dates import parse_dayfirst_date
from pinstrain.operators import feeds as feed_ops
from pinstrain.operators import scoring as score_ops
from pinstrain.plans.raw_files import as_feed_rows, feed_of_kind, lines, stored_lines, union_of
from pinstrain.plans.scoring import save_scores
from pinstrain.session import source_path
from pinstrain.settings import COUNT_COLUMNS
from pinstrain.sources import files
from pinstrain.sources import raw_csv as csv
from pinstrain.sources.tables import read_table

log = logging.getLogger(__name__)


def land_files(unioned: DataFrame, file_loads: DataFrame, store: str, delivered: DataFrame | None = None) -> DataFrame:
    """Cleans accepted lines, adds their files' latest load time and stores them, one folder per file.

    Only the folders of the delivered files are replaced, so a file loaded
    again never doubles its rows and other files stay. `delivered` (file_path)
    names all files that came, by default those in `unioned`. One without any
    accepted line gets a row without row_no in place of the rows it had; see
    `landed_rows`. Returns the stored rows of the delivered files.
    """
    loaded = file_loads.groupBy("file_path").agg(F.max("received_at").alias("received_at"))
    given = unioned.select("file_path").distinct()
    if delivered is not None:
        unioned = unioned.unionByName(delivered.select("file_path").distinct().join(given, "file_path", "left_anti"), allowMissingColumns=True)
        given = delivered.select("file_path").distinct()
    rows = as_feed_rows(unioned.join(loaded, "file_path", "left"), F.col("file_path"), F.col("received_at"))
    cleaned = feed_ops.clean_feed(rows).withColumn("file_key", F.sha2("source_file", 256))
    writer = cleaned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("file_key").parquet(store)
    keys = given.select(F.sha2("file_path", 256).alias("file_key"))
    return landed_rows(unioned.sparkSession.read.schema(cleaned.schema).parquet(store).join(keys, "file_key", "left_semi"))


def landed_rows(stored: DataFrame) -> DataFrame:
    """The feed rows of a landing store, without the marks of files that hold no accepted line."""
    return stored.where("row_no IS NOT NULL").drop("file_key")


def ingest_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole landing job: cleaned, stored feed rows with their load time; files without one are reported."""
    all_lines = stored_lines(spark, lines(spark, tables_dir), source_path(spark, tables_dir, "landing", "lines"))
    file_loads = read_table(spark, tables_dir, "file_loads")
    feed_files = csv.headers(all_lines).where(csv.is_feed_kind(F.col("kind"))).select("file_path")
    path = source_path(spark, tables_dir, "landing", "files_without_load_time")
    missing = files.write_table(feed_files.join(file_loads, "file_path", "left_anti"), path)
    log.info("%d feed files have no load time; listed in %s", missing, path)
    return land_files(union_of(all_lines), file_loads, source_path(spark, tables_dir, "landing", "rows"), feed_files)


def cleaning_report(all_lines: DataFrame, file_loads: DataFrame) -> DataFrame:
    """One row per feed file that was delivered or logged: whether it could be cleaned and what was lost."""
    loads = file_loads.where(csv.is_feed_kind(csv.kind_of(F.col("file_path")))).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("loads")
    )
    audit = csv.audit(all_lines).where(csv.is_feed_kind(F.col("kind")))
    undated = union_of(all_lines).groupBy("file_path").agg(
        F.count_if(parse_dayfirst_date("date_value").isNull()).alias("undated")
    )
    reason = F.when(F.col("status").isNull(), F.lit("not_delivered")).when(
        F.col("status").startswith("missing_"), F.col("status")
    )
    report = audit.join(undated, "file_path", "left").join(loads, "file_path", "full").withColumn("reason", reason)
    cleaned = F.when(F.col("reason").isNull(), F.col("data_lines") - F.col("bad_lines")).otherwise(F.lit(0))
    return report.select(
        "file_path",
        F.when(F.col("reason").isNull(), F.lit("cleaned")).otherwise(F.lit("failed")).alias("status"),
        "reason",
        F.coalesce("loads", F.lit(0)).alias("loads"),
        cleaned.alias("rows_cleaned"),
        F.coalesce(F.col("data_lines") - cleaned, F.lit(0)).alias("lines_lost"),
        F.coalesce("undated", F.lit(0)).alias("rows_without_month"),
    )


def file_cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the report of all feed files, failed ones included, and returns it."""
    all_lines = stored_lines(spark, lines(spark, tables_dir), source_path(spark, tables_dir, "cleaning_report", "lines"))
    path = source_path(spark, tables_dir, "cleaning_report", "report")
    files.write_table(cleaning_report(all_lines, read_table(spark, tables_dir, "file_loads")), path)
    return spark.read.parquet(path)


def rows_of_cleaned_files(all_lines: DataFrame) -> DataFrame:
    """Feed rows (feed, Month, pincode, counts) of cleaned files that have a pincode and a Month column.

    Month is the label as written.
    """
    names = F.col("header_fields")
    head = csv.headers(all_lines).where(F.array_contains(names, "pincode") & F.array_contains(names, "Month"))
    data = csv.lines_with_headers(all_lines, head.select("file_path", "header_fields"))
    return data.where(F.size("fields") <= F.size("header_fields")).select(
        feed_of_kind().alias("feed"),
        F.nullif(csv.value_under("Month"), F.lit(files.NULL_MARKER)).alias("Month"),
        *[csv.value_under(c).alias(c) for c in ["pincode", *COUNT_COLUMNS]],
    ).where(F.col("feed").isNotNull())


def score_cleaned_lines(spark: SparkSession, cleaned_lines: DataFrame, source: str) -> DataFrame:
    """Scores lines of cleaned files (UTF-8, under `cleaned/<kind>/`), writing the scores and the files left out."""
    text = F.make_valid_utf8(F.col("line").cast("string"))
    decoded = csv.decoded_lines(cleaned_lines, text, folder="cleaned")
    all_lines = stored_lines(spark, decoded, source_path(spark, source, "cleaned_scores", "lines"))
    names = F.col("header_fields")
    missing = F.filter(F.array(F.lit("pincode"), F.lit("Month")), lambda c: ~F.array_contains(names, c))
    left_out = csv.headers(all_lines).select("file_path", missing.alias("missing_columns")).where(F.size("missing_columns") > 0)
    path = source_path(spark, source, "cleaned_scores", "left_out")
    log.info("%d cleaned files left out; listed in %s", files.write_table(left_out, path), path)
    scores = score_ops.score_scored_rows(feed_ops.flagged_scored_rows(rows_of_cleaned_files(all_lines)))
    scores_path = source_path(spark, source, "cleaned_scores", "scores")
    save_scores(scores, scores_path)
    return files.read_scores_json(spark, scores_path, multi_line=False)


def score_cleaned_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole scoring job on feed files cleaned earlier, which carry a month label in place of the date."""
    return score_cleaned_lines(spark, read_table(spark, tables_dir, "cleaned_csv_lines"), tables_dir)


def score_cleaned_folder(spark: SparkSession, root: str) -> DataFrame:
    """The same job over a folder tree of cleaned CSV files (`.../cleaned/<feed>/...`)."""
    return score_cleaned_lines(spark, csv.read_delivered_files(spark, root), root)
