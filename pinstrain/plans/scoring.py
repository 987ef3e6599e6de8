"""Scoring jobs over the feed tables in a folder: `fn(spark, tables_dir) -> DataFrame`."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinstrain.functions.bands import service_tier as tier_of
from pinstrain.functions.bands import severity_band as band_of
from pinstrain.operators import feeds as feed_ops
from pinstrain.operators import scoring as ops
from pinstrain.operators.ranking import with_position
from pinstrain.session import source_path
from pinstrain.sources import files
from pinstrain.sources.tables import read_feeds

log = logging.getLogger(__name__)


def feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three feed tables as one tagged table of raw rows."""
    return feed_ops.tag_feeds(read_feeds(spark, tables_dir))


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with keys and scores, unusable rows flagged by txn_count 0."""
    return feed_ops.flagged_scored_rows(feed_rows(spark, tables_dir))


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, pincode and month name: summed row score and row count."""
    return ops.monthly_totals(scored(spark, tables_dir))


def combine_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feeds' monthly scores and row counts side by side per pincode and month."""
    return ops.combine_feeds(scored(spark, tables_dir))


def total_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nt, the scored rows of all feeds, per pincode and month."""
    return ops.total_row_count(ops.combine_feeds(scored(spark, tables_dir))).select("pincode", "Month", "Nt")


def damped_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The blended monthly load damped by the month's row count."""
    loads = ops.damped_load(ops.total_row_count(ops.combine_feeds(scored(spark, tables_dir))))
    return loads.select("pincode", "Month", "Et", "Bt", "Dt", "Nt", "raw_load_t")


def month_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly load with its recency weight applied."""
    loads = ops.loads_from_scored(scored(spark, tables_dir))
    return loads.select("pincode", "Month", "raw_load_t", "Wt", "weighted_load")


def recency_weighted_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EMA_i, the recency-weighted load of each pincode."""
    return ops.recency_weighted_load(ops.loads_from_scored(scored(spark, tables_dir)))


def zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EMA_i standardised against all scored pincodes."""
    return ops.score_scored_rows(scored(spark, tables_dir))


def compute_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """pincode, EMA_i, z_score over the whole feed tables (lazy)."""
    return ops.score_feeds(read_feeds(spark, tables_dir))


def save_scores(scores: DataFrame, path: str) -> int:
    """Writes scores as JSON Lines, z descending then pincode, at full precision."""
    rows = files.write_scores_lines(scores, path, ops.ranked_order())
    log.info("scored %d pincodes into %s", rows, path)
    return rows


def score_and_save(spark: SparkSession, rows: DataFrame, base: str) -> DataFrame:
    """Scores tagged feed rows, writing the monthly loads, the ordered scores and the run figures.

    The (pincode, Month) loads are written first and read back, so the
    per-pincode sums, the statistics and the figures all start from storage.
    Returns the scores read back.
    """
    files.write_table(ops.loads_from_scored(feed_ops.flagged_scored_rows(rows)), f"{base}/monthly_load")
    loads = spark.read.parquet(f"{base}/monthly_load")
    scores = ops.zscore(ops.recency_weighted_load(loads)).select("pincode", "EMA_i", "z_score")
    scored_count = save_scores(scores, f"{base}/scores")
    figures = loads.agg(F.coalesce(F.max("Nt"), F.lit(0)).cast("long").alias("max_nt")).select(
        F.lit(scored_count).cast("long").alias("pincodes_scored"), "max_nt"
    )
    files.write_table(figures, f"{base}/score_figures")
    log.info("score figures: %s", spark.read.parquet(f"{base}/score_figures").first().asDict())
    return files.read_scores_json(spark, f"{base}/scores", multi_line=False)


def score_pincodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole scoring job: writes loads, ordered scores and figures; returns the scores read back."""
    return score_and_save(spark, feed_rows(spark, tables_dir), source_path(spark, tables_dir, "scoring"))


def rank_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored pincode with its 1-based rank by z descending (nine decimals), then pincode."""
    return with_position(compute_scores(spark, tables_dir), ops.ranked_order(), "rank").select(
        "rank", "pincode", "EMA_i", "z_score"
    )


def severity_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored pincode with its severity band."""
    return compute_scores(spark, tables_dir).select("pincode", "z_score", band_of("z_score").alias("severity"))


def service_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored pincode with its map styling: radius, opacity, colour and label."""
    return compute_scores(spark, tables_dir).select("pincode", "z_score", tier_of("z_score").alias("t")).select(
        "pincode", "z_score", "t.radius", "t.opacity", "t.color", "t.label"
    )


def write_scores_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the scores file in rank order and returns its records with the line number they have in it."""
    path = source_path(spark, tables_dir, "scores_json")
    save_scores(compute_scores(spark, tables_dir), path)
    return files.read_scores_lines(spark, path, source_path(spark, tables_dir, "scores_json_lines"))


def scan_scores_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores written as a JSON array and as JSON Lines, each read back, tagged by form."""
    scores = compute_scores(spark, tables_dir)
    array_path = source_path(spark, tables_dir, "scores_array")
    lines_path = source_path(spark, tables_dir, "scores_lines")
    files.write_scores_array(scores, array_path, ops.ranked_order(), pincode_as_number=True)
    files.write_scores_lines(scores, lines_path, ops.ranked_order())
    array = files.read_scores_json(spark, array_path, multi_line=True)
    lines = files.read_scores_json(spark, lines_path, multi_line=False)
    return array.select(F.lit("array").alias("form"), "*").unionByName(lines.select(F.lit("lines").alias("form"), "*"))


def pincode_feed_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pincode, the share of enrolment, biometric and demographic activity in its load EMA_i."""
    return ops.feed_mix(ops.loads_from_scored(scored(spark, tables_dir)))
