"""Jobs over delivery history: deduplicated store, weekly as-of scores, baseline, band changes."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinstrain.operators import history as ops
from pinstrain.operators import scoring as score_ops
from pinstrain.operators.deliveries import latest_scored_rows, merge_deliveries
from pinstrain.operators.feeds import flagged_scored_rows
from pinstrain.plans.scoring import feed_rows
from pinstrain.session import output_path, source_path, path_exists
from pinstrain.sources import files
from pinstrain.sources.tables import read_table

log = logging.getLogger(__name__)


def upsert_feed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges every delivery of the feed tables into the stored feed table and returns the store.

    Each merge writes a new version folder from the latest stored version
    plus the deliveries, so a stopped merge never leaves a half-written
    store, and merging the same deliveries again changes nothing.
    """
    source = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    base = output_path(spark, "feed_store", source)  # one store per source folder
    version, stored = 0, None
    while path_exists(spark, f"{base}/v{version + 1}/_SUCCESS"):
        version += 1
    if version:
        stored = spark.read.parquet(f"{base}/v{version}")
    store = merge_deliveries(stored, feed_rows(spark, tables_dir))
    files.write_table(store, f"{base}/v{version + 1}")
    return spark.read.parquet(f"{base}/v{version + 1}")


def score_pincodes_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores over the store, so each (feed, source_file, row_no) counts once."""
    return score_ops.score_scored_rows(latest_scored_rows(feed_rows(spark, tables_dir)))


def scores_as_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores as they stood after each weekly delivery cut-off."""
    return ops.scores_as_of_week(feed_rows(spark, tables_dir))


def severity_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pincode's band before the baseline cut-off and over all rows, and whether it changed."""
    sums = ops.sums_around(feed_rows(spark, tables_dir), ops.BASELINE_CUTOFF).checkpoint()
    return ops.severity_transitions(score_ops.zscore(ops.early_loads(sums)), score_ops.zscore(ops.all_loads(sums)))


def standardize_against_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits the scaler on rows received before the baseline cut-off, stores it, scores current loads."""
    sums = ops.sums_around(feed_rows(spark, tables_dir), ops.BASELINE_CUTOFF).checkpoint()
    scaler_path = source_path(spark, tables_dir, "baseline_scaler")
    files.write_table(ops.fit_scaler(ops.early_loads(sums), ops.BASELINE_CUTOFF), scaler_path)
    return ops.standardize_against(ops.all_loads(sums), spark.read.parquet(scaler_path))


def standardize_with_stored_scaler(spark: SparkSession, tables_dir: str, scaler_path: str) -> DataFrame:
    """Current loads scored with a scaler that an earlier run stored at `scaler_path`, without fitting it again."""
    current = score_ops.recency_weighted_load(score_ops.loads_from_scored(flagged_scored_rows(feed_rows(spark, tables_dir))))
    return ops.standardize_against(current, spark.read.parquet(scaler_path))


def latest_scaler(fits: DataFrame) -> DataFrame:
    """The latest stored fit with a finite mean and deviation, as one row (fit_id, mean, sd); raises ValueError if there is none."""
    finite = F.abs(F.col("mean_load") + F.col("sd_load")) < float("inf")
    usable = fits.where(finite & ~F.isnan("mean_load") & ~F.isnan("sd_load"))
    latest = usable.orderBy(F.col("fitted_at").desc(), F.col("fit_id").desc()).limit(1)
    scaler = latest.select("fit_id", F.col("mean_load").alias("mean"), F.col("sd_load").alias("sd"))
    if scaler.isEmpty():
        raise ValueError("no stored scaler has a finite mean and deviation")
    return scaler


def apply_baseline_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current loads scored with the latest usable scaler of earlier runs, which stays as it is."""
    scaler = latest_scaler(read_table(spark, tables_dir, "scaler_fits"))
    current = score_ops.recency_weighted_load(score_ops.loads_from_scored(flagged_scored_rows(feed_rows(spark, tables_dir))))
    return ops.standardize_against(current, scaler).withColumn("fit_id", F.lit(scaler.first().fit_id))


def district_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How summed strain per district and state developed from one weekly cut-off to the next."""
    from pinstrain.plans.directory import compute_geo_master

    weekly = ops.weekly_loads(feed_rows(spark, tables_dir))
    return ops.district_weekly_trend(weekly, compute_geo_master(spark, tables_dir))
