"""Approximate summaries of feed activity with mergeable sketches.

- Distinct pincodes per state: an HLL sketch per (partition, state), merged
  across partitions; the shuffle carries sketches, never pincodes. The
  sketch is exact for small counts.
- Quantiles of EMA_i: `percentile_approx` (a mergeable quantile summary)
  over the per-pincode loads.
- Hot pincodes: exact per-(feed, pincode) row counts with map-side partial
  aggregation; the pincode domain is at most a million codes, so this is
  smaller than any sketch that could meet the same guarantee per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinstrain.functions.text import canonical_state
from pinstrain.operators import feeds as feed_ops
from pinstrain.plans.scoring import compute_scores, feed_rows

QUANTILES = [0.5, 0.9, 0.99, 0.999]
QUANTILE_ACCURACY = 100_000
HLL_LG_K = 14
HOT_SHARE = 0.01


def approx_hot_pincodes(spark: SparkSession, tables_dir: str, share: float = HOT_SHARE) -> DataFrame:
    """Per feed, pincodes holding more than `share` of the feed's scored rows."""
    scored = feed_ops.flagged_scored_rows(feed_rows(spark, tables_dir))
    per_key = scored.groupBy("feed", "pincode").agg(F.sum("txn_count").alias("rows_estimate"))
    totals = per_key.groupBy("feed").agg(F.sum("rows_estimate").alias("_n"))
    joined = per_key.join(F.broadcast(totals), "feed")  # one row per feed
    hot = joined.where(F.col("rows_estimate") > F.col("_n") * share)
    return hot.select(
        "feed", "pincode", "rows_estimate", (F.col("rows_estimate") / F.col("_n")).alias("share_estimate")
    )


def approx_ema_quantiles(spark: SparkSession, tables_dir: str, quantiles: list[float] = QUANTILES) -> DataFrame:
    """Approximate quantiles of EMA_i over all scored pincodes, one row per q."""
    scores = compute_scores(spark, tables_dir)
    qs = F.array(*[F.lit(q) for q in quantiles])
    summary = scores.agg(F.percentile_approx("EMA_i", qs, QUANTILE_ACCURACY).alias("_v"))
    pairs = F.arrays_zip(qs.alias("q"), F.col("_v").alias("EMA_i_estimate"))
    return summary.select(F.explode(pairs).alias("p")).select("p.q", "p.EMA_i_estimate")


def approx_distinct_pincodes_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct valid pincodes per canonical state across the feeds.

    One sketch per raw state text (cheap per row: no name normalisation),
    then the raw texts are canonicalised once each and their sketches merged.
    """
    keyed = feed_ops.with_row_keys(feed_rows(spark, tables_dir)).where(F.col("pincode_valid"))
    # Repeats collapse in a plain hash aggregate first, so the sketch
    # aggregate sees each (raw state, pincode) once.
    pairs = keyed.select(F.col("state").alias("raw_state"), "pincode_clean").distinct()
    per_raw = pairs.groupBy("raw_state").agg(F.hll_sketch_agg("pincode_clean", HLL_LG_K).alias("_sketch"))
    canonical = per_raw.select(canonical_state("raw_state").alias("state"), "_sketch").where(F.col("state").isNotNull())
    merged = canonical.groupBy("state").agg(F.hll_union_agg("_sketch").alias("_sketch"))
    return merged.select("state", F.hll_sketch_estimate("_sketch").cast("long").alias("pincodes_estimate"))


def distinct_pincodes_by_state_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact counterpart of `approx_distinct_pincodes_by_state`, for checking the estimate."""
    keyed = feed_ops.with_row_keys(feed_rows(spark, tables_dir))
    usable = keyed.where(F.col("pincode_valid")).select(
        canonical_state("state").alias("state"), F.col("pincode_clean")
    ).where(F.col("state").isNotNull())
    return usable.groupBy("state").agg(F.count_distinct("pincode_clean").alias("pincodes"))
