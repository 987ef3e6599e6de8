"""From scored feed rows to one recency-weighted load and z-score per pincode.

Plan shape: the three feeds are tagged and unioned, then aggregated once per
(pincode, Month) with conditional sums (map-side partial aggregation keeps a
hot pincode cheap), then once per pincode. The whole-table mean and deviation
are one scalar subquery (no join, no unpartitioned window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinstrain.functions.bands import tie_value
from pinstrain.operators.feeds import flagged_scored_rows, tag_feeds
from pinstrain.settings import (
    DAMPING_BASE,
    DAMPING_PER_ROW,
    LOAD_FEED_WEIGHTS,
    MONTH_WEIGHTS,
    SHORT_MONTH_WEIGHTS,
    TIE_DECIMALS,
    UNKNOWN_MONTH_WEIGHT,
    ZERO_SD_RELATIVE,
)

# Per-feed column names of the combined monthly table.
FEED_SCORE_COLUMNS = {"enrolment": ("Et", "Count_E"), "biometric": ("Bt", "Count_B"), "demographic": ("Dt", "Count_D")}


def monthly_totals(scored: DataFrame) -> DataFrame:
    """Per feed, pincode and month name: summed row score and number of rows.

    `scored` holds feed, pincode, Month, score and txn_count (see `scored_rows`).
    """
    totals = scored.groupBy("feed", "pincode", "Month").agg(
        F.sum("score").alias("score"), F.sum("txn_count").cast("long").alias("txn_count")
    )
    return totals.where(F.col("txn_count") > 0)


def combine_feeds(scored: DataFrame) -> DataFrame:
    """The feeds' monthly scores and counts side by side per (pincode, Month), zeros for gaps.

    Accepts scored rows or monthly totals; either way it is one aggregate with
    conditional sums, which replaces two full outer joins.
    """
    return combine_feeds_by(scored, ("pincode", "Month"))


def combine_feeds_by(scored: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per-feed score sums (Et, Bt, Dt) and row counts (Count_E, Count_B, Count_D) per `keys`."""
    aggs = []
    for feed, (score_col, count_col) in FEED_SCORE_COLUMNS.items():
        is_feed = F.col("feed") == feed
        aggs.append(F.coalesce(F.sum(F.when(is_feed, F.col("score"))), F.lit(0.0)).alias(score_col))
        aggs.append(F.coalesce(F.sum(F.when(is_feed, F.col("txn_count"))), F.lit(0)).cast("long").alias(count_col))
    combined = scored.groupBy(*keys).agg(*aggs)
    counted = combined.where(F.col("Count_E") + F.col("Count_B") + F.col("Count_D") > 0)
    return counted.select(*keys, "Et", "Bt", "Dt", "Count_E", "Count_B", "Count_D")


def total_row_count(combined: DataFrame) -> DataFrame:
    """Adds Nt, the scored rows of all feeds for the pincode and month."""
    return combined.withColumn("Nt", F.col("Count_E") + F.col("Count_B") + F.col("Count_D"))


def damped_load(combined: DataFrame, feed_weights: dict[str, float] = LOAD_FEED_WEIGHTS) -> DataFrame:
    """raw_load_t = (1.0 Et + 1.2 Dt + 1.5 Bt) / (3 + Nt / 3), sums finished before dividing."""
    with_nt = combined if "Nt" in combined.columns else total_row_count(combined)
    numerator = (
        F.lit(feed_weights["enrolment"]) * F.col("Et")
        + F.lit(feed_weights["demographic"]) * F.col("Dt")
        + F.lit(feed_weights["biometric"]) * F.col("Bt")
    )
    denominator = F.lit(DAMPING_BASE) + F.col("Nt").cast("double") * F.lit(DAMPING_PER_ROW)
    return with_nt.withColumn("raw_load_t", numerator / denominator)


def month_weight_column(month: str = "Month"):
    """Recency weight of a month name; short names alike, other labels 1."""
    col = F.col(month)
    expr = None
    for name, w in {**MONTH_WEIGHTS, **SHORT_MONTH_WEIGHTS}.items():
        expr = F.when(col == name, F.lit(w)) if expr is None else expr.when(col == name, F.lit(w))
    return expr.otherwise(F.lit(UNKNOWN_MONTH_WEIGHT))


def month_weight(loads: DataFrame) -> DataFrame:
    """Adds Wt and weighted_load = raw_load_t * Wt."""
    return loads.withColumn("Wt", month_weight_column()).withColumn(
        "weighted_load", F.col("raw_load_t") * F.col("Wt")
    )


def recency_weighted_load(weighted: DataFrame, keys: tuple[str, ...] = ("pincode",)) -> DataFrame:
    """EMA_i: the sum of weighted_load over each pincode's months (a weighted sum, not a moving average)."""
    return weighted.groupBy(*keys).agg(F.sum("weighted_load").alias("EMA_i"))


def zscore(loads: DataFrame, value: str = "EMA_i", out: str = "z_score", by: tuple[str, ...] = ()) -> DataFrame:
    """Standardise `value` with the population deviation over all rows (or per `by` group).

    When the deviation is negligible next to the mean every z-score is 0.
    Over the whole table the mean and deviation are one scalar subquery;
    per group they are one row per group, joined back by broadcast.
    """
    stats = loads.groupBy(*by).agg(F.avg(value).alias("_mean"), F.stddev_pop(value).alias("_sd"))
    if not by:
        joined = loads.withColumns({"_mean": stats.select("_mean").scalar(), "_sd": stats.select("_sd").scalar()})
    else:
        joined = loads.join(F.broadcast(stats), list(by))
    return standardize(joined, value, out).drop("_mean", "_sd")


def standardize(df: DataFrame, value: str, out: str, mean: str = "_mean", sd: str = "_sd") -> DataFrame:
    """(value - mean) / sd, or 0 when sd <= 1e-12 * |mean|."""
    usable = F.col(sd) > F.lit(ZERO_SD_RELATIVE) * F.abs(F.col(mean))
    return df.withColumn(out, F.when(usable, (F.col(value) - F.col(mean)) / F.col(sd)).otherwise(F.lit(0.0)))


def loads_from_scored(scored: DataFrame) -> DataFrame:
    """(pincode, Month) table with Et, Bt, Dt, counts, Nt, raw_load_t, Wt and weighted_load."""
    return month_weight(damped_load(total_row_count(combine_feeds(scored))))


def score_scored_rows(scored: DataFrame) -> DataFrame:
    """pincode, EMA_i and z_score from scored rows (flagged or filtered) or monthly totals."""
    ema = recency_weighted_load(loads_from_scored(scored))
    return zscore(ema).select("pincode", "EMA_i", "z_score")


def score_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Whole scoring: the three raw feeds to one EMA_i and z-score per pincode."""
    return score_scored_rows(flagged_scored_rows(tag_feeds(feeds)))


def feed_mix(loads: DataFrame, feed_weights: dict[str, float] = LOAD_FEED_WEIGHTS) -> DataFrame:
    """Per pincode: EMA_i and the share of it each feed contributes.

    A feed's contribution is its weighted score in the damped, month-weighted
    load, summed over the pincode's months; the three shares add up to 1
    (null when EMA_i is 0). `loads` comes from `loads_from_scored`.
    """
    scale = F.col("Wt") / (F.lit(DAMPING_BASE) + F.col("Nt").cast("double") * F.lit(DAMPING_PER_ROW))
    parts = {
        "enrolment": F.lit(feed_weights["enrolment"]) * F.col("Et"),
        "biometric": F.lit(feed_weights["biometric"]) * F.col("Bt"),
        "demographic": F.lit(feed_weights["demographic"]) * F.col("Dt"),
    }
    sums = loads.groupBy("pincode").agg(
        F.sum("weighted_load").alias("EMA_i"), *[F.sum(part * scale).alias(f"_{feed}") for feed, part in parts.items()]
    )
    total = sum((F.col(f"_{feed}") for feed in parts), F.lit(0.0))
    return sums.select(
        "pincode", "EMA_i", *[F.when(total != 0, F.col(f"_{feed}") / total).alias(f"{feed}_share") for feed in parts]
    )


def ranked_order():
    """Order of saved and ranked scores: z descending compared at nine decimals, ties by pincode."""
    return [tie_value("z_score", TIE_DECIMALS).desc(), F.col("pincode").asc()]
