"""Scores over time: as of each weekly cut-off, against a baseline, and band changes.

Weekly as-of scores do not copy rows to every later cut-off. Rows are first
reduced to increments per (pincode, Month, week); a running sum per
(pincode, Month) over its weeks (at most one row per week, so windows stay
small even for a hot pincode) gives the totals at each week where they
change, and each total is spread over the weeks until its next change.
Damping, weighting and the per-week z-score then run on those totals.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinstrain.functions.bands import severity_band
from pinstrain.functions.dates import utc_instant
from pinstrain.operators import scoring as ops
from pinstrain.operators.feeds import flagged_scored_rows, row_score, with_row_keys
from pinstrain.settings import ZERO_SD_RELATIVE

WEEK_SECONDS = 7 * 86400
MEASURES = [column for pair in ops.FEED_SCORE_COLUMNS.values() for column in pair]
FIRST_CUTOFF = datetime(2025, 1, 8, tzinfo=timezone.utc)
LAST_CUTOFF = datetime(2026, 3, 4, tzinfo=timezone.utc)
BASELINE_CUTOFF = datetime(2025, 10, 1, tzinfo=timezone.utc)


def weekly_cutoffs(first: datetime = FIRST_CUTOFF, last: datetime = LAST_CUTOFF) -> list[datetime]:
    """The weekly cut-off instants from `first` to `last`, one week apart."""
    out, t = [], first
    while t <= last:
        out.append(t)
        t += timedelta(days=7)
    return out


def sums_around(rows: DataFrame, cutoff: datetime) -> DataFrame:
    """Per-feed score sums and row counts per pincode, month and `early` (received strictly before `cutoff`).

    Bounded by the pincode domain; the loads before the cut-off and over all
    rows both follow from it, so the feeds are read once.
    """
    flagged = rows.withColumn("early", F.coalesce(F.col("received_at") < utc_instant(cutoff), F.lit(False)))
    return ops.combine_feeds_by(flagged_scored_rows(flagged, keep=("early",)), ("pincode", "Month", "early"))


def _loads(combined: DataFrame) -> DataFrame:
    return ops.recency_weighted_load(ops.month_weight(ops.damped_load(ops.total_row_count(combined))))


def early_loads(sums: DataFrame) -> DataFrame:
    """pincode and EMA_i over the rows before the cut-off of `sums_around`."""
    return _loads(sums.where("early"))


def all_loads(sums: DataFrame) -> DataFrame:
    """pincode and EMA_i over all rows of `sums_around`."""
    return _loads(sums.groupBy("pincode", "Month").agg(*[F.sum(m).alias(m) for m in MEASURES]))


def weekly_loads(rows: DataFrame, first: datetime = FIRST_CUTOFF, last: datetime = LAST_CUTOFF) -> DataFrame:
    """as_of, pincode, EMA_i: loads over rows received before each weekly cut-off."""
    n_cutoffs = len(weekly_cutoffs(first, last))
    start = int(first.timestamp())
    secs = F.unix_seconds("received_at")
    # Index of the first cut-off the row is strictly before.
    week = F.when(secs < start, F.lit(0)).otherwise(F.floor((secs - start) / WEEK_SECONDS).cast("int") + 1)
    # Rows after the last cut-off count nowhere; the plain column predicate
    # reaches the scan. Unusable rows stay in with count 0 and drop out after
    # the aggregate, so dates and pincodes are parsed once per row.
    last_cutoff = F.timestamp_seconds(F.lit(start + (n_cutoffs - 1) * WEEK_SECONDS))
    keyed = with_row_keys(rows.where(F.col("received_at") < last_cutoff))
    ok = F.col("pincode_valid") & F.col("Month").isNotNull()
    usable = keyed.select(
        "feed", F.col("pincode_clean").alias("pincode"), "Month",
        F.when(ok, row_score()).otherwise(F.lit(0.0)).alias("score"),
        ok.cast("long").alias("txn_count"), week.alias("week"),
    )
    increments = ops.combine_feeds_by(usable, ("pincode", "Month", "week"))
    by_key = Window.partitionBy("pincode", "Month").orderBy("week")
    running = increments.select(
        "pincode", "Month", "week",
        *[F.sum(m).over(by_key.rowsBetween(Window.unboundedPreceding, 0)).alias(m) for m in MEASURES],
        F.coalesce(F.lead("week").over(by_key), F.lit(n_cutoffs)).alias("_next"),
    )
    spread = running.withColumn("week", F.explode(F.sequence("week", F.col("_next") - 1))).drop("_next")
    weighted = ops.month_weight(ops.damped_load(ops.total_row_count(spread)))
    ema = ops.recency_weighted_load(weighted, ("week", "pincode"))
    as_of = F.timestamp_seconds(F.lit(start) + F.col("week") * F.lit(WEEK_SECONDS))
    return ema.select(as_of.alias("as_of"), "pincode", "EMA_i")


def scores_as_of_week(rows: DataFrame, first: datetime = FIRST_CUTOFF, last: datetime = LAST_CUTOFF) -> DataFrame:
    """as_of, pincode, EMA_i, z_score: scores over rows received before each weekly cut-off."""
    scored = ops.zscore(weekly_loads(rows, first, last), by=("as_of",))
    return scored.select("as_of", "pincode", "EMA_i", "z_score")


def standardize_against(current: DataFrame, scaler: DataFrame) -> DataFrame:
    """z_baseline of current EMA_i with a fitted one-row scaler (mean, sd)."""
    mean, sd = scaler.select("mean").scalar(), scaler.select("sd").scalar()
    usable = sd > F.lit(ZERO_SD_RELATIVE) * F.abs(mean)
    z = F.when(usable, (F.col("EMA_i") - mean) / sd).otherwise(F.lit(0.0))
    return current.select("pincode", "EMA_i", z.alias("z_baseline"))


def fit_scaler(baseline_ema: DataFrame, cutoff: datetime) -> DataFrame:
    """One row: the baseline cut-off, mean and population deviation of EMA_i, pincodes."""
    return baseline_ema.agg(
        F.avg("EMA_i").alias("mean"), F.stddev_pop("EMA_i").alias("sd"), F.count(F.lit(1)).alias("pincodes")
    ).select(utc_instant(cutoff).alias("cutoff"), "mean", "sd", "pincodes")


def severity_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per pincode scored in either: z and severity before and after, and whether the band changed."""
    b = before.select("pincode", F.col("z_score").alias("z_before"))
    a = after.select("pincode", F.col("z_score").alias("z_after"))
    joined = b.join(a, "pincode", "full")
    sb = F.when(F.col("z_before").isNotNull(), severity_band("z_before"))
    sa = F.when(F.col("z_after").isNotNull(), severity_band("z_after"))
    return joined.select(
        "pincode", "z_before", "z_after", sb.alias("severity_before"), sa.alias("severity_after"),
        (~F.equal_null(sb, sa)).alias("changed"),
    )


def district_weekly_trend(weekly: DataFrame, geo: DataFrame) -> DataFrame:
    """Summed EMA_i of matched pincodes per (District, State) at each cut-off, with the weekly change.

    `weekly` comes from `weekly_loads`; `geo` is the geo master.
    The lag window is partitioned by district and state, so each window
    holds one row per cut-off at most.
    """
    named = geo.where(F.col("district").isNotNull() & F.col("statename").isNotNull()).select(
        "pincode", F.col("district").alias("District"), F.col("statename").alias("State")
    )
    per_week = weekly.join(named, "pincode").groupBy("District", "State", "as_of").agg(
        F.sum("EMA_i").alias("Cumulative_EMA_Gap"), F.count(F.lit(1)).alias("pincodes")
    )
    by_district = Window.partitionBy("District", "State").orderBy("as_of")
    change = F.col("Cumulative_EMA_Gap") - F.lag("Cumulative_EMA_Gap").over(by_district)
    return per_week.select("District", "State", "as_of", "Cumulative_EMA_Gap", change.alias("change"), "pincodes")
