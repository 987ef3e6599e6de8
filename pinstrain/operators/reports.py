"""Reports over scores matched to the geo master.

The matched table is bounded by the six-digit pincode domain, whatever the
feed volume. The largest z-score is a scalar subquery; top-k reports run as
distributed top-k (`TakeOrderedAndProject`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinstrain.functions.bands import band_order, round_index, severity_band, tie_value
from pinstrain.operators.ranking import top_k
from pinstrain.settings import HIGH_IMPACT_SEVERITIES, TIE_DECIMALS, TOP_DISTRICTS, TOP_PINCODES, TOP_STATES


class NoMatchError(RuntimeError):
    """No scored pincode is present in the geo master."""


def attach_geography(scores: DataFrame, geo: DataFrame) -> DataFrame:
    """Scores joined to the geo master on pincode text; only pincodes in both.

    Output: pincode, EMA_i, z_score, district, state, latitude, longitude.
    z_score keeps the value computed over all scored pincodes.
    """
    return scores.join(geo, "pincode", "inner").select(
        "pincode", "EMA_i", "z_score", "district", F.col("statename").alias("state"), "latitude", "longitude"
    )


def require_matches(matched: DataFrame) -> DataFrame:
    """Raises `NoMatchError` when the matched table is empty."""
    if matched.isEmpty():
        raise NoMatchError("no scored pincode is present in the geo master")
    return matched


def with_severity(df: DataFrame) -> DataFrame:
    """Adds the severity band of each row's z-score."""
    return df.withColumn("severity", severity_band("z_score"))


def criticality_index(matched: DataFrame) -> DataFrame:
    """Adds Criticality_Index = z_score / max(z_score) * 100 over the matched rows.

    A zero maximum gives null; a negative one is used as it is. The maximum
    is a scalar subquery over the matched rows.
    """
    max_z = matched.agg(F.max("z_score")).scalar()
    index = F.when(max_z != 0, F.col("z_score") / max_z * 100)
    return matched.withColumn("Criticality_Index", index)


def with_rounded_index(indexed: DataFrame) -> DataFrame:
    """Adds the criticality index rounded as the report prints it."""
    return indexed.withColumn("index_rounded", round_index("Criticality_Index"))


def top_pincodes(indexed: DataFrame, k: int = TOP_PINCODES) -> DataFrame:
    """The k pincodes with the highest unrounded index (nulls last, ties by pincode).

    Output: rank, pincode, district, state, severity, Criticality_Index (rounded after ranking).
    """
    order = [tie_value("Criticality_Index", TIE_DECIMALS).desc_nulls_last(), F.col("pincode").asc()]
    ranked = top_k(with_severity(indexed), order, k)
    return ranked.select(
        "rank", "pincode", "district", "state", "severity",
        round_index("Criticality_Index").alias("Criticality_Index"),
    )


def priority_report(indexed: DataFrame, k: int = TOP_PINCODES) -> DataFrame:
    """The printed top-k list: pincode, district, state, severity, rounded index, in rank order."""
    return top_pincodes(indexed, k).orderBy("rank").drop("rank")


def filter_high_impact(matched: DataFrame, severities: list[str] = HIGH_IMPACT_SEVERITIES) -> DataFrame:
    """Matched pincodes in the Extreme and Critical bands."""
    banded = with_severity(matched)
    return banded.where(F.col("severity").isin(severities)).select(
        "pincode", "district", "state", "severity", "z_score"
    )


def severity_distribution(matched: DataFrame) -> DataFrame:
    """Matched pincodes per band that has any, in band order."""
    counts = with_severity(matched).groupBy("severity").agg(F.count(F.lit(1)).alias("pincodes"))
    return counts.select("severity", band_order("severity").alias("band_order"), "pincodes").orderBy("band_order")


def state_impact_counts(matched: DataFrame) -> DataFrame:
    """Extreme and Critical pincodes per non-null geo-master state."""
    high = filter_high_impact(matched).where(F.col("state").isNotNull())
    return high.groupBy("state").agg(F.count(F.lit(1)).alias("pincodes"))


def top_states(matched: DataFrame, k: int = TOP_STATES) -> DataFrame:
    """The k states with most Extreme and Critical pincodes, ties by state."""
    order = [F.col("pincodes").desc(), F.col("state").asc()]
    return top_k(state_impact_counts(matched), order, k).select("rank", "state", "pincodes")


def state_band_counts(matched: DataFrame) -> DataFrame:
    """Matched pincodes per (state, severity); a null state is its own group."""
    return with_severity(matched).groupBy("state", "severity").agg(F.count(F.lit(1)).alias("pincodes"))


def district_rollup(indexed: DataFrame) -> DataFrame:
    """Per (District, State) with both names: summed EMA_i, mean index, matched pincodes."""
    named = indexed.where(F.col("district").isNotNull() & F.col("state").isNotNull())
    return named.groupBy(F.col("district").alias("District"), F.col("state").alias("State")).agg(
        F.sum("EMA_i").alias("Cumulative_EMA_Gap"),
        F.avg("Criticality_Index").alias("Avg_Criticality"),
        F.count(F.lit(1)).alias("Critical_Pincodes_Count"),
    )


def top_districts(indexed: DataFrame, k: int = TOP_DISTRICTS) -> DataFrame:
    """The k (District, State) pairs with the largest summed EMA_i."""
    order = [
        tie_value("Cumulative_EMA_Gap", TIE_DECIMALS).desc(),
        F.col("District").asc(),
        F.col("State").asc(),
    ]
    return top_k(district_rollup(indexed), order, k).select(
        "rank", "District", "State", "Cumulative_EMA_Gap", "Avg_Criticality", "Critical_Pincodes_Count"
    )


def pincode_match_gaps(scores: DataFrame, geo: DataFrame) -> DataFrame:
    """Pincodes in exactly one of scores and geo master, with side and scores."""
    g = geo.select("pincode", F.lit(True).alias("_in_geo"))
    joined = scores.select("pincode", "EMA_i", "z_score", F.lit(True).alias("_in_scores")).join(g, "pincode", "full")
    side = F.when(F.col("_in_geo").isNull(), F.lit("scores_only")).when(
        F.col("_in_scores").isNull(), F.lit("directory_only")
    )
    return joined.select("pincode", side.alias("side"), "EMA_i", "z_score").where(F.col("side").isNotNull())


def run_metrics(directory: DataFrame, geo: DataFrame, scores: DataFrame, loads: DataFrame, matched: DataFrame) -> DataFrame:
    """One row: directory rows in and out, pincodes scored, largest Nt, pincodes matched."""
    return directory.agg(F.count(F.lit(1)).alias("directory_rows_in")).select(
        "directory_rows_in",
        geo.agg(F.count(F.lit(1))).scalar().alias("geo_rows_out"),
        scores.agg(F.count(F.lit(1))).scalar().alias("pincodes_scored"),
        F.coalesce(loads.agg(F.max("Nt")).scalar(), F.lit(0)).cast("long").alias("max_nt"),
        matched.agg(F.count(F.lit(1))).scalar().alias("rows_matched"),
    )
