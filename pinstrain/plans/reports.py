"""Report jobs over scores matched to the geo master: `fn(spark, tables_dir) -> DataFrame`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinstrain.operators import reports as ops
from pinstrain.operators.numbering import place_by_numbering
from pinstrain.operators.scoring import loads_from_scored
from pinstrain.plans.directory import compute_geo_master
from pinstrain.plans.scoring import compute_scores, scored
from pinstrain.session import source_path
from pinstrain.sources import files
from pinstrain.sources.tables import read_post_offices


def scores_and_geo(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Scores and geo master, each checkpointed so that reports start from stored rows.

    Both are bounded by the pincode domain; the checkpoint cuts the lineage
    back to the feed tables, so the report's own subqueries and joins never
    recompute the scoring.
    """
    return compute_scores(spark, tables_dir).checkpoint(), compute_geo_master(spark, tables_dir).checkpoint()


def matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores joined to the geo master (fails at use when nothing matches)."""
    return ops.attach_geography(*scores_and_geo(spark, tables_dir))


def indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pincodes with their criticality index."""
    return ops.criticality_index(matched(spark, tables_dir))


def attach_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores joined to the geo master; fails when no pincode matches."""
    return ops.require_matches(matched(spark, tables_dir))


def criticality_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each matched pincode's z-score as a percentage of the largest matched z-score."""
    return indexed(spark, tables_dir).select("pincode", "z_score", "Criticality_Index")


def round_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The criticality index with its two-decimal printed form."""
    return ops.with_rounded_index(indexed(spark, tables_dir)).select("pincode", "Criticality_Index", "index_rounded")


def top_pincodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200 matched pincodes with the highest criticality index, ranked."""
    return ops.top_pincodes(indexed(spark, tables_dir))


def write_priority_report(indexed_table: DataFrame, path: str) -> None:
    """The top-200 list as one CSV file with header, in rank order."""
    files.write_csv_table(ops.priority_report(indexed_table), path, single_file=True)


def write_summaries(indexed_table: DataFrame, base: str) -> dict[str, int]:
    """Severity distribution, top states and top districts beside the priority report."""
    return {
        "severity_distribution": files.write_table(ops.severity_distribution(indexed_table), f"{base}/severity_distribution"),
        "top_states": files.write_table(ops.top_states(indexed_table), f"{base}/top_states"),
        "top_districts": files.write_table(ops.top_districts(indexed_table), f"{base}/top_districts"),
    }


def priority_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole report job: writes the priority CSV and its three summaries; returns the report.

    The indexed table is written once and every report branches from it.
    """
    base = source_path(spark, tables_dir, "reports")
    files.write_table(indexed(spark, tables_dir), f"{base}/indexed")
    table = ops.require_matches(spark.read.parquet(f"{base}/indexed"))
    write_priority_report(table, f"{base}/priority_report")
    write_summaries(table, base)
    return files.read_csv_table(spark, f"{base}/priority_report", PRIORITY_SCHEMA, multi_line=True)


PRIORITY_SCHEMA = "pincode string, district string, state string, severity string, Criticality_Index double"


def filter_high_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pincodes in the Extreme and Critical bands."""
    return ops.filter_high_impact(matched(spark, tables_dir))


def severity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pincodes per severity band, in band order."""
    return ops.severity_distribution(matched(spark, tables_dir))


def state_impact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extreme and Critical pincodes per directory state."""
    return ops.state_impact_counts(matched(spark, tables_dir))


def top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten states with the most Extreme and Critical pincodes."""
    return ops.top_states(matched(spark, tables_dir))


def state_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pincodes per directory state and severity band."""
    return ops.state_band_counts(matched(spark, tables_dir))


def district_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district and state: summed load, mean index and matched pincodes."""
    return ops.district_rollup(indexed(spark, tables_dir))


def top_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen district and state pairs with the largest summed load."""
    return ops.top_districts(indexed(spark, tables_dir))


def pincode_match_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pincodes that are only scored or only in the geo master."""
    return ops.pincode_match_gaps(*scores_and_geo(spark, tables_dir))


def locate_unmatched_pincodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored pincodes that the geo master lacks, each with the place of the closest pincode in the numbering."""
    scores, geo = scores_and_geo(spark, tables_dir)
    unmatched = scores.join(geo, "pincode", "left_anti").select("pincode", "EMA_i", "z_score")
    return place_by_numbering(unmatched, geo.withColumnRenamed("statename", "state"), ["district", "state", "latitude", "longitude"])


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of run figures: directory rows in and out, pincodes scored, largest Nt, matches."""
    loads = loads_from_scored(scored(spark, tables_dir)).checkpoint()
    scores, geo = scores_and_geo(spark, tables_dir)
    return ops.run_metrics(read_post_offices(spark, tables_dir), geo, scores, loads, ops.attach_geography(scores, geo))

