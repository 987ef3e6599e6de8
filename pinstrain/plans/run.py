"""The end-to-end gap analysis: cleaning, geo master, scoring, reports and map layers.

Every output is written with overwrite, and later steps read earlier
outputs back from storage instead of recomputing them, which also cuts the
lineage between stages. A run stopped anywhere and started again rewrites
each output whole, so the outputs always hold exactly one run's rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pinstrain.operators import feeds as feed_ops
from pinstrain.operators import reports as report_ops
from pinstrain.operators import spatial
from pinstrain.operators.directory import build_geo_master as geo_of
from pinstrain.plans.feeds import write_cleaned_feeds
from pinstrain.plans.maps import map_edges
from pinstrain.plans.reports import PRIORITY_SCHEMA, write_priority_report
from pinstrain.plans.scoring import score_and_save
from pinstrain.session import source_path
from pinstrain.sources import files
from pinstrain.sources.tables import read_feeds, read_post_offices

log = logging.getLogger(__name__)


def run_gap_analysis(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Runs every stage over the tables in `tables_dir`, writing under `out_dir`.

    Returns one row per output: output name and rows written.
    """
    written: dict[str, int] = {}
    rows = feed_ops.tag_feeds(read_feeds(spark, tables_dir))

    written["clean_feed"] = write_cleaned_feeds(feed_ops.clean_feed(rows), f"{out_dir}/clean_feed")

    directory = read_post_offices(spark, tables_dir)
    written["geo_master"] = files.write_table(geo_of(directory), f"{out_dir}/geo_master")
    geo = spark.read.parquet(f"{out_dir}/geo_master")

    scores = score_and_save(spark, rows, out_dir)
    written["scores"] = scores.count()
    loads = spark.read.parquet(f"{out_dir}/monthly_load")

    matched = report_ops.require_matches(report_ops.attach_geography(scores, geo))
    files.write_table(report_ops.criticality_index(matched), f"{out_dir}/indexed")
    indexed = spark.read.parquet(f"{out_dir}/indexed")
    write_priority_report(indexed, f"{out_dir}/priority_report")
    written["priority_report"] = files.read_csv_table(spark, f"{out_dir}/priority_report", PRIORITY_SCHEMA, multi_line=True).count()
    written["severity_distribution"] = files.write_table(
        report_ops.severity_distribution(indexed), f"{out_dir}/severity_distribution"
    )
    written["top_states"] = files.write_table(report_ops.top_states(indexed), f"{out_dir}/top_states")
    written["top_districts"] = files.write_table(report_ops.top_districts(indexed), f"{out_dir}/top_districts")

    inside = spatial.points_in_boundary(geo, map_edges(spark, tables_dir))
    written["map_markers"] = files.write_table(spatial.map_markers(indexed, inside), f"{out_dir}/map_markers")
    markers = spark.read.parquet(f"{out_dir}/map_markers")
    written["heat_grid"] = files.write_table(spatial.heat_grid(markers), f"{out_dir}/heat_grid")

    metrics = report_ops.run_metrics(directory, geo, scores, loads, indexed)
    written["run_metrics"] = files.write_table(metrics, f"{out_dir}/run_metrics")

    summary = spark.createDataFrame(list(written.items()), "output string, rows bigint")
    files.write_table(summary.coalesce(1), f"{out_dir}/run_summary")
    log.info("gap analysis written to %s: %s", out_dir, written)
    return spark.read.parquet(f"{out_dir}/run_summary")


def gap_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole analysis with outputs under the session's output folder."""
    return run_gap_analysis(spark, tables_dir, source_path(spark, tables_dir, "gap_analysis"))
