"""Planning jobs over matched pincodes: strain by region and zone, places for mobile camps, and help from nearby."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinstrain.functions.bands import severity_band, tie_value
from pinstrain.operators import camps, spatial
from pinstrain.operators.relief import nearest_helpers
from pinstrain.operators.zones import zones_of_points
from pinstrain.plans.reports import matched
from pinstrain.session import source_path
from pinstrain.settings import BANDS, HIGH_IMPACT_SEVERITIES, TIE_DECIMALS
from pinstrain.sources import files
from pinstrain.sources.boundary import boundary_problems, scan_boundary
from pinstrain.sources.tables import read_table

log = logging.getLogger(__name__)


def strain_by_region(regions: DataFrame, inside: DataFrame, pincodes: DataFrame) -> DataFrame:
    """Per region (region_id, name): pincodes inside, how many are high impact, summed load and the worst one."""
    worst_first = F.struct((-tie_value("z_score", TIE_DECIMALS)).alias("z"), "pincode")
    per_region = inside.join(pincodes, "pincode").groupBy(F.col("boundary_id").alias("region_id")).agg(
        F.count(F.lit(1)).alias("pincodes"),
        F.count_if(severity_band("z_score").isin(HIGH_IMPACT_SEVERITIES)).alias("high_impact"),
        F.sum("EMA_i").alias("total_EMA"),
        F.min(worst_first)["pincode"].alias("worst_pincode"),
    )
    return regions.select("region_id", "name").join(per_region, "region_id", "left").fillna(
        0, ["pincodes", "high_impact", "total_EMA"]
    )


def region_strain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strained pincodes inside each region outline; unusable outlines and pincodes in no region are reported."""
    regions = read_table(spark, tables_dir, "region_boundaries")
    problems_path = source_path(spark, tables_dir, "region_strain", "unusable_outlines")
    unusable = files.write_table(boundary_problems(regions, id_col="region_id"), problems_path)
    problems = spark.read.parquet(problems_path).withColumnRenamed("boundary_id", "region_id")

    pincodes = matched(spark, tables_dir)
    inside = spatial.points_in_boundary(pincodes, scan_boundary(regions, id_col="region_id")).checkpoint()
    outside_path = source_path(spark, tables_dir, "region_strain", "pincodes_in_no_region")
    outside = files.write_table(pincodes.join(inside, "pincode", "left_anti"), outside_path)
    log.info("%d pincodes lie in no region, %d outlines are unusable", outside, unusable)
    return strain_by_region(regions.join(problems, "region_id", "left_anti"), inside, pincodes)


def place_service_camps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to twenty pincodes for mobile camps, each reaching the most strain not yet reached."""
    sites = matched(spark, tables_dir)
    demand = sites.where(severity_band("z_score").isin(HIGH_IMPACT_SEVERITIES))
    path = source_path(spark, tables_dir, "service_camps", "reachable_demand")
    files.write_table(camps.reachable_demand(sites, demand), path)
    return camps.place_camps(spark.read.parquet(path))


def strained_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strained pincodes (band High and above) in zones of points that lie close together, one row per pincode."""
    return zones_of_points(matched(spark, tables_dir).where(severity_band("z_score") != BANDS[-1].severity))


def relief_pincodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every high-impact pincode, the three nearest well served ones, which can take people in or lend staff."""
    pincodes, band = matched(spark, tables_dir), severity_band("z_score")
    return nearest_helpers(pincodes.where(band.isin(HIGH_IMPACT_SEVERITIES)), pincodes.where(band == BANDS[-1].severity))
