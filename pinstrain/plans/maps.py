"""Map jobs: boundary edges, containment, markers and heat grid: `fn(spark, tables_dir) -> DataFrame`."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinstrain.operators import spatial
from pinstrain.operators.hotspots import hotspots
from pinstrain.operators.reports import attach_geography
from pinstrain.plans.directory import compute_geo_master
from pinstrain.plans.reports import scores_and_geo
from pinstrain.session import source_path
from pinstrain.settings import MAP_BOUNDARY_ID
from pinstrain.sources import files
from pinstrain.sources.boundary import boundary_problems
from pinstrain.sources.boundary import scan_boundary as edges_of
from pinstrain.sources.tables import read_boundaries

log = logging.getLogger(__name__)


class BoundaryError(ValueError):
    """The boundary document has no usable geometry."""


def scan_boundary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ring edges of every boundary document; documents without a usable geometry are written to a report."""
    docs = read_boundaries(spark, tables_dir)
    path = source_path(spark, tables_dir, "boundary_problems")
    bad = files.write_table(boundary_problems(docs), path)
    if bad:
        log.warning("%d boundary documents have no usable geometry; listed in %s", bad, path)
    return edges_of(docs)


def points_in_boundary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geo-master pincodes strictly inside each usable boundary document."""
    geo = compute_geo_master(spark, tables_dir).checkpoint()
    return spatial.points_in_boundary(geo, edges_of(read_boundaries(spark, tables_dir)))


def map_edges(spark: SparkSession, tables_dir: str, boundary_id: int = MAP_BOUNDARY_ID) -> DataFrame:
    """Edges of the map boundary; raises `BoundaryError` when it has no usable geometry."""
    docs = read_boundaries(spark, tables_dir).where(F.col("boundary_id") == boundary_id)
    problems = boundary_problems(docs).collect()
    if problems or docs.isEmpty():
        reason = problems[0].reason if problems else "no such document"
        raise BoundaryError(f"boundary {boundary_id} has no usable geometry: {reason}")
    return edges_of(docs)


def matched_and_inside(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """All matched pincodes, and the pincodes inside the map boundary."""
    scores, geo = scores_and_geo(spark, tables_dir)
    return attach_geography(scores, geo), spatial.points_in_boundary(geo, map_edges(spark, tables_dir))


def markers_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map markers of the map boundary, styled and numbered in draw order (not written)."""
    return spatial.map_markers(*matched_and_inside(spark, tables_dir))


def map_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole map job: writes the marker table in draw order and returns it."""
    markers = markers_of(spark, tables_dir)
    path = source_path(spark, tables_dir, "map_markers")
    files.write_table(markers.orderBy("draw_seq"), path)
    return spark.read.parquet(path).orderBy("draw_seq")


def draw_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map points numbered by z-score ascending, so the most strained are drawn last."""
    return markers_of(spark, tables_dir).select("draw_seq", "pincode", "z_score").orderBy("draw_seq")


def heat_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map points binned into half-degree cells with counts and signed z totals."""
    return spatial.heat_grid(spatial.map_points(*matched_and_inside(spark, tables_dir)))


def strain_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map cells with the strain around them and the probability that chance alone gives as much."""
    return hotspots(spatial.map_points(*matched_and_inside(spark, tables_dir)))
