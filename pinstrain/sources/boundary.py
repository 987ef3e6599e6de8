"""Boundary documents (GeoJSON FeatureCollections) to a table of ring edges.

Only the first feature's geometry is used. Coordinates are [longitude,
latitude]; x is longitude and y latitude. Parsing is Spark JSON functions,
one document per row, so any number of documents scans in parallel.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_POLYGON = "array<array<array<double>>>"
_MULTI = "array<array<array<array<double>>>>"


def _geometry(doc: Column) -> tuple[Column, Column]:
    """(type, polygons) of the first feature: polygons as array<polygon<ring<position>>>."""
    kind = F.get_json_object(doc, "$.features[0].geometry.type")
    coords = F.get_json_object(doc, "$.features[0].geometry.coordinates")
    polygons = (
        F.when(kind == "Polygon", F.array(F.from_json(coords, _POLYGON)))
        .when(kind == "MultiPolygon", F.from_json(coords, _MULTI))
    )
    return kind, polygons


def scan_boundary(boundaries: DataFrame, id_col: str = "boundary_id", doc_col: str = "geojson") -> DataFrame:
    """One row per ring edge: boundary_id, polygon_id, ring_id, edge_id, x1, y1, x2, y2.

    A ring whose last position differs from its first gets a closing edge.
    Documents without features or with another geometry type give no rows.
    """
    _, polygons = _geometry(F.col(doc_col))
    poly = boundaries.select(F.col(id_col).alias("boundary_id"), F.posexplode(polygons).alias("polygon_id", "rings"))
    ring = poly.select("boundary_id", "polygon_id", F.posexplode("rings").alias("ring_id", "ring"))
    closed = F.when(
        F.element_at("ring", -1) == F.element_at("ring", 1), F.col("ring")
    ).otherwise(F.concat("ring", F.array(F.element_at("ring", 1))))
    pairs = F.arrays_zip(
        F.slice(closed, 1, F.size(closed) - 1).alias("a"), F.slice(closed, 2, F.size(closed) - 1).alias("b")
    )
    edges = ring.where(F.size("ring") >= 2).select(
        "boundary_id", "polygon_id", "ring_id", F.posexplode(pairs).alias("edge_id", "e")
    )
    return edges.select(
        "boundary_id",
        F.col("polygon_id").cast("int"),
        F.col("ring_id").cast("int"),
        F.col("edge_id").cast("int"),
        F.col("e.a")[0].alias("x1"),
        F.col("e.a")[1].alias("y1"),
        F.col("e.b")[0].alias("x2"),
        F.col("e.b")[1].alias("y2"),
    )


def boundary_problems(boundaries: DataFrame, id_col: str = "boundary_id", doc_col: str = "geojson") -> DataFrame:
    """Documents without a usable geometry: boundary_id and the reason."""
    kind, polygons = _geometry(F.col(doc_col))
    has_ring = F.coalesce(F.exists(polygons, lambda p: F.exists(p, lambda r: F.size(r) >= 3)), F.lit(False))
    reason = (
        F.when(F.get_json_object(F.col(doc_col), "$.features[0]").isNull(), F.lit("no features"))
        .when(polygons.isNull(), F.concat(F.lit("unsupported geometry: "), F.coalesce(kind, F.lit("none"))))
        .when(~has_ring, F.lit("no ring with three positions"))
    )
    return boundaries.select(F.col(id_col).alias("boundary_id"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
