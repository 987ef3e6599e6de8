"""Point-in-boundary as a banded equi-join, plus the map layers built on it.

Spark has no spatial join, so containment is an even-odd ray test written
with DataFrame operations:

1. Each edge is copied to every latitude band it touches; the band height
   follows the boundary's edge density.
2. Points join the edges of their own band (an equi-join on boundary and band),
   so a point meets only the edges near its latitude, not the whole boundary.
3. An edge is crossed by the ray to the right of (x, y) when
   (y1 > y) != (y2 > y) and c * (y2 - y1) > 0, where
   c = (x2 - x1)(y - y1) - (x - x1)(y2 - y1). The point is on the edge when
   c = 0 inside the edge's bounding box.
4. A point is inside a polygon when the crossing count over the polygon's
   rings is odd, which leaves holes out. It is inside the boundary when it is
   inside any polygon and on no edge of any ring; polygons may overlap.

The edge table is derived from the boundary documents, not the data. It is
broadcast only when its banded size is under `broadcast_limit` rows; a
larger boundary is shuffle-joined on the band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinstrain.functions.bands import service_tier
from pinstrain.functions.text import normalize_name
from pinstrain.operators.ranking import with_position
from pinstrain.settings import HEAT_CELL_DEGREES

BROADCAST_EDGE_LIMIT = 2_000_000
EDGES_PER_BAND = 32
MIN_BAND = 1e-3


def band_height(edges: DataFrame, edges_per_band: int = EDGES_PER_BAND) -> float:
    """A latitude band height that gives about `edges_per_band` edges per band on average.

    Computed from the edge table (derived from the boundary documents, so
    small): the latitude span of all edges divided by the number of bands
    needed. A small boundary gets one band; a detailed one gets thin bands,
    so each point meets a few dozen edges, not the whole boundary.
    """
    stats = edges.agg(
        F.count(F.lit(1)).alias("n"),
        (F.max(F.greatest("y1", "y2")) - F.min(F.least("y1", "y2"))).alias("span"),
    ).first()
    if not stats.n or not stats.span:
        return 1.0
    bands = max(1, stats.n // edges_per_band)
    return max(stats.span / bands, MIN_BAND)


def banded_edges(edges: DataFrame, band: float) -> DataFrame:
    """Edges copied to each latitude band they touch (both ends included)."""
    lo = F.floor(F.least("y1", "y2") / band)
    hi = F.floor(F.greatest("y1", "y2") / band)
    return edges.select(
        "boundary_id", "polygon_id", "x1", "y1", "x2", "y2", F.explode(F.sequence(lo, hi)).alias("band")
    )


def points_in_boundary(
    points: DataFrame,
    edges: DataFrame,
    band: float | None = None,
    broadcast_limit: int = BROADCAST_EDGE_LIMIT,
    key: str = "pincode",
) -> DataFrame:
    """(boundary_id, key) for every point strictly inside a boundary.

    `points` has `key`, latitude and longitude; `edges` comes from
    `scan_boundary`. `band` is the latitude band height in degrees, chosen
    from the edges when not given.
    """
    if band is None:
        band = band_height(edges)
    banded = banded_edges(edges, band)
    if banded.count() <= broadcast_limit:
        banded = F.broadcast(banded)
    pts = points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col(key).alias("_key"),
        F.col("longitude").alias("x"),
        F.col("latitude").alias("y"),
        F.floor(F.col("latitude") / band).alias("band"),
    )
    joined = pts.join(banded, "band")
    x, y = F.col("x"), F.col("y")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    c = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
    crosses = ((y1 > y) != (y2 > y)) & (c * (y2 - y1) > 0)
    on_edge = (
        (c == 0)
        & (x >= F.least(x1, x2)) & (x <= F.greatest(x1, x2))
        & (y >= F.least(y1, y2)) & (y <= F.greatest(y1, y2))
    )
    # An edge copied to two bands meets a point in only one of them (its own band).
    per_polygon = joined.groupBy("boundary_id", "_key", "polygon_id").agg(
        F.sum(crosses.cast("int")).alias("_crossings"), F.max(on_edge).alias("_on_edge")
    )
    per_point = per_polygon.groupBy("boundary_id", "_key").agg(
        F.max(F.col("_crossings") % 2 == 1).alias("_inside"), F.max("_on_edge").alias("_on_edge")
    )
    inside = per_point.where(F.col("_inside") & ~F.col("_on_edge"))
    return inside.select("boundary_id", F.col("_key").alias(key))


def map_points(matched: DataFrame, inside: DataFrame) -> DataFrame:
    """Matched pincodes with a location and a z-score whose pincode is in `inside`."""
    return matched.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("z_score").isNotNull()
    ).join(inside.select("pincode").distinct(), "pincode", "left_semi")


def map_markers(matched: DataFrame, inside: DataFrame) -> DataFrame:
    """Matched pincodes inside the boundary, styled by tier, numbered in draw order.

    `inside` holds the pincodes inside the map's boundary. draw_seq orders by
    z_score ascending, ties by pincode, so the most strained are drawn last.
    """
    styled = map_points(matched, inside).select(
        "pincode",
        normalize_name("district").alias("district"),
        "latitude",
        "longitude",
        "z_score",
        service_tier("z_score").alias("t"),
    ).select("pincode", "district", "latitude", "longitude", "z_score", "t.radius", "t.opacity", "t.color", "t.label")
    ordered = with_position(styled, [F.col("z_score").asc(), F.col("pincode").asc()], "draw_seq")
    return ordered.select(
        "draw_seq", "pincode", "district", "latitude", "longitude", "z_score", "radius", "opacity", "color", "label"
    )


def heat_grid(markers: DataFrame, cell: float = HEAT_CELL_DEGREES) -> DataFrame:
    """Map points binned into cells of `cell` degrees with count and signed z totals."""
    return markers.groupBy(
        F.floor(F.col("latitude") / cell).cast("long").alias("cell_lat"),
        F.floor(F.col("longitude") / cell).cast("long").alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("z_score").alias("z_sum"),
        F.max("z_score").alias("z_max"),
    )
