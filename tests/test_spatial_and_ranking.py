"""Containment against a brute-force ray test, and distributed ranking against a sort."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pinstrain.operators.ranking import top_k, with_position
from pinstrain.operators.spatial import heat_grid, points_in_boundary
from pinstrain.sources.boundary import boundary_problems, scan_boundary

# Made-up boundary documents: a concave polygon with a hole plus an island;
# the same polygon with clockwise rings; an empty collection; a point.
OUTER = [[70, 10], [92, 10], [92, 24], [84, 24], [78, 34], [70, 24], [70, 10]]
HOLE = [[76, 14], [76, 20], [82, 20], [82, 14], [76, 14]]
ISLAND = [[93, 9], [95, 9], [95, 13], [93, 13], [93, 9]]


def _doc(geometry: str) -> str:
    return '{"type": "FeatureCollection", "features": [{"type": "Feature", "properties": {}, "geometry": %s}]}' % geometry


DOCS = [
    (1, _doc('{"type": "MultiPolygon", "coordinates": [[%s, %s], [%s]]}' % (OUTER, HOLE, ISLAND))),
    (2, _doc('{"type": "Polygon", "coordinates": [%s, %s]}' % (OUTER[::-1], HOLE[::-1]))),
    (3, '{"type": "FeatureCollection", "features": []}'),
    (4, _doc('{"type": "Point", "coordinates": [80, 20]}')),
    (5, _doc('{"type": "Polygon", "coordinates": [[[70, 10], [92, 10], [92, 24], [70, 24]]]}')),
]


def _on_segment(px, py, a, b):
    (x1, y1), (x2, y2) = a, b
    c = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
    return c == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)


def _ray_inside(px, py, rings):
    crossings, on_edge = 0, False
    for ring in rings:
        pts = ring if ring[0] == ring[-1] else ring + [ring[0]]
        for a, b in zip(pts, pts[1:]):
            if _on_segment(px, py, a, b):
                on_edge = True
            (x1, y1), (x2, y2) = a, b
            if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                crossings += 1
    return crossings % 2 == 1 and not on_edge


@pytest.fixture(scope="module")
def edges(spark):
    return scan_boundary(spark.createDataFrame(DOCS, "boundary_id long, geojson string")).cache()


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(7)
    pts = [(72.0, 12.0), (94.0, 11.0), (79.0, 17.0), (90.0, 30.0), (70.0, 15.0), (78.0, 34.0), (76.0, 16.0), (92.0, 24.0)]
    pts += [(rng.randint(264, 392) / 4, rng.randint(32, 144) / 4) for _ in range(400)]
    rows = [(f"{100000 + i}", y, x) for i, (x, y) in enumerate(pts)]
    return rows, spark.createDataFrame(rows, "pincode string, latitude double, longitude double")


def test_scan_boundary_shapes(spark, edges):
    counts = {r.boundary_id: r.n for r in edges.groupBy("boundary_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {1: 6 + 4 + 4, 2: 6 + 4, 5: 4}  # ring 5 gets a closing edge
    bad = {r.boundary_id for r in boundary_problems(spark.createDataFrame(DOCS, "boundary_id long, geojson string")).collect()}
    assert bad == {3, 4}


@pytest.mark.parametrize("band", [0.25, 1.0, 7.0])
def test_points_match_brute_force(edges, points, band):
    rows, df = points
    got = {(r.boundary_id, r.pincode) for r in points_in_boundary(df, edges, band=band).collect()}
    expected = set()
    for pin, y, x in rows:
        if _ray_inside(x, y, [OUTER, HOLE]) or _ray_inside(x, y, [ISLAND]):
            expected.add((1, pin))
        if _ray_inside(x, y, [OUTER, HOLE]):
            expected.add((2, pin))
        if _ray_inside(x, y, [[[70, 10], [92, 10], [92, 24], [70, 24]]]):
            expected.add((5, pin))
    assert got == expected


def test_edge_cases_of_containment(edges, points):
    _, df = points
    inside = {r.pincode for r in points_in_boundary(df, edges).where("boundary_id = 1").collect()}
    assert {"100000", "100001"} <= inside  # mainland, island
    assert not inside & {"100002", "100003", "100004", "100005", "100006", "100007"}  # hole, outside, edge, vertex


def test_ring_direction_does_not_matter(edges, points):
    _, df = points
    got = points_in_boundary(df, edges)
    one = {r.pincode for r in got.where("boundary_id = 1").collect()}
    two = {r.pincode for r in got.where("boundary_id = 2").collect()}
    assert two <= one and two


def test_heat_grid_counts_add_up(spark):
    df = spark.createDataFrame([(10.2, 70.1, 1.0), (10.4, 70.3, -2.0), (10.6, 70.1, 3.0)], "latitude double, longitude double, z_score double")
    cells = {(r.cell_lat, r.cell_lon): (r.points, r.z_sum, r.z_max) for r in heat_grid(df).collect()}
    assert cells == {(20, 140): (2, -1.0, 1.0), (21, 140): (1, 3.0, 3.0)}


def test_with_position_matches_sort(spark):
    rng = random.Random(3)
    rows = [(f"k{i:05d}", rng.choice([1.0, 2.0, 2.0, 3.5, None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(13)
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    got = [(r.rank, r.k) for r in with_position(df, order).orderBy("rank").collect()]
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == [(i + 1, k) for i, (k, _) in enumerate(expected)]


def test_top_k(spark):
    df = spark.createDataFrame([(f"s{i}", i % 4) for i in range(20)], "state string, pincodes int").repartition(5)
    got = [(r.rank, r.state) for r in top_k(df, [F.col("pincodes").desc(), F.col("state").asc()], 3).orderBy("rank").collect()]
    assert got == [(1, "s11"), (2, "s15"), (3, "s19")]


def test_detailed_boundary_uses_thin_bands(spark):
    import math

    from pinstrain.operators.spatial import band_height

    # A made-up wobbly ring of 3,000 vertices around (80, 20).
    ring = []
    for i in range(3000):
        a = 2 * math.pi * i / 3000
        r = 8 + 1.5 * math.sin(7 * a)
        ring.append([round(80 + r * math.cos(a), 6), round(20 + r * math.sin(a), 6)])
    ring.append(ring[0])
    doc = _doc('{"type": "Polygon", "coordinates": [%s]}' % ring)
    edges = scan_boundary(spark.createDataFrame([(9, doc)], "boundary_id long, geojson string")).cache()
    assert band_height(edges) < 0.5
    rng = random.Random(11)
    rows = [(f"{200000 + i}", rng.uniform(8, 32), rng.uniform(68, 92)) for i in range(1500)]
    df = spark.createDataFrame(rows, "pincode string, latitude double, longitude double")
    got = {r.pincode for r in points_in_boundary(df, edges).collect()}
    assert got == {pin for pin, y, x in rows if _ray_inside(x, y, [ring])}
    assert got
