"""Values survive files unchanged, long fields parse, and boundaries of any shape are judged right."""

from __future__ import annotations

import json

import pytest

from pinstrain.functions.text import normalize_name
from pinstrain.operators.spatial import points_in_boundary
from pinstrain.session import source_path
from pinstrain.sources import files
from pinstrain.sources.boundary import boundary_problems, scan_boundary
from pinstrain.streaming.deliveries import latest_version


def test_csv_keeps_white_space_and_line_breaks(spark, tmp_path):
    rows = [(" PUNE ", "\ta"), ("two\nlines", 'q"uote'), ("", None), ("a,b", " ")]
    df = spark.createDataFrame(rows, "a string, b string")
    files.write_csv_table(df, f"{tmp_path}/t", null_value=files.NULL_MARKER)
    back = files.read_csv_table(spark, f"{tmp_path}/t", df.schema, files.NULL_MARKER, multi_line=True)
    assert {tuple(r) for r in back.collect()} == set(rows)


def _square(x, y, side):
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def _document(kind, coordinates):
    return json.dumps({"type": "FeatureCollection", "features": [{"geometry": {"type": kind, "coordinates": coordinates}}]})


def test_points_in_overlapping_polygons_and_islands(spark):
    overlapping = [[_square(0, 0, 4)], [_square(2, 2, 4)]]
    island = [[_square(0, 0, 9), _square(2, 2, 5)], [_square(3, 3, 2)]]
    docs = spark.createDataFrame(
        [(1, _document("MultiPolygon", overlapping)), (2, _document("MultiPolygon", island))], "boundary_id long, geojson string"
    )
    places = [("both", 3.0, 3.5), ("first", 1.0, 1.0), ("edge", 2.0, 3.0), ("hole", 2.5, 2.5), ("out", 20.0, 1.0)]
    points = spark.createDataFrame(places, "pincode string, longitude double, latitude double")
    got = {(r.boundary_id, r.pincode) for r in points_in_boundary(points, scan_boundary(docs)).collect()}
    assert got == {(1, "both"), (1, "first"), (1, "hole"), (2, "first")}


@pytest.mark.parametrize("coordinates", [None, "text", [], [[]]])
def test_unusable_coordinates_are_reported(spark, coordinates):
    docs = spark.createDataFrame([(1, _document("Polygon", coordinates))], "boundary_id long, geojson string")
    assert boundary_problems(docs).count() == 1


def test_dotted_capital_i_stays_in_its_word(spark):
    names = spark.createDataFrame([("\u0130STANBUL",), ("NORTH-WEST",)], "n string").select(normalize_name("n").alias("n"))
    assert [r.n for r in names.collect()] == ["\u0130stanbul", "North-West"]


def test_unfinished_versions_are_ignored(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/batch=1")
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_path}/batch=2")
    assert latest_version(spark, str(tmp_path)).count() == 3
    assert latest_version(spark, str(tmp_path), before=1) is None


def test_outputs_of_different_sources_stay_apart(spark):
    assert source_path(spark, "/a", "x") == source_path(spark, "/a/", "x") != source_path(spark, "/b", "x")
