"""Copies of files, neighbours in a numbering and zones against plain Python. All inputs are made up for these tests."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pinstrain.operators.components import connected_components
from pinstrain.operators.file_copies import files_with_copies, sampled_lines
from pinstrain.operators.numbering import neighbours_in_numbering, place_by_numbering
from pinstrain.operators.relief import nearest_helpers
from pinstrain.operators.zones import zones_of_points
from pinstrain.settings import COUNT_COLUMNS

FEED_ROWS = "feed string, source_file string, row_no long, date string, state string, district string, pincode string, " + ", ".join(f"{c} string" for c in COUNT_COLUMNS)


def feed_row(file: str | None, line, feed: str = "enrolment") -> tuple:
    return (feed, file, 1, None if line is None else str(line), *[None] * (3 + len(COUNT_COLUMNS)))


def found_copies(spark, rows, **options):
    return {(r.feed, r.source_file, r.other_file): (r.lines, r.share) for r in files_with_copies(spark.createDataFrame(rows, FEED_ROWS), **options).collect()}


def test_copies_of_files_compared_whole(spark):
    files = {"a": range(40), "half": range(20, 60), "part": range(10), "other": range(100, 140), "common": [None, *range(200, 203)], "odd": [None, None, 300, 301, 302]}
    rows = [feed_row(name, line) for name, lines in files.items() for line in lines] * 2 + [feed_row(None, 1), feed_row("a", 1, "biometric"), feed_row("a", 2, "biometric")]
    assert found_copies(spark, rows) == {
        ("enrolment", "a", "half"): (40, 0.5), ("enrolment", "half", "a"): (40, 0.5), ("enrolment", "part", "a"): (10, 1.0),
    }
    assert found_copies(spark, []) == {}


def test_share_from_samples_is_close(spark):
    """Sampled shares of files of 20,000 lines, most of them common to all files, stay within 5%."""
    files = {f"f{i}": [*range(4000), *range(10_000 * (i + 1), 10_000 * (i + 1) + 1000)] for i in range(6)}
    files["copy"] = files["f0"][::2] + files["f0"][1::4]
    rows = [feed_row(name, line) for name, lines in files.items() for line in lines]
    found = found_copies(spark, rows, sample=2500)
    for a, own in files.items():
        for b, other in files.items():
            share = len(set(own) & set(other)) / len(set(own))
            if a != b:
                assert found["enrolment", a, b] == (len(own), pytest.approx(share, rel=0.05))
    assert len(found) == 7 * 6


def test_lines_outside_all_samples_are_dropped_early(spark):
    """Of a file's 4,000 lines only about the 400 of its sample are kept, and a copy keeps the same ones."""
    rows = [feed_row(name, line) for name, lines in {"a": range(4000), "copy": range(4000), "own": range(5000, 9000)}.items() for line in lines]
    named = spark.createDataFrame(rows, FEED_ROWS).withColumn("file", F.xxhash64("feed", "source_file"))
    kept = sampled_lines(named, 400).groupBy("file").agg(F.count("*").alias("n"), F.max("files").alias("files"), F.max("lines").alias("lines")).collect()
    assert sorted(r.files for r in kept) == [1, 2, 2] and {r.lines for r in kept} == {4000}
    assert all(300 < r.n < 500 for r in kept)


def test_neighbours_equal_a_sorted_search(spark):
    chance = random.Random(2)
    known = sorted({f"{chance.choice([1, 5, 9])}{chance.randrange(100_000):05d}" for _ in range(300)})
    codes = [f"{chance.randrange(1_000_000):06d}" for _ in range(400)] + known[:20] + ["000000", "999999"]
    rows = neighbours_in_numbering(spark.createDataFrame([(c,) for c in codes], "pincode string"), spark.createDataFrame([(c,) for c in known], "pincode string"))
    want = [(c, known[i - 1] if (i := bisect_left(known, c)) else None, known[j] if (j := bisect_right(known, c)) < len(known) else None) for c in codes]
    assert Counter(map(tuple, rows.collect())) == Counter(want)


def test_places_by_numbering(spark):
    geo = spark.createDataFrame([("110001", "A"), ("110005", None), ("99", "short")], "pincode string, district string")
    codes = spark.createDataFrame([("110003", 1.0), ("110004", 2.0), ("100000", 3.0)], "pincode string, EMA_i double")
    assert {tuple(r) for r in place_by_numbering(codes, geo, ["district"]).collect()} == {
        ("110003", 1.0, "110001", "110005", "110001", 2, "A"), ("110004", 2.0, "110001", "110005", "110005", 1, None), ("100000", 3.0, None, "110001", "110001", 10001, "A"),
    }
    assert {tuple(r)[2:] for r in place_by_numbering(codes, geo.limit(0), ["district"]).collect()} == {(None,) * 5}


def test_components(spark):
    links = [(str(i), str(i + 1)) for i in range(100, 190) if i % 30] + [("7", "7"), (None, "100"), ("x", "100")]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a string, b string")).collect()))
    assert found["x"] == found["120"] == "100" and found["121"] == found["150"] == "121" and found["190"] == "181"


def distance(a, b):
    (la, oa), (lb, ob) = (map(math.radians, p) for p in (a, b))
    return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2)))


def test_zones_equal_plain_clustering(spark):
    chance = random.Random(8)
    points = {f"{i:06d}": (round(chance.uniform(8, 30), 1), round(chance.uniform(70, 92), 1)) for i in range(250)}
    # Two cores at the same distance of a border point, points on both sides of the date line, and one without a place on the globe.
    points |= {"5": (50.0, 0.0), "6": (50.0, 1.0), "7": (50.0, 1.2), "8": (50.0, -1.0), "9": (50.0, -1.2), "91": (50.0, 1.3), "92": (50.0, -1.3)}
    points |= {"a": (0.0, 179.9), "b": (0.0, -179.9), "c": (0.1, 180.0), "d": (95.0, 10.0)}
    rows = [(p, float(len(p)), lat, lon) for p, (lat, lon) in points.items()]
    found = {r.pincode: tuple(r)[1:] for r in zones_of_points(spark.createDataFrame(rows, "pincode string, EMA_i double, latitude double, longitude double")).collect()}
    del points["d"]
    near = {p: {q: distance(a, b) for q, b in points.items() if distance(a, b) <= 100} for p, a in points.items()}
    cores = {p for p in points if len(near[p]) >= 3}
    zone = {p: p for p in cores}
    while (moved := {p: min(zone[q] for q in near[p] if q in cores) for p in cores}) != zone:
        zone = moved
    zone |= {p: zone[min(own)[1]] for p in points if p not in cores and (own := [(round(d, 6), q) for q, d in near[p].items() if q in cores])}
    size = Counter(zone.values())
    load = {z: sum(len(p) for p in zone if zone[p] == z) for z in size}
    want = {p: ("core" if p in cores else "border", zone[p], size[zone[p]], load[zone[p]]) if p in zone else ("alone", None, None, None) for p in points}
    assert found == want and {r[0] for r in want.values()} == {"core", "border", "alone"}


@pytest.mark.parametrize("helpers", [300, 2, 0])
def test_nearest_helpers_equal_a_plain_search(spark, helpers):
    chance = random.Random(5)
    place = lambda: (round(chance.uniform(8, 30), 1), round(chance.uniform(70, 92), 1))
    # Also two helpers at one distance, neighbours over the date line, a place far from all others and two off the globe.
    well = {f"w{i:03d}": place() for i in range(helpers)} | ({"e": (0.0, -179.9), "x": (50.0, 1.0), "y": (50.0, -1.0)} if helpers > 2 else {})
    strained = {f"s{i:02d}": place() for i in range(40)} | {"t": (50.0, 0.0), "d": (0.0, 179.9), "far": (-80.0, -90.0)}
    frame = lambda points: spark.createDataFrame(
        [(p, 1.0, float(len(p)), *at) for p, at in (points | {"off": (95.0, 10.0), "none": (None, 10.0)}).items()],
        "pincode string, EMA_i double, z_score double, latitude double, longitude double",
    )
    found = {(r.pincode, r.rank): (r.helper, r.helper_z, pytest.approx(r.distance_km)) for r in nearest_helpers(frame(strained), frame(well)).collect()}
    want = {}
    for p, a in strained.items():
        nearest = sorted((round(distance(a, b), 6), q) for q, b in well.items())[:3]
        want |= {(p, rank): (q, float(len(q)), d) for rank, (d, q) in enumerate(nearest, 1)}
    assert found == want
