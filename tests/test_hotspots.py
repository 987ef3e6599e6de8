"""Hotspots against all orders of the scores. All points are made up for these tests."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from pinstrain.operators.hotspots import deal_out, hotspots
from pinstrain.plans.history import latest_scaler

POINTS = "pincode string, latitude double, longitude double, z_score double"


def test_p_values_equal_those_of_all_orders(spark):
    places = [(0.1, 0.1), (0.2, 0.3), (0.6, 0.6), (1.2, 1.2), (5.1, 5.1), (5.2, 5.2), (-0.1, -0.4), (9.0, 9.0)]
    scores = [3.0, 0.1, 0.2, -1.0, -0.5, 2.0, 0.1, -0.3]
    df = spark.createDataFrame([(str(i), *p, z) for i, (p, z) in enumerate(zip(places, scores, strict=True))], POINTS)
    cell_of = [(int(lat // 0.5), int(lon // 0.5)) for lat, lon in places]
    found = {(r.cell_lat, r.cell_lon): r for r in hotspots(df).collect()}
    assert set(found) == set(cell_of)
    for cell, r in found.items():
        own = [z for z, (a, b) in zip(scores, cell_of, strict=True) if abs(a - cell[0]) <= 1 and abs(b - cell[1]) <= 1]
        chosen = [round(sum(c), 9) >= round(sum(own), 9) for c in combinations(scores, len(own))]
        assert r.points == len(own) and r.z_sum == pytest.approx(sum(own)) and r.p_value == pytest.approx(sum(chosen) / len(chosen), abs=0.02)


def test_certain_cases(spark):
    together = [("a", 0.1, 0.1, 0.1), ("b", 0.2, 0.2, 0.7), ("c", 0.6, 0.6, -3.3)]
    assert {r.p_value for r in hotspots(spark.createDataFrame(together, POINTS), deals=200).collect()} == {1.0}
    equal = [(str(i), float(i), 0.0, 0.1) for i in range(9)]
    assert {r.p_value for r in hotspots(spark.createDataFrame(equal, POINTS), deals=200).collect()} == {1.0}
    assert hotspots(spark.createDataFrame([], POINTS), deals=200).collect() == []


def test_random_scores_give_the_stated_rate_of_false_alarms(spark):
    chance = random.Random(6)
    points = [(str(i), 3.0 * (i % 40), 3.0 * (i // 40 % 15), chance.expovariate(1)) for i in range(1200)]
    found = [r.p_value for r in hotspots(spark.createDataFrame(points, POINTS), deals=1000).collect()]
    assert len(found) == 600 and sum(p <= 0.1 for p in found) / len(found) == pytest.approx(0.1, abs=0.04)


def test_only_scores_that_can_count_are_dealt_out(spark):
    scores = spark.createDataFrame([(str(i), 1.0) for i in range(2000)], "pincode string, z double")
    few, every = (deal_out(scores, 20, most).select("deal", "place", "pincode").collect() for most in (50, 2000))
    assert len(every) == 40_000 and len(few) < 5000
    first = [[r for r in sorted(rows) if r.deal == deal][:50] for rows in (few, every) for deal in range(1, 21)]
    assert first[:20] == first[20:]


def test_latest_usable_scaler(spark):
    fits = [(1, "2025-01-01", 1.0, 2.0), (2, "2025-01-02", 3.0, 4.0), (3, "2025-01-02", 5.0, 6.0), (4, "2025-01-03", None, 1.0), (5, "2025-01-03", float("nan"), 1.0), (6, "2025-01-03", 1.0, float("inf"))]
    table = spark.createDataFrame(fits, "fit_id long, fitted_at string, mean_load double, sd_load double")
    assert tuple(latest_scaler(table).first()) == (3, 5.0, 6.0)
    with pytest.raises(ValueError):
        latest_scaler(table.where("fit_id > 3"))
