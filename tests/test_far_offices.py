"""Offices far from the centre of their pincode against a plain solver. All offices are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pinstrain.operators import outliers
from pinstrain.operators.outliers import far_offices

OFFICES = "row_no long, pincode string, officename string, latitude double, longitude double"


def in_space(lat, lon):
    lat, lon = np.radians(lat), np.radians(lon)
    return 6371 * np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def plain_centre(points):
    """The place where the pull of all others is no stronger than its own offices, else the mean weighted by nearness, repeated."""
    for p in points:
        apart = np.linalg.norm(points - p, axis=1)
        others = apart > 1e-6
        pull = ((points[others] - p) / apart[others, None]).sum(axis=0)
        if np.linalg.norm(pull) <= (~others).sum():
            return p
    at = points.mean(axis=0)
    for _ in range(50_000):
        weight = 1 / np.maximum(np.linalg.norm(points - at, axis=1), 1e-9)
        at, last = (points * weight[:, None]).sum(axis=0) / weight.sum(), at
        if np.linalg.norm(at - last) < 1e-9:
            break
    return at


def is_balanced(own):
    """Two places with equally many offices have no single centre."""
    return len(set(own)) == 2 and len({own.count(at) for at in own}) == 1


def test_far_offices_equal_a_plain_solver(spark):
    chance = random.Random(4)
    places = {}
    for i in range(60):
        lat, lon = chance.uniform(8, 30), chance.uniform(70, 92)
        spread = chance.choice([0.01, 0.3, 5.0])
        places[f"{i:06d}"] = [(lat + chance.gauss(0, spread), lon + chance.gauss(0, spread)) for _ in range(chance.randrange(1, 12))]
        places[f"{i:06d}"] += chance.choice([[], [(lat + 9, lon)], places[f"{i:06d}"][:1] * 3])
    places |= {"two": [(10.0, 70.0)] * 2 + [(12.0, 70.0)], "even": [(10.0, 70.0), (12.0, 70.0)] * 2, "line": [(0.0, 179.99), (0.0, -179.99), (0.0, 178.0)]}
    rows = [(p, at) for p, own in places.items() for at in own]
    given = [(n, f"{p}.0", f"office {n}", *at) for n, (p, at) in enumerate(rows)]
    given += [(-1, None, "no pincode", 1.0, 1.0), (-2, "two", "off the globe", 99.0, 1.0)]
    centre = {p: plain_centre(np.array([in_space(*at) for at in own])) for p, own in places.items() if not is_balanced(own)}
    apart = {n: np.linalg.norm(in_space(*at) - centre[p]) for n, (p, at) in enumerate(rows) if p in centre}
    found = {r.row_no: r for r in far_offices(spark.createDataFrame(given, OFFICES)).collect()}
    assert {n: r.distance_km for n, r in found.items()} == {n: pytest.approx(d, abs=1e-3) for n, d in apart.items() if d > 10}
    assert len(found) > 50 and all(r.pincode == rows[n][0] and r.officename == f"office {n}" for n, r in found.items())


def test_centres_right_beside_a_place_settle_soon(spark, monkeypatch):
    monkeypatch.setattr(outliers, "MOST_TURNS", 25)
    places = {
        "a": [(25.9779, 83.4480), (25.9475, 83.4931), (25.9938, 83.3995), (25.9935, 83.3996)],
        "b": [(25.7824, 86.6308), (25.6744, 86.6199), (25.7824, 86.6316), (25.6503, 86.6358)],
        "c": [(23.2439, 70.7643), (23.2523, 70.7611), (23.2194, 70.5578), (23.2896, 70.6132)],
        "d": [(22.8113, 78.9326), (22.8411, 79.0124), (22.8377, 79.0124), (22.8607, 78.8841)],
    }
    given = [(n, p, None, *at) for n, (p, at) in enumerate((p, at) for p, own in places.items() for at in own)]
    centre = {p: plain_centre(np.array([in_space(*at) for at in own])) for p, own in places.items()}
    apart = {n: np.linalg.norm(in_space(*at) - centre[p]) for n, p, _, *at in given}
    found = {r.row_no: r.distance_km for r in far_offices(spark.createDataFrame(given, OFFICES), 1.0).collect()}
    assert found == {n: pytest.approx(d, abs=1e-3) for n, d in apart.items() if d > 1}


def test_no_far_offices(spark):
    assert far_offices(spark.createDataFrame([], OFFICES)).count() == 0
    assert far_offices(spark.createDataFrame([(1, "110001", None, 28.6, 77.2)] * 3, OFFICES)).count() == 0
