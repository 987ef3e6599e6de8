"""Offices that lie far from the centre of their pincode.

The centre is the geometric median, the point in space with the smallest summed
distance to all offices; a few misplaced ones hardly move it. It is found
for all pincodes together: each turn is one partially aggregated pass over their
places, so a pincode may hold any number of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinstrain.functions.keys import join_key
from pinstrain.operators.camps import EARTH_RADIUS_KM, on_globe

FAR_KM = 10.0
#: A centre is settled once its next step is shorter than this.
SETTLED_KM = 1e-4
#: A search that takes so many turns has gone wrong.
MOST_TURNS = 200
#: Parts of a Newton step to try: beside a place a whole one leads too far, turn after turn.
STEP_PARTS = (1.0, 0.25, 0.0625, 0.015625)
#: Places are told apart to the millimetre.
_DECIMALS = 6
_PLACE, _AT = ["px", "py", "pz"], ["x", "y", "z"]
_PAIRS = [(0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (2, 2)]


def in_space() -> list[Column]:
    """Latitude and longitude as a point on the globe's surface, in km from its centre."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.round(axis * EARTH_RADIUS_KM, _DECIMALS).alias(name) for axis, name in zip(axes, _PLACE, strict=True)]


def _distance() -> Column:
    return F.sqrt(sum((F.col(p) - F.col(a)) * (F.col(p) - F.col(a)) for p, a in zip(_PLACE, _AT, strict=True)))


def _next_guesses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From the sums around each pincode's best guess, the settled centre or the guesses to try next.

    The guesses are a Newton step and parts of it, the mean weighted by nearness (which never
    makes things worse) and the nearest place, since a centre can lie right on one.
    """
    for rows in batches:
        at, pull = rows[_AT].to_numpy(), rows[["g0", "g1", "g2"]].to_numpy()
        near, here = rows["near"].to_numpy(), rows["here"].to_numpy()
        bend = np.zeros((len(rows), 3, 3))
        for i, j in _PAIRS:
            bend[:, i, j] = bend[:, j, i] = (near if i == j else 0) - rows[f"h{i}{j}"].to_numpy()
        force = np.sqrt((pull**2).sum(axis=1))
        # Offices at the guess itself hold it back by their number.
        pull = pull * np.where(force > here, 1 - here / np.maximum(force, 1e-300), 0)[:, None]
        newton = np.einsum("nij,nj->ni", np.linalg.pinv(bend, hermitian=True), pull)
        mean = pull / np.maximum(near, 1e-300)[:, None]
        # Between places on one line the Newton step is zero though the centre lies elsewhere, so both steps count.
        step = np.sqrt(np.maximum((newton**2).sum(axis=1), (mean**2).sum(axis=1)))
        settled = (force <= here) | ((here == 0) & (step < SETTLED_KM))
        guesses = [*(at + part * newton for part in STEP_PARTS), at + mean, rows[_PLACE].to_numpy()]
        for chosen, points in [(settled, at), *((~settled, guess) for guess in guesses)]:
            found = pd.DataFrame(points[chosen], columns=_AT)
            found.insert(0, "pincode", rows["pincode"].to_numpy()[chosen])
            yield found.assign(settled=settled[chosen])


def centres(places: DataFrame) -> DataFrame:
    """The centre (pincode, x, y, z) of all `places` (pincode, px, py, pz and n, the offices there) of each pincode."""
    n, distance = F.col("n"), F.col("distance")
    apart = distance > 10.0**-_DECIMALS / 2
    unit = [(F.col(p) - F.col(a)) / distance for p, a in zip(_PLACE, _AT, strict=True)]
    sums = [F.sum(F.when(apart, n * u)).alias(f"g{i}") for i, u in enumerate(unit)]
    sums += [F.sum(F.when(apart, n * unit[i] * unit[j] / distance)).alias(f"h{i}{j}") for i, j in _PAIRS]
    sums += [F.sum(F.when(apart, n / distance)).alias("near"), F.sum(F.when(~apart, n).otherwise(0)).cast("double").alias("here")]
    sums += [F.sum(n * distance).alias("cost"), F.min(F.struct("distance", *_PLACE)).alias("nearest")]

    guesses = places.groupBy("pincode").agg(*((F.sum(n * F.col(p)) / F.sum(n)).alias(a) for p, a in zip(_PLACE, _AT, strict=True))).checkpoint()
    settled = []
    while not guesses.isEmpty():
        if len(settled) == MOST_TURNS:
            raise RuntimeError(f"{guesses.select('pincode').distinct().count()} pincodes have no settled centre after {MOST_TURNS} turns")
        tried = places.join(guesses, "pincode").withColumn("distance", _distance()).groupBy("pincode", *_AT).agg(*sums).fillna(0.0)
        best = tried.groupBy("pincode").agg(F.min_by(F.struct(*_AT, *tried.columns[4:]), "cost").alias("best"))
        best = best.select("pincode", "best.*").select("*", *(F.col(f"nearest.{p}") for p in _PLACE)).drop("nearest")
        moved = best.mapInPandas(_next_guesses, "pincode string, x double, y double, z double, settled boolean").checkpoint()
        settled.append(moved.where("settled").drop("settled"))
        guesses = moved.where("NOT settled").drop("settled")
    return reduce(DataFrame.union, settled, guesses.select("pincode", *_AT).limit(0))


def far_offices(offices: DataFrame, far_km: float = FAR_KM) -> DataFrame:
    """Offices more than `far_km` from the centre of their pincode, in a straight line.

    `offices` has row_no, pincode, officename, latitude and longitude as numbers. Offices without a pincode or off
    the globe are left out. Two places with equally many offices have no single centre, so neither is far.
    Returns row_no, pincode, officename and distance_km.
    """
    placed = offices.where(on_globe()).select("row_no", join_key("pincode").alias("pincode"), "officename", *in_space())
    placed = placed.where("pincode IS NOT NULL")
    places = placed.groupBy("pincode", *_PLACE).agg(F.count(F.lit(1)).alias("n"))
    # A centre lies among its offices, so none is far where all of them fit in a small box.
    width = F.sqrt(sum(F.pow(F.max(p) - F.min(p), 2) for p in _PLACE))
    shape = places.groupBy("pincode").agg(width.alias("width"), F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"), F.max("n").alias("most"))
    spread = shape.where((F.col("width") > far_km) & ~((F.col("kinds") == 2) & (F.col("least") == F.col("most"))))
    found = centres(places.join(spread.select("pincode"), "pincode").checkpoint())
    return placed.join(found, "pincode").withColumn("distance_km", _distance()).where(F.col("distance_km") > far_km).select(
        "row_no", "pincode", "officename", "distance_km"
    )
