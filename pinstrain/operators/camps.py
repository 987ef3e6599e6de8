"""Placing service camps: each next camp reaches the most strain that no earlier camp reaches.

Pairs of sites and demand points within reach come from an equi-join on the
cells of a cube grid around the globe. Cells are as wide as the reach, so a
point's partners lie in its own or a neighbouring cell, also at the poles and
across the date line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinstrain.functions.bands import tie_value
from pinstrain.settings import TIE_DECIMALS

EARTH_RADIUS_KM = 6371.0
REACH_KM = 50.0
CAMPS = 20
_CELL = ["cx", "cy", "cz"]


def on_globe() -> Column:
    """True where latitude and longitude name a place on the globe."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def _located(points: DataFrame, reach_km: float) -> DataFrame:
    """Points with valid coordinates in radians and their grid cell."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cells = [F.floor(axis * EARTH_RADIUS_KM / reach_km).alias(c) for axis, c in zip(axes, _CELL)]
    return points.where(on_globe()).select("pincode", "EMA_i", lat.alias("lat"), lon.alias("lon"), *cells)


def near_pairs(sites: DataFrame, demand: DataFrame, reach_km: float) -> DataFrame:
    """(site, demand, EMA_i of the demand point, distance) for every demand point within `reach_km` of a site by great circle."""
    near = _located(demand, reach_km).select(
        F.col("pincode").alias("demand"), "EMA_i", F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), *_CELL
    )
    for c in _CELL:
        near = near.withColumn("_step", F.explode(F.sequence(F.lit(-1), F.lit(1)))).withColumn(c, F.col(c) + F.col("_step"))
    half = F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), 2) + F.cos("lat") * F.cos("lat2") * F.pow(
        F.sin((F.col("lon2") - F.col("lon")) / 2), 2
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    pairs = _located(sites, reach_km).drop("EMA_i").join(near.drop("_step"), _CELL)
    return pairs.select(F.col("pincode").alias("site"), "demand", "EMA_i", distance.alias("distance")).where(F.col("distance") <= reach_km)


def reachable_demand(sites: DataFrame, demand: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """(site, demand, EMA_i) for every demand point within `reach_km` of a site by great circle."""
    return near_pairs(sites, demand, reach_km).drop("distance")


def place_camps(pairs: DataFrame, camps: int = CAMPS) -> DataFrame:
    """Up to `camps` picks from stored `pairs`: pick, pincode, reached, reached_EMA.

    Every turn is one distributed aggregate over the pairs still open; only
    the chosen site comes back. Picking stops when all demand is reached.
    """
    picks: list[tuple[int, str, int, float]] = []
    for turn in range(1, camps + 1):
        reached = pairs.where(F.col("site").isin([p[1] for p in picks])).select("demand").distinct()
        gains = pairs.join(reached, "demand", "left_anti").groupBy("site").agg(
            F.count(F.lit(1)).alias("reached"), F.sum("EMA_i").alias("gain")
        )
        best = gains.orderBy(tie_value("gain", TIE_DECIMALS).desc(), F.col("site").asc()).first()
        if best is None:
            break
        picks.append((turn, best.site, best.reached, best.gain))
    return pairs.sparkSession.createDataFrame(picks, "pick int, pincode string, reached bigint, reached_EMA double")
