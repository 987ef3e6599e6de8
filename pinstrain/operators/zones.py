"""Zones of points that lie close together.

A point with enough neighbours within reach is a core point; core points that neighbour
each other belong to one zone, and other points join the zone of their nearest
core neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinstrain.operators.camps import near_pairs
from pinstrain.operators.components import connected_components

REACH_KM = 100.0
#: Neighbours that make a core point, itself included.
CORE_NEIGHBOURS = 3
#: Distances are compared at so many decimals.
DECIMALS = 6


def zones_of_points(points: DataFrame, reach_km: float = REACH_KM, core_neighbours: int = CORE_NEIGHBOURS) -> DataFrame:
    """The role and zone of all `points` (pincode, EMA_i, latitude, longitude) with coordinates on the globe.

    Returns pincode, role ('core', 'border' or 'alone'), zone (the smallest pincode of its core points),
    zone_points and zone_EMA; the last three are null for a point alone.
    """
    pairs = near_pairs(points, points, reach_km).select("site", "demand", "EMA_i", "distance").checkpoint()
    cores = pairs.groupBy("site").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= core_neighbours).select("site").checkpoint()
    to_core = pairs.join(cores.withColumnRenamed("site", "demand"), "demand")
    linked = connected_components(to_core.join(cores, "site", "left_semi").select("site", "demand"))
    zones = linked.union(cores.join(linked.select(F.col("id").alias("site")), "site", "left_anti").select("site", "site"))
    nearest = F.min(F.struct(F.round("distance", DECIMALS).alias("distance"), "demand"))["demand"]
    border = to_core.join(cores, "site", "left_anti").groupBy("site").agg(nearest.alias("id"))
    placed = zones.select(F.col("id").alias("pincode"), "component", F.lit("core").alias("role")).union(
        border.join(zones, "id").select("site", "component", F.lit("border"))
    )
    own = pairs.where("site = demand").select(F.col("site").alias("pincode"), "EMA_i")
    members = own.join(placed, "pincode", "left").checkpoint()
    sums = members.where("component IS NOT NULL").groupBy("component").agg(F.count(F.lit(1)).alias("zone_points"), F.sum("EMA_i").alias("zone_EMA"))
    return members.join(sums, "component", "left").select(
        "pincode", F.coalesce("role", F.lit("alone")).alias("role"), F.col("component").alias("zone"), "zone_points", "zone_EMA"
    )
