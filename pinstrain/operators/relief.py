"""Nearest helpers: for every strained place, the well served ones close by.

Pairs are first sought within a short reach. Only places that find too few
helpers look again within twice the reach, up to half way round the globe.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pinstrain.functions.bands import tie_value
from pinstrain.operators.camps import EARTH_RADIUS_KM, near_pairs, on_globe
from pinstrain.settings import TIE_DECIMALS

HELPERS = 3
FIRST_REACH_KM = 100.0


def nearest_helpers(strained: DataFrame, helpers: DataFrame, count: int = HELPERS, reach_km: float = FIRST_REACH_KM) -> DataFrame:
    """The `count` nearest of `helpers` for each of `strained`, or all if there are fewer.

    Both have pincode, EMA_i, z_score, latitude and longitude; rows off the globe are left out. Returns
    pincode, rank (1 is the nearest), helper, distance_km by great circle and helper_z. Ties go to the smaller helper.
    """
    nearest_first = Window.partitionBy("site").orderBy(tie_value("distance", TIE_DECIMALS), "demand")
    waiting, found = strained.where(on_globe()).checkpoint(), []
    while True:
        near = near_pairs(waiting, helpers, reach_km).withColumn("rank", F.row_number().over(nearest_first))
        near = near.where(F.col("rank") <= count).checkpoint()
        if reach_km > math.pi * EARTH_RADIUS_KM:
            found.append(near)
            break
        # A last helper a metre inside the reach can't tie with one beyond it.
        served = near.where((F.col("rank") == count) & (F.col("distance") < reach_km - 0.001)).select("site")
        found.append(near.join(served, "site", "left_semi"))
        waiting = waiting.join(served, waiting["pincode"] == served["site"], "left_anti").checkpoint()
        if waiting.isEmpty():
            break
        reach_km *= 2
    scores = helpers.select(F.col("pincode").alias("demand"), F.col("z_score").alias("helper_z"))
    return reduce(DataFrame.unionByName, found).join(scores, "demand").select(
        F.col("site").alias("pincode"), "rank", F.col("demand").alias("helper"), F.col("distance").alias("distance_km"), "helper_z"
    )
