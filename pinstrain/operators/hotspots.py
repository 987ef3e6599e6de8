"""Tells map cells whose neighbourhood is strained beyond chance.

The strain around a cell is the sum of z-scores in the cell and the eight around
it. To see what chance would give, all z-scores are dealt out anew among the points many
times. A neighbourhood of m points then holds the first m scores of each deal, so
one running sum over a deal serves neighbourhoods of every size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pinstrain.operators.spatial import heat_grid
from pinstrain.settings import HEAT_CELL_DEGREES

#: With so many deals, the standard error of a p-value is 0.005 at most.
DEALS = 10_000
#: Sums are exact in decimals, so their order doesn't matter, and are compared at nine places.
_EXACT, _PLACES = "decimal(28,12)", 9
_CELL = ["cell_lat", "cell_lon"]


def neighbourhoods(points: DataFrame, cell: float = HEAT_CELL_DEGREES) -> DataFrame:
    """For every cell that holds one of `points` (latitude, longitude, z_score): points, z_sum and exact, over the cells around it."""
    cells = heat_grid(points.withColumn("z_score", F.col("z_score").cast(_EXACT)), cell).checkpoint()
    near = cells.select("*", F.explode(F.sequence(F.lit(-1), F.lit(1))).alias("i")).select("*", F.explode(F.sequence(F.lit(-1), F.lit(1))).alias("j"))
    around = near.select((F.col("cell_lat") + F.col("i")).alias("cell_lat"), (F.col("cell_lon") + F.col("j")).alias("cell_lon"), "points", "z_sum")
    sums = around.groupBy(*_CELL).agg(F.sum("points").alias("points"), F.sum("z_sum").alias("exact"))
    return sums.join(cells, _CELL, "left_semi").select(*_CELL, "points", F.col("exact").cast("double").alias("z_sum"), F.round("exact", _PLACES).alias("exact"))


def deal_out(scores: DataFrame, deals: int, most: int) -> DataFrame:
    """Scores (pincode, z) once per deal, with their hash `place` as order; at least the first `most` of each deal.

    No neighbourhood reaches further into a deal than the fullest one, so later scores are left out by their hash.
    The margin is ten standard deviations of how many come before a given hash.
    """
    dealt = scores.repartition("pincode").select("pincode", "z", F.explode(F.sequence(F.lit(1), F.lit(deals))).alias("deal"))
    placed = dealt.withColumn("place", F.xxhash64("deal", "pincode"))
    part = (most + 10 * most**0.5 + 50) / max(scores.count(), 1)
    return placed.where(F.col("place") < F.lit(int(part * 2**64) - 2**63)) if part < 1 else placed


def hotspots(points: DataFrame, cell: float = HEAT_CELL_DEGREES, deals: int = DEALS) -> DataFrame:
    """Each cell's neighbourhood (cell_lat, cell_lon, points, z_sum) and p_value, the chance of a sum at least as large.

    `points` also has pincode, which is unique; its hash decides the deals, so they are the same in every run.
    """
    around = neighbourhoods(points, cell).checkpoint()
    scores = points.select("pincode", F.col("z_score").cast(_EXACT).alias("z")).checkpoint()
    most = around.agg(F.coalesce(F.max("points"), F.lit(0))).first()[0]
    dealt = deal_out(scores, deals, most)
    first = Window.partitionBy("deal").orderBy("place", "pincode").rowsBetween(Window.unboundedPreceding, 0)
    sums = dealt.select(F.count(F.lit(1)).over(first).alias("points"), F.round(F.sum("z").over(first), _PLACES).alias("dealt"))
    # Sums that are equal are counted together before they meet the neighbourhoods of their size.
    sums = sums.join(around.select("points").distinct(), "points", "left_semi").groupBy("points", "dealt").agg(F.count(F.lit(1)).alias("times"))
    reached = F.sum(F.when(F.col("dealt") >= F.col("exact"), F.col("times")).otherwise(0))
    return around.join(sums, "points").groupBy(*_CELL, "points", "z_sum").agg((reached / F.lit(deals)).alias("p_value"))
