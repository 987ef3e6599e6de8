"""Finds the closest known codes below and above a code, for codes in one numbering.

Codes are cut into ranges. Within a range, a window finds the neighbours; what lies
beyond it comes from a table with one row per range, so no task sees all codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Codes in one range.
RANGE = 1000


def neighbours_in_numbering(codes: DataFrame, known: DataFrame, column: str = "pincode", width: int = RANGE) -> DataFrame:
    """The rows of `codes` with lower and higher: the closest codes of `known` on either side, null where there is none.

    Both hold digits as text in `column`; they are compared as numbers. A code that is itself known is
    no neighbour of its own.
    """
    number = F.col(column).cast("long")
    given = codes.select(number.alias("_number"), F.struct("*").alias("_row"), F.lit(None).cast("string").alias("_known"))
    marks = known.select(number.alias("_number"), F.lit(None).alias("_row"), F.col(column).alias("_known")).dropDuplicates(["_number"])
    both = given.unionByName(marks).withColumn("_range", F.floor(F.col("_number") / width))
    ends = both.groupBy("_range").agg(
        F.min(F.when(F.col("_known").isNotNull(), F.struct("_number", "_known"))).alias("least"),
        F.max(F.when(F.col("_known").isNotNull(), F.struct("_number", "_known"))).alias("most"),
    )
    ranges, unbounded = Window.orderBy("_range"), Window.unboundedPreceding
    beyond = ends.select(
        "_range", F.last("most._known", ignorenulls=True).over(ranges.rowsBetween(unbounded, -1)).alias("below"),
        F.first("least._known", ignorenulls=True).over(ranges.rowsBetween(1, Window.unboundedFollowing)).alias("above"),
    )
    inside = Window.partitionBy("_range").orderBy("_number")
    near = both.withColumns({
        "lower": F.last("_known", ignorenulls=True).over(inside.rangeBetween(unbounded, -1)),
        "higher": F.first("_known", ignorenulls=True).over(inside.rangeBetween(1, Window.unboundedFollowing)),
    })
    found = near.where("_row IS NOT NULL").join(beyond, "_range")
    return found.select("_row.*", F.coalesce("lower", "below").alias("lower"), F.coalesce("higher", "above").alias("higher"))


def place_by_numbering(codes: DataFrame, geo: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of `codes` (pincode and more) with `columns` of the pincode in `geo` that is closest in the numbering.

    Adds lower_pincode, higher_pincode, nearest_pincode (the lower one on a tie) and code_gap, how far it is off.
    Only pincodes of six digits in `geo` are candidates.
    """
    near = neighbours_in_numbering(codes, geo.where(F.col("pincode").rlike("^[0-9]{6}$"))).withColumnsRenamed({"lower": "lower_pincode", "higher": "higher_pincode"})
    gap = lambda c: F.abs(F.col("pincode").cast("long") - F.col(c).cast("long"))
    is_higher = F.col("lower_pincode").isNull() | (gap("higher_pincode") < gap("lower_pincode"))
    near = near.withColumn("nearest_pincode", F.when(is_higher, F.col("higher_pincode")).otherwise(F.col("lower_pincode")))
    places = geo.select(F.col("pincode").alias("nearest_pincode"), *columns)
    return near.withColumn("code_gap", gap("nearest_pincode")).join(places, "nearest_pincode", "left").select(
        *codes.columns, "lower_pincode", "higher_pincode", "nearest_pincode", "code_gap", *columns
    )
