"""Post-office directory to a geo master: one located row per pincode.

The only shuffle is the per-pincode aggregate that keeps the first usable
office; it takes `min` of a struct led by the file-order column, so a whole
row wins (values never mix across offices) and a pincode with very many
offices is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinstrain.functions.keys import join_key
from pinstrain.functions.numbers import coerce_coord
from pinstrain.functions.text import null_if_missing
from pinstrain.settings import DIRECTORY_COLUMNS


class MissingColumnError(ValueError):
    """A required input column is absent."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Column names lower-cased and trimmed."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def conform_columns(
    directory: DataFrame,
    order_cols: tuple[str, ...] = ("row_no",),
    required: list[str] = DIRECTORY_COLUMNS,
) -> DataFrame:
    """The order columns plus pincode, district, statename (as state), latitude, longitude.

    Headers match after lower-casing and trimming; a missing one raises
    `MissingColumnError` naming it.
    """
    by_name = {}
    for c in directory.columns:
        by_name.setdefault(c.strip().lower(), c)
    for name in required:
        if name not in by_name:
            raise MissingColumnError(f"directory is missing required column '{name}'")
    renamed = {"statename": "state"}
    cols = [F.col(f"`{c}`") for c in order_cols]
    cols += [F.col(f"`{by_name[n]}`").alias(renamed.get(n, n)) for n in required]
    return directory.select(*cols)


def coerce_coords(conformed: DataFrame) -> DataFrame:
    """Latitude and longitude as numbers; junk becomes null."""
    return conformed.withColumn("latitude", coerce_coord("latitude")).withColumn(
        "longitude", coerce_coord("longitude")
    )


def drop_missing_coords(coerced: DataFrame) -> DataFrame:
    """Offices whose latitude and longitude are both numbers."""
    return coerced.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def drop_zero_coords(located: DataFrame) -> DataFrame:
    """Offices with neither coordinate equal to 0."""
    return located.where((F.col("latitude") != 0) & (F.col("longitude") != 0))


def usable_offices(directory: DataFrame, order_cols: tuple[str, ...] = ("row_no",)) -> DataFrame:
    """Conformed offices with numeric, present, non-zero coordinates."""
    return drop_zero_coords(drop_missing_coords(coerce_coords(conform_columns(directory, order_cols))))


def first_row_per_key(offices: DataFrame, order_cols: tuple[str, ...] = ("row_no",)) -> DataFrame:
    """The first office per join key in file order, as one whole row.

    Output: pincode (the join key), the order columns, district, statename,
    latitude, longitude. Missing-token names become null.
    """
    keyed = offices.withColumn("_key", join_key("pincode")).where(F.col("_key").isNotNull())
    fields = [F.col(c) for c in order_cols] + [
        null_if_missing("district").alias("district"),
        null_if_missing("state").alias("statename"),
        F.col("latitude"),
        F.col("longitude"),
    ]
    first = keyed.groupBy("_key").agg(F.min(F.struct(*fields)).alias("_first"))
    return first.select(F.col("_key").alias("pincode"), "_first.*")


def build_geo_master(directory: DataFrame, order_cols: tuple[str, ...] = ("row_no",)) -> DataFrame:
    """pincode, district, statename, latitude, longitude: one located row per pincode."""
    first = first_row_per_key(usable_offices(directory, order_cols), order_cols)
    return first.select("pincode", "district", "statename", "latitude", "longitude")


def merge_geo_master(stored: DataFrame | None, offices: DataFrame) -> DataFrame:
    """Merge a directory slice into a stored geo master (with row_no).

    A pincode's row changes only when a usable office with a smaller row_no
    arrives; new pincodes are inserted. Merging the same slice again, or
    slices in any order, gives the same table as a full rebuild.
    """
    fresh = first_row_per_key(usable_offices(offices))
    if stored is None:
        return fresh
    both = stored.select(fresh.columns).unionByName(fresh)
    fields = [F.col(c) for c in fresh.columns if c != "pincode"]
    return both.groupBy("pincode").agg(F.min(F.struct(*fields)).alias("_first")).select("pincode", "_first.*")
