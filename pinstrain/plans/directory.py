"""Directory jobs over the post-office table in a folder: `fn(spark, tables_dir) -> DataFrame`."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pinstrain.functions.keys import join_key
from pinstrain.functions.numbers import coerce_coord
from pinstrain.operators import directory as ops
from pinstrain.operators.outliers import far_offices
from pinstrain.session import source_path
from pinstrain.sources import files
from pinstrain.sources.tables import read_post_offices

log = logging.getLogger(__name__)

GEO_SCHEMA = StructType(
    [
        StructField("pincode", StringType()),
        StructField("district", StringType()),
        StructField("statename", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory offices with row_no and the five needed columns as raw text."""
    return ops.conform_columns(read_post_offices(spark, tables_dir))


def drop_missing_coords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offices whose coordinates both read as numbers."""
    located = ops.drop_missing_coords(ops.coerce_coords(conform_columns(spark, tables_dir)))
    return located.select("row_no", "pincode", "latitude", "longitude")


def drop_zero_coords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offices with numeric coordinates, neither of them zero."""
    located = ops.drop_zero_coords(ops.drop_missing_coords(ops.coerce_coords(conform_columns(spark, tables_dir))))
    return located.select("row_no", "pincode", "latitude", "longitude")


def first_row_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first usable office per pincode key in file order, as one whole row."""
    return ops.first_row_per_key(ops.usable_offices(read_post_offices(spark, tables_dir)))


def compute_geo_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geo master of the directory table (lazy, not written)."""
    return ops.build_geo_master(read_post_offices(spark, tables_dir))


def save_geo_master(directory: DataFrame, path: str) -> tuple[int, int]:
    """Writes the geo master built from `directory`; returns (rows read, rows written)."""
    rows_in = directory.count()
    rows_out = files.write_table(ops.build_geo_master(directory), path)
    log.info("geo master: %d directory rows read, %d pincodes written to %s", rows_in, rows_out, path)
    return rows_in, rows_out


def build_geo_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole directory job: writes the geo master, replacing any earlier one, and reads it back."""
    path = source_path(spark, tables_dir, "geo_master")
    save_geo_master(read_post_offices(spark, tables_dir), path)
    return spark.read.parquet(path)


def canonical_join_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw directory pincode text with its join key and office count."""
    offices = read_post_offices(spark, tables_dir)
    return offices.groupBy(F.col("pincode").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_value", join_key("raw_value").alias("join_key"), "rows"
    )


def coerce_coords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw coordinate text with its number and occurrences over both columns."""
    offices = read_post_offices(spark, tables_dir)
    texts = offices.select(F.col("latitude").alias("raw_value")).unionAll(
        offices.select(F.col("longitude").alias("raw_value"))
    )
    counted = texts.groupBy("raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("raw_value", coerce_coord("raw_value").alias("coord_value"), "rows")


def directory_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directory state: offices with missing, zero or usable coordinates; pincodes located."""
    path = source_path(spark, tables_dir, "directory_quality")
    files.write_table(directory_quality_of(read_post_offices(spark, tables_dir)), path)
    return spark.read.parquet(path)


def directory_quality_of(offices: DataFrame) -> DataFrame:
    """Per directory state: offices by coordinate quality, pincodes and located pincodes."""
    lat, lon = coerce_coord("latitude"), coerce_coord("longitude")
    missing = lat.isNull() | lon.isNull()
    zero = ~missing & ((lat == 0) | (lon == 0))
    usable = ~missing & ~zero
    key = join_key("pincode")
    return offices.groupBy("statename").agg(
        F.count(F.lit(1)).alias("offices"),
        F.count_if(missing).alias("missing_coords"),
        F.count_if(zero).alias("zero_coords"),
        F.count_if(usable).alias("usable"),
        F.count_distinct(key).alias("pincodes"),
        F.count_distinct(F.when(usable, key)).alias("pincodes_located"),
    )


def misplaced_offices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offices more than 10 km from the centre of their pincode; gives_location marks those that place the whole pincode."""
    directory = read_post_offices(spark, tables_dir)
    far = far_offices(ops.usable_offices(directory, ("row_no", "officename")))
    placing = ops.first_row_per_key(ops.usable_offices(directory)).select("pincode", F.col("row_no").alias("placed_by"))
    return far.join(placing, "pincode").withColumn("gives_location", F.col("row_no") == F.col("placed_by")).select(
        "row_no", "pincode", "officename", "distance_km", "gives_location"
    )


def write_table_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the geo master as CSV with a header, and the priority report as one CSV file.

    Returns the geo master read back with its declared types.
    """
    from pinstrain.plans.reports import indexed, write_priority_report

    path = source_path(spark, tables_dir, "geo_master_csv")
    files.write_csv_table(compute_geo_master(spark, tables_dir), path)
    write_priority_report(indexed(spark, tables_dir), source_path(spark, tables_dir, "priority_report_csv"))
    return files.read_csv_table(spark, path, GEO_SCHEMA, multi_line=True)  # names may hold line breaks
