"""Readers for the analysis tables kept as Parquet, one folder per data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinstrain.settings import FEED_TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table, stored as `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three transaction feeds, keyed by feed name."""
    return {feed: read_table(spark, tables_dir, table) for feed, table in FEED_TABLES.items()}


def read_post_offices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post-office directory table."""
    return read_table(spark, tables_dir, "post_offices")


def read_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The boundary documents table."""
    return read_table(spark, tables_dir, "boundaries")


def read_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of delivered CSV lines."""
    return read_table(spark, tables_dir, "raw_csv_lines")
