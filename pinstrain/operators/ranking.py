"""Distributed 1-based positions over a total order.

A window without a partition moves every row into one task. Instead the
rows are range-partitioned by the sort, each row gets its partition id and
its position inside the partition (`monotonically_increasing_id` keeps the
record number in its low 33 bits), the sorted rows are checkpointed so both
passes see the same partitions, and per-partition row counts (one row per
partition, so the broadcast is bounded by the partition count) turn into
offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RECORD_BITS = (1 << 33) - 1


def require_checkpoint_dir(df: DataFrame) -> None:
    """Raises unless the session has a checkpoint folder, which ranking needs."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def with_position(df: DataFrame, order: list[Column], out: str = "rank") -> DataFrame:
    """Adds `out`, the 1-based position of each row in `order` (give a unique order)."""
    require_checkpoint_dir(df)
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = ordered.join(F.broadcast(offsets), "_part")
    position = F.col("_offset") + F.col("_mono").bitwiseAND(F.lit(_RECORD_BITS)) + 1
    return ranked.withColumn(out, position.cast("long")).drop("_part", "_mono", "_offset")


def top_k(df: DataFrame, order: list[Column], k: int, out: str = "rank") -> DataFrame:
    """The first k rows of `order` with their 1-based rank.

    The limit runs as a distributed top-k; only k rows reach the final
    single-partition window.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("long"))
