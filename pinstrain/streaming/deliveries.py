"""Streaming upkeep of monthly totals and pincode scores as feed deliveries land.

Each feed has a landing folder of Parquet files, one or more per delivery.
A file stream per feed is tagged and unioned. The stream's progress lives in
the checkpoint folder, so a stopped job resumes where it stopped.

The totals so far are a versioned table, not state in the executors' memory:
each micro-batch is aggregated and added to the previous version, and the sum
is written as `<output>/batch=<id>`. A late row, dated months before its
delivery, updates its month whenever it arrives. A replayed batch is added
to the version before its own again and overwrites its own version, so no row
is lost or counted twice.
Readers take the highest version. A running query deletes the versions it
wrote itself once two newer ones exist, so storage does not grow with the
number of batches, and a replayed batch still finds the version before it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pinstrain.functions.dates import parse_dayfirst_date, utc_date
from pinstrain.operators import scoring as score_ops
from pinstrain.operators.feeds import flagged_scored_rows, tag_feeds
from pinstrain.session import complete_outputs, remove_own_folder
from pinstrain.sources import files

log = logging.getLogger(__name__)

VERSION_COLUMN = "batch"


def feed_streams(spark: SparkSession, landing: dict[str, str], schemas: dict[str, StructType], files_per_batch: int) -> DataFrame:
    """The feeds' landing folders as one tagged stream of raw rows."""
    streams = {
        feed: spark.readStream.schema(schemas[feed]).option("maxFilesPerTrigger", files_per_batch).parquet(path)
        for feed, path in landing.items()
    }
    return tag_feeds(streams)


def latest_version(spark: SparkSession, output: str, before: int | None = None) -> DataFrame | None:
    """The highest complete version of a versioned table (below `before` if given), or None."""
    prefix = f"{VERSION_COLUMN}="
    versions = [int(name.removeprefix(prefix)) for name in complete_outputs(spark, output) if name.startswith(prefix)]
    versions = [v for v in versions if before is None or v < before]
    return spark.read.parquet(f"{output}/{prefix}{max(versions)}") if versions else None


class _OwnVersions:
    """Versions written by this run of a query; older ones are removed as new ones land."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output, self.written = spark, output, set()

    def path(self, batch_id: int) -> str:
        return f"{self.output}/{VERSION_COLUMN}={batch_id}"

    def landed(self, batch_id: int) -> None:
        self.written.add(batch_id)
        for old in sorted(v for v in self.written if v < batch_id - 1):
            remove_own_folder(self.spark, self.path(old))
            self.written.discard(old)


def _add_version(spark: SparkSession, added: DataFrame, output: str, batch_id: int, keys: list[str], largest: tuple[str, ...] = ()) -> DataFrame:
    """Writes version `batch_id`: the previous version with the totals in `added` put on top.

    Columns besides `keys` are summed; those in `largest` keep their largest value.
    """
    previous = latest_version(spark, output, before=batch_id)
    if previous is not None:
        totals = [F.max(c).alias(c) if c in largest else F.sum(c).alias(c) for c in added.columns if c not in keys]
        added = previous.unionByName(added).groupBy(*keys).agg(*totals)
    files.write_table(added, f"{output}/{VERSION_COLUMN}={batch_id}")
    return spark.read.parquet(f"{output}/{VERSION_COLUMN}={batch_id}")


def _start(rows: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Passes everything landed so far to `sink`, batch by batch (availableNow)."""
    return rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).trigger(availableNow=True).start()


def _start_table(
    rows: DataFrame, totals: Callable[[DataFrame], DataFrame], keys: list[str], checkpoint: str, output: str, largest: tuple[str, ...] = ()
) -> StreamingQuery:
    """Keeps the versioned table of `totals` current over all rows landed so far."""
    spark = rows.sparkSession
    versions = _OwnVersions(spark, output)

    def sink(batch: DataFrame, batch_id: int) -> None:
        _add_version(spark, totals(batch), output, batch_id, keys, largest)
        versions.landed(batch_id)

    return _start(rows, checkpoint, sink)


def start_monthly_totals(
    spark: SparkSession,
    landing: dict[str, str],
    schemas: dict[str, StructType],
    checkpoint: str,
    output: str,
    files_per_batch: int = 4,
) -> StreamingQuery:
    """Starts the monthly-totals stream; its table holds feed, pincode, Month, score and txn_count."""
    rows = feed_streams(spark, landing, schemas, files_per_batch)
    return _start_table(rows, lambda batch: score_ops.monthly_totals(flagged_scored_rows(batch)), ["feed", "pincode", "Month"], checkpoint, output)


def delivery_lag(rows: DataFrame) -> DataFrame:
    """Per feed and delivery week: rows, rows folded into months already reported, days such months stay open.

    Delivery weeks begin on Wednesdays. A month is reported once the first
    delivery week that begins on or after its end is over.
    """
    day = F.unix_date(utc_date("received_at"))
    week = F.date_from_unix_date((F.floor((day + 1) / 7) * 7 - 1).cast("int"))  # day -1 was a Wednesday
    month_end = F.add_months(F.trunc(parse_dayfirst_date("date"), "month"), 1)
    aged = rows.select("feed", week.alias("delivery_week"), F.datediff(week, month_end).alias("_days"))
    folded = F.when(F.col("_days") >= 7, F.col("_days"))
    return aged.groupBy("feed", "delivery_week").agg(
        F.count(F.lit(1)).alias("rows"), F.count(folded).alias("folded_rows"), F.max(folded).alias("retention_days")
    )


def start_delivery_lag(
    spark: SparkSession,
    landing: dict[str, str],
    schemas: dict[str, StructType],
    checkpoint: str,
    output: str,
    files_per_batch: int = 4,
) -> StreamingQuery:
    """Starts the stream that keeps `delivery_lag` current; late rows of any age count."""
    rows = feed_streams(spark, landing, schemas, files_per_batch)
    return _start_table(rows, delivery_lag, ["feed", "delivery_week"], checkpoint, output, largest=("retention_days",))


def start_scores(
    spark: SparkSession,
    landing: dict[str, str],
    schemas: dict[str, StructType],
    checkpoint: str,
    output: str,
    files_per_batch: int = 4,
) -> StreamingQuery:
    """Starts the scores stream: after each micro-batch the scores table is replaced whole.

    `<output>/monthly` holds the combined (pincode, Month) totals of all rows so
    far; each batch is added to it, and EMA_i and z are computed again over
    every pincode into `<output>/scores`.
    """
    keys = ["pincode", "Month"]
    monthly_versions = _OwnVersions(spark, f"{output}/monthly")
    score_versions = _OwnVersions(spark, f"{output}/scores")

    def sink(batch: DataFrame, batch_id: int) -> None:
        combined = score_ops.combine_feeds(flagged_scored_rows(batch))
        monthly = _add_version(spark, combined, f"{output}/monthly", batch_id, keys)
        ema = score_ops.recency_weighted_load(score_ops.month_weight(score_ops.damped_load(score_ops.total_row_count(monthly))))
        scores = score_ops.zscore(ema).select("pincode", "EMA_i", "z_score")
        files.write_table(scores, score_versions.path(batch_id))
        monthly_versions.landed(batch_id)
        score_versions.landed(batch_id)

    return _start(feed_streams(spark, landing, schemas, files_per_batch), checkpoint, sink)
