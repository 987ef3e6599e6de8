"""A feed store keyed by (feed, source_file, row_no), merged delivery by delivery.

A delivery is the rows sharing (feed, source_file, received_at). The store
keeps, per file line, the values of its latest delivery. Merging is a union
plus one aggregate that keeps the latest row per key (`max` of a struct led
by received_at), so merging a delivery twice, or deliveries in any order,
gives the same store, and a re-delivered file replaces its earlier copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinstrain.operators.feeds import flagged_scored_rows
from pinstrain.settings import COUNT_COLUMNS

STORE_KEY = ["feed", "source_file", "row_no"]
STORE_VALUES = ["date", "state", "district", "pincode", *COUNT_COLUMNS]
STORE_COLUMNS = [*STORE_KEY, "received_at", *STORE_VALUES]
#: So many rows are sorted in memory; large merges get more tasks, not larger ones.
ROWS_PER_TASK = 500_000


def merge_deliveries(store: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """The store after merging `deliveries` (tagged feed rows); one row per file line."""
    incoming = deliveries.select(*STORE_COLUMNS)
    both = incoming if store is None else store.select(*STORE_COLUMNS).unionByName(incoming)
    # Most lines are delivered once, so merging rows before they are dealt out by key would only sort them twice.
    tasks = both.count() // ROWS_PER_TASK
    more = [tasks] if tasks > int(both.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    latest = both.repartition(*more, *STORE_KEY).groupBy(*STORE_KEY).agg(F.max(F.struct("received_at", *STORE_VALUES)).alias("_row"))
    return latest.select(*STORE_KEY, "_row.*").select(*STORE_COLUMNS)


def latest_scored_rows(deliveries: DataFrame) -> DataFrame:
    """Scored rows (see `flagged_scored_rows`) of each file line's latest delivery.

    The same rows as scoring the merged store, but keys and scores are
    computed first, so only they are shuffled and no raw text is.
    """
    scored = flagged_scored_rows(deliveries, keep=("source_file", "row_no", "received_at"))
    latest = scored.groupBy(*STORE_KEY).agg(
        F.max(F.struct("received_at", "pincode", "Month", "score", "txn_count")).alias("_row")
    )
    return latest.select("feed", "_row.pincode", "_row.Month", "_row.score", "_row.txn_count")
