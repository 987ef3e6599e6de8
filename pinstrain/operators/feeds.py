"""Row-level operators over the transaction feeds: tagging, cleaning, row scores, validity.

All of them are narrow (no shuffle): one `select` or `filter` per feed,
and the three feeds meet in a `unionByName`, which is free in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinstrain.functions.dates import month_label, parse_dayfirst_date
from pinstrain.functions.keys import clean_pincode, is_valid_pincode
from pinstrain.functions.numbers import coerce_count
from pinstrain.functions.text import canonical_district, canonical_state
from pinstrain.settings import COUNT_COLUMNS, FEED_BASE_COLUMNS, FEED_COUNT_WEIGHTS


def tag_feeds(feeds: dict[str, DataFrame], date_col: str = "date") -> DataFrame:
    """The feeds as one table: a `feed` column, the shared columns and all count columns.

    Count columns a feed lacks are null. Rows are kept as loaded, repeats included.
    """
    parts = []
    for feed, df in feeds.items():
        present = set(df.columns)
        cols = [F.lit(feed).alias("feed")]
        for c in FEED_BASE_COLUMNS:
            name = date_col if c == "date" else c
            cols.append(F.col(name).alias(c) if name in present else F.lit(None).cast("string").alias(c))
        for c in COUNT_COLUMNS:
            cols.append(F.col(c).cast("string") if c in present else F.lit(None).cast("string").alias(c))
        parts.append(df.select(*cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def row_score(feed: Column | str = "feed", weights: dict[str, dict[str, float]] = FEED_COUNT_WEIGHTS) -> Column:
    """Weighted sum of a row's age-group counts, by its feed; junk and absent counts are 0."""
    feed_col = F.col(feed) if isinstance(feed, str) else feed
    expr = None
    for name, spec in weights.items():
        total = None
        for column, w in spec.items():
            term = F.lit(w) * coerce_count(column)
            total = term if total is None else total + term
        expr = F.when(feed_col == name, total) if expr is None else expr.when(feed_col == name, total)
    return F.coalesce(expr, F.lit(0.0))


def weighted_row_score(rows: DataFrame) -> DataFrame:
    """Every tagged feed row with its score; bad pincodes and dates stay."""
    return rows.select("feed", "source_file", "row_no", "received_at", row_score().alias("score"))


def with_row_keys(rows: DataFrame) -> DataFrame:
    """Adds the cleaned pincode, its validity and the month label to tagged rows.

    Rows that already carry a Month, as cleaned ones do, keep their label.
    """
    keyed = rows.withColumn("pincode_clean", clean_pincode("pincode")).withColumn(
        "pincode_valid", is_valid_pincode("pincode_clean")
    )
    return keyed if "Month" in rows.columns else keyed.withColumn("Month", month_label(parse_dayfirst_date("date")))


def scored_rows(rows: DataFrame) -> DataFrame:
    """Rows scoring can use (valid pincode, known month) with their score.

    Output: feed, pincode (cleaned), Month, score, txn_count (1 per row).
    """
    keyed = with_row_keys(rows)
    return keyed.where(F.col("pincode_valid") & F.col("Month").isNotNull()).select(
        "feed",
        F.col("pincode_clean").alias("pincode"),
        "Month",
        row_score().alias("score"),
        F.lit(1).cast("long").alias("txn_count"),
    )


def flagged_scored_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row with its keys; rows scoring cannot use carry null keys, score 0 and txn_count 0.

    Same columns as `scored_rows`, and those named in `keep`. Aggregating these and dropping groups with
    no counted row gives the same totals without a row filter: Catalyst
    would push such a filter below the key projection and parse every date
    and pincode twice.
    """
    keyed = with_row_keys(rows)
    usable = F.col("pincode_valid") & F.col("Month").isNotNull()
    return keyed.select(
        "feed",
        F.when(usable, F.col("pincode_clean")).alias("pincode"),
        F.when(usable, F.col("Month")).alias("Month"),
        F.when(usable, row_score()).otherwise(F.lit(0.0)).alias("score"),
        usable.cast("long").alias("txn_count"),
        *keep,
    )


def filter_valid_pincode(rows: DataFrame) -> DataFrame:
    """Rows whose cleaned pincode has six digits, with that cleaned code."""
    cleaned = rows.withColumn("pincode_clean", clean_pincode("pincode"))
    return cleaned.where(is_valid_pincode("pincode_clean")).select(
        "feed", "source_file", "row_no", "received_at", F.col("pincode_clean").alias("pincode")
    )


def quarantine_rows(rows: DataFrame) -> DataFrame:
    """Rows scoring drops, with the reason: 'invalid_pincode' first, then 'invalid_date'."""
    keyed = with_row_keys(rows)
    reason = F.when(~F.col("pincode_valid"), F.lit("invalid_pincode")).when(
        F.col("Month").isNull(), F.lit("invalid_date")
    )
    return keyed.select(
        "feed", "source_file", "row_no", "received_at", reason.alias("reason"), "pincode", "date"
    ).where(F.col("reason").isNotNull())


def clean_feed(rows: DataFrame) -> DataFrame:
    """Month names and canonical state and district names on every row; no row removed."""
    return rows.select(
        "feed",
        "source_file",
        "row_no",
        "received_at",
        month_label(parse_dayfirst_date("date")).alias("Month"),
        canonical_state("state").alias("state"),
        canonical_district("district").alias("district"),
        "pincode",
        *COUNT_COLUMNS,
    )
