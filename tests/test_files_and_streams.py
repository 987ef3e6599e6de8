"""Writers and readers round-trip exactly; streams survive restarts. Rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pinstrain.operators import scoring
from pinstrain.operators.feeds import flagged_scored_rows, tag_feeds
from pinstrain.plans.directory import GEO_SCHEMA
from pinstrain.sources import files
from pinstrain.streaming import deliveries


def test_csv_round_trip_keeps_text_nulls_and_doubles(spark):
    rows = [
        ("011001", 'NEW, "OLD" DELHI', None, 28.613939123456789, 77.2090),
        ("215403", None, "UP", 0.1 + 0.2, -1e-7),
        ("990001", "x" * 300, "Aé", 1.0, 2.0),
    ]
    df = spark.createDataFrame(rows, GEO_SCHEMA)
    path = tempfile.mkdtemp() + "/geo"
    files.write_csv_table(df, path)
    back = files.read_csv_table(spark, path, GEO_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_cleaned_feeds_are_sorted_in_small_tasks(spark):
    """Twenty files, which Spark counts as 4 MB each at least, are not sorted by one task; the session's setting comes back."""
    from pinstrain.operators.feeds import clean_feed
    from pinstrain.plans.feeds import write_cleaned_feeds

    folder = tempfile.mkdtemp()
    at = dt.datetime(2025, 1, 8, tzinfo=dt.timezone.utc)
    rows = [("b1.csv", i, at, "01-02-2025", "Goa", "x", "403512", "1", "1") for i in range(200)]
    spark.createDataFrame(rows, FEED_SCHEMA).repartition(20).write.parquet(f"{folder}/feed")
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        assert write_cleaned_feeds(clean_feed(tag_feeds({"biometric": spark.read.parquet(f"{folder}/feed")})), f"{folder}/out") == 200
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    written = [name for name in os.listdir(f"{folder}/out/biometric/source_file=b1.csv") if name.endswith(".csv")]
    assert len(written) >= 3
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == setting


def test_cleaned_feed_files_keep_empty_texts_apart_from_nulls(spark):
    from pinstrain.operators.feeds import clean_feed
    from pinstrain.plans.feeds import write_cleaned_feeds

    at = dt.datetime(2025, 1, 8, 0, 11, 7, 524770, tzinfo=dt.timezone.utc)
    rows = [("b1.csv", 2, at, "01-02-2025", "Goa", "x", "403512", "", None),
            ("b1.csv", 3, at, "junk", None, "a,b", "403512", '"q"', "7"),
            ("b2.csv", 2, at, "01-02-2025", "Goa", "x", "403512", "1", "1")]
    cleaned = clean_feed(tag_feeds({"biometric": spark.createDataFrame(rows, FEED_SCHEMA)}))
    base = tempfile.mkdtemp()
    assert write_cleaned_feeds(cleaned, base) == 3
    schema = ("Month string, row_no bigint, received_at timestamp, state string, district string, "
              "pincode string, bio_age_5_17 string, bio_age_17_ string")
    back = files.read_csv_table(spark, f"{base}/biometric", schema, files.NULL_MARKER)
    assert {r.received_at.replace(tzinfo=dt.timezone.utc) for r in back.collect()} == {at}
    got = sorted((r.source_file, r.row_no, r.Month, r.state, r.district, r.bio_age_5_17, r.bio_age_17_) for r in back.collect())
    assert got == [
        ("b1.csv", 2, "February", "Goa", "X", "", None),
        ("b1.csv", 3, None, None, "A,B", '"q"', "7"),
        ("b2.csv", 2, "February", "Goa", "X", "1", "1"),
    ]


def test_json_array_and_lines_read_back_alike(spark):
    rows = [("110001", 1.5, 0.25), ("215403", 2.123456789012345, -1.0000000000000002), ("990001", 0.0, 0.0),
            ("011001", None, 1e-300)]
    scores = spark.createDataFrame(rows, "pincode string, EMA_i double, z_score double")
    base = tempfile.mkdtemp()
    order = [F.col("z_score").desc(), F.col("pincode").asc()]
    assert files.write_scores_array(scores, f"{base}/array", order, pincode_as_number=True) == 4
    assert files.write_scores_lines(scores, f"{base}/lines", order) == 4
    array = sorted(map(tuple, files.read_scores_json(spark, f"{base}/array", multi_line=True).collect()))
    lines = sorted(map(tuple, files.read_scores_json(spark, f"{base}/lines", multi_line=False).collect()))
    assert array == lines == sorted(rows)
    text = "".join(r.value for r in spark.read.text(f"{base}/array").collect())
    assert text.startswith("[") and text.endswith("]")
    assert '"pincode":110001' in text and '"pincode":"011001"' in text


FEED_SCHEMA = ("source_file string, row_no bigint, received_at timestamp, date string, state string, "
               "district string, pincode string, bio_age_5_17 string, bio_age_17_ string")


def _delivery(week: int, n: int):
    at = dt.datetime(2025, 1, 8, tzinfo=dt.timezone.utc) + dt.timedelta(days=7 * week)
    out = []
    for i in range(n):
        month = (i + week) % 12 + 1
        late = "01-01-2024" if i % 7 == 0 else f"{1 + i % 28:02d}-{month:02d}-2025"  # late row, long before delivery
        pin = "990001" if i % 3 == 0 else f"{110000 + i % 5}"
        out.append((f"bio_w{week:03d}.csv", i + 2, at + dt.timedelta(seconds=i), late, "Goa", "X", pin, str(i % 4), "x" if i % 5 == 0 else "1"))
    return out


def test_streams_equal_batch_after_stop_and_restart(spark):
    base = tempfile.mkdtemp()
    landing = {"biometric": f"{base}/landing/biometric"}
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    schemas = {"biometric": schema}
    all_rows = []
    for weeks in [(0, 1), (2,), (3, 4)]:
        for w in weeks:
            rows = _delivery(w, 40 + w)
            all_rows += rows
            spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing["biometric"])
        for start, out in [(deliveries.start_monthly_totals, "totals"), (deliveries.start_scores, "scores")]:
            query = start(spark, landing, schemas, f"{base}/ck/{out}", f"{base}/out/{out}", 1)
            query.awaitTermination()
            query.stop()
    batch_rows = tag_feeds({"biometric": spark.createDataFrame(all_rows, FEED_SCHEMA)})
    batch_totals = scoring.monthly_totals(flagged_scored_rows(batch_rows))
    streamed = deliveries.latest_version(spark, f"{base}/out/totals")
    got = sorted((r.feed, r.pincode, r.Month, round(r.score, 9), r.txn_count) for r in streamed.collect())
    want = sorted((r.feed, r.pincode, r.Month, round(r.score, 9), r.txn_count) for r in batch_totals.collect())
    assert got == want and got
    batch_scores = scoring.score_scored_rows(flagged_scored_rows(batch_rows))
    streamed_scores = deliveries.latest_version(spark, f"{base}/out/scores/scores")
    got = sorted((r.pincode, round(r.EMA_i, 9), round(r.z_score, 9)) for r in streamed_scores.collect())
    want = sorted((r.pincode, round(r.EMA_i, 9), round(r.z_score, 9)) for r in batch_scores.collect())
    assert got == want


def test_totals_of_a_stream_are_stored_once(spark):
    base = tempfile.mkdtemp()
    landing = {"biometric": f"{base}/landing"}
    schemas = {"biometric": spark.createDataFrame([], FEED_SCHEMA).schema}
    starts = {"totals": deliveries.start_monthly_totals, "scores": deliveries.start_scores, "lag": deliveries.start_delivery_lag}
    all_rows = []
    for week in (0, 0, 1):  # the first delivery comes twice
        all_rows += _delivery(week, 40)
        spark.createDataFrame(_delivery(week, 40), FEED_SCHEMA).write.mode("append").parquet(landing["biometric"])
        for out, start in starts.items():
            start(spark, landing, schemas, f"{base}/ck/{out}", f"{base}/out/{out}").awaitTermination()
    assert not any(os.path.exists(f"{base}/ck/{out}/state") for out in starts)  # nothing is kept in the executors' memory
    rows = tag_feeds({"biometric": spark.createDataFrame(all_rows, FEED_SCHEMA)})
    lag = deliveries.latest_version(spark, f"{base}/out/lag")
    assert sorted(map(tuple, lag.collect())) == sorted(map(tuple, deliveries.delivery_lag(rows).collect()))


@pytest.mark.parametrize("cutoff_days", [0, 10_000])
def test_standardize_against_baseline_edges(spark, cutoff_days):
    from pinstrain.operators import history

    current = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "pincode string, EMA_i double")
    cutoff = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=cutoff_days)
    scaler = history.fit_scaler(current, cutoff)
    got = {r.pincode: r.z_baseline for r in history.standardize_against(current, scaler).collect()}
    assert got == {"a": -1.0, "b": 1.0}
    flat = history.fit_scaler(spark.createDataFrame([("a", 2.0)], "pincode string, EMA_i double"), cutoff)
    assert {r.z_baseline for r in history.standardize_against(current, flat).collect()} == {0.0}


def test_severity_transitions_marks_new_and_changed(spark):
    from pinstrain.operators import history

    before = spark.createDataFrame([("a", 0.5), ("b", 2.5)], "pincode string, z_score double")
    after = spark.createDataFrame([("a", 0.7), ("b", 3.5), ("c", 1.0)], "pincode string, z_score double")
    got = {r.pincode: (r.severity_before, r.severity_after, r.changed) for r in history.severity_transitions(before, after).collect()}
    assert got == {"a": ("Moderate", "Moderate", False), "b": ("Critical", "Extreme", True), "c": (None, "High", True)}


def test_deliveries_of_a_file_are_counted_by_many_tasks(spark, monkeypatch):
    from pinstrain.plans import feeds

    monkeypatch.setattr(feeds, "ROWS_PER_TASK", 10)
    rows = _delivery(0, 40) + _delivery(0, 30) + _delivery(1, 5)
    quality = feeds.feed_quality_by_file_of(tag_feeds({"biometric": spark.createDataFrame(rows, FEED_SCHEMA)}))
    assert {(r.source_file, r.rows, r.deliveries) for r in quality.collect()} == {("bio_w000.csv", 70, 40), ("bio_w001.csv", 5, 5)}


def test_score_array_is_read_once(spark):
    rows = [(str(110000 + i), i / 7, -i / 3) for i in range(3000)]
    path = tempfile.mkdtemp() + "/array"
    files.write_scores_array(spark.createDataFrame(rows, files.SCORES_SCHEMA), path, [F.col("pincode")])
    size = sum(len(r.value) + 1 for r in spark.read.text(path).collect())

    def bytes_read() -> int:
        return sum(s.getBytesRead() for s in spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())

    before = bytes_read()
    assert sorted(map(tuple, files.read_scores_json(spark, path, multi_line=True).collect())) == rows
    assert bytes_read() - before < 3 * size
