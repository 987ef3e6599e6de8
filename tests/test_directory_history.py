"""Geo master rules, the delivery store, history jobs and sketches. Rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pinstrain.functions.dates import utc_instant
from pinstrain.operators import deliveries, history
from pinstrain.operators.deliveries import STORE_COLUMNS, merge_deliveries
from pinstrain.operators.directory import MissingColumnError, build_geo_master, conform_columns, merge_geo_master
from pinstrain.operators.feeds import tag_feeds
from pinstrain.plans import scoring, sketches

OFFICES = [
    (0, "751001", "KHORDHA", "ODISHA", "abc", "85.8"),  # junk latitude loses to the next office
    (1, "751001", "KHORDHA", "ODISHA", "20.25", "85.75"),
    (2, "628001", None, "TAMIL NADU", "9.1", "78.1"),  # null district kept although a later office has one
    (3, "628001", "TUTICORIN", "TAMIL NADU", "9.2", "78.2"),
    (4, "110059.0", "WEST", "DELHI", "0.0", "77.0"),
    (5, " 110059", "WEST", "DELHI", "28.5", "77.0"),
    (6, None, "X", "Y", "10", "10"),
    (7, "261201", "NA", "", "27.5", "60.0"),
]


@pytest.fixture(scope="module")
def offices(spark):
    schema = "row_no bigint, pincode string, district string, statename string, latitude string, longitude string"
    return spark.createDataFrame(OFFICES, schema)


def test_geo_master_rules(offices):
    got = sorted(tuple(r) for r in build_geo_master(offices).collect())
    assert got == [
        ("110059", "WEST", "DELHI", 28.5, 77.0),
        ("261201", None, None, 27.5, 60.0),
        ("628001", None, "TAMIL NADU", 9.1, 78.1),
        ("751001", "KHORDHA", "ODISHA", 20.25, 85.75),
    ]


def test_conform_columns_names_missing_column(spark):
    df = spark.createDataFrame([(1, "1", "a", "b", "1")], "row_no bigint, ` PinCode ` string, District string, StateName string, Latitude string")
    with pytest.raises(MissingColumnError, match="longitude"):
        conform_columns(df)


def test_merge_geo_master_order_and_repeats(offices):
    full = sorted(tuple(r) for r in merge_geo_master(None, offices).collect())
    slices = [offices.where(F.col("row_no").between(lo, lo + 1)) for lo in (0, 2, 4, 6)]
    stored = None
    for s in [slices[3], slices[1], slices[0], slices[0], slices[2]]:
        stored = merge_geo_master(stored, s)
    assert sorted(tuple(r) for r in stored.collect()) == full


def _feed_rows(spark, rows):
    schema = ("source_file string, row_no bigint, received_at timestamp, date string, state string, district string, "
              "pincode string, bio_age_5_17 string, bio_age_17_ string")
    return tag_feeds({"biometric": spark.createDataFrame(rows, schema)})


def test_large_merges_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "ROWS_PER_TASK", 2)
    at = dt.datetime(2025, 1, 8, tzinfo=dt.timezone.utc)
    rows = [("f.csv", n, at, "01-01-2025", "Goa", "X", "403512", "1", "1") for n in range(20)]
    one = _feed_rows(spark, rows)
    store = merge_deliveries(None, one.union(one.withColumn("feed", F.lit("demographic")).select(one.columns)))
    assert store.rdd.getNumPartitions() == 20 and store.count() == 40


def test_delivery_store_keeps_latest_and_is_idempotent(spark):
    t1 = dt.datetime(2025, 1, 8, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc)
    first = [("f.csv", 2, t1, "01-01-2025", "Goa", "X", "403512", "1", "1"),
             ("f.csv", 2, t1, "01-01-2025", "Goa", "X", "403512", "1", "1"),  # loaded twice
             ("f.csv", 3, t1, "02-01-2025", "Goa", "X", "403512", "2", "2")]
    again = [("f.csv", 2, t2, "01-01-2025", "Goa", "X", "403512", "5", "5")]  # re-delivered line
    store = merge_deliveries(None, _feed_rows(spark, first))
    store = merge_deliveries(store, _feed_rows(spark, again))
    twice = merge_deliveries(store, _feed_rows(spark, again))
    got = sorted((r.row_no, r.bio_age_5_17) for r in store.collect())
    assert got == [(2, "5"), (3, "2")]
    assert sorted(map(tuple, twice.select(*STORE_COLUMNS).collect())) == sorted(map(tuple, store.select(*STORE_COLUMNS).collect()))


def test_scores_as_of_week_last_cutoff_equals_batch(spark, sf001):
    rows = scoring.feed_rows(spark, sf001)
    weekly = history.scores_as_of_week(rows)
    last = weekly.where(F.col("as_of") == weekly.agg(F.max("as_of")).first()[0]).select("pincode", "EMA_i", "z_score")
    batch = scoring.compute_scores(spark, sf001)
    joined = last.alias("a").join(batch.alias("b"), "pincode", "full")
    assert joined.where(F.col("a.EMA_i").isNull() | F.col("b.EMA_i").isNull()
                        | (F.abs(F.col("a.z_score") - F.col("b.z_score")) > 1e-9)).count() == 0


def test_scores_as_of_week_matches_cut_rows(spark, sf001):
    rows = scoring.feed_rows(spark, sf001)
    cutoff = history.weekly_cutoffs()[30]
    weekly = history.scores_as_of_week(rows).where(F.col("as_of") == history.utc_instant(cutoff))
    direct = scoring.ops.score_scored_rows(scoring.feed_ops.scored_rows(rows.where(F.col("received_at") < utc_instant(cutoff))))
    a = sorted((r.pincode, round(r.EMA_i, 6), round(r.z_score, 6)) for r in weekly.select("pincode", "EMA_i", "z_score").collect())
    b = sorted((r.pincode, round(r.EMA_i, 6), round(r.z_score, 6)) for r in direct.collect())
    assert a == b and a


def test_sketch_estimates_within_bounds(spark, sf001):
    est = {r.state: r.pincodes_estimate for r in sketches.approx_distinct_pincodes_by_state(spark, sf001).collect()}
    exact = {r.state: r.pincodes for r in sketches.distinct_pincodes_by_state_exact(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for state, n in exact.items():
        assert est[state] == n if n < 100 else abs(est[state] - n) <= 0.05 * n


def test_quantiles_are_exact_for_few_pincodes(spark, sf001):
    import math

    values = sorted(r.EMA_i for r in scoring.compute_scores(spark, sf001).collect())
    got = {r.q: r.EMA_i_estimate for r in sketches.approx_ema_quantiles(spark, sf001).collect()}
    for q, v in got.items():
        assert v == values[math.ceil(q * len(values)) - 1]


def test_hot_pincodes_over_one_percent(spark, sf001):
    hot = {(r.feed, r.pincode) for r in sketches.approx_hot_pincodes(spark, sf001).collect()}
    assert ("biometric", "990001") in hot


def test_odd_tables_run(spark, odd_dir):
    scores = scoring.compute_scores(spark, odd_dir)
    assert scores.count() > 0
    assert scores.where(F.col("z_score").isNull() | F.col("EMA_i").isNull() | (F.col("EMA_i") < 0)).count() == 0
    assert scores.select("pincode").distinct().count() == scores.count()


def test_district_weekly_trend_ends_at_the_district_rollup(spark, sf001):
    from pinstrain.plans import history as history_plans
    from pinstrain.plans import reports

    trend = history_plans.district_weekly_trend(spark, sf001)
    last = trend.agg(F.max("as_of")).first()[0]
    at_end = {(r.District, r.State): (round(r.Cumulative_EMA_Gap, 6), r.pincodes)
              for r in trend.where(F.col("as_of") == last).collect()}
    rollup = {(r.District, r.State): (round(r.Cumulative_EMA_Gap, 6), r.Critical_Pincodes_Count)
              for r in reports.district_rollup(spark, sf001).collect()}
    assert at_end == rollup
    rows = sorted((r.District, r.State, r.as_of, r.Cumulative_EMA_Gap, r.change) for r in trend.collect())
    for prev, cur in zip(rows, rows[1:]):
        if prev[:2] == cur[:2]:
            assert cur[4] == pytest.approx(cur[3] - prev[3])
        else:
            assert cur[4] is None


def test_reports_fail_when_nothing_matches(spark):
    from pinstrain.operators import reports

    scores = spark.createDataFrame([("110001", 1.0, 0.0)], "pincode string, EMA_i double, z_score double")
    geo = spark.createDataFrame([("999999", "X", "Y", 1.0, 2.0)], "pincode string, district string, statename string, latitude double, longitude double")
    with pytest.raises(reports.NoMatchError):
        reports.require_matches(reports.attach_geography(scores, geo))


def test_map_fails_on_unusable_boundary(spark, tmp_path):
    from pinstrain.plans import maps

    # A made-up boundaries table whose map boundary (document 1) has no features.
    src = tmp_path / "tables"
    src.mkdir()
    spark.createDataFrame([(1, "empty", '{"type": "FeatureCollection", "features": []}')],
                          "boundary_id long, name string, geojson string").write.parquet(str(src / "boundaries.parquet"))
    with pytest.raises(maps.BoundaryError, match="no usable geometry"):
        maps.map_edges(spark, str(src))
