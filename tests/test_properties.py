"""Laws the design relies on, checked on generated rows (made up by Hypothesis)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pinstrain.operators import reports, scoring
from pinstrain.plans import reports as report_plans

FEEDS = ["enrolment", "biometric", "demographic"]
ROW = st.tuples(
    st.sampled_from(FEEDS),
    st.sampled_from(["110001", "110002", "990001"]),
    st.sampled_from(["January", "June", "December"]),
    st.floats(min_value=0, max_value=1000, allow_nan=False),
)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(ROW, min_size=1, max_size=40))
def test_conditional_aggregate_equals_outer_joins(spark, rows):
    df = spark.createDataFrame([(f, p, m, s, 1) for f, p, m, s in rows], "feed string, pincode string, Month string, score double, txn_count long")
    combined = {(r.pincode, r.Month): tuple(r)[2:] for r in scoring.combine_feeds(df).collect()}
    totals = scoring.monthly_totals(df)
    keys = ["pincode", "Month"]
    parts = {
        feed: totals.where(F.col("feed") == feed).select(*keys, F.col("score").alias(f"s_{feed}"), F.col("txn_count").alias(f"c_{feed}"))
        for feed in FEEDS
    }
    joined = parts["enrolment"].join(parts["biometric"], keys, "full").join(parts["demographic"], keys, "full").fillna(0)
    expected = {
        (r.pincode, r.Month): (r.s_enrolment, r.s_biometric, r.s_demographic, r.c_enrolment, r.c_biometric, r.c_demographic)
        for r in joined.collect()
    }
    assert combined.keys() == expected.keys()
    for k, v in combined.items():
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(v, expected[k]))


@SLOW
@given(st.lists(st.floats(min_value=0, max_value=1e6, allow_nan=False), min_size=2, max_size=50))
def test_zscore_laws(spark, values):
    df = spark.createDataFrame([(f"{100000 + i}", v) for i, v in enumerate(values)], "pincode string, EMA_i double")
    z = [r.z_score for r in scoring.zscore(df).orderBy("pincode").collect()]
    mean = sum(values) / len(values)
    sd = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
    if sd <= 1e-12 * abs(mean):
        assert all(v == 0.0 for v in z)
        return
    assert abs(sum(z) / len(z)) < 1e-6
    assert math.isclose(math.sqrt(sum(v * v for v in z) / len(z)), 1.0, rel_tol=1e-6)
    order = sorted(range(len(values)), key=lambda i: values[i])
    assert all(z[a] <= z[b] + 1e-12 for a, b in zip(order, order[1:]))


def test_report_counts_add_up(spark, sf001):
    matched = report_plans.matched(spark, sf001)
    n = matched.count()
    assert sum(r.pincodes for r in reports.severity_distribution(matched).collect()) == n
    bands = reports.state_band_counts(matched)
    per_band = {r.severity: r.pincodes for r in bands.groupBy("severity").agg(F.sum("pincodes").alias("pincodes")).collect()}
    assert per_band == {r.severity: r.pincodes for r in reports.severity_distribution(matched).collect()}
    high = {r.state: r.pincodes for r in reports.state_impact_counts(matched).collect()}
    from_bands = {}
    for r in bands.where(F.col("severity").isin("Extreme", "Critical") & F.col("state").isNotNull()).collect():
        from_bands[r.state] = from_bands.get(r.state, 0) + r.pincodes
    assert high == from_bands
    indexed = reports.criticality_index(matched)
    top = indexed.orderBy(F.col("z_score").desc()).first()
    assert top.Criticality_Index == 100.0


def test_feed_mix_shares_add_up_and_match_scores(spark, sf001):
    from pinstrain.plans import scoring as scoring_plans

    mix = scoring_plans.pincode_feed_mix(spark, sf001).collect()
    scores = {r.pincode: r.EMA_i for r in scoring_plans.compute_scores(spark, sf001).collect()}
    assert {r.pincode for r in mix} == set(scores)
    for r in mix:
        assert math.isclose(r.EMA_i, scores[r.pincode], rel_tol=1e-9)
        shares = [r.enrolment_share, r.biometric_share, r.demographic_share]
        if r.EMA_i:
            assert math.isclose(sum(shares), 1.0, rel_tol=1e-9) and all(0 <= s <= 1 for s in shares)
