"""Spark jobs against the plain SQL statements of their results, run in DuckDB at sf0.01."""

from __future__ import annotations

import math

import duckdb
import pytest

from pinstrain.plans import directory, feeds, history, reports, scoring
from pinstrain.plans.reference_sql import REFERENCE_SQL
from pinstrain.settings import FEED_TABLES

JOBS = {
    "monthly_totals": scoring.monthly_totals,
    "score_pincodes": scoring.score_pincodes,
    "zscore": scoring.zscore,
    "build_geo_master": directory.build_geo_master,
    "top_pincodes": reports.top_pincodes,
    "severity_distribution": reports.severity_distribution,
    "district_rollup": reports.district_rollup,
    "normalize_pincode": feeds.normalize_pincode,
    "parse_dayfirst_date": feeds.parse_dayfirst_date,
    "canonical_join_key": directory.canonical_join_key,
    "coerce_coords": directory.coerce_coords,
    "directory_quality": directory.directory_quality,
    "feed_month_volume": feeds.feed_month_volume,
    "state_band_counts": reports.state_band_counts,
    "pincode_match_gaps": reports.pincode_match_gaps,
    "locate_unmatched_pincodes": reports.locate_unmatched_pincodes,
    "apply_baseline_scaler": history.apply_baseline_scaler,
    "upsert_feed_deliveries": history.upsert_feed_deliveries,
    "score_pincodes_deduplicated": history.score_pincodes_deduplicated,
    "standardize_against_baseline": history.standardize_against_baseline,
    "severity_transitions": history.severity_transitions,
    "scores_as_of_week": history.scores_as_of_week,
    "combine_feeds": scoring.combine_feeds,
    "total_row_count": scoring.total_row_count,
    "damped_load": scoring.damped_load,
    "month_weight": scoring.month_weight,
    "recency_weighted_load": scoring.recency_weighted_load,
    "attach_geography": reports.attach_geography,
    "criticality_index": reports.criticality_index,
    "round_index": reports.round_index,
    "severity_band": scoring.severity_band,
    "service_tier": scoring.service_tier,
    "filter_high_impact": reports.filter_high_impact,
    "state_impact_counts": reports.state_impact_counts,
    "top_states": reports.top_states,
    "top_districts": reports.top_districts,
    "rank_scores": scoring.rank_scores,
    "run_metrics": reports.run_metrics,
}


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return value.isoformat()[:10]
    return value


def _keyed(records):
    """Rows keyed by their non-float fields; floats are compared with a tolerance."""
    out = {}
    for r in records:
        values = tuple(_norm(v) for v in r)
        key = tuple(v for v in values if not isinstance(v, float))
        assert key not in out, f"rows are not unique on their non-float fields: {key}"
        out[key] = [v for v in values if isinstance(v, float)]
    return out


def _close(a, b) -> bool:
    return len(a) == len(b) and all(
        (x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9))
        for x, y in zip(a, b)
    )


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for name in [*FEED_TABLES.values(), "post_offices", "scaler_fits"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf001, duck, name):
    df = JOBS[name](spark, sf001)
    rel = duck.sql(REFERENCE_SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got = _keyed(tuple(r) for r in df.collect())
    expected = _keyed(rel.fetchall())
    assert got.keys() == expected.keys()
    differing = [k for k in got if not _close(got[k], expected[k])]
    assert not differing, [(k, got[k], expected[k]) for k in differing[:5]]
