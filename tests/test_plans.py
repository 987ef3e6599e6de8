"""Shape of the physical plans: JVM-only expressions, pruned scans, no single-task windows."""

from __future__ import annotations

import re

import pytest

from pinstrain.plans import directory, feeds, maps, reports, scoring, sketches


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "scores": scoring.compute_scores,
    "monthly_totals": scoring.monthly_totals,
    "geo_master": directory.compute_geo_master,
    "top_pincodes": reports.top_pincodes,
    "district_rollup": reports.district_rollup,
    "points_in_boundary": maps.points_in_boundary,
    "feed_month_volume": feeds.feed_month_volume,
    "distinct_by_state": sketches.approx_distinct_pincodes_by_state,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_cartesian(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert node not in plan


def test_scoring_has_no_window_and_prunes_columns(spark, sf0001):
    plan = _plan(scoring.compute_scores(spark, sf0001))
    assert "Window" not in plan
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert len(set(schemas)) == 3
    for schema in schemas:
        assert "pincode" in schema and "date" in schema
        assert "state" not in schema and "district" not in schema and "source_file" not in schema


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_nested_loop_join(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert "NestedLoopJoin" not in plan
