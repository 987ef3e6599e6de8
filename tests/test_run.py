"""The end-to-end run writes every output and can be rerun after a stop without duplicates."""

from __future__ import annotations

import shutil

from pinstrain.plans import directory, run, scoring


def test_rerun_after_stop_replaces_outputs(spark, sf0001, tmp_path):
    out = str(tmp_path / "run")
    first = {r.output: r.rows for r in run.run_gap_analysis(spark, sf0001, out).collect()}
    assert set(first) == {
        "clean_feed", "geo_master", "scores", "priority_report", "severity_distribution",
        "top_states", "top_districts", "map_markers", "heat_grid", "run_metrics",
    }
    assert first["geo_master"] == directory.compute_geo_master(spark, sf0001).count()
    assert first["scores"] == scoring.compute_scores(spark, sf0001).count()
    assert first["run_metrics"] == 1 and first["priority_report"] <= 200

    # A stopped attempt leaves a stray file behind in an output folder.
    geo_files = sorted((tmp_path / "run" / "geo_master").glob("part-*.parquet"))
    shutil.copy(geo_files[0], tmp_path / "run" / "geo_master" / "part-99999-left-by-a-stopped-run.parquet")
    second = {r.output: r.rows for r in run.run_gap_analysis(spark, sf0001, out).collect()}
    assert second == first
    assert spark.read.parquet(f"{out}/geo_master").count() == first["geo_master"]
    assert spark.read.json(f"{out}/scores").count() == first["scores"]
