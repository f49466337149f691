"""Checks, heatmaps, samples and fleet jobs against their reference SQL."""

import os

import pytest

from lumigrid.plans import fleet_jobs as FJ
from lumigrid.plans import panel_jobs as J
from lumigrid.plans import panel_sql as S
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (J.readings_panel_errors, S.READINGS_PANEL_ERRORS_SQL, ["panel_id"]),
    (J.luminance_heatmap, S.LUMINANCE_HEATMAP_SQL, ["panel_id", "grid_x", "grid_y"]),
    (J.duv_heatmap, S.DUV_HEATMAP_SQL, ["panel_id", "grid_x", "grid_y"]),
    (J.position_sample, S.POSITION_SAMPLE_SQL, ["panel_id", "sample_idx"]),
    (FJ.daily_uniformity_summary, S.DAILY_UNIFORMITY_SUMMARY_SQL, ["day"]),
    (FJ.lowest_luminance_uniformity_top_k, S.LOWEST_LUMINANCE_UNIFORMITY_TOP_K_SQL, ["rank"]),
    (FJ.worst_color_uniformity_top_k, S.WORST_COLOR_UNIFORMITY_TOP_K_SQL, ["rank"]),
    (FJ.uniformity_histogram, S.UNIFORMITY_HISTOGRAM_SQL, ["bin_lo"]),
    (FJ.uniformity_outliers, S.UNIFORMITY_OUTLIERS_SQL, ["panel_id"]),
    (FJ.fleet_position_profile, S.FLEET_POSITION_PROFILE_SQL, ["pos"]),
    (FJ.panel_deviation_from_fleet, S.PANEL_DEVIATION_FROM_FLEET_SQL, ["panel_id"]),
    (FJ.remeasurement_changes, S.REMEASUREMENT_CHANGES_SQL, ["panel_id"]),
    (FJ.reading_quality_audit, S.READING_QUALITY_AUDIT_SQL, ["panel_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql, key):
    for name in ("sf0.001", "odd"):
        root = os.path.join(data_dir, name)
        if not os.path.isdir(root):
            continue
        expected = duckdb_frame(root, sql)
        assert_same_rows(job(spark, root), expected, key, rel=1e-9)
