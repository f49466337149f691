"""Per-panel jobs against their reference SQL, on the smallest tables and on the
copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from lumigrid.plans import panel_jobs as J
from lumigrid.plans import panel_sql as S
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (J.current_points, S.CURRENT_POINTS_SQL, ["panel_id", "pos"]),
    (J.chromaticity_uv, S.CHROMATICITY_UV_SQL, ["panel_id", "pos"]),
    (J.grid_coordinates, S.GRID_COORDINATES_SQL, ["panel_id", "pos"]),
    (J.reference_point, S.REFERENCE_POINT_SQL, ["panel_id"]),
    (J.delta_uv, S.DELTA_UV_SQL, ["panel_id", "pos"]),
    (J.grid_coverage, S.GRID_COVERAGE_SQL, ["panel_id"]),
    (J.luminance_stats, S.LUMINANCE_STATS_SQL, ["panel_id"]),
    (J.delta_uv_stats, S.DELTA_UV_STATS_SQL, ["panel_id"]),
    (J.color_uniformity, S.COLOR_UNIFORMITY_SQL, ["panel_id"]),
    (J.panel_uniformity_summary, S.PANEL_UNIFORMITY_SUMMARY_SQL, ["panel_id"]),
    (J.row_averages, S.ROW_AVERAGES_SQL, ["panel_id", "pos"]),
    (J.column_averages, S.COLUMN_AVERAGES_SQL, ["panel_id", "pos"]),
    (J.vertical_order, S.VERTICAL_ORDER_SQL, ["panel_id", "pos"]),
    (J.row_profile, S.ROW_PROFILE_SQL, ["panel_id", "row_idx"]),
    (J.column_profile, S.COLUMN_PROFILE_SQL, ["panel_id", "col_idx"]),
    (J.enriched_points, S.ENRICHED_POINTS_SQL, ["panel_id", "pos"]),
    (J.preview, S.PREVIEW_SQL, ["panel_id", "pos"]),
    (J.luminance_report, S.LUMINANCE_REPORT_SQL, ["panel_id"]),
    (J.color_report, S.COLOR_REPORT_SQL, ["panel_id"]),
]


def _roots(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql, key):
    for root in _roots(data_dir):
        expected = duckdb_frame(root, sql)
        assert_same_rows(job(spark, root), expected, key)
