"""Physical plans: no row-at-a-time Python UDFs, no Cartesian products or nested-loop
joins, and scans that read only the needed columns."""

import os

import pytest

from lumigrid.plans import fleet_jobs as FJ
from lumigrid.plans import panel_jobs as J

JOBS = [
    J.current_points, J.delta_uv, J.color_uniformity, J.panel_uniformity_summary, J.enriched_points,
    J.horizontal_trend, J.vertical_trend, J.duv_heatmap, J.dark_regions, J.vertical_series,
    FJ.fleet_position_profile, FJ.panel_deviation_from_fleet, FJ.approx_color_uniformity, FJ.reading_quality_audit,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_row_udf_or_cartesian(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scans_prune_columns(spark, data_dir):
    plan = _plan(FJ.approx_distinct_panels_by_arrival_day(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<panel_id:string,ingested_at:timestamp>" in plan


def test_results_read_only_their_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    grid = _plan(J.grid_coordinates(spark, root))
    assert "lum:double" not in grid and "cie_x" not in grid and "extra" not in grid
    report = _plan(J.luminance_report(spark, root))
    assert "readings.parquet" in report and "extra" not in report


def test_vertical_order_needs_positions_alone(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (J.vertical_order, J.position_sample):
        plan = _plan(job(spark, root))
        assert "lum:double" not in plan and "cie_x" not in plan and plan.split("\n\n")[0].count("Join") == 1
