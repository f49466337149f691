"""Memory of a task stays bounded however many points a table has."""

import os

import pytest

from lumigrid.operators import keyed
from lumigrid.plans import fleet_jobs as FJ
from lumigrid.plans import panel_jobs as J
from tests.compare import assert_same_rows

JOBS = [J.column_profile]
# Other jobs that join all current points.
SPREAD = [
    J.delta_uv,
    J.delta_uv_stats,
    J.reference_point,
    J.row_profile,
    FJ.approx_color_uniformity,
    J.luminance_report,
    J.luminance_stats,
    J.chromaticity_uv,
    J.position_sample,
    J.vertical_order,
    J.grid_coverage,
    J.grid_coordinates,
    FJ.approx_duv_p95,
    FJ.approx_uniformity_quantiles,
]
KEYS = {"column_profile": ["panel_id", "col_idx"], "row_profile": ["panel_id", "row_idx"]}


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_tasks_grow_in_number_with_the_points(spark, data_dir, job, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    expected = job(spark, root).toPandas()
    monkeypatch.setattr(keyed, "POINTS_PER_TASK", 100)
    got = job(spark, root)
    tasks = spark.read.parquet(f"{root}/readings.parquet").count() // 100 + 1
    assert f", {tasks}), REPARTITION_BY_NUM" in got._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(got, expected, KEYS.get(job.__name__, [c for c in ("panel_id", "pos") if c in expected]), rel=1e-9)


@pytest.mark.parametrize("job", SPREAD, ids=[j.__name__ for j in SPREAD])
def test_points_are_dealt_by_their_number(spark, data_dir, job, monkeypatch):
    frame, asked = type(spark.range(0)), []
    repartition = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda df, tasks, *keys: asked.append(tasks) or repartition(df, tasks, *keys))
    monkeypatch.setattr(keyed, "POINTS_PER_TASK", 100)
    job(spark, os.path.join(data_dir, "sf0.001"))
    assert asked and min(asked) > 8


def test_points_are_not_sorted_to_be_joined(spark, data_dir, monkeypatch):
    monkeypatch.setattr(keyed, "POINTS_PER_TASK", 100)
    plan = J.delta_uv(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
