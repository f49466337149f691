"""Request selection and gating against reference SQL, and accepted-request outputs
against the single-grid jobs."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumigrid.operators import keyed
from lumigrid.plans import panel_jobs, request_jobs
from lumigrid.plans import request_sql as S
from tests.compare import assert_same_rows, duckdb_frame

# Results that accepted requests alone get.
RESULTS = [
    request_jobs.request_trends,
    request_jobs.request_series,
    request_jobs.request_heatmaps,
    request_jobs.request_reports,
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    r = os.path.join(data_dir, request.param)
    if not os.path.isdir(r):
        pytest.skip("no such tables")
    return r


def test_select_panels(spark, root):
    assert_same_rows(request_jobs.select_panels(spark, root), duckdb_frame(root, S.SELECT_PANELS_SQL), ["request_id", "panel_id"])


def test_batch_status(spark, root):
    expected = duckdb_frame(root, S.REQUEST_BATCH_STATUS_SQL)
    assert_same_rows(request_jobs.request_batch_status(spark, root), expected, ["request_id"])


def test_reports_on_default_grid_match_panel_reports(spark, root):
    got = request_jobs.request_reports(spark, root)
    status = request_jobs.request_batch_status(spark, root)
    default = status.join(
        spark.read.parquet(f"{root}/analysis_requests.parquet").where((F.col("grid_cols") == 9) & (F.col("grid_rows") == 15)),
        "request_id",
    ).where(F.col("ok"))
    lum = panel_jobs.luminance_report(spark, root)
    joined = got.join(default.select("request_id"), "request_id").join(
        lum.select("panel_id", F.col("average").alias("a2"), F.col("uniformity").alias("u2")), "panel_id"
    )
    assert joined.where((F.col("average") != F.col("a2")) | (F.col("uniformity") != F.col("u2"))).count() == 0


def test_series_hold_every_point_on_the_requested_grid(spark, data_dir, monkeypatch):
    """Panels are joined in stretches of 64 points, so ordinary ones span several."""
    monkeypatch.setattr(keyed, "BUCKET_SHIFT", 6)
    root = os.path.join(data_dir, "sf0.001")
    got = request_jobs.request_series(spark, root).where("kind = 'measured' AND metric = 'lum'").toPandas()
    requests = spark.read.parquet(f"{root}/analysis_requests.parquet").select("request_id", "grid_cols")
    accepted = request_jobs.request_batch_status(spark, root).where("ok").select("request_id")
    chosen = request_jobs.select_panels(spark, root).join(accepted, "request_id").join(requests, "request_id").toPandas()
    points = panel_jobs.current_points(spark, root).select("panel_id", "pos", "name", "lum").toPandas()
    want = chosen.merge(points, on="panel_id")
    want["col"], want["row"] = want.pos % want.grid_cols, want.pos // want.grid_cols
    want = want.sort_values(["request_id", "panel_id", "col", "row"])
    want["v_pos"] = want.groupby(["request_id", "panel_id"]).cumcount()
    for direction, seq, t in (("horizontal", "pos", "name"), ("vertical", "v_pos", "v_pos")):
        found = got[got.direction == direction].sort_values(["request_id", "panel_id", "seq"])
        expected = want.sort_values(["request_id", "panel_id", seq])
        assert len(found) == len(expected) > 0
        assert found.panel_id.tolist() == expected.panel_id.tolist() and found.seq.tolist() == expected[seq].tolist()
        assert np.array_equal(found.t.astype(float), expected[t].astype(float), equal_nan=True)
        assert np.array_equal(found.value.astype(float), expected.lum.astype(float), equal_nan=True)


def test_run_writes_points_once_for_all_requests(spark, data_dir, scratch):
    summary = request_jobs.analysis_request_run(spark, os.path.join(data_dir, "sf0.001"), f"{scratch}/run").toPandas()
    read = lambda name: spark.read.parquet(f"{scratch}/run/{name}")
    points, pairs = read("enriched_points"), read("request_panels")
    assert points.count() == points.select(*request_jobs.GRID_KEYS, "pos").distinct().count()
    sizes = pairs.join(points, request_jobs.GRID_KEYS).groupBy("request_id", "panel_id").count().collect()
    assert {(r.request_id, r.panel_id, r["count"]) for r in sizes} == set(zip(summary.request_id, summary.panel_id, summary.n_points))


def test_selected_panels_are_not_written_first(spark, data_dir, monkeypatch):
    """The pairs can be far more than the tables they come from."""
    monkeypatch.setattr(request_jobs.staging, "stage", None)
    assert request_jobs.select_panels(spark, os.path.join(data_dir, "sf0.001")).count() > 0


def test_points_are_repeated_for_requests_in_tasks_of_bounded_size(spark, data_dir, monkeypatch):
    """A large panel that many requests name gives far more rows than it has points."""
    frame, asked = type(spark.range(0)), []
    repartition = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda df, tasks, *keys: asked.append(tasks) or repartition(df, tasks, *keys))
    monkeypatch.setattr(request_jobs, "REPEATS_PER_TASK", 100, raising=False)
    rows = request_jobs.request_series(spark, os.path.join(data_dir, "sf0.001")).where("kind = 'measured'").count()
    assert rows // 4 // 100 in asked


def test_points_are_dealt_out_once_for_all_results(spark, data_dir, monkeypatch):
    """Once to pick the current points, once for panels that need a full check, once for the results."""
    frame, asked = type(spark.range(0)), []
    repartition = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda df, tasks, *keys: asked.append(keys) or repartition(df, tasks, *keys))
    monkeypatch.setattr(keyed, "POINTS_PER_TASK", 100)
    request_jobs.request_reports(spark, os.path.join(data_dir, "sf0.001"))
    assert len([keys for keys in asked if "panel_id" in keys]) == 3
