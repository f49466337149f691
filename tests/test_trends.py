"""Trend curves against an independent formulation of the same splines."""

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lumigrid.operators import trends
from lumigrid.operators.spline import evaluate, not_a_knot_slopes, sample_positions
from lumigrid.plans import panel_jobs as J


def reference_curve(t, y, x):
    """Interpolating curve by a dense solve: for 4+ knots a cubic with knots at
    t[2..m-3] (truncated power basis), else straight segments, both extended."""
    t = np.asarray(t, float)
    y = np.asarray(y, float)
    x = np.asarray(x, float)
    m = len(t)
    if m < 4:
        seg = np.clip(np.searchsorted(t, x, side="right") - 1, 0, m - 2)
        return y[seg] + (y[seg + 1] - y[seg]) / (t[seg + 1] - t[seg]) * (x - t[seg])
    c, s = t[0], (t[-1] - t[0]) or 1.0

    def basis(v):
        u = (v - c) / s
        cols = [np.ones_like(u), u, u**2, u**3]
        cols += [np.clip(u - (k - c) / s, 0, None) ** 3 for k in t[2 : m - 2]]
        return np.column_stack(cols)

    coef = np.linalg.solve(basis(t), y)
    return basis(x) @ coef


def test_golden_slopes_and_values():
    t = np.array([2.0, 5, 8, 11, 14])
    y = np.array([480.0, 500, 510, 495, 470])
    assert np.allclose(not_a_knot_slopes(t, y), [35 / 6, 25 / 4, -5 / 6, -95 / 12, -15 / 2])
    x = sample_positions(1, 15, 29)
    v = dict(zip(np.round(x, 6), evaluate(t, y, x)))
    for pos, want in [(1, 475), (2, 480), (3.5, 489.84375), (8, 510), (12.5, 482.34375), (15, 463.333333)]:
        assert abs(v[pos] - want) < 1e-6


@pytest.mark.parametrize("seed", range(20))
def test_matches_dense_solution(seed):
    rng = np.random.default_rng(seed)
    m = int(rng.integers(2, 20))
    t = np.sort(rng.choice(np.arange(0, 200), m, replace=False)).astype(float) / 7
    y = rng.normal(500, 20, m)
    x = np.linspace(t[0] - 3, t[-1] + 3, 97)
    assert np.allclose(evaluate(t, y, x), reference_curve(t, y, x), rtol=1e-9, atol=1e-7)
    assert np.allclose(evaluate(t, y, t), y, rtol=1e-12, atol=1e-9)


def test_interpolate_job(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        root = os.path.join(data_dir, "sf0.001")
    knots = pd.read_parquet(f"{root}/trend_knots.parquet").drop_duplicates()
    bounds = pd.read_parquet(f"{root}/trend_bounds.parquet")
    got = J.interpolate(spark, root).toPandas()
    expected = []
    for sid, k in knots.groupby("series_id"):
        b = bounds[bounds.series_id == sid]
        if len(b) != 1 or b.lo.isna().any() or b.hi.isna().any():
            continue
        if len(k) < 2 or k.t.isna().any() or k.t.duplicated().any():
            continue
        if not (np.isfinite(k.lum).all() and np.isfinite(k.duv).all()):
            continue
        k = k.sort_values("t")
        lo, hi = float(b.lo.iloc[0]), float(b.hi.iloc[0])
        x = sample_positions(lo, hi, 300)
        lum = reference_curve(k.t, k.lum, x)
        duv = reference_curve(k.t, k.duv, x)
        expected += [(sid, j, x[j], lum[j], duv[j]) for j in range(300)]
    exp = pd.DataFrame(expected, columns=["series_id", "sample_idx", "t", "lum", "duv"])
    assert len(got) == len(exp)
    merged = got.merge(exp, on=["series_id", "sample_idx"], suffixes=("", "_e"))
    assert len(merged) == len(exp)
    for c in ("t", "lum", "duv"):
        assert np.allclose(merged[c], merged[c + "_e"], rtol=1e-7, atol=1e-9), c


def test_panel_trends_against_pandas(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    a = J.analysis(spark, root)
    pts = a.with_duv.select("panel_id", "pos", "name", "lum", "duv").toPandas()
    errors = set(r.panel_id for r in a.errors.collect())
    h = J.horizontal_trend(spark, root).toPandas()
    v = J.vertical_trend(spark, root).toPandas()
    checked = 0
    for pid, p in pts.groupby("panel_id"):
        p = p.sort_values("pos")
        if pid in errors:
            assert (h.panel_id == pid).sum() == 0 and (v.panel_id == pid).sum() == 0
            continue
        p = p.assign(row=p.pos // 9, col=p.pos % 9)
        rows = p.groupby("row").agg(t=("name", "mean"), lum=("lum", "mean"), duv=("duv", "mean"))
        hp = h[h.panel_id == pid].sort_values("sample_idx")
        if len(rows) > 1:
            x = sample_positions(p.name.min(), p.name.max(), 300)
            assert np.allclose(hp.t, x)
            assert np.allclose(hp.lum, reference_curve(rows.t, rows.lum, x), rtol=1e-7)
            assert np.allclose(hp.duv, reference_curve(rows.t, rows.duv, x), rtol=1e-7, atol=1e-12)
        else:
            assert len(hp) == len(p)
        vert = p.sort_values(["col", "row"]).reset_index(drop=True)
        cols = vert.reset_index().groupby("col").agg(t=("index", "mean"), lum=("lum", "mean"), duv=("duv", "mean"))
        vp = v[v.panel_id == pid].sort_values("sample_idx")
        if len(cols) > 1:
            x = sample_positions(0, len(p) - 1, 300)
            assert np.allclose(vp.lum, reference_curve(cols.t, cols.lum, x), rtol=1e-7)
        else:
            assert len(vp) == len(p)
        checked += 1
    assert checked > 5


def test_blocked_solution_matches_whole_fit(spark, data_dir):
    """Curves split into blocks of a few knots give the same samples as whole fits."""
    from lumigrid.operators import trends

    root = os.path.join(data_dir, "sf0.001")
    a = J.analysis(spark, root)
    span = a.reference.selectExpr("panel_id", "min_name AS lo", "max_name AS hi")
    whole = trends.horizontal_trend(a.row_averaged, a.rows, a.errors, span, long_curve=10**9).toPandas()
    blocked = trends.horizontal_trend(a.row_averaged, a.rows, a.errors, span, long_curve=4).toPandas()
    assert len(whole) == len(blocked) > 0
    m = whole.merge(blocked, on=["panel_id", "sample_idx"], suffixes=("", "_b"))
    assert len(m) == len(whole)
    for c in ("t", "lum", "duv"):
        assert np.allclose(m[c], m[c + "_b"], rtol=1e-9, atol=1e-12), c


def test_long_curve_with_more_blocks_than_samples(spark):
    """300 samples leave many of 600 blocks without any."""
    idx = np.arange(2400)
    curve = pd.DataFrame({"panel_id": "a", "idx": idx, "t": idx + 1.0, "lum": 500 + np.sin(idx / 90), "duv": np.cos(idx / 70) / 100, "m": len(idx)})
    span = spark.createDataFrame([("a", 1.0, 2400.0)], "panel_id string, lo double, hi double")
    got = trends.sample_long_curves(spark.createDataFrame(curve), span, ["panel_id"], 4).toPandas().sort_values("sample_idx")
    x = sample_positions(1.0, 2400.0, 300)
    assert got.panel_id.eq("a").all() and got.sample_idx.tolist() == list(range(300)) and np.allclose(got.t, x)
    for c in ("lum", "duv"):
        assert np.allclose(got[c], evaluate(curve.t.to_numpy(), curve[c].to_numpy(), x), rtol=1e-7, atol=1e-12)


def test_curves_are_sampled_some_at_a_time():
    n = 2 * trends.CURVES_AT_ONCE + 1
    knots = pa.array([[0.0, 1.0 + k] for k in range(n)])
    ends = [pa.array([0.0] * n), pa.array([1.0 + k for k in range(n)])]
    batch = pa.RecordBatch.from_arrays([pa.array(range(n)), knots, knots, knots, *ends], ["key", "t", "lum", "duv", "lo", "hi"])
    parts = list(trends._sample_batches(iter([batch])))
    assert [len(p) for p in parts] == [trends.CURVES_AT_ONCE, trends.CURVES_AT_ONCE, 1]
    rows = pa.Table.from_batches(parts).to_pylist()
    assert [r["key"] for r in rows] == list(range(n))
    assert all(len(r["x"]) == trends.SAMPLES and r["x"][-1] == r["key"] + 1 and abs(r["lum"][-1] - r["x"][-1]) < 1e-9 for r in rows)
