"""Trend curves: interpolating curves sampled 300 times.

Knots are gathered per curve in knot order and handed, one curve per row, to a
vectorised helper that fits and samples the curve (see
:mod:`lumigrid.operators.spline`). Samples come back as arrays and are exploded
by Spark into one row per sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumigrid.functions.numeric import is_finite
from lumigrid.operators.blocked_spline import sample_long_curves
from lumigrid.operators.spline import evaluate, sample_positions

PANEL = ("panel_id",)
SAMPLES = 300
# Curves with more knots than this are solved in blocks of this many knots.
LONG_CURVE_KNOTS = 2048
# Curves sampled together, so that memory does not grow with the curves of a task.
CURVES_AT_ONCE = 256
_SAMPLED = [T.StructField(n, T.ArrayType(T.DoubleType())) for n in ("x", "lum", "duv")]


def _sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, CURVES_AT_ONCE):
            yield _sample_some(batch.slice(at, CURVES_AT_ONCE))


def _sample_some(curves: pa.RecordBatch) -> pa.RecordBatch:
    *keys, ts, lums, duvs, los, his = curves.columns
    xs, ls, ds = [], [], []
    for t, lum, duv, lo, hi in zip(*(c.to_numpy(zero_copy_only=False) for c in (ts, lums, duvs, los, his))):
        t = np.asarray(t, dtype=float)
        x = sample_positions(float(lo), float(hi), SAMPLES)
        xs.append(x)
        ls.append(evaluate(t, np.asarray(lum, dtype=float), x))
        ds.append(evaluate(t, np.asarray(duv, dtype=float), x))
    sampled = [pa.array(values, pa.list_(pa.float64())) for values in (xs, ls, ds)]
    return pa.RecordBatch.from_arrays([*keys, *sampled], [*curves.schema.names[: len(keys)], "x", "lum", "duv"])


def sample_curves(curves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """curves: keys, knots (array of struct t, lum, duv sorted by t, >= 2 knots),
    lo, hi -> keys, sample_idx, t, lum, duv."""
    given = curves.select(*keys, "knots.t", "knots.lum", "knots.duv", F.col("lo").cast("double"), F.col("hi").cast("double"))
    s = given.mapInArrow(_sample_batches, T.StructType([*given.select(*keys).schema.fields, *_SAMPLED]))
    z = F.arrays_zip(F.col("x").alias("t"), "lum", "duv")
    return s.select(*keys, F.posexplode(z).alias("sample_idx", "_z")).select(
        *keys, F.col("sample_idx").cast("int"), "_z.t", "_z.lum", "_z.duv"
    )


def gather_knots(knots: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """keys, knots (sorted array of struct t, lum, duv), n_knots."""
    return knots.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(order.alias("_o"), "t", "lum", "duv"))).alias("_k")
    ).select(*keys, F.transform("_k", lambda e: F.struct(e["t"].alias("t"), e["lum"].alias("lum"), e["duv"].alias("duv"))).alias("knots"), F.size("_k").alias("n_knots"))


def interpolate(knots: DataFrame, bounds: DataFrame, samples_key: str = "series_id") -> DataFrame:
    """Sample each curve 300 times between its bounds.

    knots: (series_id, t, lum, duv), exact repeats allowed; bounds: (series_id,
    lo, hi). A curve gives rows only with non-null bounds, at least 2 knots,
    every t non-null and distinct, and every lum and duv finite.
    """
    key = [samples_key]
    k = knots.select(samples_key, "t", "lum", "duv").distinct()
    check = k.groupBy(samples_key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("t").alias("_nt"),
        F.bool_and(F.col("t").isNotNull() & is_finite(F.col("lum")) & is_finite(F.col("duv"))).alias("_ok"),
    )
    good = check.where((F.col("_n") >= 2) & (F.col("_nt") == F.col("_n")) & F.col("_ok")).select(samples_key)
    b = bounds.where(F.col("lo").isNotNull() & F.col("hi").isNotNull()).select(samples_key, "lo", "hi")
    curves = gather_knots(k.join(good, key, "left_semi"), key, F.col("t")).join(b, key)
    return sample_curves(curves, key)


def horizontal_trend(
    points: DataFrame,
    rows: DataFrame,
    errors: DataFrame,
    span: DataFrame,
    keys: Sequence[str] = PANEL,
    long_curve: int = LONG_CURVE_KNOTS,
) -> DataFrame:
    """Row-mean curves against point number.

    points: keys, pos, name, row_idx; rows: row knots; errors: failing keys; span:
    keys, lo = min(name), hi = max(name). Two or more knots: 300 samples from lo
    to hi. One knot: one row per point at t = name with the row means. A curve has
    one knot per grid row, so a panel with very many points has a long curve:
    curves of more than ``long_curve`` knots are solved in blocks of that size
    across tasks (:mod:`lumigrid.operators.blocked_spline`); the others are fitted
    whole.
    """
    k = list(keys)
    ok_rows = rows.join(errors, k, "left_anti")
    long_keys = ok_rows.groupBy(*k).agg(F.count(F.lit(1)).alias("m")).where(F.col("m") > long_curve)
    short_rows = ok_rows.join(long_keys.select(*k), k, "left_anti")
    gathered = gather_knots(short_rows, keys, F.col("row_idx"))
    multi = gathered.where(F.col("n_knots") >= 2).join(span, k)
    sampled = sample_curves(multi, keys)
    long_knots = ok_rows.join(long_keys, k).select(
        *k, F.col("row_idx").alias("idx"), "t", "lum", "duv", "m"
    )
    sampled = sampled.unionByName(sample_long_curves(long_knots, span, k, long_curve))
    # A panel with one knot has one grid row, so the first row of every panel is all that is read.
    means = gathered.where(F.col("n_knots") == 1).select(*k, F.col("knots")[0].alias("_mean"))
    single = points.where(F.col("row_idx") == 0).select(*k, "pos", "name").join(means, k).select(
        *k, F.col("pos").cast("int").alias("sample_idx"), F.col("name").alias("t"), "_mean.lum", "_mean.duv"
    )
    return sampled.unionByName(single)


def vertical_trend(columns: DataFrame, errors: DataFrame, keys: Sequence[str] = PANEL) -> DataFrame:
    """Column-mean curves against vertical position.

    columns: column knots with their number of points. Two or more knots: 300
    samples from 0 to n - 1. One knot: one row per point at t = v_pos, which runs
    from 0 to n - 1, with the column means.
    """
    k = list(keys)
    ok_cols = columns.join(errors, k, "left_anti")
    gathered = gather_knots(ok_cols, keys, F.col("col_idx"))
    span = columns.groupBy(*keys).agg(F.sum("n").alias("_n")).select(
        *keys, F.lit(0.0).alias("lo"), (F.col("_n") - 1).cast("double").alias("hi")
    )
    curves = gathered.join(span, k)
    sampled = sample_curves(curves.where(F.col("n_knots") >= 2), keys)
    # Positions are made in blocks, so that no array grows with the panel.
    last, block = F.col("hi").cast("long"), F.lit(1 << 16).cast("long")
    blocks = curves.where(F.col("n_knots") == 1).select(
        *k, F.col("knots")[0].alias("_mean"), last.alias("_last"), F.explode(F.sequence(F.lit(0).cast("long"), last, block)).alias("_first")
    )
    places = F.sequence(F.col("_first"), F.least(F.col("_first") + block - 1, F.col("_last")))
    single = blocks.select(*k, "_mean", F.explode(places).alias("v_pos")).select(
        *k, F.col("v_pos").cast("int").alias("sample_idx"), F.col("v_pos").cast("double").alias("t"), "_mean.lum", "_mean.duv"
    )
    return sampled.unionByName(single)
