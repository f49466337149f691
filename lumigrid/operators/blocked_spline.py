"""Not-a-knot cubic splines through very many knots, solved across tasks.

The knot slopes solve a tridiagonal system (see :mod:`lumigrid.operators.spline`).
For a long curve the knots are cut into blocks of ``block`` knots (the last block
takes the remainder, so every block has at least ``block`` knots). Each block
solves its own rows three times, for its right-hand side and for a unit coupling
to the slope just before and just after it, so that every slope in the block is

    s[i] = x[i] + alpha[i] * s[first - 1] + beta[i] * s[last + 1].

Writing this for each block's first and last slope gives a reduced system of two
unknowns per block, solved per curve; substituting back gives every slope. This
is exact, like a single solve, while no task holds more than one block.

Samples are then routed to the block whose knot range contains them and
evaluated there with the block's knots and the first knot of the next block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from lumigrid.plans.staging import stage

# Knots on each side that a block also receives, for the differences its
# equations need.
HALO = 3


def _thomas(sub: np.ndarray, diag: np.ndarray, sup: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    n = len(diag)
    cp = np.zeros(n)
    dp = np.zeros(n)
    cp[0] = sup[0] / diag[0]
    dp[0] = rhs[0] / diag[0]
    for k in range(1, n):
        den = diag[k] - sub[k] * cp[k - 1]
        cp[k] = sup[k] / den if k < n - 1 else 0.0
        dp[k] = (rhs[k] - sub[k] * dp[k - 1]) / den
    out = np.zeros(n)
    out[-1] = dp[-1]
    for k in range(n - 2, -1, -1):
        out[k] = dp[k] - cp[k] * out[k + 1]
    return out


def _rows(idx: np.ndarray, t: np.ndarray, y: np.ndarray, own: np.ndarray, m: int):
    """Tridiagonal coefficients of the own rows, from own and halo knots."""
    order = np.argsort(idx)
    idx, t, y, own = idx[order], t[order], y[order], own[order]
    base = idx[0]
    h = np.diff(t)
    d = np.diff(y) / h
    rows = idx[own]
    p = rows - base
    sub = np.zeros(len(rows))
    diag = np.zeros(len(rows))
    sup = np.zeros(len(rows))
    rhs = np.zeros(len(rows))
    for r, (i, q) in enumerate(zip(rows, p)):
        if i == 0:
            h0, h1, d0, d1 = h[q], h[q + 1], d[q], d[q + 1]
            diag[r], sup[r] = h1, h0 + h1
            rhs[r] = ((3 * h0 + 2 * h1) * h1 * d0 + h0 * h0 * d1) / (h0 + h1)
        elif i == m - 1:
            a, b, da, db = h[q - 2], h[q - 1], d[q - 2], d[q - 1]
            sub[r], diag[r] = a + b, a
            rhs[r] = (b * b * da + (2 * a + 3 * b) * a * db) / (a + b)
        else:
            hp, hn, dp_, dn = h[q - 1], h[q], d[q - 1], d[q]
            sub[r], diag[r], sup[r] = hn, 2 * (hp + hn), hp
            rhs[r] = 3 * (hn * dp_ + hp * dn)
    return rows, t[own], y[own], sub, diag, sup, rhs


def _local_solve(keys: list[str]):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        m = int(pdf["m"].iloc[0])
        idx = pdf["idx"].to_numpy(np.int64)
        own = pdf["own"].to_numpy(bool)
        t = pdf["t"].to_numpy(float)
        out = {}
        for metric in ("lum", "duv"):
            rows, tt, yy, sub, diag, sup, rhs = _rows(idx, t, pdf[metric].to_numpy(float), own, m)
            out["x_" + metric] = _thomas(sub, diag, sup, rhs)
            out["y_" + metric] = yy
        n = len(rows)
        unit_first = np.zeros(n)
        unit_first[0] = -sub[0]
        unit_last = np.zeros(n)
        unit_last[-1] = -sup[-1]
        res = pd.DataFrame(
            {
                "idx": rows,
                "t": tt,
                "lum": out["y_lum"],
                "duv": out["y_duv"],
                "x_lum": out["x_lum"],
                "x_duv": out["x_duv"],
                "alpha": _thomas(sub, diag, sup, unit_first),
                "beta": _thomas(sub, diag, sup, unit_last),
            }
        )
        for k in keys + ["block"]:
            res[k] = pdf[k].iloc[0]
        return res

    return solve


def _banded_solve(a: np.ndarray, rhs: np.ndarray, lower: int, upper: int) -> np.ndarray:
    """Solve a banded system stored as a[i, j - i + lower] (no pivoting; the
    reduced system is diagonally dominant)."""
    n = len(rhs)
    a = a.copy()
    b = rhs.astype(float).copy()
    for i in range(n):
        piv = a[i, lower]
        for r in range(i + 1, min(n, i + lower + 1)):
            f = a[r, i - r + lower] / piv
            if f == 0.0:
                continue
            for c in range(i, min(n, i + upper + 1)):
                a[r, c - r + lower] -= f * a[i, c - i + lower]
            b[r] -= f * b[i]
    x = np.zeros(n)
    for i in range(n - 1, -1, -1):
        s = b[i]
        for c in range(i + 1, min(n, i + upper + 1)):
            s -= a[i, c - i + lower] * x[c]
        x[i] = s / a[i, lower]
    return x


def reduced_boundaries(xf, xl, af, al, bf, bl):
    """First and last slope of every block from the blocks' coupling terms."""
    k = len(xf)
    n = 2 * k
    a = np.zeros((n, 5))
    rhs = np.zeros(n)
    for b in range(k):
        for row, x, al_, be_ in ((2 * b, xf[b], af[b], bf[b]), (2 * b + 1, xl[b], al[b], bl[b])):
            a[row, 2] = 1.0
            rhs[row] = x
            if b > 0:
                a[row, (2 * b - 1) - row + 2] -= al_
            if b < k - 1:
                a[row, (2 * b + 2) - row + 2] -= be_
    z = _banded_solve(a, rhs, 2, 2)
    return z[0::2], z[1::2]


_BOUND_TYPE = T.StructType([T.StructField(n, T.ArrayType(T.DoubleType())) for n in ("left_lum", "right_lum", "left_duv", "right_duv")])


@pandas_udf(_BOUND_TYPE)
def _reduced_udf(
    xfl: pd.Series, xll: pd.Series, xfd: pd.Series, xld: pd.Series, af: pd.Series, al: pd.Series, bf: pd.Series, bl: pd.Series
) -> pd.DataFrame:
    out = {"left_lum": [], "right_lum": [], "left_duv": [], "right_duv": []}
    for row in zip(xfl, xll, xfd, xld, af, al, bf, bl):
        xfl_, xll_, xfd_, xld_, af_, al_, bf_, bl_ = (np.asarray(v, dtype=float) for v in row)
        for metric, xf, xl in (("lum", xfl_, xll_), ("duv", xfd_, xld_)):
            first, last = reduced_boundaries(xf, xl, af_, al_, bf_, bl_)
            # The slope before a block is the previous block's last; after it,
            # the next block's first. Curve ends couple to nothing.
            out["left_" + metric].append(np.concatenate([[0.0], last[:-1]]))
            out["right_" + metric].append(np.concatenate([first[1:], [0.0]]))
    return pd.DataFrame(out)


@pandas_udf(T.ArrayType(T.LongType()))
def _route_udf(xs: pd.Series, firsts: pd.Series) -> pd.Series:
    return pd.Series(
        [np.clip(np.searchsorted(np.asarray(f, float), np.asarray(x, float), side="right") - 1, 0, len(f) - 1) for x, f in zip(xs, firsts)]
    )


def _evaluate(keys: list[str]):
    def evaluate(knots: pd.DataFrame, samples: pd.DataFrame) -> pd.DataFrame:
        if samples.empty or knots.empty:
            # Columns without values have no type yet; an empty list would make them numbers, keys too.
            return pd.DataFrame(columns=keys + ["sample_idx", "t", "lum", "duv"])
        k = knots.sort_values("idx")
        t = k["t"].to_numpy(float)
        x = samples["x"].to_numpy(float)
        seg = np.clip(np.searchsorted(t, x, side="right") - 1, 0, len(t) - 2)
        z = x - t[seg]
        h = np.diff(t)[seg]
        res = {c: samples[c].to_numpy() for c in keys}
        res["sample_idx"] = samples["sample_idx"].to_numpy(np.int32)
        res["t"] = x
        for metric in ("lum", "duv"):
            y = k[metric].to_numpy(float)
            s = k["s_" + metric].to_numpy(float)
            d = np.diff(y)[seg] / h
            s0, s1 = s[seg], s[seg + 1]
            c2 = (3 * d - 2 * s0 - s1) / h
            c3 = (s0 + s1 - 2 * d) / (h * h)
            res[metric] = y[seg] + z * (s0 + z * (c2 + z * c3))
        return pd.DataFrame(res)

    return evaluate


def sample_long_curves(knots: DataFrame, span: DataFrame, keys: Sequence[str], block: int, samples: int = 300) -> DataFrame:
    """knots: keys, idx (0 .. m-1 in knot order), t, lum, duv, m; span: keys, lo, hi.

    Returns keys, sample_idx, t, lum, duv for samples spaced evenly from lo to hi.
    """
    keys = list(keys)
    key_fields = [f for f in knots.schema.fields if f.name in keys]
    nblocks = F.greatest(F.floor(F.col("m") / block), F.lit(1)).cast("long")
    home = F.least(F.floor(F.col("idx") / block).cast("long"), nblocks - 1)
    k = knots.withColumn("_nb", nblocks).withColumn("block", home)
    start = F.col("block") * block
    end = F.when(F.col("block") == F.col("_nb") - 1, F.col("m") - 1).otherwise(start + block - 1)
    copies = F.array(
        F.struct(F.col("block").alias("b"), F.lit(True).alias("own")),
        F.when((F.col("block") > 0) & (F.col("idx") - start < HALO), F.struct((F.col("block") - 1).alias("b"), F.lit(False).alias("own"))),
        F.when((F.col("block") < F.col("_nb") - 1) & (end - F.col("idx") < HALO), F.struct((F.col("block") + 1).alias("b"), F.lit(False).alias("own"))),
    )
    spread = k.select(*keys, "idx", "t", "lum", "duv", "m", F.explode(F.filter(copies, lambda c: c.isNotNull())).alias("_c")).select(
        *keys, "idx", "t", "lum", "duv", "m", F.col("_c.b").alias("block"), F.col("_c.own").alias("own")
    )
    local_schema = T.StructType(
        key_fields
        + [T.StructField("block", T.LongType())]
        + [T.StructField("idx", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in ("t", "lum", "duv", "x_lum", "x_duv", "alpha", "beta")]
    )
    local = spread.groupBy(*keys, "block").applyInPandas(_local_solve(keys), local_schema)
    # The local solutions feed the block ends, the back-substitution and the
    # evaluation; stored once (one row per knot of the long curves).
    local = stage(local, "spline-blocks")

    ends = local.groupBy(*keys, "block").agg(
        F.min_by(F.struct("x_lum", "x_duv", "alpha", "beta", "t", "idx"), "idx").alias("f"),
        F.max_by(F.struct("x_lum", "x_duv", "alpha", "beta"), "idx").alias("l"),
    )
    per_curve = ends.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("block", "f", "l"))).alias("_b"))
    b = F.col("_b")
    reduced = per_curve.select(
        *keys,
        F.transform(b, lambda e: e["block"]).alias("blocks"),
        F.transform(b, lambda e: e["f"]["t"]).alias("firsts"),
        _reduced_udf(
            F.transform(b, lambda e: e["f"]["x_lum"]), F.transform(b, lambda e: e["l"]["x_lum"]),
            F.transform(b, lambda e: e["f"]["x_duv"]), F.transform(b, lambda e: e["l"]["x_duv"]),
            F.transform(b, lambda e: e["f"]["alpha"]), F.transform(b, lambda e: e["l"]["alpha"]),
            F.transform(b, lambda e: e["f"]["beta"]), F.transform(b, lambda e: e["l"]["beta"]),
        ).alias("_r"),
    )
    bounds = reduced.select(
        *keys,
        F.inline(F.arrays_zip(
            F.col("blocks").alias("block"),
            F.col("_r.left_lum").alias("left_lum"), F.col("_r.right_lum").alias("right_lum"),
            F.col("_r.left_duv").alias("left_duv"), F.col("_r.right_duv").alias("right_duv"),
        )),
    )
    bounds = stage(bounds.toDF(*bounds.columns), "spline-bounds")
    solved = local.join(bounds, [*keys, "block"]).select(
        *keys, "block", "idx", "t", "lum", "duv",
        (F.col("x_lum") + F.col("alpha") * F.col("left_lum") + F.col("beta") * F.col("right_lum")).alias("s_lum"),
        (F.col("x_duv") + F.col("alpha") * F.col("left_duv") + F.col("beta") * F.col("right_duv")).alias("s_duv"),
    )
    # Each block also needs the next block's first knot to evaluate its last segment.
    first_idx = ends.select(*keys, "block", F.col("f.idx").alias("_fi"))
    first_idx = first_idx.toDF(*first_idx.columns)
    nxt = solved.join(first_idx, [*keys, "block"]).where(
        F.col("idx") == F.col("_fi")
    ).where(F.col("block") > 0).select(*keys, (F.col("block") - 1).alias("block"), "idx", "t", "lum", "duv", "s_lum", "s_duv")
    eval_knots = solved.select(*keys, "block", "idx", "t", "lum", "duv", "s_lum", "s_duv").unionByName(nxt)

    j = F.sequence(F.lit(0), F.lit(samples - 1))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(samples - 1))
    xs = F.transform(j, lambda i: F.when(i == samples - 1, F.col("hi")).otherwise(i.cast("double") * step + F.col("lo")))
    curve = reduced.select(*keys, "blocks", "firsts").join(span, keys).select(*keys, "blocks", "firsts", xs.alias("xs"))
    routed = curve.select(*keys, "blocks", F.arrays_zip(F.col("xs").alias("x"), _route_udf("xs", "firsts").alias("pos")).alias("_z"))
    sample_rows = routed.select(*keys, "blocks", F.posexplode("_z").alias("sample_idx", "_s")).select(
        *keys,
        F.col("sample_idx").cast("int"),
        F.col("_s.x").alias("x"),
        F.try_element_at("blocks", (F.col("_s.pos") + 1).cast("int")).alias("block"),
    )
    # Fresh column identities: both sides descend from the same block table.
    eval_knots = eval_knots.toDF(*eval_knots.columns)
    sample_rows = sample_rows.toDF(*sample_rows.columns)
    out_schema = T.StructType(
        key_fields
        + [T.StructField("sample_idx", T.IntegerType())]
        + [T.StructField(c, T.DoubleType()) for c in ("t", "lum", "duv")]
    )
    return (
        eval_knots.groupBy(*keys, "block")
        .cogroup(sample_rows.groupBy(*keys, "block"))
        .applyInPandas(_evaluate(keys), out_schema)
    )
