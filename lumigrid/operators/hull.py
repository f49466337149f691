"""Colour uniformity: the largest u'v' distance between any two points of a panel.

The farthest pair of a point set lies on its convex hull, and the hull of a
union is the hull of the parts' hulls. Points are therefore reduced first, in
position blocks of at most 2**20 points, to those that can be hull vertices; the
exact diameter of a panel is taken over what its blocks leave. A panel of ordinary
size is a single block; a very large panel is split across many tasks, and a block
passes some dozens of points on. No pairs are emitted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

PANEL = ("panel_id",)
# Position shift of the blocks: 2**20 points.
BLOCK_SHIFT = 20
# Sets up to this size are measured pair by pair, which is cheaper than building their hull.
BRUTE_FORCE_LIMIT = 512

_HULL_TYPE = T.StructType(
    [T.StructField("hu", T.ArrayType(T.DoubleType())), T.StructField("hv", T.ArrayType(T.DoubleType()))]
)


def _cross(o: np.ndarray, a: np.ndarray, b: np.ndarray) -> float:
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def _prefilter(pts: np.ndarray) -> np.ndarray:
    """Drop points strictly inside the polygon of the extreme points in eight
    directions (Akl and Toussaint); they cannot be hull vertices."""
    u, v = pts[:, 0], pts[:, 1]
    idx = np.unique(
        [u.argmin(), u.argmax(), v.argmin(), v.argmax(), (u + v).argmin(), (u + v).argmax(), (u - v).argmin(), (u - v).argmax()]
    )
    poly = pts[idx]
    if len(poly) < 3:
        return pts
    c = poly.mean(axis=0)
    poly = poly[np.argsort(np.arctan2(poly[:, 1] - c[1], poly[:, 0] - c[0]))]
    inside = np.ones(len(pts), dtype=bool)
    for i in range(len(poly)):
        a, b = poly[i], poly[(i + 1) % len(poly)]
        inside &= (b[0] - a[0]) * (v - a[1]) - (b[1] - a[1]) * (u - a[0]) > 0
    return pts[~inside]


def _distinct_sorted(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    order = np.lexsort((v, u))
    pts = np.column_stack([u[order], v[order]])
    if len(pts) > 1:
        keep = np.ones(len(pts), dtype=bool)
        keep[1:] = (np.diff(pts[:, 0]) != 0) | (np.diff(pts[:, 1]) != 0)
        pts = pts[keep]
    return pts


def convex_hull(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Hull vertices (monotone chain) of the points, as an (h, 2) array."""
    pts = _distinct_sorted(u, v)
    if len(pts) <= 2:
        return pts
    if len(pts) > 32:
        pts = _prefilter(pts)
        pts = pts[np.lexsort((pts[:, 1], pts[:, 0]))]
    lower: list[np.ndarray] = []
    for p in pts:
        while len(lower) >= 2 and _cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    upper: list[np.ndarray] = []
    for p in pts[::-1]:
        while len(upper) >= 2 and _cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return np.array(lower[:-1] + upper[:-1])


def diameter(u: np.ndarray, v: np.ndarray) -> float:
    """Largest distance between two of the points.

    Small sets are compared pair by pair; larger ones over their hull vertices.
    """
    if len(u) == 0:
        return float("nan")
    if len(u) > BRUTE_FORCE_LIMIT:
        h = convex_hull(u, v)
        u, v = h[:, 0], h[:, 1]
    hu, hv = np.asarray(u, dtype=float), np.asarray(v, dtype=float)
    best = 0.0
    block = 2048
    for s in range(0, len(hu), block):
        du = hu[s : s + block, None] - hu[None, :]
        dv = hv[s : s + block, None] - hv[None, :]
        best = max(best, float((du * du + dv * dv).max()))
    return float(np.sqrt(best))


@pandas_udf(_HULL_TYPE)
def _hull_udf(us: pd.Series, vs: pd.Series) -> pd.DataFrame:
    hu, hv = [], []
    for u, v in zip(us, vs):
        h = _prefilter(np.column_stack([np.asarray(u, dtype=float), np.asarray(v, dtype=float)]))
        if len(h) > BRUTE_FORCE_LIMIT:
            h = convex_hull(h[:, 0], h[:, 1])
        hu.append(h[:, 0])
        hv.append(h[:, 1])
    return pd.DataFrame({"hu": hu, "hv": hv})


@pandas_udf(T.DoubleType())
def _diameter_udf(us: pd.Series, vs: pd.Series) -> pd.Series:
    return pd.Series([diameter(np.asarray(u, dtype=float), np.asarray(v, dtype=float)) for u, v in zip(us, vs)])


def _reduce(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    block = F.shiftright(F.col("pos"), BLOCK_SHIFT).alias("_block")
    grouped = points.groupBy(*keys, block).agg(F.collect_list(F.struct("u", "v")).alias("_pts"))
    hull = grouped.select(
        *keys, _hull_udf(F.transform("_pts", lambda p: p["u"]), F.transform("_pts", lambda p: p["v"])).alias("_h")
    )
    return hull.select(*keys, F.inline(F.arrays_zip(F.col("_h.hu").alias("u"), F.col("_h.hv").alias("v"))))


def color_uniformity(points_uv: DataFrame, keys: Sequence[str] = PANEL, copies: Sequence[str] = ()) -> DataFrame:
    """Per key with at least one point having both u' and v': color_uniformity.

    ``points_uv`` needs the keys, ``pos``, ``u_prime`` and ``v_prime``. ``copies``: columns
    that tell repeats of a key's points apart; each is reduced by itself, as repeated
    points leave the largest distance as it is.
    """
    pts = points_uv.where(F.col("u_prime").isNotNull() & F.col("v_prime").isNotNull()).select(
        *keys, *copies, "pos", F.col("u_prime").alias("u"), F.col("v_prime").alias("v")
    )
    final = _reduce(pts, [*keys, *copies]).groupBy(*keys).agg(F.collect_list(F.struct("u", "v")).alias("_pts"))
    return final.select(
        *keys,
        _diameter_udf(F.transform("_pts", lambda p: p["u"]), F.transform("_pts", lambda p: p["v"])).alias(
            "color_uniformity"
        ),
    )
