"""Interpolating curves through knots, evaluated at sample positions.

For 4 or more knots the curve is the not-a-knot cubic spline: piecewise cubic,
twice continuously differentiable, with a continuous third derivative at the
second and second-to-last knots. It is found in slope form: the slopes s[i] at
the knots solve a tridiagonal system (de Boor, A Practical Guide to Splines,
ch. IV), solved here by forward elimination and back substitution. For 2 or 3
knots the curve is straight segments. Past the end knots the first or last
piece is extended.
"""

from __future__ import annotations

import numpy as np


def not_a_knot_slopes(t: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Knot slopes of the not-a-knot cubic spline; needs at least 4 knots."""
    m = len(t)
    h = np.diff(t)
    d = np.diff(y) / h
    sub = np.zeros(m)
    diag = np.zeros(m)
    sup = np.zeros(m)
    rhs = np.zeros(m)
    diag[0] = h[1]
    sup[0] = h[0] + h[1]
    rhs[0] = ((3 * h[0] + 2 * h[1]) * h[1] * d[0] + h[0] ** 2 * d[1]) / (h[0] + h[1])
    i = np.arange(1, m - 1)
    sub[i] = h[i]
    diag[i] = 2 * (h[i - 1] + h[i])
    sup[i] = h[i - 1]
    rhs[i] = 3 * (h[i] * d[i - 1] + h[i - 1] * d[i])
    a, b = h[m - 3], h[m - 2]
    sub[m - 1] = a + b
    diag[m - 1] = a
    rhs[m - 1] = (b * b * d[m - 3] + (2 * a + 3 * b) * a * d[m - 2]) / (a + b)
    # Thomas algorithm.
    cp = np.zeros(m)
    dp = np.zeros(m)
    cp[0] = sup[0] / diag[0]
    dp[0] = rhs[0] / diag[0]
    for k in range(1, m):
        den = diag[k] - sub[k] * cp[k - 1]
        cp[k] = sup[k] / den if k < m - 1 else 0.0
        dp[k] = (rhs[k] - sub[k] * dp[k - 1]) / den
    s = np.zeros(m)
    s[m - 1] = dp[m - 1]
    for k in range(m - 2, -1, -1):
        s[k] = dp[k] - cp[k] * s[k + 1]
    return s


def evaluate(t: np.ndarray, y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Values of the interpolating curve through (t, y) at x; t strictly increasing, len >= 2."""
    m = len(t)
    seg = np.clip(np.searchsorted(t, x, side="right") - 1, 0, m - 2)
    h = np.diff(t)
    d = np.diff(y) / h
    z = x - t[seg]
    if m < 4:
        return y[seg] + d[seg] * z
    s = not_a_knot_slopes(t, y)
    hs, ds, s0, s1 = h[seg], d[seg], s[seg], s[seg + 1]
    c2 = (3 * ds - 2 * s0 - s1) / hs
    c3 = (s0 + s1 - 2 * ds) / (hs * hs)
    return y[seg] + z * (s0 + z * (c2 + z * c3))


def sample_positions(lo: float, hi: float, n: int = 300) -> np.ndarray:
    """n evenly spaced positions from lo to hi, with the last exactly hi."""
    step = (hi - lo) / (n - 1)
    x = np.arange(n, dtype=float) * step + lo
    x[-1] = hi
    return x
