"""CIE colour expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uv_denominator(x: Column, y: Column) -> Column:
    """D = -2x + 12y + 3, evaluated left to right."""
    return F.lit(-2.0) * x + F.lit(12.0) * y + F.lit(3.0)


def u_prime(x: Column, y: Column) -> Column:
    """CIE 1976 u' = 4x / D; null when x or y is null or D is 0."""
    return F.try_divide(F.lit(4.0) * x, F.nullif(uv_denominator(x, y), F.lit(0.0)))


def v_prime(x: Column, y: Column) -> Column:
    """CIE 1976 v' = 9y / D; null when x or y is null or D is 0."""
    return F.try_divide(F.lit(9.0) * y, F.nullif(uv_denominator(x, y), F.lit(0.0)))


def infinite_uv(x: Column, y: Column) -> Column:
    """True where D is 0 while x and y are both non-zero: u' and v' would be infinite."""
    return F.coalesce((uv_denominator(x, y) == 0) & (x != 0) & (y != 0), F.lit(False))


def uv_distance(u1: Column, v1: Column, u2: Column, v2: Column) -> Column:
    """Euclidean distance in the u'v' plane; null when any term is null."""
    du = u1 - u2
    dv = v1 - v2
    return F.sqrt(du * du + dv * dv)
