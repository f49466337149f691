"""Rounding and null handling that must agree bit for bit with common numeric libraries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2**27 + 1, used to split a double into two halves
# whose products are exact.
_SPLIT = 134217729.0


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; everything else passes unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_finite(c: Column) -> Column:
    """Non-null, not NaN and not infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def round_half_even_scaled(c: Column, decimals: int) -> Column:
    """rint(c * 10**d) / 10**d: rounding of the scaled double, ties to even."""
    scale = float(10**decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def _split(a: Column) -> tuple[Column, Column]:
    t = a * F.lit(_SPLIT)
    hi = t - (t - a)
    return hi, a - hi


def _split_const(a: float) -> tuple[float, float]:
    t = a * _SPLIT
    hi = t - (t - a)
    return hi, a - hi


def exact_scaled_integer(c: Column, decimals: int) -> Column:
    """c * 10**d rounded to an integer, ties to even, judged on c's exact binary value.

    The product p = c * 10**d is rounded, so a value such as 2.675 (really
    2.67499999...) would look like a tie. The exact error of the product is
    recovered with Dekker's two-product; it only matters when p is exactly
    halfway between integers, and then its sign decides the direction.
    """
    scale = float(10**decimals)
    s_hi, s_lo = _split_const(scale)
    p = c * F.lit(scale)
    a_hi, a_lo = _split(c)
    err = ((a_hi * F.lit(s_hi) - p) + a_hi * F.lit(s_lo) + a_lo * F.lit(s_hi)) + a_lo * F.lit(s_lo)
    fl = F.floor(p).cast("double")
    tie = (p - fl) == F.lit(0.5)
    return (
        F.when(tie & (err > 0), fl + 1.0)
        .when(tie & (err < 0), fl)
        .otherwise(F.rint(p))
    )


def format_fixed(c: Column, decimals: int) -> Column:
    """Text with exactly ``decimals`` decimals, correctly rounded with ties to even.

    Matches printf-style ``%.Nf`` on doubles: no thousands separator, '-' before
    negative values (also those that round to zero), 'nan' for null or NaN and
    'inf' / '-inf' for infinities. The rounding is decided on the exact binary
    value by :func:`exact_scaled_integer`; the integer k is then printed as
    k / 10**N, whose shortest decimal form has at most N decimals, so printing
    it adds no second rounding.
    """
    k = exact_scaled_integer(F.abs(c), decimals)
    number = F.format_string(f"%.{decimals}f", k / F.lit(float(10**decimals)))
    # -0.0 also prints with a sign; atan2(-0.0, -1) is -pi.
    negative = (c < 0) | ((c == 0) & (F.atan2(c, F.lit(-1.0)) < 0))
    return (
        F.when(c.isNull() | F.isnan(c), F.lit("nan"))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
        .when(negative, F.concat(F.lit("-"), number))
        .otherwise(number)
    )


def exact_mean(c: Column) -> Column:
    """Mean of the non-null values, summed as decimals so the result does not depend
    on summation order or partitioning (a double sum can be one unit in the last
    place off, which shows when the mean is printed at a rounding tie).

    The decimals hold 12 places. When a value would change in them (a very small or
    very precise one, an infinity, a magnitude beyond 10**26) or the sum overflows,
    the double mean is used.
    """
    as_dec = c.try_cast("decimal(38,12)")
    dec = F.try_avg(as_dec).cast("double")
    fits = (F.count_if(as_dec.cast("double") == c) == F.count(c)) & dec.isNotNull()
    return F.when(fits, dec).otherwise(F.avg(c))


def steady_mean(c: Column) -> Column:
    """Mean of the non-null values to 18 decimal places, the same in whatever order they are
    summed, so equal sets of values tie. Values or sums too large for this give the double mean."""
    as_dec = c.try_cast("decimal(38,18)")
    dec = F.try_avg(as_dec).cast("double")
    return F.when((F.count(as_dec) == F.count(c)) & dec.isNotNull(), dec).otherwise(F.avg(c))


def floor_div(a: Column, b: Column) -> Column:
    """Integer floor division of longs (b > 0), exact for any long a."""
    return ((a - F.pmod(a, b)) / b).cast("long")
