"""Exact medians without gathering all values in one place.

Spark's exact ``percentile`` keeps every distinct value in one buffer. Here an
approximate quantile, whose rank error is at most n / accuracy, first brackets
the two middle ranks; values below the bracket are only counted, and the values
inside it (about 4 n / accuracy of them) are counted per distinct value and
ranked exactly. A value shared by many rows therefore costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10000


def exact_median(values: DataFrame, col: str) -> DataFrame:
    """One row: n (non-null values) and median (the mean of the two middle values
    for an even count; null when n is 0)."""
    v = values.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    spread = 2.0 / ACCURACY
    stats = v.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - spread), min(1.0, 0.5 + spread)], ACCURACY).alias("b"),
    )
    # One scalar subquery carries the count and both bracket ends.
    st = stats.select(F.struct(F.col("n").alias("n"), F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"))).scalar()
    n, lo, hi = st["n"], st["lo"], st["hi"]
    below = v.where(F.col("_v") < lo).agg(F.count(F.lit(1))).scalar()
    inside = v.where((F.col("_v") >= lo) & (F.col("_v") <= hi)).groupBy("_v").agg(F.count(F.lit(1)).alias("m"))
    # The bracket holds about 4 n / accuracy values, so this window stays small.
    w = Window.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("_last_rank", below + F.sum("m").over(w))
    k_lo = F.shiftright(n + 1, 1)
    k_hi = F.shiftright(n, 1) + 1
    mids = ranked.agg(
        F.min(F.when(F.col("_last_rank") >= k_lo, F.col("_v"))).alias("_a"),
        F.min(F.when(F.col("_last_rank") >= k_hi, F.col("_v"))).alias("_b"),
    )
    return mids.select(
        n.alias("n"), F.when(n > 0, (F.col("_a") + F.col("_b")) / 2.0).alias("median")
    )
