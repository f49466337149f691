"""Running totals over long sequences, such as all panels measured at one place.

Rows are numbered by a distributed sort. A total runs within blocks of these numbers
first; each block then starts from the sum of the blocks before it. So a sequence
that holds a large share of all rows spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumigrid.plans import staging

BLOCK_BITS = 12


def in_sequence(df: DataFrame, *order: str | Column) -> DataFrame:
    """+ seq: ascending numbers, with gaps, in the given order. The table is written once."""
    return staging.stage(df.orderBy(*order).withColumn("seq", F.monotonically_increasing_id()), "sequence")


def running_total(df: DataFrame, keys: Sequence[str], value: Column, name: str) -> DataFrame:
    """+ the sum of ``value`` over the key's rows up to this one by ``seq``, this one included."""
    group = [*keys, "_block"]
    df = df.withColumns({"_block": F.shiftright("seq", BLOCK_BITS), "_value": value.cast("long")})
    sums = df.groupBy(*group).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*group, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = F.sum("_value").over(Window.partitionBy(*group).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0))
    return df.withColumn("_within", within).join(before, group).withColumn(name, F.col("_before") + F.col("_within")).drop("_block", "_value", "_before", "_within")
