"""Statistics as display text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumigrid.functions.numeric import format_fixed

PANEL = ("panel_id",)


def luminance_report(lum_stats: DataFrame, keys: Sequence[str] = PANEL) -> DataFrame:
    """average, max, min, delta with 2 decimals; uniformity with 2 decimals and '%'."""
    return lum_stats.select(
        *keys,
        format_fixed(F.col("avg_lum"), 2).alias("average"),
        format_fixed(F.col("max_lum"), 2).alias("max"),
        format_fixed(F.col("min_lum"), 2).alias("min"),
        format_fixed(F.col("range_lum"), 2).alias("delta"),
        F.concat(format_fixed(F.col("uniformity_pct"), 2), F.lit("%")).alias("uniformity"),
    )


def color_report(duv_stats: DataFrame, uniformity: DataFrame, keys: Sequence[str] = PANEL) -> DataFrame:
    """average, max, min, delta of duv and color_uniformity, all with 4 decimals."""
    joined = duv_stats.join(uniformity, ["panel_id"], "left")
    return joined.select(
        *keys,
        format_fixed(F.col("avg_duv"), 4).alias("average"),
        format_fixed(F.col("max_duv"), 4).alias("max"),
        format_fixed(F.col("min_duv"), 4).alias("min"),
        format_fixed(F.col("range_duv"), 4).alias("delta"),
        format_fixed(F.col("color_uniformity"), 4).alias("color_uniformity"),
    )
