"""Per-panel statistics: coverage, luminance and colour-distance summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumigrid.functions.numeric import exact_mean
from lumigrid.grid import DEFAULT_GRID, Grid

PANEL = ("panel_id",)


def uniformity_pct(min_lum, max_lum):
    """min / max * 100, and 0 when the maximum is 0."""
    return F.when(max_lum == 0, F.lit(0.0)).otherwise(F.try_divide(min_lum, max_lum) * F.lit(100.0))


def luminance_stats(points: DataFrame, keys: Sequence[str] = PANEL) -> DataFrame:
    """avg_lum, max_lum, min_lum, range_lum, uniformity_pct over non-null lum."""
    agg = points.groupBy(*keys).agg(
        exact_mean(F.col("lum")).alias("avg_lum"), F.max("lum").alias("max_lum"), F.min("lum").alias("min_lum")
    )
    return with_luminance_ratios(agg)


def with_luminance_ratios(agg: DataFrame) -> DataFrame:
    """+ range_lum and uniformity_pct from avg_lum, max_lum and min_lum."""
    return agg.withColumns(
        {
            "range_lum": F.col("max_lum") - F.col("min_lum"),
            "uniformity_pct": uniformity_pct(F.col("min_lum"), F.col("max_lum")),
        }
    )


def delta_uv_stats(points_with_duv: DataFrame, keys: Sequence[str] = PANEL) -> DataFrame:
    """avg_duv, max_duv, min_duv, range_duv over non-null duv."""
    agg = points_with_duv.groupBy(*keys).agg(
        F.avg("duv").alias("avg_duv"), F.max("duv").alias("max_duv"), F.min("duv").alias("min_duv")
    )
    return agg.withColumn("range_duv", F.col("max_duv") - F.col("min_duv"))


def grid_coverage(points: DataFrame, grid: Grid = DEFAULT_GRID, keys: Sequence[str] = PANEL) -> DataFrame:
    """n_points, n_required = cols * rows, is_complete = n_points >= n_required."""
    agg = points.withColumn("_need", grid.size).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_points"), F.max("_need").alias("n_required")
    )
    return agg.withColumn("is_complete", F.col("n_points") >= F.col("n_required"))
