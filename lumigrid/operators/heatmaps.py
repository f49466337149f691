"""Heatmaps of complete panels: grid cells, dense matrices and dark regions.

Only panels with at least cols * rows points get a map, and only their first
cols * rows points are drawn (surplus points are left out). Because at most
cols * rows points per panel reach these steps, grouping a panel's cells is
bounded by the grid size, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from lumigrid.functions.numeric import exact_mean, floor_div, round_half_even_scaled
from lumigrid.grid import DEFAULT_GRID, Grid

PANEL = ("panel_id",)
# Decimals of heatmap labels per metric.
LABEL_DECIMALS = {"lum": 1, "duv": 4}
# A cell is dark below this share of the panel's mean luminance.
DARK = 0.9


def complete_cells(points: DataFrame, extent: DataFrame, grid: Grid = DEFAULT_GRID, keys: Sequence[str] = PANEL) -> DataFrame:
    """Points with pos < cols * rows of keys whose n_points reaches cols * rows.

    ``extent`` has one row per key with ``n_points``. The position filter runs
    before the join, so no key contributes more than a grid's worth of rows.
    """
    complete = extent.where(F.col("n_points") >= grid.size).select(*keys)
    cells = points.where((F.col("pos") >= 0) & (F.col("pos") < grid.size))
    return cells.join(complete, list(keys), "left_semi")


def heatmap_cells(cells: DataFrame, metric: str, grid: Grid = DEFAULT_GRID, keys: Sequence[str] = PANEL) -> DataFrame:
    """keys, grid_x, grid_y (1-based), value, label for one metric column."""
    value = F.col(metric)
    return cells.select(
        *keys,
        (F.pmod(F.col("pos"), grid.cols) + 1).cast("int").alias("grid_x"),
        (floor_div(F.col("pos"), grid.cols) + 1).cast("int").alias("grid_y"),
        value.alias("value"),
        round_half_even_scaled(value, LABEL_DECIMALS[metric]).alias("label"),
    )


def heatmap_matrix(cells: DataFrame, grid: Grid = DEFAULT_GRID, keys: Sequence[str] = PANEL) -> DataFrame:
    """keys, metric, matrix: rows (top first) of cols values (left to right)."""
    long = cells.select(*keys, "pos", F.col("lum"), F.col("duv"), grid.cols.alias("_c"), grid.rows.alias("_r"))
    stacked = long.select(
        *keys, "pos", "_c", "_r",
        F.explode(F.array(
            F.struct(F.lit("lum").alias("metric"), F.col("lum").alias("value")),
            F.struct(F.lit("duv").alias("metric"), F.col("duv").alias("value")),
        )).alias("_m"),
    ).select(*keys, "pos", "_c", "_r", "_m.metric", "_m.value")
    grouped = stacked.groupBy(*keys, "metric").agg(
        F.map_from_entries(F.collect_list(F.struct("pos", "value"))).alias("_cells"),
        F.max("_c").alias("_c"),
        F.max("_r").alias("_r"),
    )
    matrix = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("_r") - 1),
        lambda r: F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("_c") - 1),
            lambda c: F.try_element_at(F.col("_cells"), r * F.col("_c") + c),
        ),
    )
    return grouped.select(*keys, "metric", matrix.alias("matrix"))


def _label_components(cells: np.ndarray, cols: int) -> np.ndarray:
    """For each dark cell position, the smallest position of its 4-connected region."""
    cells = np.asarray(cells, dtype=np.int64)
    parent = {int(p): int(p) for p in cells}

    def find(a: int) -> int:
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for p in parent:
        right = p + 1
        if p % cols != cols - 1 and right in parent:
            ra, rb = find(p), find(right)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        down = p + cols
        if down in parent:
            ra, rb = find(p), find(down)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return np.array([find(int(p)) for p in cells], dtype=np.int64)


@pandas_udf(T.ArrayType(T.LongType()))
def _components_udf(cell_lists: pd.Series, cols: pd.Series) -> pd.Series:
    return pd.Series([_label_components(c, int(k)) for c, k in zip(cell_lists, cols)])


def is_dark(factor: float = DARK) -> Column:
    """Whether a cell's lum lies below a share of its panel's mean (avg_lum); null without a reading."""
    return F.col("lum") < F.lit(factor) * F.col("avg_lum")


def dark_regions(cells: DataFrame, panel_mean: DataFrame, grid: Grid = DEFAULT_GRID, keys: Sequence[str] = PANEL, factor: float = DARK) -> DataFrame:
    """Connected regions (shared edges) of dark cells: lum below factor * panel mean.

    cells: complete-panel cells with lum; panel_mean: keys, avg_lum.
    Returns keys, region_id (smallest pos), n_cells, min_lum, mean_lum.
    """
    dark = cells.join(panel_mean, list(keys)).where(is_dark(factor)).select(*keys, "pos", "lum", grid.cols.alias("_c"))
    per_panel = dark.groupBy(*keys).agg(
        F.array_sort(F.collect_list("pos")).alias("_cells"), F.max("_c").alias("_c")
    )
    labelled = per_panel.select(
        *keys,
        F.arrays_zip(F.col("_cells").alias("pos"), _components_udf("_cells", "_c").alias("region_id")).alias("_z"),
    ).select(*keys, F.inline("_z"))
    return dark.join(labelled, [*keys, "pos"]).groupBy(*keys, "region_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.min("lum").alias("min_lum"),
        exact_mean(F.col("lum")).alias("mean_lum"),
    )
