"""One analysis of a set of points: every derived table, built lazily and once.

An analysis key is ``panel_id`` for a single grid, or the grid columns plus
``panel_id`` when each panel is analysed on the grid a request names (:class:`GridAnalysis`). All
derived frames are plain DataFrames over the same points, so Spark reuses the
shared shuffles when several of them feed one result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumigrid.functions.numeric import exact_mean
from lumigrid.grid import DEFAULT_GRID, Grid
from lumigrid.operators import hull, points as P, stats, trends, validation
from lumigrid.operators.keyed import join_tasks
from lumigrid.plans import staging

# Up to this many panels are broadcast, so that no other panel's points are dealt out.
FEW_PANELS = 1 << 18


class PanelAnalysis:
    def __init__(
        self,
        points: DataFrame,
        grid: Grid = DEFAULT_GRID,
        keys: Sequence[str] = ("panel_id",),
        staged: bool = True,
        tasks: int | None = None,
    ):
        """``staged``: write the points and the per-point distance table once (see
        :mod:`lumigrid.plans.staging`) so every derived result reads them instead
        of recomputing them from the raw tables. ``tasks``: how many tasks join the
        points with their panel's values (:func:`lumigrid.operators.keyed.join_tasks`);
        staged points are counted for it."""
        self.staged = staged
        self.points = staging.stage(points, "points") if staged else points
        self.tasks = join_tasks(self.points) if staged else tasks
        self.grid = grid
        self.keys = list(keys)

    def _stage(self, df: DataFrame, label: str) -> DataFrame:
        return staging.stage(df, label) if self.staged else df

    @cached_property
    def reference(self) -> DataFrame:
        """Per key: count, position range, reference point, luminance and name range."""
        return self._stage(P.reference_points(self.points, self.grid, self.keys), "reference")

    @cached_property
    def with_duv(self) -> DataFrame:
        """Points + u_prime, v_prime, duv, duv_infinite, n_points, row_idx, col_idx."""
        df = P.with_grid(P.with_duv(self.points, self.grid, self.keys, self.reference, self.tasks), self.grid)
        return self._stage(df, "points-duv")

    @cached_property
    def rows(self) -> DataFrame:
        """Row knots; one row per grid row, so at most a grid-columns share of the points."""
        return self._stage(P.row_stats(self.with_duv, self.keys), "rows")

    @cached_property
    def columns(self) -> DataFrame:
        return self._stage(P.column_stats(self.with_duv, self.keys), "columns")

    @cached_property
    def errors(self) -> DataFrame:
        return self._stage(validation.profile_errors(self.rows, self.columns, self.keys), "errors")

    @cached_property
    def row_averaged(self) -> DataFrame:
        return P.with_row_averages(self.with_duv, self.keys)

    @cached_property
    def enriched(self) -> DataFrame:
        """Points with colour, distance, grid place, v_pos and row and column means."""
        return P.with_column_info(self.row_averaged, self.keys, self.columns)

    @cached_property
    def luminance(self) -> DataFrame:
        """Luminance statistics, from the same aggregate pass as the reference point."""
        return stats.with_luminance_ratios(
            self.reference.select(*self.keys, "n_points", "avg_lum", "max_lum", "min_lum")
        )

    @cached_property
    def duv_stats(self) -> DataFrame:
        return stats.delta_uv_stats(self.with_duv, self.keys)

    @cached_property
    def color_uniformity(self) -> DataFrame:
        """Per panel; independent of the grid."""
        return hull.color_uniformity(P.with_uv(self.points.select("panel_id", "pos", "cie_x", "cie_y")), ["panel_id"])

    @cached_property
    def horizontal_trend(self) -> DataFrame:
        span = self.reference.select(*self.keys, F.col("min_name").alias("lo"), F.col("max_name").alias("hi"))
        return trends.horizontal_trend(P.with_grid(self.points, self.grid), self.rows, self.errors, span, self.keys)

    @cached_property
    def vertical_trend(self) -> DataFrame:
        return trends.vertical_trend(self.columns, self.errors, self.keys)

    def summary(self) -> DataFrame:
        """One row per key: coverage, luminance and colour statistics (staged once)."""
        return self._summary

    @cached_property
    def _summary(self) -> DataFrame:
        return self._stage(self._build_summary(), "summary")

    def _build_summary(self) -> DataFrame:
        k = self.keys
        base = self.luminance.withColumn("is_complete", F.col("n_points") >= self._size_for(k))
        duv = self.duv_stats.select(*k, "avg_duv", "max_duv")
        out = base.join(duv, k, "left").join(self.color_uniformity, ["panel_id"], "left")
        return out.select(
            *k,
            "n_points",
            "avg_lum",
            "max_lum",
            "min_lum",
            "uniformity_pct",
            "avg_duv",
            "max_duv",
            "color_uniformity",
            "is_complete",
        )

    def _size_for(self, keys: Sequence[str]):
        return self.grid.size


class GridAnalysis(PanelAnalysis):
    """Panels on the grids that requests name, from points that are stored once per panel.

    What a panel has on every grid alike is computed once, and the points are dealt out and
    stored a single time, together with their distance from each grid's reference point.
    """

    def __init__(self, points: DataFrame, wanted: DataFrame, grid: Grid, keys: Sequence[str]):
        """points: stored, one row per panel and position; wanted: keys (grid and panel),
        n_points, min_pos, max_pos."""
        self.staged = True
        self.grid = grid
        self.keys = list(keys)
        self.wanted = self._stage(wanted, "wanted")
        panels = self.wanted.select("panel_id").distinct()
        dealt = self.wanted.agg(F.sum("n_points")).first()[0] or 0
        if panels.count() <= FEW_PANELS:
            points = points.join(F.broadcast(panels), "panel_id", "left_semi")
        else:
            dealt = max(dealt, points.count())
        self.panel_points = points
        self.tasks = join_tasks(points, dealt)

    @cached_property
    def points(self) -> DataFrame:
        return self.with_duv

    @cached_property
    def colors(self) -> DataFrame:
        return self._stage(P.reference_colors(self.panel_points, self.wanted, self.grid, self.keys), "reference-colors")

    @cached_property
    def reference(self) -> DataFrame:
        """Per key: count, position range, reference colour, luminance and name range."""
        values = self.panel_points.groupBy("panel_id").agg(
            exact_mean(F.col("lum")).alias("avg_lum"),
            F.max("lum").alias("max_lum"),
            F.min("lum").alias("min_lum"),
            F.min("name").alias("min_name"),
            F.max("name").alias("max_name"),
        )
        return self._stage(self.colors.join(values, "panel_id"), "reference")

    @cached_property
    def with_duv(self) -> DataFrame:
        df = P.with_duv(self.panel_points, self.grid, self.keys, self.colors, self.tasks)
        return self._stage(P.with_grid(df, self.grid), "points-duv")

    @cached_property
    def color_uniformity(self) -> DataFrame:
        return hull.color_uniformity(self.with_duv, ["panel_id"], [k for k in self.keys if k != "panel_id"])
