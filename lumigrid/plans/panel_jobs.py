"""Per-panel jobs over the current points of the ``readings`` table (9 x 15 grid).

Each job takes the Spark session and the folder holding the tables, and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.functions.numeric import round_half_even_scaled
from lumigrid.grid import DEFAULT_GRID
from lumigrid.operators import points as P
from lumigrid.operators import heatmaps, reports, series, stats
from lumigrid.operators.keyed import join_tasks
from lumigrid.plans import staging
from lumigrid.plans.analysis import PanelAnalysis
from lumigrid.sources.readings import current_points as _current_points
from lumigrid.sources.tables import read_table


def current_readings(spark: SparkSession, root: str) -> DataFrame:
    return _current_points(read_table(spark, root, "readings"))


def analysis(spark: SparkSession, root: str, staged: bool = True) -> PanelAnalysis:
    """The current points' analysis, without the long free text in ``extra``. Jobs that
    need one result of it alone set ``staged`` to False: they are one lazy plan and write nothing."""
    tasks = None if staged else join_tasks(read_table(spark, root, "readings"))
    return PanelAnalysis(current_readings(spark, root).drop("extra"), staged=staged, tasks=tasks)


def single(spark: SparkSession, root: str) -> PanelAnalysis:
    return analysis(spark, root, staged=False)


def _in_vertical_order(spark: SparkSession, root: str) -> DataFrame:
    """Current points with grid place and v_pos, all from position and panel size."""
    return P.with_vertical_order(P.with_grid(_current_points(read_table(spark, root, "readings"), sized=True)))


def current_points(spark: SparkSession, root: str) -> DataFrame:
    """Current points: per panel only its latest measurement, each point once, NaN as null.

    The table is written to the shared folder and returned as read back."""
    return staging.stage(current_readings(spark, root), "current-points")


def chromaticity_uv(spark: SparkSession, root: str) -> DataFrame:
    """Every current reading converted from CIE 1931 x, y to CIE 1976 u', v'."""
    return P.with_uv(current_readings(spark, root)).select("panel_id", "pos", "cie_x", "cie_y", "u_prime", "v_prime")


def grid_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Every point's grid row and column, from its position alone."""
    return P.with_grid(current_readings(spark, root)).select("panel_id", "pos", "row_idx", "col_idx")


def reference_point(spark: SparkSession, root: str) -> DataFrame:
    """Each panel's reference point (the grid centre, or position 0 for short panels) and its colour."""
    return single(spark, root).reference.select("panel_id", "ref_pos", "ref_name", "u_ref", "v_ref")


def delta_uv(spark: SparkSession, root: str) -> DataFrame:
    """Colour distance of every point from its panel's reference point."""
    return single(spark, root).with_duv.select("panel_id", "pos", "u_prime", "v_prime", "duv")


def grid_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Panels with fewer points than the grid needs (they get no heatmap)."""
    return stats.grid_coverage(current_readings(spark, root)).select(
        "panel_id", "n_points", "n_required", "is_complete"
    )


def luminance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per panel mean, maximum, minimum, range and min/max uniformity of luminance."""
    return single(spark, root).luminance.select(
        "panel_id", "avg_lum", "max_lum", "min_lum", "range_lum", "uniformity_pct"
    )


def delta_uv_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per panel mean, maximum, minimum and range of the colour distance."""
    return single(spark, root).duv_stats.select("panel_id", "avg_duv", "max_duv", "min_duv", "range_duv")


def color_uniformity(spark: SparkSession, root: str) -> DataFrame:
    """Per panel the largest u'v' distance between any two of its points (exact)."""
    a = analysis(spark, root)
    panels = a.reference.select("panel_id")
    return panels.join(a.color_uniformity, ["panel_id"], "left")


def panel_uniformity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per panel answering how uniform its brightness and colour are."""
    return analysis(spark, root).summary()


def row_averages(spark: SparkSession, root: str) -> DataFrame:
    """Every point with the mean luminance and colour distance of its grid row."""
    return analysis(spark, root).row_averaged.select("panel_id", "pos", "row_idx", "row_avg_lum", "row_avg_duv")


def column_averages(spark: SparkSession, root: str) -> DataFrame:
    """Every point with the mean luminance and colour distance of its grid column."""
    a = analysis(spark, root)
    return P.with_column_info(a.with_duv, columns=a.columns).select("panel_id", "pos", "col_idx", "col_avg_lum", "col_avg_duv")


def vertical_order(spark: SparkSession, root: str) -> DataFrame:
    """Every point's rank in column-major order (v_pos)."""
    return _in_vertical_order(spark, root).select("panel_id", "pos", "row_idx", "col_idx", "v_pos")


def row_profile(spark: SparkSession, root: str) -> DataFrame:
    """Horizontal knots: per grid row, mean point number, luminance and colour distance."""
    return single(spark, root).rows.select("panel_id", "row_idx", "t", "lum", "duv")


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Vertical knots: per grid column, mean vertical position, luminance and colour distance."""
    return single(spark, root).columns.select("panel_id", "col_idx", "t", "lum", "duv")


def enriched_points(spark: SparkSession, root: str) -> DataFrame:
    """The per-point table of an analysis: colour, distance, grid place, vertical order, means."""
    points = analysis(spark, root).enriched.select(
        "panel_id", "pos", "name", "lum", "cie_x", "cie_y", "u_prime", "v_prime", "duv",
        "row_idx", "col_idx", "v_pos", "row_avg_lum", "row_avg_duv", "col_avg_lum", "col_avg_duv",
    )
    return staging.stage(points, "enriched-points")


def preview(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """First k points of every panel with colour, distance, grid place and row means."""
    points = _current_points(read_table(spark, root, "readings"), sized=True)
    # The means cover whole rows, so all points of the first rows are needed, and the centre for its colour.
    in_rows = F.col("pos") < F.ceil(F.lit(k) / DEFAULT_GRID.cols) * DEFAULT_GRID.cols
    few = staging.stage(points.where(in_rows | (F.col("pos") == DEFAULT_GRID.centre)), "first-rows")
    return PanelAnalysis(few, staged=False).row_averaged.where(F.col("pos") < k).select(
        "panel_id", "pos", "name", "lum", "cie_x", "cie_y", "extra", "u_prime", "v_prime", "duv",
        "row_idx", "col_idx", "row_avg_lum", "row_avg_duv",
    )


def readings_panel_errors(spark: SparkSession, root: str) -> DataFrame:
    """Current panels whose profiles cannot be fitted, with the first failure code."""
    return analysis(spark, root).errors.select("panel_id", "error")


def horizontal_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per panel the row-mean curves against point number, 300 samples."""
    return analysis(spark, root).horizontal_trend.select("panel_id", "sample_idx", "t", "lum", "duv")


def vertical_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per panel the column-mean curves against vertical position, 300 samples."""
    return analysis(spark, root).vertical_trend.select("panel_id", "sample_idx", "t", "lum", "duv")


def luminance_report(spark: SparkSession, root: str) -> DataFrame:
    """Luminance statistics as display text with two decimals."""
    return reports.luminance_report(single(spark, root).luminance)


def color_report(spark: SparkSession, root: str) -> DataFrame:
    """Colour statistics and colour uniformity as display text with four decimals."""
    a = analysis(spark, root)
    return reports.color_report(a.duv_stats, a.color_uniformity)


def _cells(a: PanelAnalysis) -> DataFrame:
    return heatmaps.complete_cells(a.with_duv, a.reference, a.grid, a.keys)


def luminance_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Luminance map of each complete panel as grid cells with labels rounded to 1 decimal."""
    a = analysis(spark, root)
    cells = heatmaps.complete_cells(a.points, a.reference, a.grid, a.keys)
    return heatmaps.heatmap_cells(cells, "lum", a.grid)


def duv_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Colour-distance map of each complete panel as grid cells with labels rounded to 4 decimals."""
    a = analysis(spark, root)
    return heatmaps.heatmap_cells(_cells(a), "duv", a.grid)


def heatmap_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Dense 15 x 9 matrix per complete panel and metric (lum, duv)."""
    a = analysis(spark, root)
    return heatmaps.heatmap_matrix(_cells(a), a.grid)


def dark_regions(spark: SparkSession, root: str) -> DataFrame:
    """Connected regions of cells below 90% of the panel's mean luminance, per complete panel."""
    a = analysis(spark, root)
    cells = heatmaps.complete_cells(a.points, a.reference, a.grid, a.keys)
    return heatmaps.dark_regions(cells, a.luminance.select("panel_id", "avg_lum"), a.grid).select(
        "panel_id", "region_id", "n_cells", "min_lum", "mean_lum"
    )


def horizontal_series(spark: SparkSession, root: str) -> DataFrame:
    """Measured luminance and colour distance against point number, stacked with the trend."""
    a = analysis(spark, root)
    return series.horizontal_series(a.with_duv, a.horizontal_trend)


def vertical_series(spark: SparkSession, root: str) -> DataFrame:
    """Measured values in vertical order with text labels, stacked with the vertical trend."""
    a = analysis(spark, root)
    return series.vertical_series(P.with_vertical_order(a.with_duv), a.vertical_trend)


def position_sample(spark: SparkSession, root: str) -> DataFrame:
    """Up to 20 evenly spaced points per panel in vertical order, ends included."""
    return series.position_sample(_in_vertical_order(spark, root))


def interpolate(spark: SparkSession, root: str) -> DataFrame:
    """Curves through the knots of ``trend_knots``, sampled 300 times between each
    curve's ``trend_bounds``."""
    from lumigrid.operators import trends

    knots = read_table(spark, root, "trend_knots")
    bounds = read_table(spark, root, "trend_bounds")
    return trends.interpolate(knots, bounds).select("series_id", "sample_idx", "t", "lum", "duv")
