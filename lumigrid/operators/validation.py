"""Profile checks: which panels cannot be fitted, and why.

A panel fails with ``non_finite_profile`` when, with more than one grid row, a
row mean of name, lum or duv is missing or infinite, or, with more than one grid
column, a column mean of lum or duv is. It fails with ``unsorted_knots`` when,
with more than one grid row, the row means of name do not strictly increase in
row order. The first code that applies is reported; other panels give no row.

Most panels are numbered in rising order and lack a reading here and there. On any
grid such a panel fails only where a whole row or column lacks its readings, so its
missing readings alone tell (:func:`gap_errors`), without means over all points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumigrid.functions.color import infinite_uv, u_prime, v_prime
from lumigrid.functions.numeric import floor_div, is_finite
from lumigrid.grid import Grid

PANEL = ("panel_id",)
# Sums of readings below this stay finite, and means of numbers below the other keep their order.
MAX_READING = 1e100
MAX_NAME = 1e9


def _bad_row(df: DataFrame) -> F.Column:
    return ~is_finite(F.col("t")) | ~is_finite(F.col("lum")) | ~is_finite(F.col("duv")) | F.col("duv_infinite")


def _bad_column(df: DataFrame) -> F.Column:
    return ~is_finite(F.col("lum")) | ~is_finite(F.col("duv")) | F.col("duv_infinite")


def _unsorted(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: True when some row's knot t is not below the next row's.

    Rows are compared with the next row index by an equi-join, so a key with a
    great many rows is spread over many tasks.
    """
    nxt = rows.select(*keys, (F.col("row_idx") - 1).alias("row_idx"), F.col("t").alias("_t_next"))
    pairs = rows.select(*keys, "row_idx", "t").join(nxt, [*keys, "row_idx"])
    return pairs.groupBy(*keys).agg(F.bool_or(~(F.col("_t_next") > F.col("t"))).alias("unsorted"))


def profile_errors(rows: DataFrame, columns: DataFrame, keys: Sequence[str] = PANEL) -> DataFrame:
    """keys, error for every key whose profiles cannot be fitted.

    ``rows`` is :func:`lumigrid.operators.points.row_stats` output and
    ``columns`` is :func:`lumigrid.operators.points.column_stats` output.
    """
    r = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.bool_or(_bad_row(rows)).alias("bad_row"))
    c = columns.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_cols"), F.bool_or(_bad_column(columns)).alias("bad_col")
    )
    u = _unsorted(rows, keys)
    flags = r.join(c, list(keys), "full").join(u, list(keys), "left")
    non_finite = ((F.col("n_rows") > 1) & F.col("bad_row")) | ((F.col("n_cols") > 1) & F.col("bad_col"))
    unsorted = (F.col("n_rows") > 1) & F.coalesce(F.col("unsorted"), F.lit(False))
    error = F.when(non_finite, F.lit("non_finite_profile")).when(unsorted, F.lit("unsorted_knots"))
    return flags.select(*keys, error.alias("error")).where(F.col("error").isNotNull())


def panel_profile(points: DataFrame) -> DataFrame:
    """panel_id, n_points, min_pos, max_pos, and regular: whether :func:`gap_errors` can judge the panel.

    Regular panels have gapless positions, finite readings and names that rise from point
    to point: each name less its position stays within a span of one half.
    """
    x, y, step = F.col("cie_x"), F.col("cie_y"), F.col("name") - F.col("pos")
    readings = (F.col("lum"), u_prime(x, y), v_prime(x, y))
    finite = ~infinite_uv(x, y)
    for c in readings:
        finite = finite & (c.isNull() | (F.abs(c) < MAX_READING))
    one = F.count(F.lit(1))
    regular = (
        (F.min("pos") == 0) & (F.max("pos") == one - 1) & F.bool_and(finite)
        & (F.count("name") == one) & (F.max(F.abs("name")) < MAX_NAME) & (F.max(step) - F.min(step) < 0.5)
    )
    return points.groupBy("panel_id").agg(
        one.alias("n_points"), F.min("pos").alias("min_pos"), F.max("pos").alias("max_pos"), F.coalesce(regular, F.lit(False)).alias("regular")
    )


def gaps(points: DataFrame) -> DataFrame:
    """panel_id, pos, no_lum, no_color of the points that lack one of them."""
    no_lum, no_color = F.col("lum").isNull(), u_prime(F.col("cie_x"), F.col("cie_y")).isNull()
    return points.where(no_lum | no_color).select("panel_id", "pos", no_lum.alias("no_lum"), no_color.alias("no_color"))


def gap_errors(missing: DataFrame, grid: Grid, keys: Sequence[str] = PANEL) -> DataFrame:
    """keys, error as :func:`profile_errors` gives them, for regular panels.

    ``missing``: the :func:`gaps` of each key, with the panel's n_points. A row or column
    fails when all its points lack lum or colour; without a reference colour all do.
    """
    n, pos, cols = F.col("n_points"), F.col("pos"), grid.cols
    row, col = floor_div(pos, cols), F.pmod(pos, cols)
    in_column = floor_div(n, cols) + F.when(col < F.pmod(n, cols), 1).otherwise(0)
    lines = F.array(
        F.struct(F.lit("row").alias("kind"), row.alias("idx"), F.least(cols, n - row * cols).alias("size"), (n > cols).alias("several")),
        F.struct(F.lit("column").alias("kind"), col.alias("idx"), in_column.alias("size"), ((n > 1) & (cols > 1)).alias("several")),
    )
    per_line = missing.select(*keys, "no_lum", "no_color", F.inline(lines)).where("several").groupBy(*keys, "kind", "idx").agg(
        F.count_if("no_lum").alias("no_lum"), F.count_if("no_color").alias("no_color"), F.max("size").alias("size")
    )
    empty = per_line.where((F.col("no_lum") == F.col("size")) | (F.col("no_color") == F.col("size"))).select(*keys)
    reference = F.when(n > grid.centre, grid.centre).otherwise(0)
    no_reference = missing.where(F.col("no_color") & (pos == reference) & (n > 1)).select(*keys)
    return empty.unionByName(no_reference).distinct().withColumn("error", F.lit("non_finite_profile"))
