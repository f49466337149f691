"""Per-point enrichment: colour, reference point, distance, grid place and means.

Every function takes a points frame with at least ``pos``, ``name``, ``lum``,
``cie_x``, ``cie_y`` and the analysis keys (``panel_id`` alone, or the grid and
panel of a request). Per-panel values are computed with partial aggregates and
joined back with the skew-safe :func:`lumigrid.operators.keyed.attach`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumigrid.functions.numeric import exact_mean, floor_div
from lumigrid.functions.color import infinite_uv, u_prime, uv_distance, v_prime
from lumigrid.grid import DEFAULT_GRID, Grid
from lumigrid.operators.keyed import attach

PANEL = ("panel_id",)


def with_uv(points: DataFrame) -> DataFrame:
    """+ u_prime, v_prime (CIE 1976)."""
    x, y = F.col("cie_x"), F.col("cie_y")
    return points.withColumns({"u_prime": u_prime(x, y), "v_prime": v_prime(x, y)})


def with_grid(points: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """+ row_idx, col_idx from the position alone; surplus points form extra rows."""
    return points.withColumns(
        {
            "row_idx": floor_div(F.col("pos"), grid.cols),
            "col_idx": F.pmod(F.col("pos"), grid.cols).cast("long"),
        }
    )


def panel_extent(points: DataFrame, keys: Sequence[str] = PANEL) -> DataFrame:
    """Per key: point count and position range."""
    return points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
    )


def reference_points(points: DataFrame, grid: Grid = DEFAULT_GRID, keys: Sequence[str] = PANEL) -> DataFrame:
    """Per key the reference point: the grid centre when the panel has a point past
    it, otherwise position 0. Its colour is taken as it is, without any fallback.

    Columns: keys, n_points, min_pos, max_pos, ref_pos, ref_name, u_ref, v_ref,
    ref_infinite (the reference colour would be infinite), and the luminance
    aggregates avg_lum, max_lum, min_lum and the name range min_name, max_name,
    computed in the same pass. Where the points carry ``n_points``, only those near
    the centre and at position 0 need to be given.
    """
    centre = grid.centre
    # Plain numbers, one point each: Spark aggregates them in place, but sorts all points for structs.
    at = {"centre": F.col("pos") == F.col("_centre"), "zero": F.col("pos") == 0}
    candidates = [F.max(F.when(here, F.col(c))).alias(f"_{place}_{c}") for place, here in at.items() for c in ("name", "cie_x", "cie_y")]
    # Every point of a delivery carries the delivery's measurement time.
    measured = [F.max("measured_at").alias("measured_at")] if "measured_at" in points.columns else []
    size = F.max("n_points") if "n_points" in points.columns else F.count(F.lit(1))
    agg = points.withColumn("_centre", centre).groupBy(*keys).agg(
        *measured,
        size.alias("n_points"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
        F.max("_centre").alias("_centre"),
        *candidates,
        exact_mean(F.col("lum")).alias("avg_lum"),
        F.max("lum").alias("max_lum"),
        F.min("lum").alias("min_lum"),
        F.min("name").alias("min_name"),
        F.max("name").alias("max_name"),
    )
    use_centre = F.col("n_points") > F.col("_centre")
    name, x, y = (F.when(use_centre, F.col(f"_centre_{c}")).otherwise(F.col(f"_zero_{c}")) for c in ("name", "cie_x", "cie_y"))
    return agg.select(
        *keys,
        "n_points",
        "min_pos",
        "max_pos",
        F.when(use_centre, F.col("_centre")).otherwise(F.lit(0)).cast("long").alias("ref_pos"),
        name.alias("ref_name"),
        u_prime(x, y).alias("u_ref"),
        v_prime(x, y).alias("v_ref"),
        infinite_uv(x, y).alias("ref_infinite"),
        "avg_lum",
        "max_lum",
        "min_lum",
        "min_name",
        "max_name",
        *(["measured_at"] if measured else []),
    )


def reference_colors(points: DataFrame, wanted: DataFrame, grid: Grid, keys: Sequence[str]) -> DataFrame:
    """``wanted`` + u_ref, v_ref, ref_infinite: each panel's reference colour on each of its grids.

    points: one row per panel and position, whatever the grid; wanted: keys (grid and
    panel), n_points, min_pos, max_pos. Only points at some grid's centre, or at position 0,
    are looked at.
    """
    places = wanted.withColumn("_ref", F.when(F.col("n_points") > grid.centre, grid.centre).otherwise(F.lit(0).cast("long")))
    x, y = F.col("cie_x"), F.col("cie_y")
    at = points.withColumn("_ref", F.col("pos")).join(F.broadcast(places.select("_ref").distinct()), "_ref", "left_semi")
    colors = at.select("panel_id", "_ref", u_prime(x, y).alias("u_ref"), v_prime(x, y).alias("v_ref"), infinite_uv(x, y).alias("ref_infinite"))
    return places.join(colors, ["panel_id", "_ref"], "left").select(
        *keys, "n_points", "min_pos", "max_pos", "u_ref", "v_ref", "ref_infinite"
    )


def with_duv(
    points: DataFrame,
    grid: Grid = DEFAULT_GRID,
    keys: Sequence[str] = PANEL,
    reference: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """+ u_prime, v_prime, duv, duv_infinite, n_points.

    duv is the u'v' distance from the key's reference point, null when any term
    is null. duv_infinite marks points whose zero denominator (with non-zero x
    and y) would make the distance infinite. ``tasks``: see
    :func:`lumigrid.operators.keyed.join_tasks`. Points without a grid of their own are
    repeated for every grid that ``reference`` has for their panel.
    """
    ref = reference if reference is not None else reference_points(points, grid, keys)
    side = ref.select(*keys, "n_points", "min_pos", "max_pos", "u_ref", "v_ref", "ref_infinite")
    # The colours follow from the readings, so they are computed after the points are dealt out.
    joined = with_uv(attach(points.drop("n_points"), side, [k for k in keys if k in points.columns], tasks=tasks))
    return joined.withColumns(
        {
            "duv": uv_distance(F.col("u_prime"), F.col("v_prime"), F.col("u_ref"), F.col("v_ref")),
            "duv_infinite": (
                infinite_uv(F.col("cie_x"), F.col("cie_y")) & F.col("u_ref").isNotNull()
            )
            | (F.col("ref_infinite") & F.col("u_prime").isNotNull()),
        }
    ).drop("u_ref", "v_ref", "ref_infinite")


def row_stats(points: DataFrame, keys: Sequence[str] = PANEL) -> DataFrame:
    """Per key and grid row (points need row_idx and duv): knot t = mean name,
    mean lum and duv, count, and whether any distance in the row is infinite."""
    return points.groupBy(*keys, "row_idx").agg(
        F.avg("name").alias("t"),
        F.avg("lum").alias("lum"),
        F.avg("duv").alias("duv"),
        F.count(F.lit(1)).alias("n"),
        F.bool_or("duv_infinite").alias("duv_infinite"),
    )


def column_stats(points: DataFrame, keys: Sequence[str] = PANEL) -> DataFrame:
    """Per key and grid column: count, position range, mean lum and duv, the
    column's first vertical position (``offset``) and knot t = mean v_pos.

    Points of column c take vertical positions offset .. offset + count - 1, so
    their mean is offset + (count - 1) / 2 without ranking each point.
    """
    agg = points.groupBy(*keys, "col_idx").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
        F.avg("lum").alias("lum"),
        F.avg("duv").alias("duv"),
        F.bool_or("duv_infinite").alias("duv_infinite"),
    )
    # At most grid-columns rows per key, so this window stays small.
    before = Window.partitionBy(*keys).orderBy("col_idx").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long")
    return agg.withColumns(
        {
            "offset": offset,
            "t": offset.cast("double") + (F.col("n") - 1).cast("double") / 2.0,
        }
    )


def with_vertical_order(points: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """+ v_pos: the rank in (col_idx, row_idx) order (points need these and n_points).

    Positions of a panel run from 0 without gaps, so its size tells how many points the
    columns before a point hold: all full rows, and one more for columns of a partial last row.
    """
    full_rows = floor_div(F.col("n_points"), grid.cols)
    partial = F.least(F.col("col_idx"), F.pmod(F.col("n_points"), grid.cols))
    return points.withColumn("v_pos", (F.col("col_idx") * full_rows + partial + F.col("row_idx")).cast("long"))


def with_row_averages(points: DataFrame, keys: Sequence[str] = PANEL) -> DataFrame:
    """+ row_avg_lum, row_avg_duv (points need row_idx and duv).

    A grid row holds at most grid-columns points, so the join key is never hot.
    """
    rows = points.groupBy(*keys, "row_idx").agg(
        F.avg("lum").alias("row_avg_lum"), F.avg("duv").alias("row_avg_duv")
    )
    return points.join(rows, [*keys, "row_idx"])


def with_column_info(points: DataFrame, keys: Sequence[str] = PANEL, columns: DataFrame | None = None) -> DataFrame:
    """+ col_avg_lum, col_avg_duv and v_pos (points need col_idx, row_idx, duv).

    v_pos is the rank of the point in (col_idx, row_idx) order. Positions of a
    panel run from 0 without gaps, so a column holds rows 0, 1, ... and the rank
    is offset + row_idx.
    """
    cols = columns if columns is not None else column_stats(points, keys)
    side = cols.select(
        *keys,
        "col_idx",
        "min_pos",
        "max_pos",
        F.col("lum").alias("col_avg_lum"),
        F.col("duv").alias("col_avg_duv"),
        F.col("offset").alias("_offset"),
    )
    joined = attach(points, side, [*keys, "col_idx"])
    return joined.withColumn("v_pos", (F.col("_offset") + F.col("row_idx")).cast("long")).drop("_offset")
