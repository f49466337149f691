"""Jobs on the measuring process itself: how fine a grid must be, how well results repeat, which defects come from a tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumigrid.grid import DEFAULT_GRID
from lumigrid.operators import coarser_grids, heatmaps, hull, running, stats
from lumigrid.operators import points as P
from lumigrid.plans import staging
from lumigrid.plans.panel_jobs import analysis
from lumigrid.sources.readings import choose_current, deliveries, delivery_points
from lumigrid.sources.tables import read_table

METRICS = list(coarser_grids.METRICS)
COL_STEPS, ROW_STEPS = (1, 2, 4, 8), (1, 2, 7, 14)


def coarser_grid_error(spark: SparkSession, root: str) -> DataFrame:
    """Per coarser grid and metric, how far it would misjudge complete panels on average and at most.

    Coarser grids keep every 1st, 2nd, 4th or 8th column and every 1st, 2nd, 7th or 14th row, so the corners always stay.
    """
    a = analysis(spark, root)
    cells = P.with_uv(heatmaps.complete_cells(a.points, a.reference))
    cols, rows = DEFAULT_GRID.cols_spec, DEFAULT_GRID.rows_spec
    steps = [(c, r) for c in COL_STEPS for r in ROW_STEPS if c * r > 1]
    errors = coarser_grids.coarser_grid_errors(cells, cols, rows, steps).groupBy("grid", "metric").agg(
        F.count("error").alias("n_panels"), F.avg("error").alias("mean_error"), F.max("error").alias("max_error")
    )
    grids = [(k, m, *step, len(coarser_grids.kept_cells(cols, rows, *step))) for k, step in enumerate(steps) for m in METRICS]
    grids = spark.createDataFrame(grids, "grid int, metric string, col_step int, row_step int, n_points long")
    return grids.join(errors, ["grid", "metric"], "left").select(
        "col_step", "row_step", "metric", "n_points", F.coalesce("n_panels", F.lit(0)).cast("long").alias("n_panels"), "mean_error", "max_error"
    )


def measurement_repeatability(spark: SparkSession, root: str) -> DataFrame:
    """Per metric, how much repeated measurements of a panel scatter, against the spread between panels.

    Repeats are a panel's deliveries of the size of its current one, one for each time of measurement.
    """
    readings, delivery = read_table(spark, root, "readings"), ["panel_id", "ingested_at"]
    every = staging.stage(deliveries(readings), "deliveries")
    current = choose_current(every).select("panel_id", F.col("ingested_at").alias("current"), F.col("max_pos").alias("size"))
    alike = every.join(current, "panel_id").where("max_pos = size")
    last = F.max("ingested_at").over(Window.partitionBy("panel_id", "measured_at"))
    repeats = alike.withColumn("last", last).where("ingested_at = last").select(*delivery, (F.col("ingested_at") == F.col("current")).alias("is_current"))
    repeats = staging.stage(repeats, "repeats")

    points = staging.stage(delivery_points(readings).drop("extra").join(repeats, delivery, "left_semi"), "repeated-points")
    lum = stats.luminance_stats(points, delivery).select(*delivery, "avg_lum", "uniformity_pct")
    color = hull.color_uniformity(P.with_uv(points), delivery)
    results = repeats.join(lum, delivery, "left").join(color, delivery, "left")
    results = staging.stage(results.unpivot(["panel_id", "is_current"], METRICS, "metric", "value").where("value is not null"), "repeated-results")

    panels = results.groupBy("metric", "panel_id").agg(F.count("*").alias("n"), F.var_pop("value").alias("variance")).where("n > 1")
    scatter = panels.groupBy("metric").agg(
        F.count("*").alias("n_panels"), F.sum("n").alias("n_values"), F.sum(F.col("variance") * F.col("n")).alias("squares")
    )
    fleet = results.where("is_current").groupBy("metric").agg(F.stddev_samp("value").alias("fleet_sd"))
    metrics = spark.createDataFrame([(m,) for m in METRICS], "metric string")
    repeat_variance = F.try_divide(F.col("squares"), F.col("n_values") - F.col("n_panels"))
    return metrics.join(scatter, "metric", "left").join(fleet, "metric", "left").select(
        "metric", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_panels", "n_values")],
        F.sqrt(repeat_variance).alias("repeat_sd"), "fleet_sd",
        F.try_divide(100 * repeat_variance, F.col("fleet_sd") * F.col("fleet_sd")).alias("noise_pct"),
    )


def repeating_defects(spark: SparkSession, root: str, least: int = 3) -> DataFrame:
    """Runs of at least three panels of a folder, one measured after another, that are dark at the same position.

    Panels without a reading at the position are passed over. Runs are as long as possible.
    """
    a = analysis(spark, root)
    cells = heatmaps.complete_cells(a.points, a.reference).select("panel_id", "pos", "lum").where("lum is not null")
    folder = F.regexp_extract("panel_id", r"(?s)^(.*)/", 1)
    panels = a.reference.where(F.col("n_points") >= DEFAULT_GRID.size).select(folder.alias("folder"), "panel_id", "measured_at", "avg_lum")
    panels = running.in_sequence(panels, "folder", "measured_at", "panel_id")
    judged = cells.join(panels, "panel_id").withColumn("dark", heatmaps.is_dark())
    # Dark cells with as many bright ones before them belong to one run.
    place = ["folder", "pos"]
    runs = running.running_total(judged, place, ~F.col("dark"), "bright_before").where("dark").groupBy(*place, "bright_before")
    ends = F.struct("panel_id", "measured_at")
    found = runs.agg(F.min_by(ends, "seq").alias("first"), F.max_by(ends, "seq").alias("last"), F.count("*").alias("n_panels"))
    return found.where(F.col("n_panels") >= least).select(
        *place, F.col("first.panel_id").alias("first_panel_id"), F.col("last.panel_id").alias("last_panel_id"),
        F.col("first.measured_at").alias("first_measured_at"), F.col("last.measured_at").alias("last_measured_at"), "n_panels",
    )
