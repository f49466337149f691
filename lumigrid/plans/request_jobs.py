"""Jobs for analysis requests: each request picks panels and a grid.

Every selected panel is analysed once per distinct grid, keyed by
(grid_cols, grid_rows, panel_id), however many requests share that grid; the
per-request results are joins of those analyses with the request's selection.
A request's batch is accepted only with a valid grid, at least one selected
panel and no selected panel that fails on that grid; only accepted requests get
reports, heatmaps, trends and series.

Requests for every panel are checked by counts per grid. They are paired with the
panels only once accepted, as the pairs grow with the product of both tables. The check
covers every panel on every grid, so it takes no means where missing readings tell enough.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.functions.numeric import format_fixed
from lumigrid.grid import Grid
from lumigrid.operators import heatmaps, reports, selection, series, validation
from lumigrid.operators.keyed import attach
from lumigrid.operators.points import with_vertical_order
from lumigrid.plans import staging
from lumigrid.plans.analysis import GridAnalysis, PanelAnalysis
from lumigrid.sources.readings import current_points
from lumigrid.sources.tables import read_table

GRID_KEYS = ["grid_cols", "grid_rows", "panel_id"]
GRID = Grid.from_columns("grid_cols", "grid_rows")
# Points that one task repeats for requests; each gives four rows of a series.
REPEATS_PER_TASK = 1 << 24


class RequestBatch:
    def __init__(self, spark: SparkSession, root: str, extra: bool = False):
        """``extra``: keep the points' free text and times, which only tables of whole points show."""
        self.spark = spark
        self.dropped = [] if extra else ["extra", "measured_at", "ingested_at"]
        self.requests = read_table(spark, root, "analysis_requests").withColumns(
            {"grid_cols": F.col("grid_cols").cast("long"), "grid_rows": F.col("grid_rows").cast("long")}
        )
        self.readings = read_table(spark, root, "readings")

    @cached_property
    def points(self) -> DataFrame:
        return staging.stage(current_points(self.readings).drop(*self.dropped), "points")

    @cached_property
    def profile(self) -> DataFrame:
        return staging.stage(validation.panel_profile(self.points), "panel-profile")

    @cached_property
    def panels(self) -> DataFrame:
        """Every panel_id of the readings (each has a current delivery)."""
        return staging.stage(self.readings.select("panel_id").distinct(), "panels")

    @cached_property
    def listed(self) -> DataFrame:
        """(request_id, panel_id) of the requests that list their panels."""
        return staging.stage(selection.listed_panels(self.requests, self.panels), "listed")

    @cached_property
    def grids(self) -> DataFrame:
        """Requests with a valid grid: request_id, grid_cols, grid_rows, include_trend."""
        return self.requests.where(selection.grid_ok(self.requests)).select(
            "request_id", "grid_cols", "grid_rows", "include_trend"
        )

    def points_on_grids(self, wanted: DataFrame) -> PanelAnalysis:
        """Analysis of the (grid, panel) pairs in ``wanted``, which has their size and position range."""
        return GridAnalysis(self.points, wanted.select(*GRID_KEYS, "n_points", "min_pos", "max_pos"), GRID, GRID_KEYS)

    @cached_property
    def errors(self) -> DataFrame:
        """The (grid, panel) pairs some valid request needs that cannot be fitted."""
        valid = self.requests.where(selection.grid_ok(self.requests))
        every = selection.for_every_panel(valid).select("grid_cols", "grid_rows").distinct()
        needed = self.listed.join(self.grids, "request_id").select(*GRID_KEYS)
        needed = needed.unionByName(self.panels.join(F.broadcast(every), how="cross").select(*GRID_KEYS)).distinct()
        needed = needed.join(self.profile, "panel_id")
        missing = attach(validation.gaps(self.points), needed.where("regular").drop("regular"), ["panel_id"])
        found = validation.gap_errors(missing, GRID, GRID_KEYS)
        others = self.points_on_grids(needed.where(~F.col("regular"))).errors
        return staging.stage(found.unionByName(others).select(*GRID_KEYS), "errors")

    @cached_property
    def status(self) -> DataFrame:
        grid = ["grid_cols", "grid_rows"]
        requests = self.requests.select("request_id", *grid, "panel_ids", selection.grid_ok(self.requests).alias("grid_ok"))
        errors = self.errors
        one = F.count(F.lit(1))
        failing = self.listed.join(requests.select("request_id", *grid), "request_id").join(errors, GRID_KEYS, "left_semi")
        counts = self.listed.groupBy("request_id").agg(one.alias("_sel"))
        counts = counts.join(failing.groupBy("request_id").agg(one.alias("_fail")), "request_id", "left")
        of_listed = requests.where(F.col("panel_ids").isNotNull()).join(counts, "request_id", "left")
        # A grid that some request wants for every panel was checked for every panel.
        of_every = selection.for_every_panel(requests).join(self.panels.agg(one.alias("_sel")), how="cross")
        of_every = of_every.join(errors.groupBy(*grid).agg(one.alias("_fail")), grid, "left")
        out = of_listed.unionByName(of_every)
        n_selected = F.coalesce(F.col("_sel"), F.lit(0)).cast("long")
        n_failed = F.when(F.col("grid_ok"), F.coalesce(F.col("_fail"), F.lit(0)).cast("long"))
        n_loaded = F.when(F.col("grid_ok"), n_selected - F.coalesce(F.col("_fail"), F.lit(0)))
        res = out.select(
            "request_id",
            "grid_ok",
            n_selected.alias("n_selected"),
            n_loaded.cast("long").alias("n_loaded"),
            n_failed.alias("n_failed"),
        )
        res = res.withColumn(
            "ok", F.col("grid_ok") & F.coalesce((F.col("n_loaded") >= 1) & (F.col("n_failed") == 0), F.lit(False))
        )
        return staging.stage(res, "request-status")

    @cached_property
    def accepted(self) -> DataFrame:
        """(request_id, panel_id, grid_cols, grid_rows, include_trend) of accepted requests."""
        ok = self.status.where(F.col("ok")).select("request_id")
        every = selection.for_every_panel(self.requests).join(ok, "request_id", "left_semi")
        pairs = self.listed.join(ok, "request_id").unionByName(selection.pair_with_all(every, self.panels))
        return staging.stage(pairs.join(self.grids, "request_id"), "accepted")

    @cached_property
    def results(self) -> PanelAnalysis:
        """The analysis of what accepted requests need; nothing more is computed for the others."""
        return self.points_on_grids(self.accepted.select(*GRID_KEYS).distinct().join(self.profile, "panel_id"))

    def per_request(self, per_key: DataFrame) -> DataFrame:
        """Join a result keyed by (grid_cols, grid_rows, panel_id) to accepted requests."""
        return self.accepted.join(per_key, GRID_KEYS)

    def series_per_request(self, points: DataFrame) -> DataFrame:
        """The measured series rows of every point, for each accepted request of its panel.

        The result can be a great many times the points, so a point meets the list of its
        requests once and is repeated last, in tasks sized by the rows they return.
        """
        extent = self.results.reference.select(*GRID_KEYS, "n_points", "min_pos", "max_pos")
        wanted = self.accepted.groupBy(*GRID_KEYS).agg(F.collect_list("request_id").alias("_requests")).join(extent, GRID_KEYS)
        returned = wanted.agg(F.sum(F.size("_requests") * F.col("n_points"))).first()[0] or 0
        tasks = max(returned // REPEATS_PER_TASK, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        joined = attach(points, wanted.drop("n_points"), GRID_KEYS, tasks=tasks, finer=4)
        rows = joined.select("panel_id", "_requests", F.inline(series.measured_rows()))
        return rows.select("*", F.explode("_requests").alias("request_id")).drop("_requests")


def select_panels(spark: SparkSession, root: str) -> DataFrame:
    """Per request the panels it analyses: all, none, or those listed that exist."""
    panels = read_table(spark, root, "readings").select("panel_id").distinct()
    return selection.select_panels(read_table(spark, root, "analysis_requests"), panels)


def request_batch_status(spark: SparkSession, root: str) -> DataFrame:
    """Per request: valid grid, selected, loaded and failing panels, and whether the batch is accepted."""
    return RequestBatch(spark, root).status.select("request_id", "grid_ok", "n_selected", "n_loaded", "n_failed", "ok")


def _summary(b: RequestBatch) -> DataFrame:
    return b.per_request(b.results.summary()).select(
        "request_id", "panel_id", "n_points", "is_complete", "avg_lum", "max_lum", "min_lum",
        "uniformity_pct", "avg_duv", "max_duv", "color_uniformity",
    )


def request_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted request and panel: luminance and colour statistics as display text."""
    b = RequestBatch(spark, root)
    a = b.results
    lum = reports.luminance_report(a.luminance, GRID_KEYS)
    col = reports.color_report(a.duv_stats, a.color_uniformity, GRID_KEYS).select(
        *GRID_KEYS,
        F.col("average").alias("duv_average"),
        F.col("max").alias("duv_max"),
        F.col("min").alias("duv_min"),
        F.col("delta").alias("duv_delta"),
        "color_uniformity",
    )
    both = lum.join(col, GRID_KEYS, "left")
    return b.per_request(both).select(
        "request_id", "panel_id", "average", "max", "min", "delta", "uniformity",
        "duv_average", "duv_max", "duv_min", "duv_delta", "color_uniformity",
    )


def _request_cells(a: PanelAnalysis) -> DataFrame:
    cells = heatmaps.complete_cells(a.with_duv, a.reference, a.grid, a.keys)
    lum = heatmaps.heatmap_cells(cells, "lum", a.grid, a.keys).withColumn("metric", F.lit("lum"))
    duv = heatmaps.heatmap_cells(cells, "duv", a.grid, a.keys).withColumn("metric", F.lit("duv"))
    return lum.unionByName(duv)


def request_heatmaps(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted request: luminance and colour-distance cells of every selected complete panel."""
    b = RequestBatch(spark, root)
    return b.per_request(_request_cells(b.results)).select(
        "request_id", "panel_id", "metric", "grid_x", "grid_y", "value", "label"
    )


def _trends(b: RequestBatch) -> DataFrame:
    a = b.results
    h = a.horizontal_trend.withColumn("direction", F.lit("horizontal"))
    v = a.vertical_trend.withColumn("direction", F.lit("vertical"))
    return h.unionByName(v)


def request_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted request wanting trends: horizontal and vertical trend curves of its panels."""
    b = RequestBatch(spark, root)
    wanted = b.per_request(_trends(b)).where(F.coalesce(F.col("include_trend"), F.lit(True)))
    return wanted.select("request_id", "panel_id", "direction", "sample_idx", "t", "lum", "duv")


def _series(b: RequestBatch) -> DataFrame:
    a = b.results
    k = a.keys
    measured = b.series_per_request(with_vertical_order(a.with_duv, a.grid))
    tr = _trends(b)
    trend_rows = None
    for m in ("lum", "duv"):
        part = tr.select(
            *k, "direction", F.lit(m).alias("metric"), F.lit("trend").alias("kind"),
            F.col("sample_idx").cast("long").alias("seq"), "t", F.col(m).alias("value"),
        )
        trend_rows = part if trend_rows is None else trend_rows.unionByName(part)
    trend_rows = b.per_request(trend_rows).where(F.coalesce(F.col("include_trend"), F.lit(True)))
    cols = ["request_id", "panel_id", "direction", "metric", "kind", "seq", "t", "value"]
    return measured.select(*cols).unionByName(trend_rows.select(*cols))


def request_series(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted request: stacked measured series in both directions, plus trends when wanted."""
    return _series(RequestBatch(spark, root))


def analysis_request_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole analysis job for every request.

    Selects panels, validates them on the request's grid and gates each batch,
    then writes, for accepted requests, the enriched points, row and column
    profiles, trend curves (unless the request turned them off), heatmaps and
    both reports as Parquet tables below ``out_dir`` (by default a new folder in
    the session's checkpoint folder). Enriched points and row profiles grow with a
    panel's size, so they are written once per grid and panel, however many requests
    share them; ``request_panels`` tells which requests do. Returns the per-request
    panel summary.
    """
    b = RequestBatch(spark, root, extra=True)
    a = b.results
    if out_dir is None:
        out_dir = staging.work_folder(spark, "analysis-run")
    out = out_dir.rstrip("/")
    b.status.write.mode("errorifexists").parquet(f"{out}/batch_status")
    b.accepted.write.mode("errorifexists").parquet(f"{out}/request_panels")
    a.enriched.write.mode("errorifexists").parquet(f"{out}/enriched_points")
    a.rows.write.mode("errorifexists").parquet(f"{out}/row_profile")
    b.per_request(a.columns).drop("include_trend").write.mode("errorifexists").parquet(f"{out}/column_profile")
    b.per_request(_trends(b)).where(F.coalesce(F.col("include_trend"), F.lit(True))).drop("include_trend").write.mode("errorifexists").parquet(f"{out}/trends")
    b.per_request(_request_cells(a)).drop("include_trend").write.mode("errorifexists").parquet(f"{out}/heatmaps")
    request_reports_df = b.per_request(
        reports.luminance_report(a.luminance, GRID_KEYS).join(
            reports.color_report(a.duv_stats, a.color_uniformity, GRID_KEYS).select(
                *GRID_KEYS,
                *[F.col(c).alias(f"duv_{c}") for c in ("average", "max", "min", "delta")],
                "color_uniformity",
            ),
            GRID_KEYS,
            "left",
        )
    ).drop("include_trend")
    request_reports_df.write.mode("errorifexists").parquet(f"{out}/reports")
    summary = _summary(b)
    summary.write.mode("errorifexists").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")
