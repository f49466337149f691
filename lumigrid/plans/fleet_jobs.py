"""Fleet-wide jobs over the readings table: rankings, distributions, drift between
measurements, data-quality audits and approximate monitoring queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.functions.numeric import exact_mean, is_finite, steady_mean
from lumigrid.operators import fleet, heatmaps, hull, points as P, replacements, stats
from lumigrid.plans import staging
from lumigrid.plans.analysis import PanelAnalysis
from lumigrid.plans.panel_jobs import analysis, current_readings
from lumigrid.sources.readings import current_deliveries, delivery_points
from lumigrid.sources.tables import read_table


def _summary_with_day(a: PanelAnalysis) -> DataFrame:
    return a.summary().join(a.reference.select("panel_id", "measured_at"), "panel_id")


def daily_uniformity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per measurement day (UTC) of the current deliveries: panels, complete panels, uniformity."""
    return fleet.daily_summary(_summary_with_day(analysis(spark, root)))


def lowest_luminance_uniformity_top_k(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k panels with the lowest min/max luminance uniformity."""
    s = analysis(spark, root).summary().where(F.col("uniformity_pct").isNotNull())
    return fleet.top_k(
        s, [F.col("uniformity_pct").asc(), F.col("panel_id").asc()], k, ["panel_id", "uniformity_pct", "avg_lum"]
    )


def worst_color_uniformity_top_k(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k panels with the largest u'v' spread."""
    s = analysis(spark, root).summary().where(F.col("color_uniformity").isNotNull())
    return fleet.top_k(s, [F.col("color_uniformity").desc(), F.col("panel_id").asc()], k, ["panel_id", "color_uniformity"])


def uniformity_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Panels per 5-percent bin of luminance uniformity, with each bin's share."""
    return fleet.uniformity_histogram(analysis(spark, root).summary())


def uniformity_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Panels whose uniformity lies more than 3 median absolute deviations below the fleet median."""
    return fleet.uniformity_outliers(analysis(spark, root).summary())


def _relative_cells(a: PanelAnalysis) -> DataFrame:
    cells = heatmaps.complete_cells(a.with_duv, a.reference, a.grid, a.keys)
    return fleet.relative_cells(cells, a.reference.select("panel_id", "avg_lum"))


def fleet_position_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean luminance, relative luminance and colour distance per grid position over complete panels."""
    return fleet.position_profile(_relative_cells(analysis(spark, root))).select(
        "pos", "n_panels", "avg_lum", "avg_rel_lum", "avg_duv"
    )


def panel_deviation_from_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Per complete panel, how far its relative luminance map lies from the fleet's average map."""
    rel = _relative_cells(analysis(spark, root))
    return fleet.deviation_from_profile(rel, fleet.position_profile(rel)).select(
        "panel_id", "n_cells", "rms_dev", "max_abs_dev"
    )


def approx_color_uniformity(spark: SparkSession, root: str) -> DataFrame:
    """Colour uniformity within 1% from projected extents in 12 directions (one aggregate pass)."""
    return fleet.approx_color_uniformity(P.with_uv(current_readings(spark, root)))


def approx_duv_p95(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 95th percentile (rank error within 1%) and exact maximum of the colour distance per panel."""
    a = analysis(spark, root)
    return a.with_duv.where(F.col("duv").isNotNull()).groupBy("panel_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duv", 0.95, 10000).alias("p95_duv"),
        F.max("duv").alias("max_duv"),
    )


def approx_uniformity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of panel uniformity per measurement day."""
    s = _summary_with_day(analysis(spark, root)).where(F.col("uniformity_pct").isNotNull())
    q = s.groupBy(fleet.utc_day(F.col("measured_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_panels"),
        F.percentile_approx("uniformity_pct", [0.1, 0.5, 0.9], 10000).alias("_q"),
    )
    return q.select("day", "n_panels", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def approx_distinct_panels_by_arrival_day(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day (UTC): approximate distinct panels (HyperLogLog, 1% relative error) and exact rows."""
    r = read_table(spark, root, "readings")
    return r.groupBy(fleet.utc_day(F.col("ingested_at")).alias("day")).agg(
        F.approx_count_distinct("panel_id", 0.01).alias("approx_panels"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def remeasurement_changes(spark: SparkSession, root: str) -> DataFrame:
    """For panels delivered more than once: uniformity and colour uniformity of the first and current measurement."""
    r = read_table(spark, root, "readings")
    d = r.groupBy("panel_id", "ingested_at").agg(F.max("measured_at").alias("measured_at"))
    per_panel = d.groupBy("panel_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min_by(F.struct("ingested_at", "measured_at"), F.struct("measured_at", "ingested_at")).alias("first"),
        F.max_by(F.struct("ingested_at", "measured_at"), F.struct("measured_at", "ingested_at")).alias("cur"),
    ).where(F.col("n_deliveries") >= 2)
    chosen = per_panel.select(
        "panel_id",
        F.explode(F.array(
            F.struct(F.lit("first").alias("which"), F.col("first.ingested_at").alias("ingested_at")),
            F.struct(F.lit("current").alias("which"), F.col("cur.ingested_at").alias("ingested_at")),
        )).alias("_c"),
    ).select("panel_id", "_c.which", "_c.ingested_at").dropDuplicates(["panel_id", "ingested_at", "which"])
    keys = ["panel_id", "ingested_at"]
    pts = delivery_points(r).join(chosen.select(*keys).distinct(), keys, "left_semi")
    lum = stats.luminance_stats(pts, keys).select(*keys, "uniformity_pct")
    cu = hull.color_uniformity(P.with_uv(pts), keys)
    per_delivery = chosen.join(lum, keys, "left").join(cu, keys, "left")
    wide = per_delivery.groupBy("panel_id").agg(
        F.max(F.when(F.col("which") == "first", F.col("uniformity_pct"))).alias("first_uniformity_pct"),
        F.max(F.when(F.col("which") == "current", F.col("uniformity_pct"))).alias("current_uniformity_pct"),
        F.max(F.when(F.col("which") == "first", F.col("color_uniformity"))).alias("first_color_uniformity"),
        F.max(F.when(F.col("which") == "current", F.col("color_uniformity"))).alias("current_color_uniformity"),
    )
    return per_panel.join(wide, "panel_id").select(
        "panel_id",
        "n_deliveries",
        F.col("first.measured_at").alias("first_measured_at"),
        F.col("cur.measured_at").alias("current_measured_at"),
        "first_uniformity_pct",
        "current_uniformity_pct",
        "first_color_uniformity",
        "current_color_uniformity",
    )


def reading_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per panel: repeated rows, deliveries, missing and NaN readings of the current
    delivery, and whether it arrived late or was overtaken by a stale arrival."""
    r = read_table(spark, root, "readings")
    distinct_rows = r.groupBy("panel_id", "ingested_at", "pos").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("measured_at").alias("measured_at"),
        F.first("lum").alias("lum"),
        F.first("cie_x").alias("cie_x"),
        F.first("cie_y").alias("cie_y"),
    )
    bad_xy = F.col("cie_x").isNull() | F.isnan("cie_x") | F.col("cie_y").isNull() | F.isnan("cie_y")
    per_delivery = distinct_rows.groupBy("panel_id", "ingested_at").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max("measured_at").alias("measured_at"),
        F.count_if(F.col("lum").isNull()).alias("n_null_lum"),
        F.count_if(F.isnan("lum")).alias("n_nan_lum"),
        F.count_if(bad_xy).alias("n_null_xy"),
    )
    cur = F.struct("ingested_at", "measured_at", "n_distinct", "n_null_lum", "n_nan_lum", "n_null_xy")
    per_panel = per_delivery.groupBy("panel_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_distinct").alias("_distinct"),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.max_by(cur, F.struct("measured_at", "ingested_at")).alias("c"),
        F.max("ingested_at").alias("_last_arrival"),
    )
    late = F.col("c.ingested_at") > F.col("c.measured_at") + F.expr("INTERVAL 24 HOURS")
    return per_panel.select(
        "panel_id",
        F.col("n_rows").cast("long"),
        (F.col("n_rows") - F.col("_distinct")).cast("long").alias("n_repeated"),
        "n_deliveries",
        F.col("c.n_distinct").alias("n_points"),
        F.col("c.n_null_lum").alias("n_null_lum"),
        F.col("c.n_nan_lum").alias("n_nan_lum"),
        F.col("c.n_null_xy").alias("n_null_xy"),
        late.alias("late"),
        (F.col("_last_arrival") > F.col("c.ingested_at")).alias("stale_arrival"),
    )


def panel_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each complete panel's luminance and colour maps are against the
    fleet: per-position z-scores against all complete panels, as root-mean-square
    scores per map and overall."""
    rel = _relative_cells(analysis(spark, root))
    return fleet.anomaly_scores(rel, fleet.position_spread(rel)).select(
        "panel_id", "n_cells", "lum_score", "duv_score", "anomaly_score"
    )


def panel_pattern_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Families of similar relative luminance maps among complete panels (k-means)."""
    a = analysis(spark, root)
    rel = _relative_cells(a)
    vectors = staging.stage(fleet.map_vectors(rel, 135), "map-vectors")
    return fleet.pattern_clusters(vectors, k)


def replacement_panels(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every panel the k others nearest in mean colour whose mean luminance differs by at most 2%,
    to replace it in a wall of displays. Panels without colour or luminance take no part."""
    panels = P.with_uv(current_readings(spark, root)).groupBy("panel_id").agg(
        exact_mean(F.col("lum")).alias("avg_lum"), steady_mean(F.col("u_prime")).alias("u"), steady_mean(F.col("v_prime")).alias("v")
    )
    usable = is_finite(F.col("avg_lum")) & (F.col("avg_lum") > 0) & is_finite(F.col("u")) & is_finite(F.col("v"))
    return replacements.closest_in_color(panels.where(usable), k).select(
        "panel_id", "rank", "match_id", "color_distance", (100 * (F.col("match_lum") - F.col("avg_lum")) / F.col("avg_lum")).alias("lum_diff_pct")
    )
