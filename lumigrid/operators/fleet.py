"""Fleet-wide views: how panels compare with each other and over time."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumigrid.operators.quantiles import exact_median

PANEL = ("panel_id",)


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_summary(summary: DataFrame) -> DataFrame:
    """Per measurement day: panel count, complete panels, uniformity and colour spread."""
    return summary.groupBy(utc_day(F.col("measured_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_panels"),
        F.count_if(F.col("is_complete")).alias("n_complete"),
        F.avg("uniformity_pct").alias("avg_uniformity_pct"),
        F.min("uniformity_pct").alias("min_uniformity_pct"),
        F.avg("color_uniformity").alias("avg_color_uniformity"),
        F.max("color_uniformity").alias("max_color_uniformity"),
    )


def top_k(df: DataFrame, order: Sequence[F.Column], k: int, columns: Sequence[str]) -> DataFrame:
    """The first k rows in ``order``, numbered 1..k as ``rank``.

    The limit runs as a per-partition top-k followed by a merge of k rows per
    partition; only the final k rows are numbered in one place.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("int").alias("rank"), *columns)


def uniformity_histogram(summary: DataFrame, width: float = 5.0) -> DataFrame:
    """bin_lo, n_panels, share over panels with a uniformity value."""
    valued = summary.where(F.col("uniformity_pct").isNotNull())
    bins = valued.groupBy((F.lit(width) * F.floor(F.col("uniformity_pct") / F.lit(width))).cast("double").alias("bin_lo")).agg(
        F.count(F.lit(1)).alias("n_panels")
    )
    total = valued.agg(F.count(F.lit(1))).scalar()
    return bins.select("bin_lo", "n_panels", (F.col("n_panels") / total).alias("share"))


def uniformity_outliers(summary: DataFrame, threshold: float = -3.0) -> DataFrame:
    """Panels whose robust z-score (distance from the median in MADs) is below threshold."""
    valued = summary.where(F.col("uniformity_pct").isNotNull()).select("panel_id", "uniformity_pct")
    median = exact_median(valued, "uniformity_pct").select("median").scalar()
    dev = valued.select(F.abs(F.col("uniformity_pct") - median).alias("d"))
    mad = exact_median(dev, "d").select("median").scalar()
    z = F.try_divide(F.col("uniformity_pct") - median, mad)
    return valued.where((mad != 0) & (z < threshold)).select(
        "panel_id",
        "uniformity_pct",
        median.alias("median_pct"),
        mad.alias("mad_pct"),
        z.alias("robust_z"),
    )


def relative_cells(cells: DataFrame, panel_mean: DataFrame, keys: Sequence[str] = PANEL) -> DataFrame:
    """Complete-panel cells + rel_lum = lum / the panel's mean luminance (null when
    that mean is null or 0). panel_mean: keys, avg_lum (one row per key)."""
    m = panel_mean.select(*keys, F.col("avg_lum").alias("_panel_avg"))
    return cells.join(m, list(keys)).withColumn(
        "rel_lum", F.when(F.col("_panel_avg") != 0, F.col("lum") / F.col("_panel_avg"))
    ).drop("_panel_avg")


def position_profile(rel_cells: DataFrame) -> DataFrame:
    """Per grid position: panels with a luminance there, mean lum, rel_lum and duv."""
    return rel_cells.groupBy("pos").agg(
        F.count("lum").alias("n_panels"),
        F.avg("lum").alias("avg_lum"),
        F.avg("rel_lum").alias("avg_rel_lum"),
        F.avg("duv").alias("avg_duv"),
    )


def deviation_from_profile(rel_cells: DataFrame, profile: DataFrame, keys: Sequence[str] = PANEL) -> DataFrame:
    """Per panel: cells where both the panel's and the fleet's relative luminance
    are known, their RMS difference and largest absolute difference.

    The profile has one row per grid position, so it is broadcast.
    """
    p = F.broadcast(profile.select("pos", "avg_rel_lum"))
    d = rel_cells.join(p, "pos").withColumn("_d", F.col("rel_lum") - F.col("avg_rel_lum"))
    return d.groupBy(*keys).agg(
        F.count("_d").alias("n_cells"),
        F.sqrt(F.avg(F.col("_d") * F.col("_d"))).alias("rms_dev"),
        F.max(F.abs("_d")).alias("max_abs_dev"),
    )


def approx_color_uniformity(points_uv: DataFrame, keys: Sequence[str] = PANEL, directions: int = 12) -> DataFrame:
    """Largest projected extent of each key's u'v' points over evenly spaced directions.

    The extent in any direction is at most the true largest distance, and the
    direction nearest to the farthest pair is off by at most pi / (2 * directions),
    so the result is at least cos(pi / (2 * directions)) of the exact value: within
    0.86% for 12 directions. It is one partial aggregate (min and max per
    direction), so map-side combining keeps even a huge panel cheap.
    """
    pts = points_uv.where(F.col("u_prime").isNotNull() & F.col("v_prime").isNotNull())
    aggs = []
    for i in range(directions):
        a = math.pi * i / directions
        proj = F.col("u_prime") * F.lit(math.cos(a)) + F.col("v_prime") * F.lit(math.sin(a))
        aggs += [F.max(proj).alias(f"_hi{i}"), F.min(proj).alias(f"_lo{i}")]
    agg = pts.groupBy(*keys).agg(*aggs)
    extent = F.greatest(*[F.col(f"_hi{i}") - F.col(f"_lo{i}") for i in range(directions)])
    return agg.select(*keys, extent.alias("approx_color_uniformity"))


def position_spread(rel_cells: DataFrame) -> DataFrame:
    """Per grid position: fleet mean and standard deviation of rel_lum and duv."""
    return rel_cells.groupBy("pos").agg(
        F.avg("rel_lum").alias("mean_rel_lum"),
        F.stddev_samp("rel_lum").alias("sd_rel_lum"),
        F.avg("duv").alias("mean_duv"),
        F.stddev_samp("duv").alias("sd_duv"),
    )


def anomaly_scores(rel_cells: DataFrame, spread: DataFrame, keys: Sequence[str] = PANEL) -> DataFrame:
    """Per panel: root-mean-square z-score of its relative luminance map and of its
    colour-distance map against the fleet's per-position mean and spread, and
    their quadratic mean as the overall score. Positions where the fleet shows
    no spread are skipped. The spread table has one row per grid position, so it
    is broadcast."""
    s = F.broadcast(spread)
    z_lum = F.when(F.col("sd_rel_lum") > 0, (F.col("rel_lum") - F.col("mean_rel_lum")) / F.col("sd_rel_lum"))
    z_duv = F.when(F.col("sd_duv") > 0, (F.col("duv") - F.col("mean_duv")) / F.col("sd_duv"))
    z = rel_cells.join(s, "pos").select(*keys, z_lum.alias("_zl"), z_duv.alias("_zd"))
    agg = z.groupBy(*keys).agg(
        F.count("_zl").alias("n_cells"),
        F.sqrt(F.avg(F.col("_zl") * F.col("_zl"))).alias("lum_score"),
        F.sqrt(F.avg(F.col("_zd") * F.col("_zd"))).alias("duv_score"),
    )
    overall = F.sqrt((F.coalesce(F.col("lum_score") ** 2, F.lit(0.0)) + F.coalesce(F.col("duv_score") ** 2, F.lit(0.0))) / 2)
    return agg.withColumn("anomaly_score", overall)


def map_vectors(rel_cells: DataFrame, size: int, keys: Sequence[str] = PANEL) -> DataFrame:
    """keys, features: each complete panel's relative luminance map as a dense
    vector in position order (missing cells at 1.0, the panel mean). A panel has
    at most ``size`` cells here, so the per-panel list is bounded by the grid."""
    from pyspark.ml.functions import array_to_vector

    cells = rel_cells.select(*keys, "pos", F.coalesce(F.col("rel_lum"), F.lit(1.0)).alias("v"))
    grouped = cells.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("pos", "v"))).alias("_m"))
    arr = F.transform(F.sequence(F.lit(0).cast("long"), F.lit(size - 1).cast("long")), lambda p: F.coalesce(F.try_element_at("_m", p), F.lit(1.0)))
    return grouped.select(*keys, array_to_vector(arr).alias("features"))


def pattern_clusters(vectors: DataFrame, k: int = 4, seed: int = 7, keys: Sequence[str] = PANEL) -> DataFrame:
    """Group maps into k families with k-means (Spark ML, distributed); returns
    keys, cluster, distance to the family centre and the family's size."""
    from pyspark.ml.clustering import KMeans

    n = vectors.count()
    if n == 0:
        return vectors.select(*keys, F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"), F.lit(None).cast("long").alias("cluster_size")).limit(0)
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50).fit(vectors)
    centres = model.clusterCenters()
    spark = vectors.sparkSession
    centre_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>"
    )
    from pyspark.ml.functions import vector_to_array

    assigned = model.transform(vectors).select(*keys, F.col("cluster").cast("int"), vector_to_array("features").alias("_f"))
    # At most k centres: broadcast.
    with_centre = assigned.join(F.broadcast(centre_df), "cluster")
    dist = F.sqrt(F.aggregate(F.zip_with("_f", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))
    out = with_centre.select(*keys, "cluster", dist.alias("distance"))
    sizes = out.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return out.join(F.broadcast(sizes), "cluster").select(*keys, "cluster", "distance", "cluster_size")
