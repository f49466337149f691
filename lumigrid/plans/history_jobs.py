"""Jobs on how results change over time: requests to run again, corrected uploads, drifting instruments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumigrid.operators import history, stats
from lumigrid.plans import staging
from lumigrid.plans.analysis import PanelAnalysis
from lumigrid.plans.file_jobs import ParsedFiles
from lumigrid.sources import files as FS
from lumigrid.sources.tables import read_table

CHANGES = ["n_panels", "n_new", "n_outdated", "last_change_at", "max_change_pct"]


def outdated_request_results(spark: SparkSession, root: str) -> DataFrame:
    """Per past request, which of its panels have newer measurements since, and how much these changed.

    n_panels counts selected panels that had a delivery when the request was made, n_new
    those that came later. A panel is outdated when another delivery counts now than did then;
    last_change_at and max_change_pct (luminance uniformity) tell when and by how much at most.
    """
    requests = read_table(spark, root, "analysis_requests").select("request_id", "requested_at", "panel_ids")
    counted = staging.stage(history.counting_deliveries(read_table(spark, root, "readings")), "counting-deliveries")
    change = F.abs(F.col("current_uniformity_pct") - F.col("uniformity_pct"))

    # Requests that list their panels: each pair meets the few deliveries that ever counted.
    listed = requests.select("request_id", "requested_at", F.explode(F.array_distinct("panel_ids")).alias("panel_id"))
    pairs = listed.join(counted, "panel_id")
    then = (F.col("since") <= F.col("requested_at")) & (F.col("until").isNull() | (F.col("requested_at") < F.col("until")))
    outdated = then & F.col("until").isNotNull()
    of_listed = pairs.groupBy("request_id").agg(
        F.count_if(then).alias("n_panels"),
        F.count_if(F.col("is_first") & (F.col("since") > F.col("requested_at"))).alias("n_new"),
        F.count_if(outdated).alias("n_outdated"),
        F.max(F.when(outdated, F.col("current_since"))).alias("last_change_at"),
        F.max(F.when(outdated, change)).alias("max_change_pct"),
    )

    # Requests for all panels: deliveries are summed up over time, not paired with requests.
    none, no_time, no_change = F.lit(0), F.lit(None).cast("timestamp"), F.lit(None).cast("double")
    first = counted.where("is_first")
    everywhere = F.array(F.struct(F.lit(history.TOP).alias("size"), F.lit(0).cast("long").alias("block")))
    spans = [
        first.select(everywhere.alias("blocks"), F.lit(1).alias("all"), none.alias("seen"), none.alias("outdated"), no_time.alias("at"), no_change.alias("change")),
        first.select(history.span_blocks(F.col("since")), none, F.lit(1), none, no_time, no_change),
        counted.where("until is not null").select(history.span_blocks(F.col("since"), F.col("until")), none, none, F.lit(1), "current_since", change),
    ]
    sums = [F.sum("all").alias("all"), F.sum("seen").alias("seen"), F.sum("outdated").alias("outdated"), F.max("at").alias("at"), F.max("change").alias("change")]
    blocks = spans[0].union(spans[1]).union(spans[2]).select(F.inline("blocks"), "all", "seen", "outdated", "at", "change").groupBy(*history.BLOCK).agg(*sums)
    moments = requests.where("panel_ids is null").select("request_id", F.inline(history.moment_blocks(F.col("requested_at"))))
    of_all = moments.join(blocks, history.BLOCK).groupBy("request_id").agg(*sums)
    of_all = of_all.select("request_id", F.col("seen"), F.col("all") - F.col("seen"), "outdated", "at", "change")

    found = of_listed.union(of_all)
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in CHANGES[:3]]
    return requests.select("request_id").join(found, "request_id", "left").select("request_id", *counts, *CHANGES[3:])


def upload_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Every file version that replaced an earlier one: errors cleared or brought, points changed, effect on uniformity.

    Both versions are validated by themselves and compared point by point. Counts and
    uniformity are null unless both pass.
    """
    files = read_table(spark, root, "panel_files").dropDuplicates(["path", "modification_time"])
    times = files.select("path", "modification_time")
    uploads = Window.partitionBy("path").orderBy("modification_time")
    key = F.concat("path", F.lit("\0"), F.unix_micros("modification_time").cast("string"))
    versions = times.select(
        "path", "modification_time", key.alias("version"),
        F.lag("modification_time").over(uploads).alias("previous_time"), F.lag(key).over(uploads).alias("previous"), F.lead(key).over(uploads).alias("next"),
    )
    # Only files uploaded again are read. Each version takes the place of a file of its own.
    versions = staging.stage(versions.where("previous is not null or next is not null"), "file-versions")
    chosen = files.join(versions.select("path", "modification_time", "version"), ["path", "modification_time"])
    parsed = ParsedFiles(FS.with_header(chosen.drop("path").withColumnRenamed("version", "path")))

    corrected = versions.where("previous is not null").drop("next")
    for side in ("version", "previous"):
        error = F.col("error").alias("error" if side == "version" else "previous_error")
        corrected = corrected.join(parsed.errors.select(F.col("panel_id").alias(side), error), side, "left")
    corrected = staging.stage(corrected, "corrected-versions")
    passing = corrected.where("error is null and previous_error is null").select("version", "previous")

    values = F.struct("name", "lum", "cie_x", "cie_y")
    points = staging.stage(parsed.points.select(F.col("panel_id").alias("version"), "pos", "lum", values.alias("point")), "version-points")
    new = points.join(passing, "version", "left_semi").select("version", "pos", F.col("point").alias("new"))
    old = points.withColumnRenamed("version", "previous").join(passing, "previous").select("version", "pos", F.col("point").alias("old"))
    counts = new.join(old, ["version", "pos"], "full").groupBy("version").agg(
        F.count_if(F.col("old").isNull()).alias("n_added"),
        F.count_if(F.col("new").isNull()).alias("n_removed"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("n_changed"),
    )
    uniformity = stats.luminance_stats(points, ["version"]).select("version", "uniformity_pct")
    before = uniformity.select(F.col("version").alias("previous"), F.col("uniformity_pct").alias("previous_uniformity_pct"))
    compared = passing.join(counts, "version").join(uniformity, "version").join(before, "previous").drop("previous")
    return corrected.join(compared, "version", "left").select(
        "path", "modification_time", "previous_time", "previous_error", "error",
        "n_added", "n_removed", "n_changed", "previous_uniformity_pct", "uniformity_pct",
    )


def panel_drift_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Per instrument station and week, its panels' mean results against those of all other stations, and the trend.

    The station is the folder that holds the file. A panel belongs to the week (from
    Monday, UTC) of its first upload, with the values of its current one.
    """
    files = read_table(spark, root, "panel_files")
    parsed = ParsedFiles(FS.with_header(FS.latest_versions(files)))
    day = F.floor(F.unix_micros(F.min("modification_time")) / F.lit(86_400_000_000))
    # Day 0 was a Thursday, three days after a Monday.
    week = F.floor((day + 3) / 7).cast("int")
    weeks = files.groupBy("path").agg(week.alias("week_number")).select(F.col("path").alias("panel_id"), "week_number")
    folder = F.substring_index(F.substring_index("panel_id", "/", -2), "/", 1)
    station = F.when(F.contains("panel_id", F.lit("/")), folder).otherwise("")
    panels = PanelAnalysis(parsed.points).summary().join(weeks, "panel_id").withColumn("station", station)
    long = panels.unpivot(["station", "week_number"], ["avg_lum", "uniformity_pct", "color_uniformity"], "metric", "value").where("value is not null")
    sums = long.groupBy("station", "week_number", "metric").agg(F.count("*").alias("n_panels"), F.sum("value").alias("total"))

    # Stations before and after this one are summed apart, so that nothing is subtracted.
    week_of = Window.partitionBy("week_number", "metric").orderBy("station")
    before, after = week_of.rowsBetween(Window.unboundedPreceding, -1), week_of.rowsBetween(1, Window.unboundedFollowing)
    rest = {c: F.coalesce(F.sum(c).over(before), F.lit(0)) + F.coalesce(F.sum(c).over(after), F.lit(0)) for c in ("total", "n_panels")}
    value = F.col("total") / F.col("n_panels")
    compared = sums.withColumns({"value": value, "others": F.try_divide(rest["total"], rest["n_panels"])}).withColumn("offset", F.col("value") - F.col("others"))
    drift = F.regr_slope("offset", "week_number").over(Window.partitionBy("station", "metric"))
    return compared.select(
        "station", F.date_from_unix_date(F.col("week_number") * 7 - 3).alias("week"), "metric", "n_panels", "value", "others", "offset", drift.alias("drift")
    )
