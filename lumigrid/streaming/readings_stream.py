"""Keeping the current points, the panel summaries and the arrival monitor up to
date from a stream of readings deliveries.

Deliveries may arrive days late, be repeated exactly, or carry an older
measurement than one already seen; a micro-batch boundary may split a delivery.
Each micro-batch adds its own rows, and a line on each delivery it has rows of. These
lines tell which delivery of a panel counts (latest measured_at, ties: latest
ingested_at) and which batches hold it. The result does not depend on how the
stream is cut into batches or where it is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.operators import fleet
from lumigrid.operators.keyed import attach
from lumigrid.plans import staging
from lumigrid.plans.analysis import PanelAnalysis
from lumigrid.sources.readings import POINT_COLUMNS, choose_current, current_points, deliveries
from lumigrid.streaming.batches import BatchTable
from lumigrid.streaming.sources import run_available, stream_table

SUMMARY_COLUMNS = [
    "panel_id", "n_points", "avg_lum", "max_lum", "min_lum", "uniformity_pct",
    "avg_duv", "max_duv", "color_uniformity", "is_complete",
]


def merge_deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery from the lines that several batches wrote on it."""
    return lines.groupBy("panel_id", "ingested_at").agg(
        F.max("measured_at").alias("measured_at"), F.min("min_pos").alias("min_pos"), F.max("max_pos").alias("max_pos")
    )


class ReadingsUpsert:
    """Streams readings into a points table below ``work_dir`` that grows by each batch."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work = work_dir.rstrip("/")
        self.readings = BatchTable(spark, f"{self.work}/readings")
        self.deliveries = BatchTable(spark, f"{self.work}/deliveries")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch's rows, except those of deliveries that no longer count."""
        lines = deliveries(batch).drop("n_rows").withColumn("batch", F.lit(batch_id).cast("long"))
        self.deliveries.append(lines, batch_id)
        known = self.deliveries.read(before=batch_id + 1)
        current = choose_current(merge_deliveries(known)).select("panel_id", "ingested_at", "min_pos", "max_pos")
        in_batch = current.join(known.where(F.col("batch") == batch_id), ["panel_id", "ingested_at"], "left_semi")
        self.readings.append(attach(batch.select(*POINT_COLUMNS), in_batch, ["panel_id", "ingested_at"]), batch_id)

    def run(self, source: DataFrame) -> None:
        run_available(source.writeStream.foreachBatch(self.process), f"{self.work}/checkpoint")

    def result(self, schema_from: DataFrame) -> DataFrame:
        """The current points after all batches so far; columns as in ``schema_from`` before the first one."""
        rows = self.readings.read()
        if rows is None:
            return schema_from.limit(0).select(*POINT_COLUMNS)
        return current_points(rows, choose_current(merge_deliveries(self.deliveries.read())))


class PanelSummaryStream(ReadingsUpsert):
    """Also keeps a summary per panel, computed anew only when a batch has rows of the panel's current delivery."""

    def __init__(self, spark: SparkSession, work_dir: str):
        super().__init__(spark, work_dir)
        self.summaries = BatchTable(spark, f"{self.work}/summary")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        keys = ["panel_id", "ingested_at"]
        lines = self.deliveries.read(before=batch_id + 1)
        changed = choose_current(merge_deliveries(lines)).join(lines.where(F.col("batch") == batch_id), keys, "left_semi")
        changed = staging.stage(changed, "changed-panels")
        # A delivery mostly lies in one batch; only batches that hold one of these are read.
        holding = [r.batch for r in lines.join(changed, keys, "left_semi").select("batch").distinct().collect()]
        rows = self.readings.read(batches=[batch_id, *holding])
        summary = PanelAnalysis(current_points(rows, changed), staged=False).summary()
        self.summaries.append(summary.select(*SUMMARY_COLUMNS, F.lit(batch_id).cast("long").alias("batch")), batch_id)

    def summary(self) -> DataFrame:
        """Each panel's newest summary."""
        newest = self.summaries.read().groupBy("panel_id").agg(F.max_by(F.struct(*SUMMARY_COLUMNS), "batch").alias("s"))
        return newest.select("s.*")


class DailyArrivalsStream:
    """Per measurement day: deliveries, late and stale ones, distinct rows and the
    largest delay.

    Positions of a delivery run from 0 without gaps, so its largest position tells
    its distinct rows however often and however late they arrive. Each micro-batch
    adds a line per delivery, and the daily view is rebuilt from these lines, since a
    newer measurement can make older deliveries stale.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work = work_dir.rstrip("/")
        self.deliveries = BatchTable(spark, f"{self.work}/deliveries")
        self.days = BatchTable(spark, f"{self.work}/days")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.deliveries.append(deliveries(batch).drop("n_rows"), batch_id)
        known = merge_deliveries(self.deliveries.read(before=batch_id + 1))
        self.days.append(daily_arrivals(known.withColumn("n_rows", F.col("max_pos") + 1)), batch_id)

    def run(self, source: DataFrame) -> None:
        run_available(source.writeStream.foreachBatch(self.process), f"{self.work}/checkpoint")


def daily_arrivals(deliveries: DataFrame) -> DataFrame:
    """deliveries: panel_id, ingested_at, measured_at, n_rows -> per-day monitor.

    A delivery is stale when its panel has a delivery with a later measured_at.
    """
    newest = deliveries.groupBy("panel_id").agg(F.max("measured_at").alias("_panel_newest"))
    d = deliveries.join(newest, "panel_id")
    delay_hours = (F.unix_micros("ingested_at") - F.unix_micros("measured_at")) / F.lit(3_600_000_000.0)
    return d.groupBy(fleet.utc_day(F.col("measured_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_if(F.col("ingested_at") > F.col("measured_at") + F.expr("INTERVAL 24 HOURS")).alias("n_late"),
        F.count_if(F.col("_panel_newest") > F.col("measured_at")).alias("n_stale"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.max(delay_hours).alias("max_delay_hours"),
    )
