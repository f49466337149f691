"""Ingesting uploaded measurement files as they arrive.

Per path only the latest version counts. Each micro-batch parses and validates the
versions it brings that are newer than those known, and adds their points and a line
with the error, if any. A path's latest line decides: its points are the current ones,
or, with an error, the path has none and is quarantined. A repeated delivery of a
known version changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.plans.file_jobs import ParsedFiles
from lumigrid.sources import files as FS
from lumigrid.streaming.batches import BatchTable
from lumigrid.streaming.sources import run_available

POINT_COLUMNS = ["panel_id", "pos", "name", "lum", "cie_x", "cie_y"]


class FileIngestStream:
    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work = work_dir.rstrip("/")
        self.versions = BatchTable(spark, f"{self.work}/versions")
        self.points = BatchTable(spark, f"{self.work}/points")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        newer = FS.latest_versions(batch)
        known = self.versions.read(before=batch_id)
        if known is not None:
            latest = known.groupBy("path").agg(F.max("modification_time").alias("_known"))
            newer = newer.join(latest, "path", "left").where("_known is null or modification_time > _known").drop("_known")
        parsed = ParsedFiles(FS.with_header(newer))
        times = parsed.files.select(F.col("path").alias("panel_id"), "modification_time")
        self.points.append(parsed.points.join(times, "panel_id"), batch_id)
        self.versions.append(times.join(parsed.errors, "panel_id", "left").withColumnRenamed("panel_id", "path"), batch_id)

    def run(self, source: DataFrame) -> None:
        run_available(source.writeStream.foreachBatch(self.process), f"{self.work}/checkpoint")

    def _current(self) -> DataFrame:
        """(panel_id, modification_time, error) of every path's latest version."""
        versions = self.versions.read()
        if versions is None:
            return self.spark.createDataFrame([], "panel_id string, modification_time timestamp, error string")
        latest = F.max_by(F.struct("modification_time", "error"), "modification_time").alias("v")
        return versions.groupBy(F.col("path").alias("panel_id")).agg(latest).select("panel_id", "v.*")

    def points_table(self) -> DataFrame:
        points = self.points.read()
        if points is None:
            return self.spark.createDataFrame([], "panel_id string, pos bigint, name double, lum double, cie_x double, cie_y double")
        return points.join(self._current(), ["panel_id", "modification_time"], "left_semi").select(*POINT_COLUMNS)

    def errors_table(self) -> DataFrame:
        return self._current().where("error is not null").select("panel_id", "error")
