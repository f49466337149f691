"""Streaming jobs run to completion over the stored tables.

Each job streams its source table with Structured Streaming (everything
available now, checkpointed in a new folder below the session's checkpoint
folder), maintains its result table batch by batch, and returns the final
table. Run again with the same ``work_dir`` to resume after a stop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lumigrid.plans import staging
from lumigrid.sources.tables import read_table
from lumigrid.streaming.files_stream import FileIngestStream
from lumigrid.streaming.readings_stream import DailyArrivalsStream, PanelSummaryStream, ReadingsUpsert
from lumigrid.streaming.sources import stream_table


def _work_dir(spark: SparkSession, label: str, work_dir: str | None) -> str:
    if work_dir:
        return work_dir
    return staging.work_folder(spark, label)


def readings_stream_upsert(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Current points maintained from streamed readings deliveries."""
    job = ReadingsUpsert(spark, _work_dir(spark, "readings-upsert", work_dir))
    job.run(stream_table(spark, root, "readings"))
    return staging.stage(job.result(read_table(spark, root, "readings")), "current-points")


def streaming_panel_summary(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Per-panel uniformity summary kept current as readings deliveries arrive."""
    job = PanelSummaryStream(spark, _work_dir(spark, "panel-summary", work_dir))
    job.run(stream_table(spark, root, "readings"))
    return job.summary()


def streaming_daily_arrivals(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Deliveries per measurement day as they arrive: count, late, stale, rows, largest delay."""
    job = DailyArrivalsStream(spark, _work_dir(spark, "daily-arrivals", work_dir))
    job.run(stream_table(spark, root, "readings"))
    return job.days.latest()


def incremental_file_ingest(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Points table kept current from newly arriving measurement files."""
    job = FileIngestStream(spark, _work_dir(spark, "file-ingest", work_dir))
    job.run(stream_table(spark, root, "panel_files"))
    return job.points_table()


def streaming_file_errors(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Failing measurement files as they arrive; a passing re-upload clears its path."""
    job = FileIngestStream(spark, _work_dir(spark, "file-errors", work_dir))
    job.run(stream_table(spark, root, "panel_files"))
    return job.errors_table()
