"""Streaming reads of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumigrid.sources.tables import table_path
from lumigrid.streaming.batches import is_directory


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` below ``root``: the table's folder, or,
    for a table stored as one file, that file within ``root``."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source
    offers, and stop. Progress is kept in ``checkpoint``, so a later run resumes
    where this one stopped."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
