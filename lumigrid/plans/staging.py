"""Tables that a job writes for itself in the cluster's shared checkpoint folder.

A result that several later steps read is written once as Parquet below
``spark.checkpoint.dir`` and read back: lineage is cut, so a lost executor does
not force recomputation from the raw tables, and later scans still prune columns
and push filters down. Only a session on this machine alone may leave the
setting unset; a scratch folder then takes its place.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors can read and write."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="lumigrid-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """A new folder below the checkpoint folder for a job's own tables."""
    return f"{shared_folder(spark)}/lumigrid-{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and return a DataFrame reading the stored result."""
    spark = df.sparkSession
    path = work_folder(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
