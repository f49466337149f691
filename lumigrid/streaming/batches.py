"""Result tables that grow by what each micro-batch brings.

Each micro-batch writes its own rows as Parquet under
``<root>/v=<batch id>-<unique suffix>``; the Parquet committer's ``_SUCCESS`` file marks
them complete. A micro-batch replayed after a failure writes its rows again, into a
new folder; one complete folder counts per batch, so no row counts twice and the table
stays readable between batches. Nothing already written is deleted or rewritten: what
is current is decided on reading.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


class BatchTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self) -> dict[int, str]:
        """One complete folder of each batch, in order."""
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return {}
        out = {}
        for name in sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()):
            done = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/_SUCCESS")
            if name.startswith("v=") and fs.exists(done):
                out[int(name[2:].split("-")[0])] = f"{self.root}/{name}"
        return out

    def append(self, df: DataFrame, batch: int) -> None:
        df.write.mode("errorifexists").parquet(f"{self.root}/v={batch:012d}-{uuid.uuid4().hex}")

    def read(self, before: int | None = None, batches: Iterable[int] | None = None) -> DataFrame | None:
        """The rows of all batches, of those before one, or of the given ones; None when there are none."""
        wanted = None if batches is None else set(batches)
        paths = [path for k, path in self._folders().items() if (before is None or k < before) and (wanted is None or k in wanted)]
        return self.spark.read.parquet(*paths) if paths else None

    def latest(self) -> DataFrame | None:
        """The rows of the newest batch alone, for small results that each batch writes anew."""
        return self.read(batches=list(self._folders())[-1:])
