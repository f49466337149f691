"""Line de-duplication with levelled sorted runs of line hashes.

A corpus is taken in batches, from the largest document ids down. An anti-join with
the runs so far finds the lines that no earlier batch holds; each of them stays in
the largest document of its batch. The batch then adds one sorted run: for every line
key the number of documents that hold it and the largest of their ids. When a level
has more than ``FAN_IN`` runs they are merged into one run of the next level, so a key
is rewritten only as often as there are levels. All of it is DataFrame work inside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.llm.text import WHITESPACE, lower_ascii
from lumigrid.plans.staging import work_folder

MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 6
FAN_IN = 4
# Document ids looked at to cut the corpus into batches of about equal size.
SAMPLED_IDS = 1000


class LineRuns:
    """Sorted runs of (key, n_docs, last_doc) below a folder, in levels."""

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = FAN_IN):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}-level-{level}"
        run.sortWithinPartitions("key").write.parquet(path)
        self.written += 1
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    @staticmethod
    def _merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch's run. ``lines`` has a row (key, doc_id) for each different key of a document."""
        self._write(self._merged(lines.select("key", F.lit(1).cast("long").alias("n_docs"), F.col("doc_id").alias("last_doc"))), 0)
        level = 0
        while len(self.levels[level]) > self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(self.spark.read.parquet(*full)), level + 1)
            level += 1

    def _stored(self) -> DataFrame:
        return self.spark.read.parquet(*[path for level in self.levels for path in level])

    def merged(self) -> DataFrame:
        """All runs as one: (key, n_docs, last_doc)."""
        return self._merged(self._stored())

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of a new batch whose key is in no run yet."""
        return lines.join(self._stored().select("key"), "key", "left_anti") if self.written else lines


def _lines(text):
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _batch(docs: DataFrame, batches: int):
    """The batch of a doc_id: 0 has the largest ids. Only the sizes of batches depend on the sample."""
    by_chance = F.xxhash64(F.col("doc_id").cast("string"))
    ids = sorted(r.doc_id for r in docs.select("doc_id").where("doc_id is not null").orderBy(by_chance).limit(SAMPLED_IDS).collect())
    bounds = [ids[len(ids) * k // batches] for k in range(1, batches)] if ids else []
    return sum((F.coalesce(F.col("doc_id") < F.lit(b), F.lit(False)).cast("int") for b in bounds), F.lit(0))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """Documents without the lines that many documents share: (doc_id, text, n_lines, n_dropped).

    Lines are compared without ASCII white space at both ends and with A-Z in
    lower case. One of at least ``min_chars`` characters found in ``min_docs``
    documents or more stays only in the largest ``doc_id`` that holds it; all
    other lines stay. A null or empty text is one empty line. ``doc_id`` must be
    unique.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    line = lower_ascii(F.btrim(F.col("line"), F.lit(WHITESPACE)))
    # A 64-bit key is enough: only a clash with a frequent line could drop another line.
    key = F.when(F.char_length(line) >= min_chars, F.xxhash64(line))
    keyed = docs.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("at", "line")).select("doc_id", "at", key.alias("key"))
    keyed = keyed.withColumn("batch", _batch(docs, batches))
    folder = work_folder(spark, "lines")
    keyed.write.partitionBy("batch").parquet(f"{folder}/keys")
    keyed = spark.read.schema(keyed.schema).parquet(f"{folder}/keys")

    runs = LineRuns(spark, f"{folder}/runs")
    for batch in range(batches):
        lines = keyed.where((F.col("batch") == batch) & F.col("key").isNotNull()).select("key", "doc_id").distinct()
        runs.unseen(lines).groupBy("key").agg(F.max("doc_id").alias("last_doc")).write.parquet(f"{folder}/holders/batch={batch}")
        runs.add(lines)
    frequent = runs.merged().where(F.col("n_docs") >= min_docs).select("key")
    common = spark.read.parquet(f"{folder}/holders").select("key", "last_doc").join(frequent, "key")

    # Short lines have no key and never match; a number of their own spreads them over the join's tasks.
    spread = keyed.select("doc_id", "at", F.coalesce("key", F.xxhash64("doc_id", "at")).alias("key"))
    kept = spread.join(common, (spread["key"] == common["key"]) & (spread["doc_id"] != common["last_doc"]), "left_anti")
    kept = kept.groupBy("doc_id").agg(F.array_sort(F.collect_list("at")).alias("kept"))
    lines = docs.join(kept, "doc_id", "left").select("doc_id", _lines(F.col("text")).alias("lines"), F.coalesce("kept", F.array().cast("array<int>")).alias("kept"))
    return lines.select(
        "doc_id",
        F.array_join(F.transform("kept", lambda at: F.get("lines", at)), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and the digest of its text without repeated lines."""
    cleaned = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
