"""Quality classifier: logistic regression over hashed word n-grams.

Features are hashed words and word pairs, each weighted by its share of the
text, plus the same for word shapes (letters and digits folded into classes), so
that shouting, symbol noise and stutter are recognised in words never seen in
training. The model is trained with follow-the-regularised-leader (FTRL-proximal)
updates on a bounded sample of labelled documents and scores every document as a
sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.llm import words as W

BITS = 18
SAMPLE_ROWS = 12_000  # about 150 MB of features, so the sample fits in one task
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-5


def _shapes() -> np.ndarray:
    """Byte classes: small letters, capitals, digits and multi-byte characters are each one symbol."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("a") : ord("z") + 1] = ord("a")
    table[0x80:] = ord("a")
    table[ord("A") : ord("Z") + 1] = ord("A")
    table[ord("0") : ord("9") + 1] = ord("0")
    return table


def _rows_of(found: W.Words, shape: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """(feature hash, row) of every n-gram of a block."""
    repeat = np.zeros(len(found.hashes), np.uint64)  # how a word relates to the one before it
    repeat[1:] = (found.hashes[1:] == found.hashes[:-1]) & (found.rows[1:] == found.rows[:-1])
    shape.hashes = W.mix(shape.hashes + repeat)
    views = [(found.hashes, found.rows), W.ngrams(found, 2), (shape.hashes ^ np.uint64(5), shape.rows), W.ngrams(shape, 2)]
    return np.concatenate([v[0] for v in views]), np.concatenate([v[1] for v in views])


def features(column: pa.Array, bits: int = BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sparse features (bucket, value) of each text; the values have unit length. Empty texts have none."""
    split, shapes = W.Splitter(lower=True), _shapes()
    outline = W.Splitter()
    for first, end, data, offsets in W.blocks(column):
        hashes, rows = _rows_of(split(data, offsets), outline(shapes[data], offsets))
        keys, counts = np.unique((rows.astype(np.int64) << bits) | (hashes >> np.uint64(64 - bits)).astype(np.int64), return_counts=True)
        cuts = np.searchsorted(keys >> bits, np.arange(end - first + 1))
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            value = np.sqrt(counts[lo:hi].astype(np.float64))
            yield keys[lo:hi] & ((1 << bits) - 1), value / max(1.0, np.sqrt((value * value).sum()))


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


class Learner:
    """FTRL-proximal logistic regression; the last weight is the intercept."""

    def __init__(self, bits: int = BITS):
        self.z = np.zeros((1 << bits) + 1)
        self.n = np.zeros((1 << bits) + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, at: np.ndarray, value: np.ndarray, label: float) -> None:
        at, value = np.append(at, len(self.z) - 1), np.append(value, 1.0)
        w = self.weights(at)
        gradient = (sigmoid(w @ value) - label) * value
        squares = self.n[at] + gradient * gradient
        self.z[at] += gradient - (np.sqrt(squares) - np.sqrt(self.n[at])) / ALPHA * w
        self.n[at] = squares


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, epochs: int = EPOCHS, bits: int = BITS) -> np.ndarray:
    """Fit the model on labelled documents and return its weights.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label``
    (0 or 1; null rows are skipped). When more than ``sample_rows`` rows are
    labelled, those with the smallest hash of their id are taken, so the model
    does not depend on row order. Without labelled rows all weights are zero and
    every text scores 0.5.
    """
    chosen = labels.where("label is not null and doc_id is not null").select("doc_id", F.col("label").cast("double").alias("label")).dropDuplicates(["doc_id"])
    chosen = chosen.withColumn("turn", F.xxhash64(F.col("doc_id").cast("string"))).orderBy("turn", "doc_id").limit(sample_rows)
    chosen = F.broadcast(chosen)  # at most sample_rows short rows
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("turn", "label", "text")

    def fit(batches):
        at, values, labels, turns = [], [], [], []
        for batch in batches:
            for bucket, value in features(batch.column("text"), bits):
                at.append(bucket.astype(np.int32))
                values.append(value.astype(np.float32))
            labels.extend(batch.column("label").to_pylist())
            turns.extend(batch.column("turn").to_pylist())
        learner, labels = Learner(bits), np.array(labels)
        order = np.argsort(np.array(turns), kind="stable")
        for _ in range(epochs):
            for i in order:
                learner.learn(at[i], values[i].astype(np.float64), labels[i])
        found = learner.weights()
        where = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(where, pa.int64()), pa.array(found[where], pa.float64())], ["at", "weight"])

    weights = np.zeros((1 << bits) + 1)
    fitted = rows.repartition(1).mapInArrow(fit, "at long, weight double").toPandas()
    weights[fitted["at"].to_numpy(np.int64)] = fitted["weight"]
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score`` (0 to 1) to ``doc_id``: how likely the text is a good one.

    Null and empty texts have no features and get the intercept's score.
    """
    bits = int(np.log2(len(weights) - 1))
    weights = weights.astype(np.float32)

    def apply(batches):
        for batch in batches:
            total = [value @ weights[at] for at, value in features(batch.column("text"), bits)]
            scores = sigmoid(np.array(total, np.float64) + weights[-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {id_type}, score double")


def keep_good(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns."""
    bits = int(np.log2(len(weights) - 1))
    weights = weights.astype(np.float32)

    def choose(batches):
        for batch in batches:
            total = [value @ weights[at] for at, value in features(batch.column("text"), bits)]
            yield batch.filter(pa.array(sigmoid(np.array(total, np.float64) + weights[-1]) >= threshold))

    return docs.mapInArrow(choose, docs.schema)


def held_out(doc_id) -> F.Column:
    """A third of all documents, by the checksum of the id, is never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones outside the held-out third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id"))
    weights = train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return score(docs, weights).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
