"""Remove repeated passages by compacting a de Bruijn graph of word windows.

Every window of 20 words is an edge of the graph. Neighbouring windows that
share their smallest six-word gram form a path; equal windows always lie in paths
with the same gram, so paths meet by one Spark shuffle of about an eighth as
many rows as there are windows. A path that occurs again as a whole is not
branching and is settled at once by its coordinates. Only where different paths
share a gram are single windows compared.

A passage can stand in a large part of all documents. Each block of text therefore
settles its own copies first, and only what it cannot settle meets other blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumigrid.llm import words as W
from lumigrid.plans.staging import stage

WINDOW = 20
GRAM = 6


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest of each ``width`` neighbouring values, the leftmost of equals."""
    places, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = values[:-step], values[step:]
        take = left <= right
        values, places = np.where(take, left, right), np.where(take, places[:-step], places[step:])
        reach += step
    return places


def _block_paths(found: W.Words, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """(gram hash, path hash, row, first window, number of windows) of each path in a block."""
    hashes, whole = W.windows(found, window)
    if not whole.any():
        return (np.zeros(0, np.uint64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    grams = W.windows(found, gram)[0]
    at = np.flatnonzero(whole)
    place, rows = _smallest(grams, window - gram + 1)[at], found.rows[at]
    first = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (rows[1:] != rows[:-1]))))
    sizes = np.diff(np.append(first, len(at)))
    ends = at[first + sizes - 1]
    # The first and the last window overlap, so together they fix all words of the path.
    paths = W.mix(hashes[at[first]] * np.uint64(31) + hashes[ends] + sizes.astype(np.uint64))
    begins = np.cumsum(found.counts) - found.counts
    return grams[place[first]], paths, rows[first], at[first] - begins[rows[first]], sizes


def _ranks(ids: pa.Array) -> np.ndarray:
    """The place of each id in Spark's order."""
    return pc.rank(ids, sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy()


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Where sorted keys differ from the ones before."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return new


def _settled_paths(grams: np.ndarray, paths: np.ndarray, ranks: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(repeated, branching): what a block knows of its paths by itself.

    A path is repeated if the block has it earlier. Of the others with one gram,
    the smallest and the largest path speak for the gram; those between branch.
    """
    order = np.lexsort((starts, ranks, paths, grams))
    new_gram, new_path = _changes(grams[order]), _changes(grams[order], paths[order])
    heads = np.flatnonzero(new_path)
    smallest = new_gram[heads]
    largest = np.append(smallest[1:], True)[: len(heads)]
    repeated, branching = np.zeros((2, len(order)), bool)
    repeated[order[~new_path]] = True
    branching[order[heads[~smallest & ~largest]]] = True
    return repeated, branching


def _spread(rows: DataFrame, key: str, settled: str) -> DataFrame:
    """Settled rows meet no others: they get keys of their own."""
    return rows.withColumn(key, F.when(F.expr(settled), F.xxhash64("doc_id", "start")).otherwise(F.col(key)))


def _paths(docs: DataFrame, window: int, gram: int) -> DataFrame:
    def trace(batches):
        split = W.Splitter()
        for batch in batches:
            ranks = _ranks(batch.column("doc_id"))
            for first, _, data, offsets in W.blocks(batch.column("text")):
                grams, paths, rows, starts, sizes = _block_paths(split(data, offsets), window, gram)
                ids = batch.column("doc_id").take(pa.array(rows + first))
                arrays = [pa.array(grams.view(np.int64)), pa.array(paths.view(np.int64)), ids, pa.array(starts, pa.int32()), pa.array(sizes, pa.int32())]
                arrays += map(pa.array, _settled_paths(grams, paths, ranks[rows + first], starts))
                yield pa.RecordBatch.from_arrays(arrays, ["gram", "path", "doc_id", "start", "n", "repeated", "branching"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(trace, f"gram long, path long, doc_id {id_type}, start int, n int, repeated boolean, branching boolean")
    return _spread(found, "gram", "repeated or branching")


def _windows_of(docs: DataFrame, spans: DataFrame, window: int) -> DataFrame:
    """(hash, doc_id, start, n = 1, repeated) of each window in the given spans; repeated: its block has it earlier."""

    def expand(batches):
        split = W.Splitter()
        for batch in batches:
            spans, ranks = batch.column("spans").to_pylist(), _ranks(batch.column("doc_id"))
            for first, end, data, offsets in W.blocks(batch.column("text")):
                found = split(data, offsets)
                hashes = W.windows(found, window)[0]
                begins = np.cumsum(found.counts) - found.counts
                starts = [np.concatenate([np.arange(s["start"], s["start"] + s["n"]) for s in row]) for row in spans[first:end]]
                rows = np.repeat(np.arange(end - first), [len(s) for s in starts])
                starts = np.concatenate(starts)
                hashes = hashes[begins[rows] + starts]
                order = np.lexsort((starts, ranks[rows + first], hashes))
                repeated = np.zeros(len(rows), bool)
                repeated[order] = ~_changes(hashes[order])
                arrays = [pa.array(hashes.view(np.int64)), batch.column("doc_id").take(pa.array(rows + first)), pa.array(starts, pa.int32())]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(np.ones(len(rows)), pa.int32()), pa.array(repeated)], ["hash", "doc_id", "start", "n", "repeated"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.join(_by_document(spans), "doc_id").select("doc_id", "text", "spans")
    return _spread(found.mapInArrow(expand, f"hash long, doc_id {id_type}, start int, n int, repeated boolean"), "hash", "repeated")


def _by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def repeated_spans(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """(doc_id, start, n): runs of n windows from word ``start`` on that all occur earlier in the corpus.

    Earlier is a smaller ``doc_id``, or the same one and an earlier start.
    """
    order = ["doc_id", "start"]
    paths = _paths(docs, window, gram).repartition("gram")
    whole = F.row_number().over(Window.partitionBy("gram", "path").orderBy(*order)) > 1
    same_gram = Window.partitionBy("gram")
    paths = paths.withColumn("repeated", F.col("repeated") | whole).withColumn("branching", F.col("branching") | (F.min("path").over(same_gram) != F.max("path").over(same_gram)))
    paths = stage(paths.where("repeated or branching").select("doc_id", "start", "n", "repeated"), "paths")
    single = _windows_of(docs.select("doc_id", "text"), paths.where("not repeated"), window)
    again = F.row_number().over(Window.partitionBy("hash").orderBy(*order)) > 1
    single = single.withColumn("repeated", F.col("repeated") | again).where("repeated")
    return paths.where("repeated").select("doc_id", "start", "n").union(single.select("doc_id", "start", "n"))


def drop_repeated_spans(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Documents without the words of repeated windows: (doc_id, text, n_words, n_removed).

    Words are runs of characters other than ASCII white space; kept ones are
    joined by one space. All windows are judged on the input. The first occurrence
    of a passage stays. Null and short texts lose nothing. ``doc_id`` must be unique.
    """

    def cut(batches):
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                found = (text.as_py() or "").encode().split()
                totals.append(len(found))
                if spans:
                    edges = np.zeros(len(found) + 1, np.int64)
                    np.add.at(edges, [s["start"] for s in spans], 1)
                    np.add.at(edges, [s["start"] + s["n"] + window - 1 for s in spans], -1)
                    found = [found[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(totals[-1] - len(found))
                texts.append(b" ".join(found).decode())
            arrays = [pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "text", "n_words", "n_removed"])

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    spans = _by_document(repeated_spans(docs, window, gram))
    return docs.join(spans, "doc_id", "left").mapInArrow(cut, f"doc_id {id_type}, text string, n_words long, n_removed long")


def deduplicated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in repeated passages, and the digest of the rest."""
    cleaned = drop_repeated_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
