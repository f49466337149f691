"""Quality rules: keep documents that read more like trusted text than like the raw corpus.

Words and word pairs are hashed into buckets, as many as the corpus has different
n-grams. One multinomial over the buckets is counted from trusted documents, one
from the whole corpus; a document's evidence is the mean log-likelihood ratio of
its n-grams between the two, so long and short documents are measured alike.
Every document is judged, by the same fixed thresholds.

Counts and ratios lie in a Spark table with a row per slice of buckets. Tasks get
the whole table while it is small; a larger one is joined with the n-grams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.llm import words as W
from lumigrid.plans.staging import stage

MIN_BITS = 16
#: Up to 2^26 buckets (64 MiB of ratios) are sent to tasks.
SENT_BITS = 26
SLICE_BITS = 15
#: N-grams that a task counts before it passes the counts on.
HELD = 1 << 23
#: Joined buckets hold at most this share of all n-grams, so that no join key is large.
COMMON_SHARE = 2.0**-20
MAX_TRUSTED_SENT = 2_000_000
MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5
#: Lowest mean log-likelihood ratio of a kept document; text like the corpus as a whole has about 0.
MIN_RATIO = -0.08
#: Ratios are stored as one byte, the number of the nearest level. Levels lie closer near 0; log(1/2) and 0 are exact.
LEVELS = np.sinh(np.arange(-128, 128) / 24) * (np.log(2) / np.sinh(64 / 24))
SYMBOLS = b"#*$%&|<>"


def _ngrams(found: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, rows) of all words and word pairs."""
    pairs, rows = W.ngrams(found, 2)
    return np.concatenate((found.hashes, pairs)), np.concatenate((found.rows, rows))


def _buckets(found: W.Words, bits: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, rows = _ngrams(found)
    return (hashes >> np.uint64(64 - bits)).astype(np.int64), rows


def ngram_totals(docs: DataFrame) -> tuple[int, int, int]:
    """N-grams in all texts, those in ``trusted`` texts, and about how many different ones there are."""

    def count(batches):
        split = W.Splitter(lower=True)
        for batch in batches:
            trusted = batch.column("trusted").to_numpy(zero_copy_only=False)
            for first, _, data, offsets in W.blocks(batch.column("text")):
                hashes, rows = _ngrams(split(data, offsets))
                some = np.unique(hashes[(hashes & np.uint64(255)) == 0]).view(np.int64)  # one in 256 stands for the others
                n = np.zeros((2, len(some) + 1), np.int64)
                n[:, -1] = len(rows), np.count_nonzero(trusted[rows + first])
                yield pa.RecordBatch.from_arrays([pa.array([*some.tolist(), None], pa.int64()), *map(pa.array, n)], ["hash", "n", "n_trusted"])

    found = docs.select("text", "trusted").mapInArrow(count, "hash long, n long, n_trusted long")
    total = found.agg(F.sum("n"), F.sum("n_trusted"), F.count_distinct("hash")).first()
    return total[0] or 0, total[1] or 0, total[2] * 256


def log_ratios(trusted: np.ndarray, raw: np.ndarray, share: float) -> np.ndarray:
    """Log ratio of each bucket's share in trusted and in raw text; ``share`` of all n-grams are trusted.

    The prior weighs as much as the trusted text, so a ratio is never below
    log(1/2), however large the corpus. Ten more n-grams draw it towards 0 where
    counts are few.
    """
    expected = raw * share
    return np.log((trusted + expected + 10) / (2 * expected + 10))


def _packed(keys: np.ndarray) -> pa.RecordBatch:
    """Counts of equal keys, one row per slice: (slice, places in it, counts)."""
    keys, counts = np.unique(keys, return_counts=True)
    slices = keys >> (SLICE_BITS + 1)
    first = np.flatnonzero(np.diff(slices, prepend=-1))
    ends = np.append(first, len(keys)).astype(np.int32)
    columns = [pa.array(slices[first], pa.int32())]
    for values in (keys.astype(np.uint16), counts.astype(np.uint32)):
        columns.append(pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends * np.int32(values.itemsize)), pa.py_buffer(values)]))
    return pa.RecordBatch.from_arrays(columns, ["slice", "at", "n"])


def ngram_ratios(docs: DataFrame) -> tuple[DataFrame, int]:
    """The log ratios of all n-gram buckets, and the number of bits in a bucket's number.

    ``docs`` has ``text`` and a flag ``trusted``; null texts have no n-grams. Each
    row holds a slice of 2^15 buckets: (slice, numbers of the ratios' levels,
    places of its common buckets).
    """
    total, n_trusted, distinct = ngram_totals(docs)
    bits, share = max(MIN_BITS, (distinct - 1).bit_length()), n_trusted / max(1, total)

    def count(batches):
        split, held, size = W.Splitter(lower=True), [], 0
        for batch in batches:
            trusted = batch.column("trusted").to_numpy(zero_copy_only=False)
            for first, _, data, offsets in W.blocks(batch.column("text")):
                at, rows = _buckets(split(data, offsets), bits)
                held.append(at * 2 + trusted[rows + first])
                size += len(at)
                if size >= HELD:
                    yield _packed(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield _packed(np.concatenate(held))

    def compare(table):
        counts = np.zeros(2 << SLICE_BITS)
        for at, n in zip(table["at"], table["n"], strict=True):
            counts[np.frombuffer(at.as_buffer(), np.uint16)] += np.frombuffer(n.as_buffer(), np.uint32)
        trusted, raw = counts[1::2], counts[::2] + counts[1::2]
        ratios = np.searchsorted((LEVELS[1:] + LEVELS[:-1]) / 2, log_ratios(trusted, raw, share)).astype(np.uint8)
        common = np.flatnonzero(raw > total * COMMON_SHARE).astype(np.uint16)
        return pa.table({"slice": table["slice"][:1], "ratios": [ratios.tobytes()], "common": [common.tobytes()]})

    counted = docs.select("text", "trusted").mapInArrow(count, "slice int, at binary, n binary")
    return counted.groupBy("slice").applyInArrow(compare, "slice int, ratios binary, common binary"), bits


def level_array(ratios: DataFrame, bits: int) -> np.ndarray:
    """The numbers of all buckets' levels as one array."""
    found = np.full(1 << bits, 128, np.uint8)
    for number, part in ratios.select("slice", "ratios").collect():
        found[number << SLICE_BITS : (number + 1) << SLICE_BITS] = np.frombuffer(part, np.uint8)
    return found


def _common_ratios(ratios: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(buckets in order, their ratios) of the common buckets, at most 2^20."""

    def pick(batches):
        for batch in batches:
            for number, part, common in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                at = np.frombuffer(common, np.uint16).astype(np.int64)
                values = LEVELS[np.frombuffer(part, np.uint8)[at]]
                yield pa.RecordBatch.from_arrays([pa.array(at + (number << SLICE_BITS)), pa.array(values)], ["at", "ratio"])

    found = ratios.mapInArrow(pick, "at long, ratio double").toPandas().sort_values("at")
    return found["at"].to_numpy(np.int64), found["ratio"].to_numpy(np.float64)


def _is_common(common: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each bucket: is it common; its place among the common ones."""
    place = np.searchsorted(common, at)
    return np.append(common, -1)[place] == at, place


def _rare_ratios(docs: DataFrame, ratios: DataFrame, bits: int, sent) -> DataFrame:
    """(doc_id, rare): what the buckets that are not common add to each document's mean ratio."""

    def unpack(batches):
        for batch in batches:
            for number, part in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                values = LEVELS.astype(np.float32)[np.frombuffer(part, np.uint8)]
                at = np.flatnonzero(values)  # a ratio of 0 adds nothing
                yield pa.RecordBatch.from_arrays([pa.array(at + (number << SLICE_BITS)), pa.array(values[at])], ["at", "ratio"])

    def spread(batches):
        split = W.Splitter(lower=True)
        for batch in batches:
            for first, end, data, offsets in W.blocks(batch.column("text")):
                at, rows = _buckets(split(data, offsets), bits)
                weights = 1 / np.maximum(1, np.bincount(rows, minlength=end - first))
                rare = ~_is_common(sent.value[0], at)[0]
                keys, n = np.unique((rows[rare] << bits) + at[rare], return_counts=True)
                rows = keys >> bits
                arrays = [batch.column("doc_id").take(pa.array(rows + first)), pa.array(keys & ((1 << bits) - 1)), pa.array((n * weights[rows]).astype(np.float32))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "at", "weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    table = ratios.select("slice", "ratios").mapInArrow(unpack, "at long, ratio float")
    found = docs.select("doc_id", "text").mapInArrow(spread, f"doc_id {id_type}, at long, weight float")
    return found.join(table, "at").groupBy("doc_id").agg(F.sum(F.col("weight").cast("double") * F.col("ratio")).alias("rare"))


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])


def _seen(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: does its row hold it twice or more; did the row hold it before."""
    _, first, inverse, counts = np.unique(hashes ^ W.mix(rows.astype(np.uint64) + np.uint64(1)), return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(hashes), bool)
    later[first] = False
    return counts[inverse] > 1, later


def _measures(data: np.ndarray, offsets: np.ndarray, split: W.Splitter, lines: W.Splitter) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each row of a block."""
    found, line = split(data, offsets), lines(data, offsets)
    n = len(offsets) - 1
    letters = split.inside[data] & ((data & 0xC0) != 0x80)  # a character counts at its first byte
    symbol = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))
    with_word = np.searchsorted(found.starts, line.ends) > np.searchsorted(found.starts, line.starts)
    copies = _seen(line.hashes[with_word], line.rows[with_word])[1]
    repeated = np.zeros(len(found.hashes) + 2, bool)
    if len(found.hashes) >= 3:
        whole = np.flatnonzero(found.rows[:-2] == found.rows[2:])
        again = whole[_seen(*W.ngrams(found, 3))[0]]
        for k in range(3):
            repeated[again + k] = True
    return [
        found.counts,
        _per_row(letters, offsets),
        _per_row(symbol, offsets),
        np.bincount(line.rows[with_word][copies], minlength=n),
        np.bincount(found.rows[repeated[: len(found.hashes)]], minlength=n),
    ]


def apply_rules(docs: DataFrame, ratios: DataFrame, bits: int, min_ratio: float = MIN_RATIO, sent_bits: int = SENT_BITS) -> DataFrame:
    """Measures and verdict of every document: one row per row of ``docs``.

    ``base_failed``: fewer than 50 words, or more than half of the words lie in
    three-word phrases that the text repeats. ``kept``: the base rules hold and
    the mean log-likelihood ratio is at least ``min_ratio``. Null texts have no
    words and fail. ``ratios`` and ``bits`` come from ``ngram_ratios``; with more
    than ``sent_bits`` bits the ratios are joined, and ``doc_id`` must be unique.
    """
    joined = bits > sent_bits
    if joined:
        ratios = stage(ratios, "ratios")
    sent = docs.sparkSession.sparkContext.broadcast(_common_ratios(ratios) if joined else level_array(ratios, bits))

    def look_up(at):
        if not joined:
            return LEVELS[sent.value[at]]
        common, place = _is_common(sent.value[0], at)
        return np.where(common, np.append(sent.value[1], 0)[place], 0)

    def measure(batches):
        split, folded, lines = W.Splitter(), W.Splitter(lower=True), W.Splitter(b"\n")
        for batch in batches:
            parts = []
            for first, end, data, offsets in W.blocks(batch.column("text")):
                at, rows = _buckets(folded(data, offsets), bits)
                sums = np.bincount(rows, look_up(at), minlength=end - first)
                parts.append([*_measures(data, offsets, split, lines), sums / np.maximum(1, np.bincount(rows, minlength=end - first))])
            if parts:
                columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", *MEASURES])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{name} {kind}" for name, kind in MEASURES.items())
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEAT_SHARE * F.col("n_words"))
    measured = docs.select("doc_id", "text").mapInArrow(measure, schema).withColumn("base_failed", failed)
    if joined:
        measured = measured.join(_rare_ratios(docs, ratios, bits, sent), "doc_id", "left")
        measured = measured.withColumn("log_ratio", F.col("log_ratio") + F.coalesce("rare", F.lit(0.0))).drop("rare")
    return measured.withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_ratio))


MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long", "log_ratio": "double"}


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document; those labelled as good are the trusted text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id").distinct()
    if good.count() <= MAX_TRUSTED_SENT:
        good = F.broadcast(good)  # the texts then stay where they are
    flagged = docs.join(good.withColumn("good", F.lit(True)), "doc_id", "left").select("text", F.coalesce("good", F.lit(False)).alias("trusted"))
    return apply_rules(docs, *ngram_ratios(flagged)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio"
    )
