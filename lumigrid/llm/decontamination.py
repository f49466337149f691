"""Benchmark decontamination: find passages of test questions and answers in documents.

Texts are lower-cased (A-Z) and cut into words of letters, digits and multi-byte
characters. Every run of ten words of a benchmark item is a pattern of one
Aho-Corasick automaton, which reads each document once; matches are mapped back
to word numbers and to character positions in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
#: Benchmark text per automaton, which takes about a hundred times as much memory. More text takes more passes.
MAX_ITEM_BYTES = 2_000_000

_WORD_BYTES = frozenset([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
_NORMAL = bytes(b if b in _WORD_BYTES else 0x20 for b in bytes(range(256)).lower())


def words(text: str | None) -> list[str]:
    """Normalised words; each character stands for one UTF-8 byte, as the automaton reads them."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).decode("latin-1").split(" ")


def _patterns(items: list, window: int) -> dict[str, list[str]]:
    """Each window of the items, between spaces, with the ids of its items."""
    owners = defaultdict(set)
    for item_id, text in items:
        found = [w for w in words(text) if w]
        for k in range(max(1, len(found) - window + 1) if found else 0):
            owners[f" {' '.join(found[k : k + window])} "].add(item_id)
    return {pattern: sorted(x for x in ids if x is not None) for pattern, ids in owners.items()}


def _spans(text: str, hit: np.ndarray) -> list[dict]:
    """Character ranges of runs of hit words in the original text."""
    raw = text.encode("utf-8", "replace")
    found = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_NORMAL))]
    cuts = np.flatnonzero(np.diff(hit) > 1) + 1
    return [
        {"start": len(raw[: found[run[0]][0]].decode()), "end": len(raw[: found[run[-1]][1]].decode())}
        for run in np.split(hit, cuts)
    ]


SCHEMA = "n_words long, hit_words array<int>, spans array<struct<start: int, end: int>>, items array<string>"
_TYPES = [
    pa.int64(),
    pa.list_(pa.int32()),
    pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
    pa.list_(pa.string()),
]


def _scan(docs: DataFrame, patterns: dict[str, list[str]]) -> DataFrame:
    def scan(batches):
        automaton = ahocorasick.Automaton()
        for pattern, ids in patterns.items():
            automaton.add_word(pattern, (pattern.count(" ") - 1, ids))
        if patterns:
            automaton.make_automaton()
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found = [w for w in words(text) if w]
                matches = list(automaton.iter(f" {' '.join(found)} ")) if patterns and found else []
                if not matches:
                    rows.append((len(found), [], [], []))
                    continue
                ends = np.cumsum([len(w) + 1 for w in found])  # the place of the space after each word
                last = np.searchsorted(ends, [at for at, _ in matches])
                hit = np.unique(np.concatenate([np.arange(k - n + 1, k + 1) for k, (_, (n, _)) in zip(last, matches, strict=True)]))
                rows.append((len(found), hit, _spans(text, hit), sorted({i for _, (_, ids) in matches for i in ids})))
            columns = zip(*rows, strict=True) if rows else [[]] * len(_TYPES)
            arrays = [pa.array(list(column), kind) for column, kind in zip(columns, _TYPES, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "n_words", "hit_words", "spans", "items"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, {SCHEMA}")


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_item_bytes: int = MAX_ITEM_BYTES) -> DataFrame:
    """Benchmark passages in every document: one row per document.

    ``items`` has ``item_id`` and ``text``. An item shorter than ``window`` words
    is one pattern as a whole; one without words matches nothing. ``hit_words``
    are the numbers of the document's words inside matches, ``spans`` their
    character ranges (a range per run of hit words), ``items`` the sorted ids of
    matching items. An item whose id is null is found but not listed.

    The benchmark is read in parts of about ``max_item_bytes`` (or one item);
    with several parts the documents are scanned once for each, and rows of one
    ``doc_id`` are united.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // max_item_bytes))
    found = None
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) if parts > 1 else items
        scanned = _scan(docs, _patterns([tuple(row) for row in chosen.collect()], window))
        found = scanned if found is None else found.union(scanned)
    if parts == 1:
        return found
    united = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hit_words", "spans", "items")]
    return found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), *united)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many words it shares with benchmark passages, and of which items."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    found = find_passages(docs, items)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        "spans",
    )
