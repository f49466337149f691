"""Align the tokens that two tokenizers make of the same text.

Each tokenizer's tokens and the bytes of the text form a sparse incidence matrix, kept as
compressed rows. The product of one matrix with the other's transpose links every
pair of tokens that share bytes, and counts these. Where tokens of both end at
the same byte, a group ends; the product of the two token-group matrices links all
tokens of a group. Products go row by row (Gustavson), for all texts of a block at once.

How well a link holds in general is judged by the number of documents that have it.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.llm import words as W
from lumigrid.plans.staging import stage

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SENT_LINKS = 1 << 21  # links whose counts are sent to every task, some 50 MB; the rest are joined


@dataclass
class Rows:
    """A sparse matrix of ones: row k has its columns at ``columns[starts[k]:starts[k + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @staticmethod
    def runs(sizes: np.ndarray) -> Rows:
        """Consecutive columns, ``sizes[k]`` of them in row k."""
        starts = np.append(0, np.cumsum(sizes))
        return Rows(starts, np.arange(starts[-1]))

    def transposed(self, columns: int) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Rows(np.append(0, np.cumsum(np.bincount(self.columns, minlength=columns))), rows[order])

    def times(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, column, value) of the product's entries: each row adds up the other matrix's rows that its columns name."""
        sizes = np.diff(other.starts)[self.columns]
        ends = np.cumsum(sizes)
        at = np.repeat(other.starts[self.columns] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        own = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        rows, columns = np.repeat(own, sizes), other.columns[at]
        # Tokens cover their bytes in order, so equal entries lie side by side.
        new = np.flatnonzero(np.append(True, (np.diff(rows) != 0) | (np.diff(columns) != 0))[: len(rows)])
        return rows[new], columns[new], np.diff(np.append(new, len(rows)))


@dataclass
class Alignment:
    """Tokens of both tokenizers in a block of texts, and what links them; rows tell the text of each token."""

    a: np.ndarray  # token ids
    b: np.ndarray
    a_rows: np.ndarray
    b_rows: np.ndarray
    a_groups: np.ndarray  # number of each token's group in the block
    b_groups: np.ndarray
    links: tuple[np.ndarray, np.ndarray, np.ndarray]  # token of a, token of b, shared bytes

    def group_links(self) -> tuple[np.ndarray, np.ndarray]:
        """(token of a, token of b) of every pair in one group."""
        groups = int(self.a_groups[-1]) + 1 if len(self.a_groups) else 0
        ones = [Rows(np.arange(len(g) + 1), g) for g in (self.a_groups, self.b_groups)]
        return ones[0].times(ones[1].transposed(groups))[:2]


class Aligner:
    """Encodes texts with a byte-level BPE (a) and a SentencePiece model (b) that puts a space before them."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        vocabulary = json.loads(byte_tokenizer)["model"]["vocab"]
        # Byte-level vocabularies write printable Latin-1 characters as they are and number the other bytes from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        written = {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
        special = {t["id"] for t in json.loads(byte_tokenizer)["added_tokens"]}
        ranks = {bytes(map(written.__getitem__, token)): k for token, k in vocabulary.items() if k not in special}
        self.byte_level = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        size = range(self.pieces.get_piece_size())
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(size, map(self.pieces.id_to_piece, size), strict=True)]
        self.a_sizes, self.b_sizes = np.zeros(max(ranks.values()) + 1, np.int64), np.fromiter(map(len, self.b_bytes), np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))

    def __call__(self, texts: list[str | None]) -> Alignment:
        texts = [text or "" for text in texts]
        all_a, all_b, sizes = [], [], []
        for text, b in zip(texts, self.pieces.encode(texts, num_threads=1), strict=True):
            a = self.byte_level.encode_ordinary(" " + text) if text else []  # these tokens spell any text
            if b"".join(map(self.b_bytes.__getitem__, b)) != b" " + text.encode():
                a = b = []
            all_a.append(np.array(a, np.int64))
            all_b.append(np.array(b, np.int64))
        rows = np.arange(len(texts))
        a_rows, b_rows = (np.repeat(rows, [len(ids) for ids in found]) for found in (all_a, all_b))
        a, b = (np.concatenate([np.zeros(0, np.int64), *found]) for found in (all_a, all_b))
        a_bytes, b_bytes = Rows.runs(self.a_sizes[a]), Rows.runs(self.b_sizes[b])
        ends = np.zeros(int(a_bytes.starts[-1]) + 1, np.int8)
        ends[a_bytes.starts[1:]] += 1
        ends[b_bytes.starts[1:]] += 1
        groups = np.cumsum(ends == 2)  # groups that have ended at each byte or before
        return Alignment(a, b, a_rows, b_rows, groups[a_bytes.starts[:-1]], groups[b_bytes.starts[:-1]], a_bytes.times(b_bytes.transposed(len(ends) - 1)))


def _aligned(column: pa.Array, aligner: Aligner) -> Iterator[tuple[int, int, Alignment]]:
    for first, end, _, _ in W.blocks(column, 1 << 18):
        yield first, end, aligner(column.slice(first, end - first).to_pylist())


def _read(byte_file: str, piece_file: str) -> tuple[str, bytes]:
    with open(byte_file, encoding="utf-8") as one, open(piece_file, "rb") as other:
        return one.read(), other.read()


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """(doc_id, a, b, links, group_links): both tokenizers' ids of every text, and which tokens belong together.

    ``links`` holds (a, b, bytes) for every two tokens that share bytes, ``group_links``
    (a, b) for every two tokens of one group, by their places from 0. Texts that are
    null or empty, or whose tokens do not spell them byte by byte, have none of these.
    """
    models = _read(byte_file, piece_file)
    pair = [("a", pa.int32()), ("b", pa.int32())]

    def align(batches):
        aligner = Aligner(*models)
        for batch in batches:
            for first, end, found in _aligned(batch.column("text"), aligner):
                rows = np.arange(end - first + 1)
                a_first, b_first = np.searchsorted(found.a_rows, rows), np.searchsorted(found.b_rows, rows)

                def lists(of, values):
                    return pa.ListArray.from_arrays(pa.array(np.searchsorted(of, rows), pa.int32()), values)

                def places(a, b, *more, fields=pair):
                    text = found.a_rows[a]
                    values = [pa.array(a - a_first[text], pa.int32()), pa.array(b - b_first[text], pa.int32()), *(pa.array(m, pa.int32()) for m in more)]
                    return lists(text, pa.StructArray.from_arrays(values, [name for name, _ in fields]))

                links = places(*found.links, fields=[*pair, ("bytes", pa.int32())])
                ids = [lists(rows, pa.array(ids, pa.int32())) for rows, ids in ((found.a_rows, found.a), (found.b_rows, found.b))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), *ids, links, places(*found.group_links())], names)

    names = ["doc_id", "a", "b", "links", "group_links"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    links = "links array<struct<a: int, b: int, bytes: int>>, group_links array<struct<a: int, b: int>>"
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {id_type}, a array<int>, b array<int>, {links}")


class _GroupText:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``: decimal ids of a before the bar, of b behind it."""

    def __init__(self, ids: int):
        self.ids, self.written = ids, [f"{k}{mark}" for mark in ",|;" for k in range(ids)]

    def __call__(self, found: Alignment, texts: int) -> Iterator[str]:
        order = np.argsort(np.concatenate((2 * found.a_groups, 2 * found.b_groups + 1)), kind="stable")
        side = np.repeat([0, 1], [len(found.a), len(found.b)])[order]
        groups = np.concatenate((found.a_groups, found.b_groups))[order]
        last = np.append((np.diff(groups) != 0) | (np.diff(side) != 0), True)[: len(order)]
        codes = (np.concatenate((found.a, found.b))[order] + self.ids * np.where(last, 1 + side, 0)).tolist()
        rows = np.arange(texts + 1)
        cuts = (np.searchsorted(found.a_rows, rows) + np.searchsorted(found.b_rows, rows)).tolist()
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield "".join(map(self.written.__getitem__, codes[start:end]))[:-1]


def _summaries(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """(row, doc_id, n_a, n_b, n_groups, n_links, groups_sha256, links, times): links are id pairs, a in the upper half, with how often each occurs."""
    models = _read(byte_file, piece_file)

    def summarise(batches):
        aligner = Aligner(*models)
        written = _GroupText(max(len(aligner.a_sizes), len(aligner.b_sizes)))
        for batch in batches:
            for first, end, found in _aligned(batch.column("text"), aligner):
                n = end - first
                a, b, _ = found.links
                rows, pairs = found.a_rows[a], found.a[a] << 32 | found.b[b]
                cuts = np.searchsorted(rows, np.arange(n + 1))
                different = [np.unique(pairs[x:y], return_counts=True) for x, y in zip(cuts, cuts[1:], strict=False)]
                lists = np.append(0, np.cumsum([len(d[0]) for d in different]))
                links, times = (pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(np.concatenate([d[k] for d in different]), t)) for k, t in ((0, pa.int64()), (1, pa.int32())))
                new_group = np.append(True, np.diff(found.a_groups) != 0)[: len(found.a)]
                counts = [np.bincount(r, minlength=n) for r in (found.a_rows, found.b_rows, found.a_rows[new_group], rows)]
                texts = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in written(found, n)]
                arrays = [*(batch.column(c).slice(first, n) for c in ("row", "doc_id")), *(pa.array(c, pa.int64()) for c in counts), pa.array(texts, pa.string()), links, times]
                yield pa.RecordBatch.from_arrays(arrays, names)

    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInArrow(summarise, f"row long, doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>, times array<int>")


def link_counts(summaries: DataFrame) -> DataFrame:
    """(link, n_docs, best): in how many texts each pair of ids is linked, and whether no other pair with the same id of a has more."""
    counts = summaries.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n_docs"))
    counts = stage(counts.withColumn("a", F.shiftright("link", 32)), "link-counts")
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))  # a row per id of the vocabulary at most
    return counts.join(F.broadcast(most), "a").select("link", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def judge_links(docs: DataFrame, byte_file: str, piece_file: str, sent_links: int = SENT_LINKS) -> DataFrame:
    """How each text's tokens align, and how common its links are among all texts.

    Columns: doc_id, n_a, n_b, n_groups, n_links, n_best (links that are the most common
    one of their id of a, ties included), count_sum (over the links, the texts that have
    each) and groups_sha256, a digest of the groups' ids. Texts that :func:`align_tokens`
    leaves without tokens have zeros and an empty digest. Repeated rows count as texts of their own.
    """
    summaries = stage(_summaries(docs, byte_file, piece_file), "alignments")
    counts = stage(link_counts(summaries), "judged-links")
    # The most common links go to every task; how common they must be follows from how many there are.
    sizes = {r["size"]: r["n"] for r in counts.groupBy(F.length(F.bin("n_docs")).alias("size")).agg(F.count("*").alias("n")).collect()}
    least, sent = 64, 0
    while least > 0 and sent + sizes.get(least, 0) <= sent_links:
        sent += sizes.get(least, 0)
        least -= 1
    common = F.col("n_docs") >= 2**least if least else F.lit(True)
    links = summaries.select("row", F.inline(F.arrays_zip("links", "times"))).withColumnRenamed("links", "link")
    judged = links.join(F.broadcast(counts.where(common)), "link", "left")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum")]
    found = judged.groupBy("row").agg(*sums)
    if least:
        rare = judged.where("n_docs is null").select("row", "link", "times").join(counts.where(~common), "link").groupBy("row").agg(*sums)
        found = found.union(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return summaries.join(found, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups_sha256"
    )


def aligned_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of the two tokenizers align in every document."""
    files = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]
    return judge_links(spark.read.parquet(f"{folder}/documents.parquet"), *files)
