"""Write a corpus as token ids in training order.

Documents are tokenized once and packed into sequences of equal length. A keyed
Feistel permutation with cycle-walking gives every sequence its slot in the
training order: no sort key is drawn, and reruns agree. Slots are numbered by the
most sequences that the texts can fill, which their sizes in bytes tell, so
nothing has to be tokenized to learn how many there are. Some slots stay free,
evenly spread; sequences keep the order of their slots.

Each shard file holds the sequences of a fixed range of slots at a fixed stride.
A reader goes on from any sequence of any shard by arithmetic and reads on
sequentially.

Token ids take two bytes each, the lower byte first.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.llm.words import mix
from lumigrid.plans.staging import work_folder

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE_TOKENS = 2048
SHARD_SLOTS = 8192  # about a quarter of them are used in English text, which makes some 8 MB a file
MAX_WRITERS = 10_000  # tasks; beyond that many shards, a task writes several
KEY = 20
_ROUNDS = 6


def slots(ids: np.ndarray, size: int, key: int = KEY) -> np.ndarray:
    """A permutation of 0..size-1, the same for the same key and size."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask, keys = (np.uint64(1) << half) - np.uint64(1), mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(key << 8))
    out, walking = ids.astype(np.uint64), np.arange(len(ids))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= np.uint64(size)]  # left the range: permute again until back inside
    return out.astype(np.int64)


class Encoder:
    """Token ids of whole texts as bytes."""

    def __init__(self, ranks: bytes):
        vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.end = np.uint16(len(vocabulary)).tobytes()  # the id after the last marks the end of a document

    def __call__(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.uint16).tobytes()


def _most_sequences(docs: DataFrame, sequence_tokens: int) -> dict[int, int]:
    """How many sequences each partition's documents can fill: a token has a byte or more, and each document an end mark."""
    tokens = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1).cast("long"))
    rows = docs.groupBy(F.spark_partition_id().alias("task")).agg(tokens.alias("most")).collect()  # a row per partition
    return {row.task: -(-row.most // sequence_tokens) for row in rows}


def _sequences(docs: DataFrame, ranks: bytes, sequence_tokens: int, sizes: dict[int, int], key: int) -> DataFrame:
    """(slot, tokens, pieces): every sequence with the documents it holds."""
    before = dict(zip(sorted(sizes), np.cumsum([0, *[sizes[k] for k in sorted(sizes)]]).tolist(), strict=False))
    total, stride = sum(sizes.values()), 2 * sequence_tokens
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches):
        encode, task = Encoder(ranks), TaskContext.get().partitionId()
        done, buffer, pieces = before.get(task, 0), bytearray(), []
        arrow_id = pa.int64()

        def batch_of(rows):
            ids = slots(np.arange(done - len(rows), done), total, key)
            piece = pa.list_(pa.struct([("doc_id", arrow_id), ("part", pa.int32()), ("at", pa.int32()), ("n", pa.int32())]))
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], piece)], ["slot", "tokens", "pieces"])

        for batch in batches:
            arrow_id, rows = batch.schema.field("doc_id").type, []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids, at, part = encode(text or "") + encode.end, 0, 0
                while at < len(ids):
                    taken = min(stride - len(buffer), len(ids) - at)
                    pieces.append({"doc_id": doc_id, "part": part, "at": len(buffer) // 2, "n": taken // 2})
                    buffer += ids[at : at + taken]
                    at, part = at + taken, part + 1
                    if len(buffer) == stride:
                        rows.append((bytes(buffer), pieces))
                        buffer, pieces, done = bytearray(), [], done + 1
                        if len(rows) == 1000:
                            yield batch_of(rows)
                            rows = []
            if rows:
                yield batch_of(rows)
        if buffer:
            done += 1
            yield batch_of([(bytes(buffer) + encode.end * ((stride - len(buffer)) // 2), pieces)])
        if done > before.get(task, 0) + sizes.get(task, 0):
            raise RuntimeError("the documents changed between measuring and writing; give documents that are read from files")

    return docs.mapInArrow(pack, f"slot long, tokens binary, pieces array<struct<doc_id: {id_type}, part: int, at: int, n: int>>")


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def write_shards(
    docs: DataFrame,
    folder: str,
    ranks_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_slots: int = SHARD_SLOTS,
    key: int = KEY,
) -> DataFrame:
    """Write all documents below a new ``folder``; returns where each document lies.

    Result: a row (doc_id, part, slot, shard, row, at, n_tokens) for each stretch of
    a document in one sequence, its end mark included; null and empty texts have
    the mark alone. ``row`` counts the sequences of a shard, ``at`` the tokens of a
    sequence. The last sequence of a partition is filled up with end marks.
    Documents are read twice and must come from files, so that both readings see
    the same partitions. ``folder`` must be reachable by pyarrow's file systems. A
    shard appears under its name only when it is complete, so a repeated task does
    no harm.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    docs = docs.select("doc_id", "text")
    sizes = _most_sequences(docs, sequence_tokens)
    shards = max(1, -(-sum(sizes.values()) // shard_slots))
    per_task = -(-shards // MAX_WRITERS)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        shard, out, draft, at = None, None, None, 0
        for batch in batches:
            rows = {name: [] for name in ("doc_id", "part", "slot", "shard", "row", "at", "n_tokens")}
            for slot, tokens, pieces in zip(batch.column("slot").to_pylist(), batch.column("tokens"), batch.column("pieces").to_pylist(), strict=True):
                if slot // shard_slots != shard:
                    if out:
                        out.close()
                        store.move(draft, shard_path(root, shard))
                    shard, at = slot // shard_slots, 0
                    draft = f"{root}/.draft-{shard}-{uuid.uuid4().hex}"
                    out = store.open_output_stream(draft)
                out.write(tokens.as_buffer())
                for piece in pieces:
                    for name, value in (("doc_id", piece["doc_id"]), ("part", piece["part"]), ("slot", slot), ("shard", shard), ("row", at), ("at", piece["at"]), ("n_tokens", piece["n"])):
                        rows[name].append(value)
                at += 1
            kinds = [batch.schema.field("pieces").type.value_type.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), kinds, strict=True)], list(rows))
        if out:
            out.close()
            store.move(draft, shard_path(root, shard))

    ordered = _sequences(docs, ranks, sequence_tokens, sizes, key)
    ordered = ordered.repartitionById(-(-shards // per_task), F.expr(f"cast(slot div {shard_slots * per_task} as int)")).sortWithinPartitions("slot")
    return ordered.mapInArrow(write, f"doc_id {id_type}, part int, slot long, shard long, row int, at int, n_tokens int")


def read_sequences(folder: str, shard: int = 0, row: int = 0, sequence_tokens: int = SEQUENCE_TOKENS) -> Iterator[np.ndarray]:
    """Token ids of the sequences in training order, from the given one on."""
    store, root = fs.FileSystem.from_uri(folder)
    files = store.get_file_info(fs.FileSelector(root))
    for path in sorted(f.path for f in files if f.base_name.startswith("shard-") and f.base_name >= os.path.basename(shard_path(root, shard))):
        with store.open_input_file(path) as file:
            if path.endswith(shard_path("", shard)):
                file.seek(row * 2 * sequence_tokens)
            while tokens := file.read(2 * sequence_tokens):
                yield np.frombuffer(tokens, np.uint16)


def training_shards(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as training shards in the shared folder and list where each document lies."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_dir)


def shard_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    return write_shards(docs, work_folder(docs.sparkSession, "shards"), ranks)
