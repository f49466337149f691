"""Pack documents into as few training sequences of a fixed length as possible.

Only the number of pieces of each length decides how they are packed, so the plan
is made from these counts, which never exceed the capacity in number. Pieces above
a third of the capacity come first: at most two of them fit together, and each, from
the longest down, is matched with the longest one that still fits. Shorter pieces then
go, longest first, to the fullest sequence that has room for them.

The plan places whole runs of equal pieces at once. Every piece finds its place from
its rank among the pieces of its length, in parallel.
"""

from __future__ import annotations

import os
import string
from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lumigrid.llm import words as W
from lumigrid.plans.staging import stage

TOKENIZER = "word_bpe_49k.json"
END = 1
SEQUENCE_TOKENS = 4096
_REMEMBERED = 600_000  # parts of words per task, some 100 MB


class WordEncoder:
    """Token ids of texts by a tokenizer that treats words apart, each different word encoded once.

    Texts are cut at ASCII white space, after an ASCII letter before another ASCII
    character that is none, and before an ASCII letter after such a character. The tokenizer's
    own pattern cuts there too. Only after an apostrophe it may go on, so no cut is made there.
    A-Z count as a-z, as they do for the tokenizer.
    """

    def __init__(self, tokenizer: str):
        self.whole, self.plain = Tokenizer.from_str(tokenizer), Tokenizer.from_str(tokenizer)
        self.whole.encode_special_tokens = True
        # Lower-case letters up to U+00FF are one word each and stay as they are.
        self.plain.normalizer = None
        self.plain.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        vocabulary, suffix = self.plain.get_vocab(), self.plain.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[k for token, k in vocabulary.items() if token.endswith(suffix)]] = True
        lower = W.Splitter(lower=True)
        self.codes, self.hasher = lower.codes, lower.hasher
        # Kinds of bytes: 0 white space, 1 ASCII letter, 2 apostrophe, 3 other ASCII, 4 part of another character.
        kinds = np.full(256, 3, np.uint8)
        kinds[128:], kinds[ord("'")], kinds[list(W.WHITESPACE)] = 4, 2, 0
        kinds[list(string.ascii_letters.encode())] = 1
        self.kinds = kinds
        before, after = np.divmod(np.arange(40), 8)
        cut = (before == 0) | (after == 0) | ((before == 1) & ((after == 2) | (after == 3))) | ((before == 3) & (after == 1))
        self.starts_part, self.ends_part = cut & (after > 0), cut & (before > 0)
        self._forget()

    def _forget(self) -> None:
        # The first entry is the mark after every text.
        self.known: dict[int, int] = {}
        self.ids, self.starts, self.sizes = np.array([END], np.uint32), np.zeros(1, np.int64), np.ones(1, np.int64)

    def _learn(self, parts: dict[int, str]) -> None:
        plain = {key: part.lower() for key, part in parts.items() if part.isalpha() and max(part) <= "\xff"}
        if plain:
            ids = np.array(self.plain.encode_batch_fast([list(plain.values())], is_pretokenized=True, add_special_tokens=False)[0].ids, np.uint32)
            self._keep(plain, ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1))
        rest = [key for key in parts if key not in plain]
        found = [e.ids for e in self.whole.encode_batch_fast([parts[key] for key in rest], add_special_tokens=False)]
        self._keep(rest, np.array(list(chain.from_iterable(found)), np.uint32), np.array(list(map(len, found)), np.int64))

    def _keep(self, keys: Collection[int], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(keys, range(len(self.sizes), len(self.sizes) + len(keys)), strict=True))
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(sizes) - sizes))
        self.sizes = np.concatenate((self.sizes, sizes))
        self.ids = np.concatenate((self.ids, ids))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ends): the ids of all rows of a block, each followed by the end mark, and where each row ends."""
        kinds = np.zeros(len(data) + 2, np.uint8)
        kinds[1:-1] = self.kinds[data]
        pairs = kinds[:-1] * np.uint8(8) + kinds[1:]
        first, last = self.starts_part[pairs], self.ends_part[pairs]
        first[offsets], last[offsets] = kinds[offsets + 1] > 0, kinds[offsets] > 0  # a row's first byte starts a part anew
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        keys, at, inverse = np.unique(self.hasher(self.codes[data], starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(keys) > _REMEMBERED:
            self._forget()
        keys, known = keys.tolist(), self.known
        if new := [k for k, key in enumerate(keys) if key not in known]:
            text = data.tobytes()
            self._learn({keys[k]: text[a:b].decode() for k, a, b in zip(new, starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)})
        places = np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))[inverse]
        rows = np.searchsorted(starts, offsets[1:])
        places = np.insert(places, rows, 0)
        sizes = self.sizes[places]
        total = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[places] - total + sizes, sizes) + np.arange(total[-1] if len(total) else 0)]
        return ids, total[rows + np.arange(len(rows))]


def encode_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids): every document's token ids, cut only where they exceed the capacity.

    Special tokens' strings in a text are ordinary text. An end mark follows every
    text, so null and empty texts give one piece with the mark alone. ``ids`` holds
    four bytes each, the lowest first; ``start`` counts the document's ids before it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()

    def encode(batches):
        encoder = WordEncoder(tokenizer)
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for first, _, data, offsets in W.blocks(batch.column("text")):
                ids, ends = encoder(data, offsets)
                sizes = np.diff(ends, prepend=0)
                pieces = -(-sizes // capacity)
                rows = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, sizes[rows] - start)
                cuts = np.append(0, np.cumsum(length)) * 4
                binary = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
                arrays = [doc_ids.take(pa.array(rows + first)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), binary.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, from the number of pieces of each length.

    A row (length, rank, sequence, each, offset) holds from the piece of that rank
    on: ``each`` pieces go side by side into one sequence from ``offset`` on, then
    as many into the next sequence. Rows are sorted by length and rank.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    done, rows, opened = np.zeros(capacity + 1, np.int64), [], 0
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free tokens: (first sequence, how many)

    def place(length: int, first: int, sequences: int, each: int, offset: int) -> None:
        rows.append((length, int(done[length]), first, each, offset))
        done[length] += sequences * each
        left[length] -= sequences * each

    for long in range(capacity, capacity // 3, -1):
        fits = min(long, capacity - long)
        while left[long]:
            while 3 * fits > capacity and left[fits] < 1 + (fits == long):
                fits -= 1
            matched = 3 * fits > capacity
            sequences = int(left[long] if not matched else left[long] // 2 if fits == long else min(left[long], left[fits]))
            place(long, opened, sequences, 1, 0)
            if matched:
                place(fits, opened, sequences, 1, long)
            room[capacity - long - matched * fits].append((opened, sequences))
            opened += sequences

    for short in range(capacity // 3, 0, -1):
        free = short
        while left[short]:
            while free < capacity and not room[free]:
                free += 1
            if not room[free]:  # no sequence has room: open as many as the rest needs
                sequences = -(-int(left[short]) // (capacity // short))
                room[free].append((opened, sequences))
                opened += sequences
            first, sequences = room[free].pop()
            each = free // short
            full = min(sequences, int(left[short]) // each)
            if full:
                place(short, first, full, each, capacity - free)
                room[free - each * short].append((first, full))
            if full < sequences:
                rest = int(left[short])
                partly = int(rest > 0)
                if partly:
                    place(short, first + full, 1, rest, capacity - free)
                    room[free - rest * short].append((first + full, 1))
                if sequences > full + partly:
                    room[free].append((first + full + partly, sequences - full - partly))
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``: the sequence that takes each, and its place there.

    ``length`` must lie between 1 and the capacity; columns beside it pass through,
    and earlier ones of the two new names are replaced. Sequences are numbered from 0
    and filled without gaps. Repeated rows are pieces of their own.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stage(pieces.select(*kept, F.monotonically_increasing_id().alias("_row")), "pieces")
    # The upper bits of a row's number tell the task that made it. Ranks are counted by
    # task and length, so that no common length has to pass through one task.
    rows = rows.withColumn("_task", F.shiftright("_row", 33))
    group = ["length", "_task"]
    counts = stage(rows.groupBy(*group).agg(F.count("*").alias("_count")), "piece-counts")
    totals = counts.groupBy("length").agg(F.sum("_count").alias("n")).collect()  # a row per length at most
    table = plan({r["length"]: r["n"] for r in totals}, capacity)
    most = max((r["n"] for r in totals), default=1)
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*group, F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*group).orderBy("_row")) - 1
    ranked = rows.withColumn("_within", within).join(before, group)
    ranked = ranked.select(*kept, (F.col("_before") + F.col("_within")).alias("_rank"))

    def assign(batches: Iterator[pa.RecordBatch]):
        keys = table[:, 0] * most + table[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy().astype(np.int64), batch.column("_rank").to_numpy()
            _, start, sequence, each, offset = table[np.searchsorted(keys, length * most + rank, "right") - 1].T
            step = rank - start
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence + step // each), pa.array(offset + step % each * length)], [*kept, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank")
    return ranked.mapInArrow(assign, f"{schema}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of every sequence, from packed pieces with their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document, or piece of a longer one, in sequences of 4096 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    # The checksum stands for the ids, which need not be written to plan the sequences.
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces)
