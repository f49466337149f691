"""Token counts from a compiled tokenizer, without building token lists.

A BPE merge can only join characters that stand side by side in some piece of
the vocabulary. Compiling the model keeps these pairs; between all others the
text can be cut, and the parts tokenize independently of each other. The
tokenizer becomes a deterministic transducer over such parts: reading one emits
its number of tokens, which is looked up once and remembered.

A chunk of text whose surroundings are unknown has a state map: the part up to
its first cut, the tokens between, and the part after its last cut. State maps
of neighbouring chunks compose associatively, so the chunks of a long text are
counted in parallel tasks and combined afterwards.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.llm import words as W

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
CHUNK_CHARS = 1 << 20
_REMEMBERED = 400_000  # parts per task, some 60 MB
_PAIR_BITS = 22


class Transducer:
    """Counts tokens of text parts as the SentencePiece BPE model in ``proto`` does."""

    def __init__(self, proto: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        if self.model.normalize("ﬁ①  x ") != "▁ﬁ①▁▁x▁":
            raise ValueError("only models that leave the text as it is, with a leading space, can be compiled")
        model, pairs = self.model, set()
        for k in range(model.get_piece_size()):
            if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k)):
                piece = model.id_to_piece(k)
                pairs.update(zip(piece, piece[1:], strict=False))
        # Two pairs may share a place in the table; then a text is cut less often, which changes no count.
        self.joins = np.zeros(1 << _PAIR_BITS, bool)
        self.joins[self._place(np.array([[ord(a), ord(b)] for a, b in pairs], np.uint32).reshape(-1, 2).T)] = True
        self.known: dict[int, int] = {}  # tokens of parts, by hash
        self.ends: dict[str, int] = {}
        self.hasher = W.RunHasher()
        self.lead = len(model.encode("\n"))  # a newline is in no piece, so nothing joins with it
        if "\n" in {c for pair in pairs for c in pair}:
            raise ValueError("the model has pieces with newlines")

    @staticmethod
    def _place(pair) -> np.ndarray:
        mixed = pair[0] * np.uint32(0x9E3779B1) + pair[1] * np.uint32(0x85EBCA77)
        return (mixed ^ (mixed >> np.uint32(15))) >> np.uint32(32 - _PAIR_BITS)

    def state_maps(self, texts: list[str]) -> list[tuple[str, int, str | None]]:
        """Of each text: the part before its first cut, the tokens between, the part after its last cut (None without cuts)."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        joined = "\n".join([*texts, ""])  # newlines join with nothing, so they keep the texts apart
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        bounds = np.concatenate(([0], np.flatnonzero(~self.joins[self._place((codes[:-1], codes[1:]))]) + 1, [len(codes)]))
        keys, at, inverse = np.unique(self.hasher(W.mix(codes.astype(np.uint64) + np.uint64(1)), bounds[:-1], bounds[1:]), return_index=True, return_inverse=True)
        spans = zip(bounds[at].tolist(), bounds[at + 1].tolist(), strict=True)
        tokens = self._look_up(keys.tolist(), [joined[a:b] for a, b in spans])
        sums = np.concatenate(([0], np.cumsum(tokens[inverse])))
        starts = np.cumsum(sizes + 1) - sizes - 1
        first, end = np.searchsorted(bounds, starts), np.searchsorted(bounds, starts + sizes)
        maps = []
        for text, lo, hi in zip(texts, first.tolist(), end.tolist(), strict=True):
            if hi - lo < 2:
                maps.append((text, 0, None))
            else:
                size = len(text)
                head, tail = int(bounds[lo + 1] - bounds[lo]), int(bounds[hi] - bounds[hi - 1])
                maps.append((text[:head], int(sums[hi - 1] - sums[lo + 1]), text[size - tail :]))
        return maps

    def _look_up(self, keys: list[int], parts: list[str]) -> np.ndarray:
        known = self.known
        if len(known) > _REMEMBERED:
            known.clear()
        new = [k for k, key in enumerate(keys) if key not in known]
        if new:
            found = self.model.encode(["\n" + parts[k].replace("▁", " ") for k in new], num_threads=1)
            known.update((keys[k], len(ids) - self.lead) for k, ids in zip(new, found, strict=True))
        return np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))

    def compose(self, texts: list[list]) -> list[int]:
        """Tokens of whole texts, each given by the state maps of its chunks in order."""
        totals, seams, owners = np.zeros(len(texts), np.int64), [], []
        for k, maps in enumerate(texts):
            seam = ""
            for head, inner, tail in maps:
                seam += head
                if tail is not None:
                    seams.append(seam)
                    owners.append(k)
                    totals[k] += inner
                    seam = tail
            seams.append(seam)
            owners.append(k)
        # A part at the end of one chunk and the start of the next may have cuts once they are joined.
        for k, (head, inner, tail) in zip(owners, self.state_maps(seams), strict=True):
            totals[k] += inner + self._tokens(head) + self._tokens(tail)
        return totals.tolist()

    def _tokens(self, part: str | None) -> int:
        if not part:
            return 0
        if part not in self.ends:
            if len(self.ends) > _REMEMBERED:
                self.ends.clear()
            self.ends[part] = len(self.model.encode("\n" + part.replace("▁", " "))) - self.lead
        return self.ends[part]


def count_tokens(docs: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every document's whole text.

    Counts equal the library's for plain encoding: no begin or end token, and
    strings of special tokens in a text are ordinary text. Null and empty texts
    have 0 tokens. Rows that share a ``doc_id`` must be the same document.
    """
    with open(model_file, "rb") as file:
        proto = file.read()

    def read(batches):
        transducer = Transducer(proto)
        for batch in batches:
            parts, maps = batch.column("part").to_pylist(), []
            for first, end, _, _ in W.blocks(batch.column("chunk")):
                chunks = batch.column("chunk").slice(first, end - first).to_pylist()
                # The model puts a space before every text.
                texts = [("▁" if part == 0 and chunk else "") + chunk.replace(" ", "▁") for part, chunk in zip(parts[first:end], chunks, strict=True)]
                maps += transducer.state_maps(texts)
            head, inner, tail = zip(*maps, strict=True) if maps else ([], [], [])
            arrays = [pa.array(head, pa.string()), pa.array(inner, pa.int64()), pa.array(tail, pa.string())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("doc_id", "part", "n_bytes")), *arrays], [*names, "head", "inner", "tail"])

    def compose(batches):
        transducer = Transducer(proto)
        for batch in batches:
            totals = transducer.compose([[(m["head"], m["inner"], m["tail"]) for m in maps] for maps in batch.column("maps").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    names, text = ["doc_id", "part", "n_bytes"], F.coalesce("text", F.lit(""))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    last = F.floor(F.greatest(F.char_length("text") - 1, F.lit(0)) / chunk_chars).cast("int")
    chunks = docs.select("doc_id", text.alias("text")).select("doc_id", "text", F.explode(F.sequence(F.lit(0), last)).alias("part"))
    chunks = chunks.withColumn("chunk", F.expr(f"if(part = 0 and char_length(text) <= {chunk_chars}, text, substring(text, part * {chunk_chars} + 1, {chunk_chars}))"))
    chunks = chunks.select("doc_id", "part", F.octet_length("chunk").cast("long").alias("n_bytes"), "chunk")
    maps = chunks.mapInArrow(read, f"doc_id {id_type}, part int, n_bytes long, head string, inner long, tail string")
    whole = maps.groupBy("doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"), F.array_sort(F.collect_set(F.struct("part", "head", "inner", "tail"))).alias("maps")
    )
    return whole.mapInArrow(compose, f"doc_id {id_type}, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds the context of 4096 tokens."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    counted = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
