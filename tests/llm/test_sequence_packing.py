"""Sequence packing against the tokenizer library and piece-by-piece best fit, on texts made up for the test."""

import bisect
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lumigrid.llm import sequence_packing as S
from lumigrid.llm import words as W


def _library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], S.TOKENIZER), encoding="utf-8") as file:
        text = file.read()
    library = Tokenizer.from_str(text)
    library.encode_special_tokens = True
    return text, library


def test_word_encoder_equals_the_library():
    text, library = _library()
    rng = random.Random(1)
    parts = [*"abcXYZ 'st're.,!123\n\t\x00\x1c", "é", "…", "́", "ß", "Σ", "σ", "İ", "K", "\x85", "①", "漢", "'s", "'T", "'ll ", "<|endoftext|>", "</w>", " "]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(4000))]
    encode = S.WordEncoder(text)
    for first, end, data, offsets in W.blocks(pa.array(texts), 1 << 14):
        ids, ends = encode(data, offsets)
        found = [part.tolist() for part in np.split(ids, ends[:-1])]
        assert found == [[*library.encode(t or "", add_special_tokens=False).ids, S.END] for t in texts[first:end]]


def _best_fit(lengths, capacity):
    free = []
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(free, length)
        bisect.insort(free, (free.pop(at) if at < len(free) else capacity) - length)
    return len(free)


def test_plan_needs_no_more_sequences_than_piece_by_piece_packing():
    rng = random.Random(2)
    for _ in range(200):
        capacity = rng.choice([1, 7, 30, 100])
        counts = {rng.randint(1, capacity): rng.randint(1, 9) for _ in range(rng.randint(0, 40))}
        table, filled = S.plan(counts, capacity), {}
        for length, count in counts.items():
            rows = table[table[:, 0] == length]
            for rank in range(count):
                _, start, sequence, each, offset = rows[np.searchsorted(rows[:, 1], rank, "right") - 1]
                step = rank - start
                filled.setdefault(sequence + step // each, []).append((offset + step % each * length, length))
        for pieces in filled.values():
            ends = [0]
            for offset, length in sorted(pieces):
                assert offset == ends[-1]
                ends.append(offset + length)
            assert ends[-1] <= capacity
        # Runs of equal pieces stay together, which may cost a sequence.
        assert len(filled) <= _best_fit([k for k, n in counts.items() for _ in range(n)], capacity) + 1


@pytest.mark.parametrize("capacity", [50, 4096])
def test_sequences_hold_every_text(spark, capacity):
    _, library = _library()
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["calm", "Display", "it's", "x1", "…,"], k=rng.choice([0, 3, 20, 400]))) for _ in range(300)]
    rows = [(k, t, "x", 7) for k, t in enumerate([None, *texts, texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string, length int").repartition(5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], S.TOKENIZER)
    packed = S.pack(S.encode_pieces(docs, path, capacity), capacity)
    found, whole = packed.toPandas(), {r.sequence_id: np.frombuffer(r.ids, np.uint32) for r in S.sequences(packed).collect()}
    assert set(whole) == set(range(len(whole))) and all(len(ids) <= capacity for ids in whole.values())
    assert len(whole) <= _best_fit(found.length.tolist(), capacity) + 1
    for k, pieces in found.sort_values("piece").groupby("doc_id"):
        assert pieces.start.tolist() == [capacity * p for p in range(len(pieces))] and (pieces.length[:-1] == capacity).all()
        ids = np.concatenate([whole[p.sequence_id][p.offset : p.offset + p.length] for p in pieces.itertuples()])
        assert ids.tolist() == [*library.encode(rows[k][1] or "", add_special_tokens=False).ids, S.END]
    assert found.doc_id.nunique() == len(rows)


def test_nothing_to_pack(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert S.pack(S.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], S.TOKENIZER))).count() == 0
