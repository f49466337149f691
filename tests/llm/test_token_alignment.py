"""Token alignment against the tokenizer libraries and a byte-by-byte comparison, on texts made up for the test."""

import hashlib
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from lumigrid.llm import token_alignment as A

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (A.BYTE_TOKENIZER, A.PIECE_TOKENIZER)]


def _texts():
    rng = random.Random(5)
    parts = ["display", " uniform", "ity", " the", "é", "漢字", "\U0001f600", "\n", "  ", "\t", "'s", "12", "…", "<|endoftext|>", "<s>", "\x00", "́"]
    return [None, "", " ", "▁ is no space", *("".join(rng.choices(parts, k=rng.choice([1, 5, 60]))) for _ in range(200)), "the same", "the same"]


def plain_alignments(texts):
    """Per text (a ids, b ids, links as (a, b, bytes) places, groups as (a ids, b ids)), found byte by byte."""
    whole, pieces = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    whole.encode_special_tokens = True
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in kept} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in kept)}
    out = []
    for text in texts:
        a, b = (whole.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        a_bytes = [bytes(byte[c] for c in whole.id_to_token(k)) for k in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(k) else p.replace("▁", " ").encode() for k in b for p in [pieces.id_to_piece(k)]]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            out.append(([], [], {}, []))
            continue
        a_at, b_at = ([k for k, token in enumerate(tokens) for _ in token] for tokens in (a_bytes, b_bytes))
        links, groups, done = {}, [], (0, 0)
        for at, pair in enumerate(zip(a_at, b_at, strict=True)):
            links[pair] = links.get(pair, 0) + 1
            if at + 1 == len(a_at) or (a_at[at + 1] > pair[0] and b_at[at + 1] > pair[1]):
                groups.append((a[done[0] : pair[0] + 1], b[done[1] : pair[1] + 1]))
                done = pair[0] + 1, pair[1] + 1
        out.append((a, b, links, groups))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(_texts())], "doc_id long, text string, links string, row int").repartition(3)


def test_links_and_groups(docs):
    want = plain_alignments(_texts())
    for r in A.align_tokens(docs, *FILES).collect():
        a, b, links, groups = want[r.doc_id]
        assert (r.a, r.b, {(x.a, x.b): x.bytes for x in r.links}) == (a, b, links)
        pairs, a_done, b_done = [], 0, 0
        for one, other in groups:
            pairs += [(x, y) for x in range(a_done, a_done + len(one)) for y in range(b_done, b_done + len(other))]
            a_done, b_done = a_done + len(one), b_done + len(other)
        assert [(x.a, x.b) for x in r.group_links] == pairs


@pytest.mark.parametrize("sent_links", [A.SENT_LINKS, 20, 0])
def test_links_are_judged_by_all_texts(docs, sent_links):
    want, count = plain_alignments(_texts()), {}
    for a, b, links, _ in want:
        for pair in {(a[x], b[y]) for x, y in links}:
            count[pair] = count.get(pair, 0) + 1
    most = {}
    for (a, _), n in count.items():
        most[a] = max(n, most.get(a, 0))
    found = {r.doc_id: tuple(r)[1:] for r in A.judge_links(docs, *FILES, sent_links=sent_links).collect()}
    assert len(found) == len(want)
    for k, (a, b, links, groups) in enumerate(want):
        counts = [(count[a[x], b[y]], most[a[x]]) for x, y in links]
        text = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, other)) for one, other in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        assert found[k] == (len(a), len(b), len(groups), len(links), sum(n == m for n, m in counts), sum(n for n, _ in counts), digest)


def test_no_texts(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert A.judge_links(nothing, *FILES).count() == A.align_tokens(nothing, *FILES).count() == 0
