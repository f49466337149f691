"""The prefix trie against a plain Python trie, on conversations made up for the test."""

import hashlib
import random

from lumigrid.llm import prefix_trie as P


def plain_trie(conversations):
    """(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved, ends) of every node; conversations are lists of (role, text)."""
    members, children, found = {}, {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        below, convs = [found[child] for child in children.get(node, [])], members[node]
        leaves = sum(x[5] for x in below) if below else 1
        saved = sum(x[6] for x in below) + ((len(convs) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        found[node] = (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(below), leaves, saved, ends)
    return set(found.values())


def _found(trie):
    digests = {(r.depth, r.high, r.low): r.ends_sha256 for r in P.ends_digest(trie.ends).collect()}
    ends = {}
    for r in trie.ends.collect():
        ends.setdefault((r.depth, r.high, r.low), []).append(r.conv_id)
    out = []
    for r in trie.nodes.collect():
        key = (r.depth, r.high, r.low)
        text = ",".join(map(str, sorted(ends.get(key, []))))
        assert digests.get(key) == (hashlib.sha256(text.encode()).hexdigest() if text else None)
        out.append((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, text))
    assert len(out) == len(set(out))
    return set(out)


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(P, "BLOCK_BITS", 3)  # so that conversations, siblings and the tour run over many blocks
    rng = random.Random(4)
    conversations = {k * 7 - 50: [(rng.choice("ua"), rng.choice(["", "a", "bé", "c" * 9])) for _ in range(rng.choice([1, 2, 3, 4, 30]))] for k in range(200)}
    conversations |= {k: [("u", f"first {k}"), ("a", "b")] for k in range(2000, 2100)}
    conversations |= {k: [("u", "copy")] * 3 for k in range(3000, 3060)}
    rows = [(c, at, *turn, "x") for c, turns in conversations.items() for at, turn in enumerate(turns)]
    rng.shuffle(rows)
    conversations |= {9000: [], -9000: []}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(5)
    named = spark.createDataFrame([(9000,), (-9000,), (2000,)], "conv_id long")
    assert _found(P.prefix_trie(turns, named)) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, 2, "u", "b"), (1, None, None, "a"), (2, 1, "", "a"), (2, 1, "", "a"), (3, None, "u", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = {1: [("", "a"), ("u", "b")], 2: [("", "a"), ("", "a")], 3: [("u", "")]}
    assert _found(P.prefix_trie(turns)) == plain_trie(want)
    assert P.prefix_trie(turns.limit(0)).nodes.count() == 0
