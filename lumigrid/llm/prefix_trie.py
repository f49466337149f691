"""The trie of conversations by their shared beginnings, and what each shared beginning saves.

A node stands for a sequence of first turns; conversations that start with it are its
members. Subtree sums come from an Euler tour: every node has an enter and an exit arc,
each arc knows the next one, and the list of arcs is ranked in parallel. What lies
between a node's two arcs is its subtree, so a difference of two sums gives its leaves
and savings, however deep or wide the trie is.

Turns are numbered in the order of a distributed sort, and a node takes the number of
the turn where its first member reaches it. Arcs with near numbers are mostly near on
the tour. The list is therefore first shortened within blocks of numbers, and only arcs
where the tour enters a block are ranked by pointer doubling. Conversations,
siblings and members are all handled in such bounded blocks.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumigrid.plans.staging import stage

BLOCK_BITS = 12
NODE = ["depth", "high", "low"]  # a sequence of first turns: how many, and a hash of 128 bits
ROOT = -1


@dataclass
class PrefixTrie:
    """``nodes``: a row per node, keyed by depth, high and low; ``ends``: (depth, high, low, conv_id), where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _block(row: str | Column) -> Column:
    return F.shiftright(row, BLOCK_BITS)


def _numbered(turns: DataFrame) -> DataFrame:
    """(conv_id, row, at, chars, turn_high, turn_low): each turn's place in the sorted table and in its conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashes = [F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in enumerate(("turn_high", "turn_low"))]
    turns = stage(turns.select("conv_id", "turn", role.alias("role"), F.char_length(text).cast("long").alias("chars"), *hashes), "turn-hashes")
    ordered = turns.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "turn_high", "turn_low")
    rows = stage(ordered.select("conv_id", F.monotonically_increasing_id().alias("row"), "chars", "turn_high", "turn_low"), "turns")
    # A conversation may run over several blocks; each block counts on from those before it.
    group = ["conv_id", "block"]
    rows = rows.withColumn("block", _block("row"))
    sizes = rows.groupBy(*group).agg(F.count("*").alias("size"), F.min("row").alias("first"))
    earlier = F.sum("size").over(Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(*group, (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(starts, group).withColumn("at", F.col("row") + F.col("shift")).drop("shift")


def _prefixes(turns: DataFrame) -> DataFrame:
    """+ depth, high, low of the node that each turn leads to, and last: whether the conversation ends there.

    A prefix's hash is the exclusive or of its turns' hashes, each taken with the turn's place.
    """
    turns = turns.withColumns({name: F.xxhash64(F.lit(seed), "at", "turn_high", "turn_low") for seed, name in enumerate(("own_high", "own_low"), 2)})
    group = ["conv_id", "block"]
    whole = turns.groupBy(*group).agg(F.bit_xor("own_high").alias("high"), F.bit_xor("own_low").alias("low"), F.max("row").alias("end"))
    by_block = Window.partitionBy("conv_id").orderBy("block")
    before = [F.coalesce(F.bit_xor(c).over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"before_{c}") for c in ("high", "low")]
    whole = whole.select(*group, *before, F.when(F.lead("block").over(by_block).isNull(), F.col("end")).alias("end"))
    so_far = Window.partitionBy(*group).orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    running = turns.withColumns({c: F.bit_xor(f"own_{c}").over(so_far) for c in ("high", "low")})
    return running.join(whole, group).select(
        "conv_id", "row", "chars", "own_high", "own_low", (F.col("at") + 1).alias("depth"),
        *[F.col(c).bitwiseXOR(F.col(f"before_{c}")).alias(c) for c in ("high", "low")],
        F.col("row").eqNullSafe(F.col("end")).alias("last"),
    )


def _tour(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(row, first_child, sibling, parent) of every node with the next one on its parent's list, and (row, n_children, parent's key)."""
    up = [(F.col("depth") - 1).alias("depth"), *[F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(c) for c in ("high", "low")]]
    children = nodes.where("depth > 0").select("row", _block("row").alias("block"), *up)
    group = [*NODE, "block"]
    # Siblings follow each other by number, first within blocks, then from block to block.
    runs = children.groupBy(*group).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    runs = runs.withColumn("next_run", F.lead("first").over(Window.partitionBy(*NODE).orderBy("block")))
    parents = nodes.select(*NODE, F.col("row").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    runs = stage(runs.join(parents, NODE), "sibling-runs")
    following = F.lead("row").over(Window.partitionBy(*group).orderBy("row"))
    linked = children.withColumn("sibling", following).join(runs.drop("first", "n"), group)
    linked = linked.select("row", F.coalesce("sibling", "next_run").alias("sibling"), "parent", "parent_conv_id")
    families = runs.groupBy(F.col("parent").alias("row")).agg(F.min("first").alias("first_child"), F.sum("n").alias("n_children"))
    return linked, families


_SHORTENED = "row long, " + ", ".join(f"{way}_to long, {way}_leaves long, {way}_saved long, {way}_heads boolean" for way in ("enter", "exit"))


def _shorten(block: pd.DataFrame) -> pd.DataFrame:
    """Follow the tour from each arc of a block to where it leaves the block, summing what it passes.

    Arcs are numbered 2 * row (enter) and 2 * row + 1 (exit). An arc is a head when no arc of the block leads to it.
    """
    block = block.sort_values("row", ignore_index=True)
    rows, n = block["row"].to_numpy(np.int64), len(block)
    arcs = np.stack((2 * rows, 2 * rows + 1), axis=1).ravel()
    to = np.stack((block["enter_next"].to_numpy(np.int64), block["exit_next"].to_numpy(np.int64)), axis=1).ravel()
    sums = np.zeros((2 * n, 2), np.int64)
    sums[::2, 0], sums[::2, 1] = block["leaf"], block["saved"]
    at = np.minimum(np.searchsorted(arcs, to), 2 * n - 1)
    inside = arcs[at] == to
    heads = np.ones(2 * n, bool)
    heads[at[inside]] = False
    step = np.where(inside, at, np.arange(2 * n))  # the last arc inside points to itself
    ends = ~inside
    reach = np.where(ends[:, None], 0, sums)  # sums up to, not with, the arc that `step` names
    while (step[step] != step).any():
        reach = reach + reach[step]
        step = step[step]
    total = reach + sums[step]
    out = {"row": rows}
    for k, way in enumerate(("enter", "exit")):
        out |= {f"{way}_to": to[step][k::2], f"{way}_leaves": total[k::2, 0], f"{way}_saved": total[k::2, 1], f"{way}_heads": heads[k::2]}
    return pd.DataFrame(out)


END = -3  # what follows the last arc, the exit of the root


def _rank(heads: DataFrame) -> DataFrame:
    """(arc, leaves, saved): sums from each arc to the end of the list, by pointer doubling."""
    heads = stage(heads, "heads")
    while not heads.where(f"next <> {END}").isEmpty():
        then = heads.select(F.col("arc").alias("next"), F.col("next").alias("then"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
        sums = [(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")]
        heads = stage(heads.join(then, "next", "left").select("arc", F.coalesce("then", F.lit(END)).alias("next"), *sums), "heads")
    return heads.drop("next")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns go by number, null first; turns of one number go by role and a hash of the
    turn, so repeated rows stay and reruns agree. Null roles and texts count as empty.
    ``conversations`` (conv_id) may name conversations without turns; they are members of
    the root alone. Other columns are ignored. Without any conversation there is no node.

    Nodes: conv_id (the smallest member), depth, parent_conv_id (the parent's conv_id, null
    at the root), n_convs, n_children, n_leaves (nodes without children in the subtree) and
    saved_tokens: for each node of the subtree, characters of its last turn times members
    but one, which is what need not be stored or computed again when beginnings are shared.
    """
    ids = turns.select("conv_id")
    ids = stage((ids if conversations is None else ids.union(conversations.select("conv_id"))).distinct(), "conversations")
    prefixes = stage(_prefixes(_numbered(turns)), "prefixes")
    first = F.min(F.struct("row", "conv_id", "own_high", "own_low", "chars")).alias("first")
    nodes = prefixes.groupBy(*NODE).agg(first, F.count("*").alias("n_convs")).select(*NODE, "first.*", "n_convs")
    zero = [F.lit(0).cast("long").alias(c) for c in (*NODE,)]
    none = [F.lit(0).cast("long").alias(c) for c in ("own_high", "own_low", "chars")]
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(*zero, F.lit(ROOT).cast("long").alias("row"), "conv_id", *none, "n_convs")
    nodes = stage(nodes.select(*root.columns).union(root), "nodes")

    linked, families = _tour(nodes)
    tree = nodes.join(families, "row", "left").join(linked, "row", "left")
    tree = stage(tree.withColumn("n_children", F.coalesce("n_children", F.lit(0))), "tree")
    arcs = tree.select(
        "row", _block("row").alias("block"),
        F.coalesce(2 * F.col("first_child"), 2 * F.col("row") + 1).alias("enter_next"),
        F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1, F.lit(END)).alias("exit_next"),
        (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    short = stage(arcs.groupBy("block").applyInPandas(_shorten, _SHORTENED), "short-tour")
    heads = [
        short.where(f"{way}_heads").select((2 * F.col("row") + k).alias("arc"), F.col(f"{way}_to").alias("next"), F.col(f"{way}_leaves").alias("leaves"), F.col(f"{way}_saved").alias("saved"))
        for k, way in enumerate(("enter", "exit"))
    ]
    ranks = _rank(heads[0].union(heads[1]))
    for way in ("enter", "exit"):
        short = short.join(ranks.select(F.col("arc").alias(f"{way}_to"), *[F.col(c).alias(f"{way}_{c}_on") for c in ("leaves", "saved")]), f"{way}_to", "left")
    below = [
        (F.col(f"enter_{c}") + F.coalesce(f"enter_{c}_on", F.lit(0)) - F.col(f"exit_{c}") - F.coalesce(f"exit_{c}_on", F.lit(0))).alias(name)
        for c, name in (("leaves", "n_leaves"), ("saved", "saved_tokens"))
    ]
    nodes = tree.join(short.select("row", *below), "row")
    nodes = nodes.select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")

    with_turns = prefixes.where("last").select(*NODE, "conv_id")
    without = ids.join(with_turns.select("conv_id"), "conv_id", "left_anti").select(*zero, "conv_id")
    return PrefixTrie(nodes, with_turns.union(without))


def ends_digest(ends: DataFrame) -> DataFrame:
    """(depth, high, low, ends_sha256): SHA-256 of the ascending ids, joined by commas, of the conversations that end at a node.

    Ids are joined within ranges of 4096 first. A node's ranges then stream through its hash in order.
    """
    group = [*NODE, F.floor(F.col("conv_id") / (1 << BLOCK_BITS)).alias("range")]
    parts = ends.groupBy(*group).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches):
        node, state = None, None
        for batch in batches:
            out = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids")), strict=True):
                if key == node:
                    state.update(b",")
                else:
                    if state:
                        out.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in out], schema)
        if state:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, state.hexdigest()), strict=True))], schema)

    schema = pa.schema([*((c, pa.int64()) for c in NODE), ("ends_sha256", pa.string())])
    ordered = parts.repartition(*NODE).sortWithinPartitions(*NODE, "range")
    return ordered.mapInArrow(digest, "depth long, high long, low long, ends_sha256 string")
