"""Near-duplicate groups by an exact Jaccard join of word shingles.

Documents with equal shingle sets count as one. The others meet in tiles: a tile
holds documents of one size band that share a key made of min-hashes. In a tile,
hashed bitmaps come first: bits that differ between two documents bound their
overlap from above, and only pairs that can still reach the threshold have their
sorted shingle arrays intersected. Long documents would fill such a bitmap. They have
a wider one, and from about 1,300 shingles on it holds a share of them, picked by
hash; the bound then leaves room for chance, which exceeds it once in 10^9 pairs.

Two documents at the threshold miss all ``BANDS`` keys with a probability of
about 1e-8. Members of a tile are compared with its first document, then only
with documents that are not yet in the same group, so large groups of copies
cost no more than a row per document and key, and no link between groups is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.llm import words as W
from lumigrid.llm.components import components
from lumigrid.plans.staging import stage

SHINGLE_WORDS = 5
SIMILARITY = 75  # percent of the union
BANDS, ROWS = 48, 4
BITMAP_WORDS = 8  # of 64 bits
LONG_BAND = 22  # size band from which documents are compared by wide bitmaps: 561 shingles
WIDE_WORDS = 32
CHANCE = 20.7  # -ln of the probability that a linked pair's differing bits exceed their bound


def shingle_sets(column: pa.Array, shingle_words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words is one shingle, one without words has none."""
    split = W.Splitter(lower=True)
    for first, end, data, offsets in W.blocks(column):
        found = split(data, offsets)
        hashes, rows = W.ngrams(found, shingle_words)
        cuts = np.searchsorted(rows, np.arange(end - first + 1))
        ends = np.cumsum(found.counts)
        for k in range(end - first):
            if 0 < found.counts[k] < shingle_words:
                short = found.hashes[ends[k] - found.counts[k] : ends[k]]
                yield np.frombuffer(hashlib.blake2b(short.tobytes(), digest_size=8).digest(), np.uint64)
            else:
                yield np.unique(hashes[cuts[k] : cuts[k + 1]])


def _parities(shingles: np.ndarray, words: int) -> np.ndarray:
    """A bitmap in which each shingle flips one bit, so every bit that differs stands for a shingle that only one document has."""
    flips = np.bincount((shingles & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def _halvings(band: int) -> int:
    """How often the shingles of a tile's long documents are halved to fit a wide bitmap."""
    return max(0, 5 * (band - LONG_BAND) // 12)


def _wide_bitmaps(shingles: np.ndarray) -> list[np.ndarray]:
    """Wide bitmaps for the document's own size band and the next; none for short documents."""
    band = int(np.floor(np.log(len(shingles)) / np.log(100 / SIMILARITY) + 1e-9))
    if band + 1 < LONG_BAND:
        return []
    picked = [np.uint64((1 << _halvings(b)) - 1) for b in (band, band + 1)]
    return [_parities(shingles[(shingles >> np.uint64(16)) & mask == 0], WIDE_WORDS) for mask in picked]


def _signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest of the set, bitmap, wide bitmaps, tile keys); without shingles all but the count are null."""
    factors = np.random.default_rng(5).integers(0, 1 << 31, (2, BANDS * ROWS), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    steps = np.arange(1, ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)

    def sign(batches):
        for batch in batches:
            sizes, digests, bitmaps, wide, keys = [], [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                if not len(shingles):
                    digests.append(None), bitmaps.append(None), wide.append(None), keys.append(None)
                    continue
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bitmaps.append(_parities(shingles, BITMAP_WORDS))
                wide.append(_wide_bitmaps(shingles))
                short, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
                for k in range(0, len(short), 1024):
                    np.minimum(least, (short[k : k + 1024, None] * factors[0] + factors[1]).min(axis=0), out=least)
                bands = W.mix((least.reshape(BANDS, ROWS).astype(np.uint64) * steps).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                keys.append(bands.view(np.int64))
            longs = pa.list_(pa.int64())
            arrays = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bitmaps, longs), pa.array(wide, pa.list_(longs)), pa.array(keys, longs)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "n_shingles", "digest", "bitmap", "wide", "keys"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {id_type}, n_shingles long, digest binary, bitmap array<long>, wide array<array<long>>, keys array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    def collect(batches):
        for batch in batches:
            sets = [shingles.view(np.int64) for shingles in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collect, f"id {id_type}, shingles array<long>")


def _band(size: str) -> Column:
    return F.floor(F.log(F.col(size).cast("double")) / np.log(100 / SIMILARITY) + 1e-9)


def _differing(a: str, b: str) -> Column:
    """Bits that differ between two documents of a tile."""
    return reduce(add, [F.bit_count(F.col(f"{a}.bitmap")[k].bitwiseXOR(F.col(f"{b}.bitmap")[k])) for k in range(BITMAP_WORDS)])


def _possible(a: str, b: str) -> Column:
    """Whether the differing bits leave room for enough overlap. As a join condition it keeps other pairs from being made."""
    most = (F.col(f"{a}.n") + F.col(f"{b}.n") - _differing(a, b)) / 2
    return 100 * most >= SIMILARITY * (F.col(f"{a}.n") + F.col(f"{b}.n") - most)


def _possible_long(a: str, b: str) -> Column:
    """The same for long documents, by their wide bitmaps."""
    bits = F.zip_with(F.col(f"{a}.wide"), F.col(f"{b}.wide"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(bits, F.lit(0), lambda done, n: done + n)
    most = (F.col(f"{a}.n") + F.col(f"{b}.n")) * ((100 - SIMILARITY) / (100 + SIMILARITY))
    halvings = F.greatest(F.lit(0), F.floor(5 * (F.col("band") - LONG_BAND) / 12))
    expected = most * F.pow(F.lit(0.5), halvings)
    # Bernstein's bound on how many more of the differing shingles may have been picked.
    chance = CHANCE / 3 + F.sqrt(CHANCE * CHANCE / 9 + 2 * CHANCE * expected)
    return differing <= expected + F.when(halvings > 0, chance).otherwise(1e-6)


def _meet(left: DataFrame, right: DataFrame, a: str, b: str, condition: Column) -> DataFrame:
    """Pairs of documents ``a`` and ``b`` of one tile that may be linked. Long documents meet in a
    join of their own, so that the plain comparison of all others stays in generated code."""
    tile, is_long = ["key", "band"], F.col("band") >= LONG_BAND
    short = left.where(~is_long).join(right.where(~is_long), tile).where(condition & _possible(a, b))
    long = left.where(is_long).join(right.where(is_long), tile).where(condition & _possible_long(a, b))
    return short.select(a, b).union(long.select(a, b))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle arrays share enough."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(end), F.col("shingles").alias(f"shingles_{end}")), end)
    shared = pairs.withColumn("shared", F.size(F.array_intersect("shingles_a", "shingles_b")))
    union = F.size("shingles_a") + F.size("shingles_b") - F.col("shared")
    return shared.where(100 * F.col("shared") >= SIMILARITY * union).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the group of every document.

    Texts are compared as sets of five-word shingles, with A-Z in lower case. Two
    documents are linked when the sets share at least 75% of their union; a group
    is all that links reach, named by its smallest ``doc_id``. Null texts and
    texts without words stay alone. ``doc_id`` must be unique.
    """
    signed = stage(_signatures(docs), "signatures")
    copies = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    firsts = stage(signed.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), "first-copies")
    keyed = firsts.select(F.explode("keys").alias("key"), "doc_id", F.col("n_shingles").alias("n")).repartition("key")
    seen = F.struct("doc_id", "n")
    shared = keyed.groupBy("key").agg(F.min(seen).alias("low"), F.max(seen).alias("high")).where("low <> high").select("key")
    # Sizes of linked documents differ by a third at most, so each meets its own band and the next.
    band = _band("n")
    tiles = keyed.join(shared, "key").select("doc_id", "key", F.explode(F.array(band, band + 1)).alias("band"))
    own = _band("n_shingles")
    wide = F.when(F.col("band") >= LONG_BAND, F.get("wide", (F.col("band") - own).cast("int"))).alias("wide")
    doc = F.struct(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bitmap", wide, own.alias("band"))
    tiles = stage(tiles.join(firsts, "doc_id").select("key", "band", doc.alias("doc")), "tiles")
    sets = stage(_sets(docs.join(tiles.select(F.col("doc.id").alias("doc_id")).distinct(), "doc_id", "left_semi")), "shingles")

    tile = ["key", "band"]
    hubs = tiles.groupBy(*tile).agg(F.min("doc").alias("hub"))
    pairs = _meet(tiles, hubs, "doc", "hub", F.col("doc.id") != F.col("hub.id"))
    nearest = pairs.groupBy(F.col("doc.id").alias("b")).agg(F.min(F.struct(_differing("doc", "hub"), "hub.id")).alias("hub"))
    links = stage(_linked(nearest.select(F.col("hub.id").alias("a"), "b"), sets), "hub-links")

    groups = components(links)
    grouped = tiles.join(groups, F.col("doc.id") == F.col("id"), "left").select(*tile, "doc", F.coalesce("component_id", "doc.id").alias("of"))
    grouped = stage(grouped, "grouped-tiles")
    main = grouped.groupBy(*tile).agg(F.min(F.struct("doc.id", "of")).alias("hub"), F.min("of").alias("low"), F.max("of").alias("high"))
    main = main.where("low <> high").select(*tile, F.col("hub.of").alias("main"))
    apart = grouped.join(main, tile).where("of <> main").select(*tile, F.col("doc").alias("other"), F.col("of").alias("other_of"))
    # Documents of one band share two tiles of each key; they are compared in that of their own band.
    once = F.col("band") == F.greatest("doc.band", "other.band")
    rest = _meet(apart, grouped, "doc", "other", (F.col("other_of") != F.col("of")) & once)
    rest = rest.select(F.least("other.id", "doc.id").alias("a"), F.greatest("other.id", "doc.id").alias("b")).distinct()
    more = _linked(rest, sets)

    groups = components(links.union(more)).select(F.col("id").alias("first"), "component_id")
    named = copies.join(groups, "first", "left").select("digest", F.coalesce("component_id", "first").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
