"""Mix sources to target weights by entropy balancing.

Every source has a target number of words. Document rates stay as close to one
copy each as the target allows: they minimise the relative entropy, bounded by
``max_copies``, so a document of s words gets the exponentially tilted rate
``max_copies / (1 + (max_copies - 1) * exp(-t * s))``. Newton iterations on the
convex dual find each source's tilt t. Rates depend on source and length only,
so the solver works on counts of documents per length, and rounding to whole
copies passes its remainder on from long to short documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumigrid.llm.text import word_count
from lumigrid.plans.staging import stage

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
NEWTON_STEPS = 60
_SPREAD = 64  # documents of one source and length are ranked in so many groups


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) in words.

    Sources in code-point order, null last, take the weights in turn and share
    ``total_share`` of all words by weight. No target exceeds ``max_copies`` times
    its source; what is above goes to the others by weight. One row per source is
    ranked in one task, however many documents there are.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), order % len(weights) + 1).cast("double"))
    weighted = weighted.withColumn("most", F.col("source_size") * float(max_copies))
    # Fill all sources at a common level per weight. The lines through the first k full
    # sources lie above the concave total, so the level sought is the largest of theirs.
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("most").over(filled), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    )
    leveled = weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return leveled.select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))


def _rate(tilt: str, size: str, most: int) -> str:
    return f"({most}D / (1D + {most - 1}D * exp(-least(700D, greatest(-700D, {tilt} * {size})))))"


def _copies_by_size(lengths: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """(source, size, copies): copies of all documents of a source and length together."""
    per_size = lengths.where("size > 0").groupBy("source", "size").agg(F.sum("n").alias("n"))
    # One array per source; it has as many entries as there are different document lengths.
    entry = "named_struct('size', size, 'n', n)"
    bins = per_size.groupBy("source").agg(F.reverse(F.array_sort(F.collect_list(F.expr(entry)))).alias("bins"))
    rows = bins.withColumnRenamed("source", "s").join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("s")
    rows = rows.withColumn("scale", F.expr("source_size / aggregate(bins, 0L, (a, x) -> a + x.n)"))
    r = _rate("t", "x.size / scale", most)
    dual = (
        f"aggregate(bins, named_struct('g', 0D, 'h', 0D), (a, x) -> named_struct("
        f"'g', a.g + x.n * x.size * {r}, 'h', a.h + x.n * x.size * (x.size / scale) * {r} * (1D - {r} / {most}D)))"
    )
    newton = (
        f"aggregate(sequence(1, {NEWTON_STEPS}), 0D, (t, i) -> "
        f"aggregate(array({dual}), t, (u, d) -> if(d.h > 1e-9 * source_size, u + (target - d.g) / d.h, u)))"
    )
    rows = stage(rows.withColumn("tilt", F.expr(newton)), "tilts")  # else it would be solved again for each length
    full = f"if(target >= {most}D * source_size, {most}D, {_rate('tilt', 'x.size / scale', most)})"
    wanted = rows.withColumn("wanted", F.expr(f"transform(bins, x -> named_struct('size', x.size, 'n', x.n, 'words', x.n * x.size * {full}))"))
    whole = f"greatest(0L, least({most}L * x.n, cast(round((a.rest + x.words) / x.size) as bigint)))"
    rounding = (
        "aggregate(wanted, named_struct('rest', 0D, 'done', cast(array() as array<struct<size: bigint, copies: bigint>>)), (a, x) -> "
        f"element_at(transform(array({whole}), k -> named_struct('rest', a.rest + x.words - k * x.size, "
        "'done', concat(a.done, array(named_struct('size', x.size, 'copies', k))))), 1)).done"
    )
    return wanted.select("source", F.explode(F.expr(rounding)).alias("bin")).select("source", "bin.size", "bin.copies")


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """How many copies of each document the mix takes: one row per row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Result: doc_id, size (words;
    0 for null texts), source_size, target (words of its source) and copies, from
    0 to ``max_copies``. Documents without words get no copy. Reruns agree: ties
    are broken by a hash of the id.
    """
    counted = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    counted = stage(counted.withColumn("part", F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(_SPREAD))), "sizes")
    targets = stage(source_targets(counted, weights, total_share, max_copies), "targets")
    parts = counted.groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    copies = _copies_by_size(parts, targets, max_copies)

    # Some documents of a length get one copy more than the others; deal these out over the groups, then by rank.
    same = ["source", "size"]
    sofar = Window.partitionBy(*same).orderBy("part")
    key = F.struct(*same)
    dealt = parts.withColumn("key", key).join(copies.select(key.alias("key"), "copies"), "key")
    dealt = dealt.withColumn("upto", F.sum("n").over(sofar)).withColumn("all", F.sum("n").over(Window.partitionBy(*same)))
    more = F.col("copies") % F.col("all")
    dealt = dealt.select(
        F.struct("source", "size", "part").alias("key"),
        F.expr("copies div all").alias("base"),
        (F.floor(F.col("upto") * more / F.col("all")) - F.floor((F.col("upto") - F.col("n")) * more / F.col("all"))).alias("extra"),
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64(F.col("doc_id").cast("string"), F.lit(1)), "doc_id"))
    ranked = counted.withColumn("rank", rank).withColumn("key", F.struct("source", "size", "part")).join(dealt, "key", "left")
    taken = F.coalesce(F.col("base") + (F.col("rank") <= F.col("extra")).cast("long"), F.lit(0)).alias("copies")
    ranked = ranked.select("doc_id", "size", F.struct("source").alias("of"), taken)
    return ranked.join(F.broadcast(targets.select(F.struct("source").alias("of"), "source_size", "target")), "of").select(
        "doc_id", "size", "source_size", "target", "copies"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the standard mix takes of every document."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
