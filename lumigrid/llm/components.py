"""Connected components of a link table by alternating star contractions.

Each step joins every node with the smallest node it knows, so chains shorten to
stars in a logarithmic number of steps. Links stay in Spark tables throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumigrid.plans.staging import stage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Reattach neighbours to each node's smallest neighbour: the larger ones, or the rest and the node."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    kept = both if large else both.where("b < a")
    least = kept.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = kept.where("b > a") if large else kept
    out = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        out = out.union(least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every node with a link; the component's id is its smallest node.

    ``links`` has two columns of ids; direction, repeats and self-links do not matter.
    """
    a, b = links.columns[:2]
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    links = stage(links, "links")
    state = None
    while True:
        links = stage(_star(_star(links, large=True), large=False), "stars")
        # Stars only: every node has one link and no node is both a centre and a leaf.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
            )
        state = now
