"""Many-to-one joins of per-panel values onto points that stay balanced under skew.

A single panel may hold a large share of all points. A plain equi-join on the
panel key sends all of that panel's points to one task. Here the point side also
carries a position bucket (``pos`` shifted right), and the per-panel side is
repeated once for every bucket its positions span. A normal panel spans one
bucket, so the per-panel side hardly grows (by at most total points divided by
the bucket size), while a very large panel is spread over many join tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Positions per join bucket: 2**17 points, so that several buckets fit in one task.
BUCKET_SHIFT = 17
BUCKET = "_pos_bucket"
# Points that one task joins: a few hundred bytes each while they are sorted and grouped.
POINTS_PER_TASK = 1 << 19


def join_tasks(table: DataFrame, points: int | None = None) -> int | None:
    """How many tasks to join the points of a stored table in; None leaves it to Spark.
    ``points``: their number, where it is not that of the table's rows.

    Spark sizes tasks by compressed bytes. Points compress to a few bytes each, so a
    task of ordinary size would hold many millions of them.
    """
    tasks = (table.count() if points is None else points) // POINTS_PER_TASK + 1
    default = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(tasks, default) if tasks > 8 else None


def pos_bucket(pos: Column, finer: int = 0) -> Column:
    """The position's bucket; ``finer`` halves the buckets that many times."""
    return F.shiftright(pos, BUCKET_SHIFT - finer)


def bucket_range(min_pos: Column, max_pos: Column, finer: int = 0) -> Column:
    """All buckets between those of the smallest and largest position."""
    return F.sequence(pos_bucket(min_pos, finer), pos_bucket(max_pos, finer))


def attach(
    points: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    min_pos: str = "min_pos",
    max_pos: str = "max_pos",
    how: str = "inner",
    keep_bucket: bool = False,
    tasks: int | None = None,
    finer: int = 0,
) -> DataFrame:
    """Join ``per_key`` (one row per key, with the key's position range) onto ``points``.

    ``min_pos``/``max_pos`` in ``per_key`` must cover every position of the key's
    points; they are used for bucketing only and dropped from the result. ``tasks``:
    see :func:`join_tasks`. ``finer``: see :func:`pos_bucket`.
    """
    side = per_key.withColumn(BUCKET, F.explode(bucket_range(F.col(min_pos), F.col(max_pos), finer))).drop(
        min_pos, max_pos
    )
    points = points.withColumn(BUCKET, pos_bucket(F.col("pos"), finer))
    if tasks:
        points = points.repartition(tasks, *keys, BUCKET)
        # A task has few keys and many points: it holds the keys and sorts no points.
        side = side.hint("shuffle_hash")
    joined = points.join(side, [*keys, BUCKET], how)
    return joined if keep_bucket else joined.drop(BUCKET)
