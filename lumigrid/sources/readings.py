"""The readings table and the current points derived from it.

``readings`` holds every delivery of every panel: rows sharing ``panel_id`` and
``ingested_at`` form one delivery, numbered by ``pos`` from 0. A panel can be
delivered more than once (re-measured, corrected or repeated), rows can repeat
exactly, and a late arrival can carry an older measurement. The current points
of a panel are its delivery with the latest ``measured_at`` (ties broken by the
latest ``ingested_at``), each position once, with NaN readings as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumigrid.functions.numeric import nan_to_null
from lumigrid.operators.keyed import BUCKET, attach, join_tasks

MEASURES = ("name", "lum", "cie_x", "cie_y")
POINT_COLUMNS = ("panel_id", "pos", "name", "lum", "cie_x", "cie_y", "measured_at", "ingested_at", "extra")


def deliveries(readings: DataFrame) -> DataFrame:
    """One row per delivery: its measurement time, row count and position range.

    Map-side partial aggregation shrinks even the largest panel to a few rows
    before the shuffle.
    """
    return readings.groupBy("panel_id", "ingested_at").agg(
        F.max("measured_at").alias("measured_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
    )


def current_deliveries(readings: DataFrame) -> DataFrame:
    """Per panel the delivery that counts: latest measured_at, then latest ingested_at.

    Also carries ``n_deliveries`` and the panel's latest arrival time.
    """
    return choose_current(deliveries(readings))


def choose_current(d: DataFrame) -> DataFrame:
    """The delivery that counts of each panel, from one row per delivery."""
    order = F.struct("measured_at", "ingested_at")
    chosen = F.struct("ingested_at", "measured_at", "min_pos", "max_pos")
    return d.groupBy("panel_id").agg(
        F.max_by(chosen, order).alias("c"),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.max("ingested_at").alias("last_ingested_at"),
    ).select("panel_id", "c.*", "n_deliveries", "last_ingested_at")


def clean_measures(df: DataFrame) -> DataFrame:
    return df.withColumns({c: nan_to_null(F.col(c)) for c in MEASURES})


def current_points(readings: DataFrame, current: DataFrame | None = None, sized: bool = False) -> DataFrame:
    """Current points: one row per panel and position of the panel's current delivery.

    ``current`` names the deliveries (:func:`choose_current`) where they are known already.
    With ``sized``, n_points tells how many points the panel has, without counting rows:
    positions of a delivery run from 0 without gaps.
    """
    size = ["n_points"] if sized else []
    cur = (current_deliveries(readings) if current is None else current).withColumn("n_points", F.col("max_pos") + 1)
    cur = cur.select("panel_id", "ingested_at", "min_pos", "max_pos", *size)
    joined = attach(readings, cur, ["panel_id", "ingested_at"], keep_bucket=True, tasks=join_tasks(readings)).select(*POINT_COLUMNS, *size, BUCKET)
    # Rows equal in panel, arrival and position are exact copies. Other columns are
    # no keys, so those that a result does not use are never read. The join output
    # is already clustered on (panel_id, ingested_at, bucket), a subset of the keys,
    # so this needs no further shuffle.
    deduped = joined.dropDuplicates(["panel_id", "ingested_at", "pos", BUCKET]).drop(BUCKET)
    return clean_measures(deduped).select(*POINT_COLUMNS, *size)


def delivery_points(readings: DataFrame) -> DataFrame:
    """Every delivery's points, each position once (copies are exact), NaN as null."""
    return clean_measures(readings.select(*POINT_COLUMNS).dropDuplicates(["panel_id", "ingested_at", "pos"])).select(*POINT_COLUMNS)
