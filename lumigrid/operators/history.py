"""Which delivery of a panel counted when, and questions about many points in time at once.

Of the deliveries that have arrived, the one with the latest measurement counts. So each
delivery that ever counts does so from its arrival until a newer measurement arrives.

A question such as "how many panels have changed since" covers all panels, for every
moment asked about. To avoid pairing moments with panels, each span of time is covered by
blocks whose lengths are powers of two; spans are summed up per block, and a
moment adds up the one block of each length that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumigrid.functions.numeric import nan_to_null
from lumigrid.operators.stats import uniformity_pct

TOP = 62  # length of the longest block in powers of two of a microsecond
BLOCK = ["size", "block"]


def counting_deliveries(readings: DataFrame) -> DataFrame:
    """Every delivery that counted at some time.

    Columns: panel_id, since (its arrival), until (arrival of the next that counted, null
    for the current one), is_first, uniformity_pct, and current_since and
    current_uniformity_pct of the panel's current delivery. Repeated rows do not matter.
    """
    lum = nan_to_null(F.col("lum"))
    deliveries = readings.groupBy("panel_id", F.col("ingested_at").alias("since")).agg(
        F.max("measured_at").alias("measured_at"), uniformity_pct(F.min(lum), F.max(lum)).alias("uniformity_pct")
    )
    arrivals = Window.partitionBy("panel_id").orderBy("since")
    newest_before = F.max("measured_at").over(arrivals.rowsBetween(Window.unboundedPreceding, -1))
    counted = deliveries.withColumn("newest_before", newest_before).where("newest_before is null or measured_at >= newest_before")
    following = arrivals.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return counted.select(
        "panel_id", "since", F.lead("since").over(arrivals).alias("until"), F.col("newest_before").isNull().alias("is_first"), "uniformity_pct",
        F.last("since").over(following).alias("current_since"), F.last("uniformity_pct").over(following).alias("current_uniformity_pct"),
    )


def span_blocks(since: Column, until: Column | None = None) -> Column:
    """The fewest blocks that together cover the time from ``since`` up to, not with, ``until`` (null or none: for ever)."""
    start = F.unix_micros(since)
    end = F.lit(1 << TOP) if until is None else F.coalesce(F.unix_micros(until), F.lit(1 << TOP))

    def of_size(size: Column) -> Column:
        length = F.call_function("shiftleft", F.lit(1).cast("long"), size)
        first = F.call_function("shiftright", start + length - 1, size)  # the first block that begins in the span
        last = F.call_function("shiftright", end, size)  # the first one that does not end in it
        inside = first < last
        return F.array(
            F.when(inside & (first % 2 != 0), F.struct(size.alias("size"), first.alias("block"))),
            F.when(inside & (last % 2 != 0), F.struct(size.alias("size"), (last - 1).alias("block"))),
        )

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(TOP)), of_size)))


def moment_blocks(moment: Column) -> Column:
    """The block of each size that holds the moment."""
    micros = F.unix_micros(moment)
    return F.transform(F.sequence(F.lit(0), F.lit(TOP)), lambda size: F.struct(size.alias("size"), F.call_function("shiftright", micros, size).alias("block")))
