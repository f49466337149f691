"""For every panel the others nearest in colour among those of nearly equal brightness.

Panels are sorted by brightness class, then by u', and cut into strips of at most
``2**STRIP_BITS``. Brightness classes are so narrow that all panels of one are close
enough in brightness. A panel's nearest ones in its own strip therefore bound how far
away its matches can be, and only strips within that distance, and within reach in
brightness, are searched as well. Strips hold few panels where a colour is rare and are
narrow where it is common, so each task compares a bounded number of panels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumigrid.operators import running
from lumigrid.plans import staging

STRIP_BITS = 12
VISITS = 1 << 14  # panels that search a strip in one task, on average at most
CHUNK = 256  # panels compared with a strip at once
TOLERANCE_PCT = 2.0
STRIP = ["class", "strip"]


def _distances(panels: pd.DataFrame, strip: pd.DataFrame, tolerance_pct: float) -> Iterator[tuple[int, np.ndarray]]:
    """Colour distances of panels to a strip, in chunks with their first row; infinite for itself and where brightness differs too much."""
    lum, u, v, ids = (strip[c].to_numpy() for c in ("avg_lum", "u", "v", "panel_id"))
    own = pd.Index(ids).get_indexer(panels["panel_id"])
    for first in range(0, len(panels), CHUNK):
        part = panels.iloc[first : first + CHUNK]
        mine, du, dv = (part[c].to_numpy()[:, None] - other for c, other in (("avg_lum", lum), ("u", u), ("v", v)))
        far = 100 * np.abs(mine) > tolerance_pct * part["avg_lum"].to_numpy()[:, None]
        found = np.where(far, np.inf, np.sqrt(du * du + dv * dv))
        at = own[first : first + CHUNK]
        found[np.flatnonzero(at >= 0), at[at >= 0]] = np.inf
        yield first, found


def _kth(distances: np.ndarray, k: int) -> np.ndarray:
    return np.partition(distances, k - 1, axis=1)[:, k - 1] if distances.shape[1] >= k else np.full(len(distances), np.inf)


def closest_in_color(panels: DataFrame, k: int = 5, tolerance_pct: float = TOLERANCE_PCT) -> DataFrame:
    """(panel_id, rank, match_id, color_distance, match_lum, avg_lum): up to ``k`` matches of every panel.

    ``panels`` has panel_id, avg_lum (above 0) and the colour u, v, all finite, and one
    row for each panel. A match's brightness differs by at most ``tolerance_pct`` of the
    panel's own. Ties go to the smaller id.
    """
    up, down = float(np.log1p(tolerance_pct / 100)), float(-np.log1p(-tolerance_pct / 100))
    width = up * 0.9999
    reach = int(np.ceil(down / width))
    classed = panels.select("panel_id", "avg_lum", "u", "v", F.floor(F.log("avg_lum") / width).alias("class"))
    strips = running.in_sequence(classed, "class", "u", "v", "panel_id").withColumn("strip", F.shiftright("seq", STRIP_BITS)).drop("seq")

    def bound(strip: pd.DataFrame) -> pd.DataFrame:
        limits = [_kth(found, k) for _, found in _distances(strip, strip, tolerance_pct)]
        return strip.assign(limit=np.concatenate(limits))

    columns = "panel_id string, avg_lum double, u double, v double, class long, strip long"
    bounded = staging.stage(strips.groupBy(*STRIP).applyInPandas(bound, f"{columns}, limit double"), "bounded-panels")

    # Strips are found in two steps, by the sorted part that holds them and then one by one.
    part = F.shiftright("strip", 33 - STRIP_BITS).alias("part")
    ends = [f(c).alias(f"{f.__name__}_{c}") for c in ("avg_lum", "u", "v") for f in (F.min, F.max)]
    boxes = staging.stage(bounded.groupBy(*STRIP, part).agg(*ends), "strip-ranges")
    parts = boxes.groupBy("class", "part").agg(*[getattr(F, c[:3])(c).alias(c) for c in boxes.columns if c[:4] in ("min_", "max_")])
    slack = 1 + 1e-9
    near = F.lit(True)
    for c in ("u", "v"):
        near &= (F.col(f"max_{c}") >= F.col(c) - F.col("limit") * slack) & (F.col(f"min_{c}") <= F.col(c) + F.col("limit") * slack)
    near &= F.col("max_avg_lum") * slack >= F.col("avg_lum") * (1 - tolerance_pct / 100)
    near &= F.col("min_avg_lum") <= F.col("avg_lum") * (1 + tolerance_pct / 100) * slack
    classes = F.explode(F.sequence(F.col("class") - reach, F.col("class") + reach)).alias("class")
    seeking = bounded.select("panel_id", "avg_lum", "u", "v", "limit", classes)
    wanted = ["panel_id", "avg_lum", "u", "v", "limit", "class"]
    visits = seeking.join(parts, "class").where(near).select(*wanted, "part").join(boxes, ["class", "part"]).where(near)
    visits = staging.stage(visits.select(*wanted, "strip"), "strip-visits")

    # A strip that very many panels search is copied to several tasks.
    copies = visits.groupBy(*STRIP).agg(F.ceil(F.count("*") / VISITS).alias("copies"))
    copies = staging.stage(copies, "strip-copies")
    searching = visits.join(copies, STRIP).withColumn("copy", F.pmod(F.xxhash64("panel_id"), "copies")).drop("copies")
    each = copies.select(*[F.col(c).alias(c) for c in STRIP], F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"))
    searched = bounded.drop("limit").join(each, STRIP)

    def search(panels: pd.DataFrame, strip: pd.DataFrame) -> pd.DataFrame:
        strip = strip.sort_values("panel_id", ignore_index=True)
        found = []
        for first, distances in _distances(panels, strip, tolerance_pct) if len(strip) else ():
            limit = np.minimum(_kth(distances, k), panels["limit"].to_numpy()[first : first + CHUNK])
            rows, cols = np.nonzero((distances <= limit[:, None]) & np.isfinite(distances))
            values = distances[rows, cols]
            order = np.lexsort((cols, values, rows))
            rows, cols, values = rows[order], cols[order], values[order]
            best = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
            mine, match = panels.iloc[first + rows[best]], strip.iloc[cols[best]]
            found.append(pd.DataFrame({
                "panel_id": mine["panel_id"].to_numpy(), "avg_lum": mine["avg_lum"].to_numpy(), "match_id": match["panel_id"].to_numpy(),
                "match_lum": match["avg_lum"].to_numpy(), "color_distance": values[best],
            }))
        return pd.concat(found) if found else pd.DataFrame(columns=["panel_id", "avg_lum", "match_id", "match_lum", "color_distance"])

    keys = [*STRIP, "copy"]
    matches = searching.groupBy(*keys).cogroup(searched.groupBy(*keys)).applyInPandas(
        search, "panel_id string, avg_lum double, match_id string, match_lum double, color_distance double"
    )
    rank = F.row_number().over(Window.partitionBy("panel_id").orderBy("color_distance", "match_id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).select("panel_id", "rank", "match_id", "color_distance", "match_lum", "avg_lum")
