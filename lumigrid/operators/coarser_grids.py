"""What a panel's results would be if only some columns and rows of its grid were measured."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = ("avg_lum", "uniformity_pct", "color_uniformity")


def kept_cells(cols: int, rows: int, col_step: int, row_step: int) -> np.ndarray:
    """Positions whose column and row are multiples of the steps."""
    pos = np.arange(cols * rows)
    return pos[(pos % cols % col_step == 0) & (pos // cols % row_step == 0)]


def _results(lum: np.ndarray, distances: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """The three metrics of each panel (a row of ``lum``) over the kept cells; NaN where there are none."""
    lum, distances = lum[:, kept], distances[:, kept][:, :, kept]
    known = ~np.isnan(lum)
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = np.where(known, lum, 0).sum(axis=1) / known.sum(axis=1)
        low, high = np.where(known, lum, np.inf).min(axis=1), np.where(known, lum, -np.inf).max(axis=1)
        uniformity = np.where(high == 0, 0.0, low / high * 100)
        widest = np.nan_to_num(distances, nan=-1.0).max(axis=(1, 2))
        return np.stack((mean, np.where(known.any(axis=1), uniformity, np.nan), np.sqrt(np.where(widest < 0, np.nan, widest))))


def coarser_grid_errors(cells: DataFrame, cols: int, rows: int, steps: list[tuple[int, int]]) -> DataFrame:
    """(grid, metric, error): per panel, how far each coarser grid misses each metric; null where either is missing.

    ``cells`` holds every cell of complete panels (panel_id, pos, lum, u_prime, v_prime),
    so a panel is a list of cols * rows values. ``grid`` numbers the (column step, row step) in ``steps``.
    """
    values = ("lum", "u_prime", "v_prime")
    panels = cells.groupBy("panel_id").agg(F.array_sort(F.collect_list(F.struct("pos", *values))).alias("cells"))
    panels = panels.select(*[F.col(f"cells.{c}").alias(c) for c in values])
    grids = [kept_cells(cols, rows, *step) for step in steps]

    def compare(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 64):  # 64 panels' distances take some 10 MB
                lists = [batch.column(c).slice(start, 64).flatten() for c in values]
                lum, u, v = (x.to_numpy(zero_copy_only=False).astype(float).reshape(-1, cols * rows) for x in lists)
                distances = (u[:, :, None] - u[:, None]) ** 2 + (v[:, :, None] - v[:, None]) ** 2
                full = _results(lum, distances, np.arange(cols * rows))
                errors = np.stack([abs(_results(lum, distances, kept) - full) for kept in grids])
                grid, metric, _ = np.indices(errors.shape)
                arrays = [pa.array(grid.ravel(), pa.int32()), pa.array(np.array(METRICS)[metric.ravel()]), pa.array(errors.ravel(), from_pandas=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["grid", "metric", "error"])

    return panels.mapInArrow(compare, "grid int, metric string, error double")
