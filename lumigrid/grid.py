"""Measurement grid: how a panel's points are laid out.

Points run left to right, top to bottom, so a point's place follows from its
position in the delivery alone. The grid is either fixed for a whole analysis or
taken per row from two columns (for instance the grid an analysis request names).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """Grid size: ``cols`` points per row and ``rows`` rows, as integers or column names."""

    cols_spec: int | str = 9
    rows_spec: int | str = 15

    def __post_init__(self) -> None:
        for v in (self.cols_spec, self.rows_spec):
            if isinstance(v, int) and v < 1:
                raise ValueError("grid dimensions must be at least 1")

    @staticmethod
    def fixed(cols: int = 9, rows: int = 15) -> "Grid":
        return Grid(int(cols), int(rows))

    @staticmethod
    def from_columns(cols: str = "grid_cols", rows: str = "grid_rows") -> "Grid":
        return Grid(cols, rows)

    @property
    def is_fixed(self) -> bool:
        return isinstance(self.cols_spec, int) and isinstance(self.rows_spec, int)

    @staticmethod
    def _expr(v: int | str) -> Column:
        return F.lit(v).cast("long") if isinstance(v, int) else F.col(v).cast("long")

    @property
    def cols(self) -> Column:
        return self._expr(self.cols_spec)

    @property
    def rows(self) -> Column:
        return self._expr(self.rows_spec)

    @property
    def size(self) -> Column:
        """Points a complete panel needs."""
        return self.cols * self.rows

    @property
    def centre(self) -> Column:
        """Position of the centre cell; an even side takes the lower or right middle."""
        return F.shiftright(self.rows, 1) * self.cols + F.shiftright(self.cols, 1)


DEFAULT_GRID = Grid.fixed(9, 15)
