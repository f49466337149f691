"""Display-uniformity analytics on Spark.

Readings of luminance and CIE 1931 chromaticity, taken on a grid of points across
each display panel, become per-panel and fleet-wide uniformity results. Every
operator is a DataFrame-to-DataFrame function, so results compose with
``DataFrame.transform`` and run over any number of panels at once.
"""

import sys

from pyspark import cloudpickle

from lumigrid.grid import DEFAULT_GRID, Grid

# Python helpers used inside Spark tasks travel with the task, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DEFAULT_GRID", "Grid"]
