"""Exact median against numpy on small made-up samples, with ties and nulls."""

import numpy as np
import pytest

from lumigrid.operators.quantiles import exact_median


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 7, 100, 1001, 20000])
def test_exact_median(spark, n):
    rng = np.random.default_rng(n)
    values = [float(x) for x in (rng.integers(0, 40, n) if n % 2 else rng.normal(0, 1, n))]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    row = exact_median(df, "x").collect()[0]
    assert row.n == n
    assert row.median == (float(np.median(values)) if n else None)
