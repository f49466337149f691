"""Means of very small readings, and CSV lines of unusual length and content."""

import time

import pyspark.sql.functions as F
import pytest

from lumigrid.functions.numeric import exact_mean
from lumigrid.sources.files import csv_fields


@pytest.mark.parametrize("values, mean", [([4e-13, 4e-13], 4e-13), ([1e-13, 3e-13], 2e-13), ([0.1, 0.2, 0.3], 0.2), ([1.5, None], 1.5)])
def test_exact_mean(spark, values, mean):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert df.select(exact_mean(F.col("v"))).first()[0] == pytest.approx(mean, rel=1e-12)


def test_csv_fields(spark):
    lines = {
        "a,,b": ["a", "", "b"],
        ",": ["", ""],
        "": [""],
        'x,"a,b",y': ["x", "a,b", "y"],
        '"say ""so""",1': ['say "so"', "1"],
        '"one\u0085two\u2028three\u2029",2': ["one\u0085two\u2028three\u2029", "2"],
    }
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: r.fields for r in df.select("line", csv_fields(F.col("line")).alias("fields")).collect()} == lines


def test_long_csv_lines_are_fast(spark):
    df = spark.createDataFrame([("," * 100_000,), ('"' + '"' * 100_000 + '"',)], "line string")
    began = time.time()
    sizes = [r[0] for r in df.select(F.size(csv_fields(F.col("line")))).collect()]
    assert sizes == [100_001, 1] and time.time() - began < 10
