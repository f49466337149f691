"""Jobs on the measuring process against reference SQL, and running totals over several blocks."""

import os
import random

import pytest
from pyspark.sql import functions as F

from lumigrid.operators import running
from lumigrid.plans import process_jobs as J
from lumigrid.plans import process_sql as S
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (J.coarser_grid_error, S.COARSER_GRID_ERROR_SQL, ["col_step", "row_step", "metric"]),
    (J.measurement_repeatability, S.MEASUREMENT_REPEATABILITY_SQL, ["metric"]),
    (J.repeating_defects, S.REPEATING_DEFECTS_SQL, ["folder", "pos", "first_panel_id"]),
]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql, key, name):
    root = os.path.join(data_dir, name)
    assert_same_rows(job(spark, root), duckdb_frame(root, sql), key, rel=1e-8, abs_=1e-9)


def test_running_totals_go_on_from_block_to_block(spark, monkeypatch):
    monkeypatch.setattr(running, "BLOCK_BITS", 2)
    rng = random.Random(8)
    rows = [(rng.choice("aaab"), k, rng.randrange(3)) for k in range(200)]
    df = running.in_sequence(spark.createDataFrame(rng.sample(rows, len(rows)), "key string, k int, n int"), "k")
    found = {r.k: r.total for r in running.running_total(df, ["key"], F.col("n"), "total").collect()}
    assert found == {k: sum(n for key2, k2, n in rows if key2 == key and k2 <= k) for key, k, _ in rows}
