"""Replacement panels against reference SQL, and the search over many small strips against comparing all panels."""

import os
import random

import pytest

from lumigrid.operators import replacements
from lumigrid.plans import fleet_jobs as J
from lumigrid.plans import panel_sql as S
from tests.compare import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_matches_reference_sql(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    assert_same_rows(J.replacement_panels(spark, root), duckdb_frame(root, S.REPLACEMENT_PANELS_SQL), ["panel_id", "rank"])


def test_search_over_strips_finds_what_comparing_all_panels_finds(spark, monkeypatch):
    monkeypatch.setattr(replacements, "STRIP_BITS", 4)
    monkeypatch.setattr(replacements, "VISITS", 10)
    rng = random.Random(4)
    # Made-up panels: many of one colour, some alone in brightness, the rest spread out.
    rows = [(f"p{k}", rng.uniform(100, 110), rng.choice([0.2, rng.gauss(0.2, 0.01)]), rng.choice([0.47, rng.gauss(0.47, 0.01)])) for k in range(600)]
    rows += [("dim", 1.0, 0.2, 0.47), ("edge", 98.5, 0.2, 0.47), ("edge2", 112.0, 0.3, 0.5)]
    found = replacements.closest_in_color(spark.createDataFrame(rows, "panel_id string, avg_lum double, u double, v double")).collect()
    expected = set()
    for name, lum, u, v in rows:
        others = [(((u - u2) * (u - u2) + (v - v2) * (v - v2)) ** 0.5, other) for other, lum2, u2, v2 in rows if other != name and 100 * abs(lum - lum2) <= 2 * lum]
        expected |= {(name, rank, match) for rank, (_, match) in enumerate(sorted(others)[:5], 1)}
    assert {(r.panel_id, r.rank, r.match_id) for r in found} == expected and len(found) == len(expected)


def test_no_panels(spark):
    assert replacements.closest_in_color(spark.createDataFrame([], "panel_id string, avg_lum double, u double, v double")).count() == 0
