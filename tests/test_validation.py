"""Missing readings alone tell the same errors as the means of all points."""

import random

from lumigrid.grid import Grid
from lumigrid.operators import validation
from lumigrid.plans.analysis import PanelAnalysis


def test_gaps_tell_the_errors_of_regular_panels(spark):
    """Made-up panels of 1 to 14 points with readings missing at random, on grids of several shapes."""
    rng = random.Random(5)
    some = lambda value, share: None if rng.random() < share else value
    points = []
    for panel in range(150):
        share = rng.choice([0.0, 0.2, 0.6])
        for pos in range(rng.randint(1, 14)):
            points.append((f"p{panel}", pos, pos + 1.0, some(5.0, share), some(0.3, share), 0.3))
    # Not regular: a name that falls, a missing name, an infinite reading, an infinite colour and a missing position.
    odd = {"name": (0, 0.5, 5.0, 0.3, 0.3), "none": (1, None, 5.0, 0.3, 0.3), "inf": (1, 2.0, float("inf"), 0.3, 0.3), "uv": (1, 2.0, 5.0, 1.5, 0.0), "hole": (3, 4.0, 5.0, 0.3, 0.3)}
    odd["name"] = (1, *odd["name"][1:])
    points += [row for p, last in odd.items() for row in ((p, 0, 1.0, 5.0, 0.3, 0.3), (p, *last))]
    df = spark.createDataFrame(points, "panel_id string, pos long, name double, lum double, cie_x double, cie_y double").coalesce(1).cache()
    profile = validation.panel_profile(df)
    assert {r.panel_id for r in profile.where("NOT regular").collect()} == {"name", "none", "inf", "hole"}
    regular = df.join(profile.where("regular").select("panel_id", "n_points"), "panel_id")
    sizes = spark.createDataFrame([(1, 5), (2, 2), (3, 3), (4, 1), (20, 1)], "grid_cols long, grid_rows long")
    keys, grid = ["grid_cols", "grid_rows", "panel_id"], Grid.from_columns("grid_cols", "grid_rows")
    on_grids = regular.crossJoin(sizes)
    missing = validation.gaps(df).join(on_grids.select(*keys, "n_points").distinct(), "panel_id")
    got = {tuple(r) for r in validation.gap_errors(missing, grid, keys).select(*keys, "error").collect()}
    want = {tuple(r) for r in PanelAnalysis(on_grids, grid, keys).errors.select(*keys, "error").collect()}
    assert got == want and 50 < len(got) < 5 * 150
