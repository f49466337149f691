"""Jobs on changes over time: against reference SQL, plain Python and files made up for the test."""

import csv
import datetime
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lumigrid.operators import history
from lumigrid.plans import file_jobs, history_jobs
from lumigrid.plans.history_sql import OUTDATED_REQUEST_RESULTS_SQL
from tests.compare import assert_same_rows, duckdb_frame

T0 = datetime.datetime(2026, 9, 1, 12, 0, 0)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_outdated_results_match_reference_sql(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    assert_same_rows(history_jobs.outdated_request_results(spark, root), duckdb_frame(root, OUTDATED_REQUEST_RESULTS_SQL), ["request_id"])


def test_late_arrival_of_an_older_measurement_outdates_nothing(spark, tmp_path):
    day = datetime.timedelta(days=1)
    readings = [("a", T0, T0, 5.0), ("a", T0, T0, 10.0), ("a", T0 - day, T0 + 2 * day, 1.0), ("b", T0, T0, 8.0), ("b", T0 + day, T0 + 3 * day, float("nan")), ("b", T0 + day, T0 + 3 * day, 4.0)]
    spark.createDataFrame(readings, "panel_id string, measured_at timestamp, ingested_at timestamp, lum double").write.parquet(f"{tmp_path}/readings.parquet")
    requests = [(1, T0 + day, None), (2, T0 - day, None), (3, T0 + day, ["a", "a", None, "x"]), (4, T0 + day, []), (5, T0, ["b"]), (6, T0 + 3 * day, None)]
    spark.createDataFrame(requests, "request_id long, requested_at timestamp, panel_ids array<string>").write.parquet(f"{tmp_path}/analysis_requests.parquet")
    found = {r.request_id: tuple(r)[1:] for r in history_jobs.outdated_request_results(spark, str(tmp_path)).collect()}
    changed = (T0 + 3 * day, 0.0)
    assert found == {1: (2, 0, 1, *changed), 2: (0, 2, 0, None, None), 3: (1, 0, 0, None, None), 4: (0, 0, 0, None, None), 5: (1, 0, 1, *changed), 6: (2, 0, 0, None, None)}


def test_blocks_cover_a_span_once(spark):
    rng = random.Random(6)
    spans = [(k, *sorted(T0 + datetime.timedelta(microseconds=rng.randrange(10 ** rng.randint(1, 13))) for _ in range(2))) for k in range(60)]
    moments = [t + datetime.timedelta(microseconds=d) for _, *ends in spans for t in ends for d in (-1, 0, 1)]
    blocks = spark.createDataFrame(spans, "id int, since timestamp, until timestamp").select("id", F.inline(history.span_blocks(F.col("since"), F.col("until"))))
    asked = spark.createDataFrame([(t,) for t in set(moments)], "at timestamp").select("at", F.inline(history.moment_blocks(F.col("at"))))
    found = [(r.id, r["at"]) for r in asked.join(blocks, history.BLOCK).collect()]
    assert sorted(found) == sorted((k, t) for t in set(moments) for k, since, until in spans if since <= t < until)
    assert blocks.groupBy("id").count().agg(F.max("count")).first()[0] <= 2 * 45


def _grid(lum="480", n=27, header="Name,Y,x,y", row="{k},{lum},0.31,0.33"):
    return header + "\n" + "".join(row.format(k=k + 1, lum=lum if k == 4 else "490") + "\n" for k in range(n))


# Versions of each path in order of arrival, all made up for the test.
VERSIONS = {
    "st/same.csv": [_grid("5.1"), "Made by,x\r\n" + _grid("5.10", header="Name,y,Remark, x,Y", row="{k},0.33,,0.310,{lum}\n").replace("\n", "\r\n")],
    "st/changed.csv": [_grid("480"), _grid("470"), _grid("", n=36)],
    "st/shorter.csv": [_grid(n=36), _grid(n=27)],
    "st/cleared.csv": ["Name,Y,x\n1,480,0.31\n", _grid()],
    "st/brought.csv": [_grid(), _grid(row="P{k},{lum},0.31,0.33"), ""],
    "once.csv": [_grid()],
}


def test_corrections_of_uploads(spark, tmp_path):
    rows = [(path, T0 + datetime.timedelta(days=k), len(text), bytearray(text.encode())) for path, texts in VERSIONS.items() for k, text in enumerate(texts)]
    files = spark.createDataFrame([*rows, rows[0], rows[2]], "path string, modification_time timestamp, length long, content binary")
    files.write.parquet(f"{tmp_path}/panel_files.parquet")
    found = {(r.path, (r.modification_time - T0).days): tuple(r)[3:] for r in history_jobs.upload_corrections(spark, str(tmp_path)).collect()}
    none, percent = (None,) * 5, 100 * 480 / 490
    assert found == {
        ("st/same.csv", 1): (None, None, 0, 0, 0, pytest.approx(510 / 490), pytest.approx(510 / 490)),
        ("st/changed.csv", 1): (None, None, 0, 0, 1, pytest.approx(percent), pytest.approx(100 * 470 / 490)),
        ("st/changed.csv", 2): (None, None, 9, 0, 1, pytest.approx(100 * 470 / 490), 100),
        ("st/shorter.csv", 1): (None, None, 0, 9, 0, pytest.approx(percent), pytest.approx(percent)),
        ("st/cleared.csv", 1): ("missing_columns", None, *none),
        ("st/brought.csv", 1): (None, "non_numeric", *none),
        ("st/brought.csv", 2): ("non_numeric", "unreadable", *none),
    }


def _read(content):
    """Points of a file that passes, read with Python's own CSV reader."""
    lines = bytes(content).decode("utf-8-sig").splitlines()
    start = next((k for k, line in enumerate(lines) if line.startswith("Name")), 0)
    header, *rows = csv.reader([line for line in lines[start:] if line.strip()])
    at = [[h.strip() for h in header].index(c) for c in ("Name", "Y", "x", "y")]
    return [tuple(None if v.strip() in ("", "NaN", "nan", "NA") else float(v) for v in ([*r, "", "", "", ""][k] for k in at)) for r in rows]


def test_corrections_count_the_points_that_differ(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    content = {(r.path, r.modification_time): r.content for r in spark.read.parquet(f"{root}/panel_files.parquet").collect()}
    compared = 0
    for r in history_jobs.upload_corrections(spark, root).where("n_added is not null").collect():
        old, new = (_read(content[r.path, t]) for t in (r.previous_time, r.modification_time))
        want = max(0, len(new) - len(old)), max(0, len(old) - len(new)), sum(a != b for a, b in zip(old, new, strict=False))
        assert (r.n_added, r.n_removed, r.n_changed) == want
        compared += 1
    assert compared > 3


def test_drift_of_stations(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    points = file_jobs.ingest_measurement_files(spark, root).toPandas()
    first = spark.read.parquet(f"{root}/panel_files.parquet").select("path", "modification_time").toPandas().groupby("path").modification_time.min()
    rows = []
    for panel, p in points.groupby("panel_id"):
        d = -2 * p.cie_x + 12 * p.cie_y + 3
        u, v = (4 * p.cie_x / d).dropna().to_numpy(), (9 * p.cie_y / d).dropna().to_numpy()
        week = (first[panel].normalize() - pd.Timedelta(days=first[panel].weekday())).date()
        spread = np.hypot(u[:, None] - u, v[:, None] - v).max()
        for metric, value in (("avg_lum", p.lum.mean()), ("uniformity_pct", 100 * p.lum.min() / p.lum.max() if p.lum.max() else 0.0), ("color_uniformity", spread)):
            rows.append((panel.split("/")[-2], week, metric, value))
    long, want = pd.DataFrame(rows, columns=["station", "week", "metric", "value"]).dropna(), []
    for (station, week, metric), own in long.groupby(["station", "week", "metric"]):
        others = long[(long.week == week) & (long.metric == metric) & (long.station != station)].value.mean()
        want.append((station, week, metric, len(own), own.value.mean(), others, own.value.mean() - others))
    want = pd.DataFrame(want, columns=["station", "week", "metric", "n_panels", "value", "others", "offset"])
    want["drift"] = np.nan
    for _, g in want.groupby(["station", "metric"]):
        known = g.dropna(subset=["offset"])
        if len(known) > 1:
            weeks = [(w - datetime.date(2026, 8, 31)).days / 7 for w in known.week]
            want.loc[g.index, "drift"] = np.polyfit(weeks, known.offset, 1)[0]
    assert_same_rows(history_jobs.panel_drift_by_station(spark, root), want, ["station", "week", "metric"], rel=1e-7, abs_=1e-9)
