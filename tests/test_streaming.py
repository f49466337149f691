"""Streaming jobs: fed in several batches with a restart in between, the final
tables equal the batch jobs over the whole input."""

import os

import pyspark.sql.functions as F
import pytest

from lumigrid.plans import file_jobs, panel_jobs
from lumigrid.sources.readings import current_points
from lumigrid.streaming.files_stream import FileIngestStream
from lumigrid.streaming.readings_stream import DailyArrivalsStream, PanelSummaryStream, ReadingsUpsert, daily_arrivals
from tests.compare import assert_same_rows


def _landing(spark, root, table, order_col, parts, folder):
    """Split a table into ``parts`` files by ``order_col`` ranges, in arrival order."""
    df = spark.read.parquet(f"{root}/{table}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        p = f"{folder}/landing-{table}/part-{i:03d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return df.schema, paths


def _stream_in_two_runs(spark, schema, paths, folder, job, make_source):
    """Feed the first half, stop, then feed the rest and resume from the checkpoint."""
    import shutil

    live = f"{folder}/live"
    os.makedirs(live)
    half = len(paths) // 2
    for p in paths[:half]:
        shutil.copytree(p, f"{live}/{os.path.basename(p)}")
    job.run(make_source(live))
    for p in paths[half:]:
        shutil.copytree(p, f"{live}/{os.path.basename(p)}")
    job.run(make_source(live))


def _reader(spark, schema):
    return lambda path: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(path)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_readings_upsert_equals_current_points(spark, root, tmp_path):
    folder = str(tmp_path)
    schema, paths = _landing(spark, root, "readings", "ingested_at", 4, folder)
    job = ReadingsUpsert(spark, f"{folder}/work")
    _stream_in_two_runs(spark, schema, paths, folder, job, _reader(spark, schema))
    got = job.result(spark.read.parquet(f"{root}/readings.parquet")).drop("extra")
    expected = current_points(spark.read.parquet(f"{root}/readings.parquet")).drop("extra").toPandas()
    assert_same_rows(got, expected, ["panel_id", "pos"])


def test_panel_summary_stream_equals_batch(spark, root, tmp_path):
    folder = str(tmp_path)
    schema, paths = _landing(spark, root, "readings", "ingested_at", 3, folder)
    job = PanelSummaryStream(spark, f"{folder}/work")
    _stream_in_two_runs(spark, schema, paths, folder, job, _reader(spark, schema))
    expected = panel_jobs.panel_uniformity_summary(spark, root).toPandas()
    got = job.summary().select(*expected.columns)
    assert_same_rows(got, expected, ["panel_id"], rel=1e-9)


def test_daily_arrivals_stream_equals_batch(spark, root, tmp_path):
    folder = str(tmp_path)
    schema, paths = _landing(spark, root, "readings", "ingested_at", 3, folder)
    job = DailyArrivalsStream(spark, f"{folder}/work")
    _stream_in_two_runs(spark, schema, paths, folder, job, _reader(spark, schema))
    r = spark.read.parquet(f"{root}/readings.parquet")
    deliveries = r.dropDuplicates(["panel_id", "ingested_at", "pos"]).groupBy("panel_id", "ingested_at").agg(
        F.max("measured_at").alias("measured_at"), F.count(F.lit(1)).alias("n_rows")
    )
    expected = daily_arrivals(deliveries).toPandas()
    assert_same_rows(job.days.latest().select(*expected.columns), expected, ["day"])


def test_file_ingest_stream_equals_batch(spark, root, tmp_path):
    folder = str(tmp_path)
    schema, paths = _landing(spark, root, "panel_files", "modification_time", 3, folder)
    job = FileIngestStream(spark, f"{folder}/work")
    _stream_in_two_runs(spark, schema, paths, folder, job, _reader(spark, schema))
    expected_points = file_jobs.ingest_measurement_files(spark, root, f"{folder}/batch").toPandas()
    assert_same_rows(job.points_table(), expected_points, ["panel_id", "pos"])
    expected_errors = file_jobs.panel_errors(spark, root).toPandas()
    assert_same_rows(job.errors_table(), expected_errors, ["panel_id"])


def test_deliveries_months_late_are_counted(spark, tmp_path):
    """Readings made up for the test: a newer delivery streams in before one two months older."""
    schema = "panel_id string, pos long, measured_at timestamp, ingested_at timestamp"
    job = DailyArrivalsStream(spark, str(tmp_path / "work"))
    for day in ("2026-11-20", "2026-09-10"):
        rows = spark.createDataFrame([("p", k % 3, day) for k in range(4)], "panel_id string, pos long, day string")
        rows.select("panel_id", "pos", F.col("day").cast("timestamp").alias("measured_at"), F.col("day").cast("timestamp").alias("ingested_at")).write.mode("append").parquet(str(tmp_path / "live"))
        job.run(spark.readStream.schema(schema).parquet(str(tmp_path / "live")))
    days = {str(r.day): r.n_rows for r in job.days.latest().collect()}
    assert days == {"2026-11-20": 3, "2026-09-10": 3}


def test_a_batch_writes_only_its_own_rows(spark, tmp_path):
    """Readings made up for the test: one panel measured again, one whose older measurement comes late, one split in two."""
    schema = "panel_id string, pos long, measured_at timestamp, ingested_at timestamp, name double, lum double, cie_x double, cie_y double, extra array<struct<key: string, value: string>>"
    days = [f"2026-09-{k:02d}" for k in range(1, 30)]

    def rows(panel, places, measured, arrived, lum):
        return [(panel, pos, days[measured], days[arrived], float(pos), lum, 0.31, 0.33) for pos in places]

    batches = [rows("a", range(9), 1, 1, 5.0) + rows("b", range(9), 5, 6, 5.0) + rows("c", range(5), 6, 6, 5.0), rows("a", range(3), 8, 8, 7.0) + rows("b", range(9), 2, 9, 1.0) + rows("c", range(4, 9), 6, 6, 5.0)]
    job = PanelSummaryStream(spark, str(tmp_path / "work"))
    for k, batch in enumerate([*batches, batches[1]]):  # the last batch is played again
        frame = spark.createDataFrame(batch, "panel_id string, pos long, m string, i string, name double, lum double, cie_x double, cie_y double")
        frame = frame.selectExpr("panel_id", "pos", "cast(m as timestamp) measured_at", "cast(i as timestamp) ingested_at", "name", "lum", "cie_x", "cie_y", "cast(null as array<struct<key: string, value: string>>) extra")
        job.process(frame, min(k, 1))
    assert job.readings.read(batches=[1]).count() == 3 + 5  # the late older measurement is left out
    points = job.result(spark.createDataFrame([], schema))
    assert {(r.panel_id, r["count"]) for r in points.groupBy("panel_id").count().collect()} == {("a", 3), ("b", 9), ("c", 9)}
    assert {(r.panel_id, r.n_points, r.avg_lum) for r in job.summary().collect()} == {("a", 3, 7.0), ("b", 9, 5.0), ("c", 9, 5.0)}
