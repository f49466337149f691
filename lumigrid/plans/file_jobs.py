"""Jobs over the uploaded instrument files: versions, headers, parsing and validation.

A file version counts when it is the latest upload of its path. A current file
fails with the first of these codes that applies: ``unreadable`` (empty content,
invalid UTF-8, a data line wider than the header or with unbalanced quotes),
``missing_columns``, ``no_rows``, ``non_numeric`` (a required field holding text
that is not a number or a missing-value token), ``non_finite_profile`` and
``unsorted_knots`` (the profile checks of the readings, on the default grid).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumigrid.operators import validation
from lumigrid.plans import staging
from lumigrid.plans.analysis import PanelAnalysis
from lumigrid.sources import files as FS
from lumigrid.sources.tables import read_table


def latest_file_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per path: the latest version's time and size, distinct versions and all deliveries."""
    f = read_table(spark, root, "panel_files")
    return f.groupBy("path").agg(
        F.max_by(F.struct("modification_time", "length"), "modification_time").alias("_l"),
        F.count_distinct("modification_time").alias("n_versions"),
        F.count(F.lit(1)).alias("n_deliveries"),
    ).select("path", "_l.modification_time", "_l.length", "n_versions", "n_deliveries")


def detect_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header line index and stripped column names of every uploaded file version."""
    f = read_table(spark, root, "panel_files").dropDuplicates(["path", "modification_time"])
    return FS.with_header(f).select("path", "modification_time", "header_idx", "columns")


def _current(spark: SparkSession, root: str) -> DataFrame:
    return FS.with_header(FS.latest_versions(read_table(spark, root, "panel_files")))


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per current file: whether the header holds Name, Y, x and y, and which are missing."""
    h = _current(spark, root)
    missing = FS.missing_columns(F.col("columns"))
    return h.select("path", (F.size(missing) == 0).alias("ok"), missing.alias("missing"))


def _lines(headed: DataFrame) -> DataFrame:
    return FS.parsed_lines(headed)


def _points(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("path").alias("panel_id"),
        "pos",
        FS.number_or_null(FS.field_text("Name")).alias("name"),
        FS.number_or_null(FS.field_text("Y")).alias("lum"),
        FS.number_or_null(FS.field_text("x")).alias("cie_x"),
        FS.number_or_null(FS.field_text("y")).alias("cie_y"),
        FS.extra_fields(F.col("columns"), F.col("fields")).alias("extra"),
    )


def scan(headed: DataFrame) -> DataFrame:
    """Points of files that decode, hold the required columns and have no line
    wider than the header; other text in a required field reads as null."""
    readable = headed.where(F.col("valid_utf8") & (F.size(FS.missing_columns(F.col("columns"))) == 0))
    lines = _lines(readable)
    too_wide = lines.where(F.col("n_fields") > F.size("columns")).select("path").distinct()
    return _points(lines.join(too_wide, "path", "left_anti"))


def scan_measurements(spark: SparkSession, root: str) -> DataFrame:
    """All current CSV files parsed into grid points, in file order, with extra columns."""
    return scan(_current(spark, root))


class ParsedFiles:
    """A set of files with headers, split into lines once; errors and points come from the stored lines."""

    def __init__(self, headed: DataFrame):
        self.files = staging.stage(headed.drop("content", "lines"), "files-headed")
        self.lines = staging.stage(_lines(self.files), "files-lines")

    @cached_property
    def errors(self) -> DataFrame:
        """panel_id (the path), error for every file that cannot be analysed."""
        return staging.stage(self._errors(), "file-errors")

    @cached_property
    def points(self) -> DataFrame:
        """panel_id, pos and readings of every file that passes."""
        failing = self.errors.select(F.col("panel_id").alias("path"))
        points = _points(self.lines.join(failing, "path", "left_anti"))
        return points.select("panel_id", "pos", "name", "lum", "cie_x", "cie_y")

    def _errors(self) -> DataFrame:
        line_flags = self.lines.groupBy("path").agg(
            F.bool_or((F.col("n_fields") > F.size("columns")) | F.col("unbalanced")).alias("bad_line"),
            F.bool_or(
                FS.is_bad_number(FS.field_text("Name"))
                | FS.is_bad_number(FS.field_text("Y"))
                | FS.is_bad_number(FS.field_text("x"))
                | FS.is_bad_number(FS.field_text("y"))
            ).alias("bad_number"),
        )
        files = self.files.select("path", "length", "valid_utf8", "columns", F.size("data").alias("n_data")).join(
            line_flags, "path", "left"
        )
        candidates = files.where(
            (F.col("length") > 0)
            & F.col("valid_utf8")
            & ~F.coalesce(F.col("bad_line"), F.lit(False))
            & (F.size(FS.missing_columns(F.col("columns"))) == 0)
            & (F.col("n_data") > 0)
            & ~F.coalesce(F.col("bad_number"), F.lit(False))
        ).select("path")
        pts = _points(self.lines.join(candidates, "path", "left_semi")).select("panel_id", "pos", "name", "lum", "cie_x", "cie_y")
        profile = PanelAnalysis(pts).errors.withColumnRenamed("error", "_profile_error")
        first = (
            F.when((F.col("length") == 0) | ~F.col("valid_utf8") | F.coalesce(F.col("bad_line"), F.lit(False)), F.lit("unreadable"))
            .when(F.size(FS.missing_columns(F.col("columns"))) > 0, F.lit("missing_columns"))
            .when(F.col("n_data") == 0, F.lit("no_rows"))
            .when(F.coalesce(F.col("bad_number"), F.lit(False)), F.lit("non_numeric"))
            .otherwise(F.col("_profile_error"))
        )
        joined = files.join(profile, files["path"] == profile["panel_id"], "left")
        return joined.select(F.col("path").alias("panel_id"), first.alias("error")).where(F.col("error").isNotNull())


def panel_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every current file that cannot be analysed, with its first failure code."""
    return ParsedFiles(_current(spark, root)).errors


def status_of(headed: DataFrame, errors: DataFrame) -> DataFrame:
    """One row: files loaded, files failed, and whether the whole batch is accepted."""
    tagged = headed.select("path").join(errors.select(F.col("panel_id").alias("path"), "error"), "path", "left")
    counts = tagged.agg(
        F.count_if(F.col("error").isNull()).alias("n_loaded"), F.count_if(F.col("error").isNotNull()).alias("n_failed")
    )
    return counts.select(
        F.col("n_loaded").cast("long"),
        F.col("n_failed").cast("long"),
        ((F.col("n_loaded") >= 1) & (F.col("n_failed") == 0)).alias("ok"),
    )


def batch_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether the upload batch is accepted: at least one file loads and none fails."""
    parsed = ParsedFiles(_current(spark, root))
    return status_of(parsed.files, parsed.errors)


def ingest(headed: DataFrame, out_dir: str) -> DataFrame:
    """Parse current files, quarantine failing ones, write points, quarantine and
    counts below ``out_dir``; return the points table as written."""
    out, parsed = out_dir.rstrip("/"), ParsedFiles(headed)
    arrived = parsed.files.select(F.col("path").alias("panel_id"), "modification_time")
    parsed.errors.join(arrived, "panel_id").write.mode("errorifexists").parquet(f"{out}/quarantine")
    status_of(parsed.files, parsed.errors).write.mode("errorifexists").parquet(f"{out}/batch_status")
    parsed.points.write.mode("errorifexists").parquet(f"{out}/points")
    return headed.sparkSession.read.parquet(f"{out}/points")


def ingest_measurement_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole ingest job: parse every current uploaded file into grid points,
    quarantine files that cannot be analysed, and write the points table."""
    f = read_table(spark, root, "panel_files")
    if out_dir is None:
        out_dir = staging.work_folder(spark, "ingest")
    return ingest(FS.with_header(FS.latest_versions(f)), out_dir)
