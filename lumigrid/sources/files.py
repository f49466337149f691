"""Raw instrument CSV files, parsed with Spark expressions.

Each file is one row (path, modification_time, length, content). A file may start
with preamble lines; the header is the first line starting with ``Name`` (or
line 0), its fields split by CSV quoting and stripped. Every later non-blank
line is a point, numbered from 0 in file order. Fields are picked by header
name, so any column order works; ``Y`` and ``y`` are different columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED = ("Name", "Y", "x", "y")
# Field texts read as missing values.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A")
# A decimal number with optional sign and exponent, or an infinity.
NUMBER_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"
# A comma and the field after it. Commas inside double quotes belong to the field.
# Nothing is given back once matched, so long lines take time in proportion.
FIELD_PATTERN = ',((?:[^",]++|"[^"]*+")*+)'


def strip(c: Column) -> Column:
    """Remove surrounding white space, Unicode included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, in order, with surrounding double quotes removed
    and doubled quotes inside them undone; empty fields are ''.

    A line with balanced quotes splits exactly as a CSV reader splits it; lines
    with an odd number of quotes are reported as unreadable before their fields
    matter.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        fields,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def latest_versions(files: DataFrame) -> DataFrame:
    """Per path the row with the greatest modification_time; exact repeats once."""
    latest = files.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
    return files.join(latest, ["path", "modification_time"], "left_semi").dropDuplicates(["path", "modification_time"])


def decoded(files: DataFrame) -> DataFrame:
    """+ valid_utf8, lines (split at CR, LF or CRLF, one leading byte-order mark dropped)."""
    text = F.col("content").cast("string")
    clean = F.regexp_replace(F.make_valid_utf8(text), "^﻿", "")
    lines = F.when(F.length(clean) == 0, F.array().cast("array<string>")).otherwise(F.split(clean, "\r\n|\r|\n"))
    return files.withColumns({"valid_utf8": F.is_valid_utf8(text), "lines": lines})


def with_header(files: DataFrame) -> DataFrame:
    """+ header_idx, columns (stripped header field names), data (non-blank lines after the header)."""
    d = decoded(files)
    found = F.array_position(F.transform("lines", lambda l: l.startswith("Name")), F.lit(True))
    header_idx = F.when(found > 0, found - 1).otherwise(F.lit(0)).cast("int")
    d = d.withColumn("header_idx", header_idx)
    header = F.coalesce(F.try_element_at("lines", F.col("header_idx") + 1), F.lit(""))
    d = d.withColumn("_header_fields", csv_fields(header))
    columns = F.when(F.size("lines") == 0, F.array().cast("array<string>")).otherwise(
        F.transform("_header_fields", strip)
    )
    after = F.slice("lines", F.col("header_idx") + 2, F.greatest(F.size("lines"), F.lit(1)))
    data = F.filter(after, lambda l: strip(l) != "")
    empty = F.array().cast("array<string>")
    return d.withColumns(
        {"columns": columns, "data": F.when(F.size("lines") == 0, empty).otherwise(data)}
    ).drop("_header_fields")


def missing_columns(columns: Column) -> Column:
    """The required names, in order, that are not among the column names."""
    return F.filter(F.array(*[F.lit(c) for c in REQUIRED]), lambda c: ~F.array_contains(columns, c))


def parsed_lines(headed: DataFrame) -> DataFrame:
    """One row per data line: path, pos, fields, n_fields, unbalanced (odd quote count)
    plus the file columns (header columns and file-level flags)."""
    exploded = headed.select(
        "path", "modification_time", "columns", F.posexplode("data").alias("pos", "line")
    )
    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    exploded = exploded.withColumns(
        {"pos": F.col("pos").cast("long"), "unbalanced": (quotes % 2) == 1, "fields": csv_fields(F.col("line"))}
    )
    return exploded.withColumn("n_fields", F.size("fields"))


def field_text(name: str) -> Column:
    """Raw text of the field under column ``name`` (first such column), or null."""
    idx = F.array_position(F.col("columns"), F.lit(name)).cast("int")
    return F.when(idx > 0, F.get(F.col("fields"), idx - 1))


def number_or_null(text: Column) -> Column:
    """The field as a double; null for empty, missing tokens and any other text."""
    t = strip(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_bad_number(text: Column) -> Column:
    """True when the field holds text that is neither a number, empty nor a missing token."""
    t = strip(text)
    missing = t.isNull() | (t == "") | t.isin(*MISSING_TOKENS)
    return ~missing & ~F.coalesce(t.rlike(NUMBER_PATTERN), F.lit(False))


def extra_fields(columns: Column, fields: Column) -> Column:
    """Map of every non-required column name (first occurrence) to its field text."""
    idx = F.sequence(F.lit(1), F.greatest(F.size(columns), F.lit(1)))
    entries = F.transform(
        F.filter(
            idx,
            lambda i: (i <= F.size(columns))
            & ~F.try_element_at(columns, i).isin(*REQUIRED)
            & (F.array_position(columns, F.try_element_at(columns, i)) == i),
        ),
        lambda i: F.struct(F.try_element_at(columns, i).alias("key"), F.get(fields, i - 1).alias("value")),
    )
    return F.map_from_entries(entries)
