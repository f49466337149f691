"""File jobs on small instrument files built here (all made up for the test)."""

import datetime

import pytest
from pyspark.sql import functions as F

from lumigrid.plans import file_jobs

G1 = (
    "Instrument,demo\nUnit,nit\nName, Y, x, y\n"
    "1,480,0.310,0.325\n2,490,0.312,0.327\n3,485,0.314,0.330\n"
    "4,495,0.311,0.328\n5,500,0.3127,0.3290\n6,492,0.315,0.331\n"
    "7,470,0.309,0.324\n8,488,0.313,0.329\n9,475,0.318,0.335\n"
)


def grid_file(n, name=lambda i: str(i + 1), x=lambda i: "0.31", header="Name,Y,x,y", extra=""):
    lines = [header] + [f"{name(i)},{480 + i % 7},{x(i)},0.33{extra}" for i in range(n)]
    return "\n".join(lines) + "\n"


T0 = datetime.datetime(2026, 9, 1, 12, 0, 0)

FILES = {
    "g1.csv": G1.encode(),
    "reordered.csv": "x,y,Y,Name\n0.31,0.33,480,1\n0.32,0.34,490,2\n".encode(),
    "preamble_then_reordered.csv": "a,b,c,d\nx,y,Y,Name\n0.31,0.33,480,1\n".encode(),
    "name_of_operator.csv": "Name of operator,a,b,c\nName,Y,x,y\n1,480,0.31,0.33\n".encode(),
    "bom_crlf.csv": b"\xef\xbb\xbfName,Y,x,y\r\n1,480,0.31,0.33\r\n2,490,0.32,0.34\r\n",
    "blank_and_commas.csv": "Name,Y,x,y\n1,480,0.31,0.33\n\n,,,\n3,485,0.31,0.33\n".encode(),
    "quoted_extra.csv": 'Name,Y,x,y,Remark\n1,480,0.31,0.33,"ok, 4"\n2,481,0.31,0.33,\n'.encode(),
    "bad_utf8.csv": b"Name,Y,x,y\n1,480,0.31,0.33\n2,4\xff0,0.31,0.33\n",
    "no_small_y.csv": "Name,Y,x\n1,480,0.31\n".encode(),
    "header_only.csv": "Pre,1\nName,Y,x,y\n".encode(),
    "p_names.csv": grid_file(9, name=lambda i: f"P{i + 1}").encode(),
    "backwards.csv": grid_file(27, name=lambda i: str(27 - i)).encode(),
    "serpentine.csv": grid_file(27, name=lambda i: str((i // 9) * 9 + (i % 9 if (i // 9) % 2 == 0 else 8 - i % 9) + 1)).encode(),
    "too_wide.csv": "Name,Y,x,y\n1,480,0.31,0.33\n2,481,0.31,0.33,9\n".encode(),
    "empty.csv": b"",
    "zero_denominator.csv": grid_file(18, x=lambda i: "4.5" if i == 3 else "0.31").replace("4.5,0.33", "4.5,0.5").encode(),
    "centre_without_x.csv": grid_file(135, x=lambda i: "" if i == 67 else "0.31").encode(),
    "unbalanced.csv": 'Name,Y,x,y\n1,480,0.31,0.33\n2,481,0.31,"0.33\n'.encode(),
}

EXPECTED_ERRORS = {
    "preamble_then_reordered.csv": "missing_columns",
    "name_of_operator.csv": "missing_columns",
    "bad_utf8.csv": "unreadable",
    "no_small_y.csv": "missing_columns",
    "header_only.csv": "no_rows",
    "p_names.csv": "non_numeric",
    "backwards.csv": "unsorted_knots",
    "too_wide.csv": "unreadable",
    "empty.csv": "unreadable",
    "zero_denominator.csv": "non_finite_profile",
    "centre_without_x.csv": "non_finite_profile",
    "unbalanced.csv": "unreadable",
    # Its all-empty line leaves one grid column without any luminance.
    "blank_and_commas.csv": "non_finite_profile",
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("files"))
    rows = [(f"up/{name}", T0, len(content), bytearray(content)) for name, content in FILES.items()]
    # An older failing version of g1.csv and an exact repeat of the current one.
    rows.append(("up/g1.csv", T0 - datetime.timedelta(days=1), 3, bytearray(b"bad")))
    rows.append((f"up/g1.csv", T0, len(G1), bytearray(G1.encode())))
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    df.coalesce(1).write.parquet(f"{folder}/panel_files.parquet")
    return folder


def test_headers(spark, root):
    h = {r.path: r for r in file_jobs.detect_headers(spark, root).collect()}
    assert h["up/g1.csv"].header_idx == 2 and h["up/g1.csv"].columns == ["Name", "Y", "x", "y"]
    assert h["up/reordered.csv"].columns == ["x", "y", "Y", "Name"]
    assert h["up/preamble_then_reordered.csv"].header_idx == 0
    assert h["up/name_of_operator.csv"].columns == ["Name of operator", "a", "b", "c"]
    assert h["up/empty.csv"].header_idx == 0 and h["up/empty.csv"].columns == []
    assert h["up/bom_crlf.csv"].columns == ["Name", "Y", "x", "y"]
    assert len([p for p in h if p == "up/g1.csv"]) == 1


def test_required_columns(spark, root):
    r = {x.path: x for x in file_jobs.check_required_columns(spark, root).collect()}
    assert r["up/g1.csv"].ok and r["up/g1.csv"].missing == []
    assert r["up/no_small_y.csv"].missing == ["y"]
    assert r["up/empty.csv"].missing == ["Name", "Y", "x", "y"]
    assert r["up/preamble_then_reordered.csv"].missing == ["Name", "Y", "x", "y"]


def test_errors_and_status(spark, root):
    got = {r.panel_id[3:]: r.error for r in file_jobs.panel_errors(spark, root).collect()}
    assert got == EXPECTED_ERRORS
    s = file_jobs.batch_status(spark, root).collect()[0]
    assert (s.n_loaded, s.n_failed, s.ok) == (len(FILES) - len(EXPECTED_ERRORS), len(EXPECTED_ERRORS), False)


def test_scan_values(spark, root):
    pts = file_jobs.scan_measurements(spark, root)
    g1 = pts.where(F.col("panel_id") == "up/g1.csv").orderBy("pos").collect()
    assert [r.name for r in g1] == [float(i) for i in range(1, 10)]
    assert g1[4].lum == 500.0 and g1[4].cie_x == 0.3127 and g1[4].cie_y == 0.329
    blank = pts.where(F.col("panel_id") == "up/blank_and_commas.csv").orderBy("pos").collect()
    assert [r.pos for r in blank] == [0, 1, 2]
    assert blank[1].name is None and blank[1].lum is None
    q = pts.where(F.col("panel_id") == "up/quoted_extra.csv").orderBy("pos").collect()
    assert q[0].extra == {"Remark": "ok, 4"} and q[1].extra == {"Remark": ""}
    r = pts.where(F.col("panel_id") == "up/reordered.csv").orderBy("pos").collect()
    assert (r[1].name, r[1].lum, r[1].cie_x, r[1].cie_y) == (2.0, 490.0, 0.32, 0.34)
    # Non-numeric text reads as null in the scan; files that fail to decode are left out.
    p = pts.where(F.col("panel_id") == "up/p_names.csv").collect()
    assert len(p) == 9 and all(x.name is None for x in p)
    assert pts.where(F.col("panel_id") == "up/bad_utf8.csv").count() == 0
    assert pts.where(F.col("panel_id") == "up/too_wide.csv").count() == 0


def test_ingest_keeps_only_passing_files(spark, root, tmp_path):
    pts = file_jobs.ingest_measurement_files(spark, root, str(tmp_path / "out"))
    ids = {r.panel_id[3:] for r in pts.select("panel_id").distinct().collect()}
    assert ids == set(FILES) - set(EXPECTED_ERRORS)
    assert pts.where(F.col("panel_id") == "up/g1.csv").count() == 9
    q = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert q.count() == len(EXPECTED_ERRORS)
