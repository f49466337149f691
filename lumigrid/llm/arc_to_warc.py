"""Convert legacy ARC archives to WARC.

An ARC file opens with a ``filedesc:`` record that names its version; every
record then has one header line (five fields in version 1, ten in version 2)
whose last field is the length of what follows. Each becomes a WARC record with
an identifier made from its place in the archive, an ISO timestamp, a type and
digests. Payloads seen before become ``revisit`` records without the payload.

WARC files are written and read by Spark's own sources, so any file system that
Spark reaches will do and a lost task leaves no half-written file behind.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 4000
_FIELDS = {"1": 5, "2": 10}
_SPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard name space for addresses
_ARC = "record_id string, url string, ip string, date string, mime string, http string, payload binary, payload_bytes long, digest string"
_WARC = "record_id string, record_type string, refers_to string, date string, url string, http string, payload_bytes long, digest string"


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """Records of one ARC file, without its opening ``filedesc:`` record.

    Gzip-compressed files are unpacked. A header line with another number of
    fields than the version has, or a length beyond the end, raises ValueError.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, 5
    while at < len(content):
        if content[at : at + 1] in b"\r\n":  # records are set apart by a newline
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at:end].decode("utf-8", "replace").rstrip("\r").split(" ")
        start, opening = end + 1, line[0].startswith("filedesc:")
        if end < 0 or not line[-1].isdigit() or start + int(line[-1]) > len(content) or not (opening or len(line) == fields):
            raise ValueError(f"{name}: no ARC record at byte {at}")
        body = content[start : start + int(line[-1])]
        if opening:
            fields = _FIELDS[body.split(b" ", 1)[0].decode()]
        else:
            head, gap, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
            day = line[2].ljust(14, "0")
            yield {
                "record_id": f"<urn:uuid:{uuid.uuid5(_SPACE, f'{name}#{at}')}>",
                "url": line[0],
                "ip": line[1],
                "date": f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z",
                "mime": line[3],
                "http": (head + gap).decode("latin-1"),
                "payload": payload,
                "payload_bytes": len(payload),
                "digest": hashlib.sha256(payload).hexdigest(),
            }
        at = start + len(body)


def read_arc(archives: DataFrame) -> DataFrame:
    """All records of ARC files given as rows (name, content)."""
    schema = pa.schema([(k, {"binary": pa.binary(), "long": pa.int64()}.get(t, pa.string())) for k, t in (x.split() for x in _ARC.split(", "))])

    def read(batches):
        for batch in batches:
            for name, content in zip(batch.column("name").to_pylist(), batch.column("content"), strict=True):
                yield pa.RecordBatch.from_pylist(list(arc_records(name, content.as_py() or b"")), schema)

    return archives.select("name", "content").mapInArrow(read, _ARC)


def header(http, name: str):
    """A field of an HTTP header block, or null."""
    found = F.regexp_extract(http, rf"(?im)^{re.escape(name)}:[ \t]*(.*?)[ \t]*$", 1)
    return F.when(found != "", found)


def mark_revisits(records: DataFrame, order: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``record_type`` and ``refers_to``: of equal payloads the first by ``order`` is the response.

    Payloads under ``min_bytes`` are always responses. Equal payloads may be a
    large share of all records: only their digests are grouped.
    """
    first = records.where(F.col("payload_bytes") >= min_bytes).groupBy("digest").agg(F.min(F.struct(order, "record_id")).alias("first"))
    joined = records.join(first, "digest", "left")
    again = F.col("first").isNotNull() & (F.col("first.record_id") != F.col("record_id"))
    return joined.select(
        *records.columns, F.when(again, "revisit").otherwise("response").alias("record_type"), F.when(again, F.col("first.record_id")).alias("refers_to")
    )


def write_warc(records: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write marked records as gzip-compressed WARC files below a new folder."""
    revisit = F.col("record_type") == "revisit"
    block = F.concat(F.encode("http", "iso-8859-1"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    fields = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2("block", 256)),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        "Content-Type": F.when(F.col("http") != "", "application/http; msgtype=response").otherwise(F.col("mime")),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]  # null where a record lacks the field
    head = F.concat_ws("\r\n", F.lit("WARC/1.0"), *lines, F.lit("\r\n"))
    # Every record ends in two line ends, which is how the text writer sets rows apart; bytes pass unchanged.
    rows = records.withColumn("block", block).select(F.concat(F.encode(head, "utf-8"), "block").cast("string").alias("value"))
    rows.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(folder)


def warc_records(stream) -> Iterator[dict]:
    """Records of an open WARC file, read by their declared lengths."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            fields[name.decode().lower()] = value.strip().decode("utf-8", "replace")
        block = stream.read(int(fields["content-length"]))
        head, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        revisit = fields["warc-type"] == "revisit"
        length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
        yield {
            "record_id": fields["warc-record-id"],
            "record_type": fields["warc-type"],
            "refers_to": fields.get("warc-refers-to"),
            "date": fields["warc-date"],
            "url": fields.get("warc-target-uri"),
            "http": (head + gap).decode("latin-1"),
            "payload_bytes": (int(length[1]) if length else None) if revisit else len(payload),
            "digest": fields["warc-payload-digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        }


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the WARC files in a folder. A response's size and digest come from its payload, a revisit's from its headers."""
    schema = pa.schema([(k, pa.int64() if t == "long" else pa.string()) for k, t in (x.split() for x in _WARC.split(", "))])

    def read(batches):
        for batch in batches:
            for content in batch.column("content"):
                yield pa.RecordBatch.from_pylist(list(warc_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())))), schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, _WARC)
