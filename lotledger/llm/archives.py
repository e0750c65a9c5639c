"""Converting ARC web archives, the predecessor of WARC, to WARC.

An ARC file starts with a ``filedesc:`` record whose body names the version
and the fields of the header lines: version 1 has URL, IP address, date, type
and length; version 2 adds result code, checksum, location, offset and file
name before the length. Each record is one such line, then as many bytes as
it declares: the HTTP response, headers first.

The converter parses the records and makes up what WARC asks for and ARC
lacks: record ids (from the record's content and place), ISO timestamps, record types,
and SHA-1 digests of the payload. Of captures with the same payload the
latest keeps it; the others become ``revisit`` records that refer to it. At
the same second, the one with the largest sequence number (below) is the latest.

Archives are written and read by Spark alone, so they can lie in any store
that it reaches. A file is one gzip stream of records.

A damaged archive does not stop the others. The records before the damage are
converted, and a row without a record id, whose ``error`` names the archive and
the place, stands for the rest; writing leaves such rows out. An archive without
content has no records. A capture that is stored twice is two records, of which
one revisits the other.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.sources.workspace import shared_root

#: An HTTP response header with which a crawler may number its captures.
SEQUENCE_HEADER = b"x-crawl-sequence"

RECORD_END = b"\r\n\r\n"
#: Most records in one WARC file; a task reads whole files.
RECORDS_PER_FILE = 2000
#: Bytes of records after which a task hands them on.
BATCH_BYTES = 8 << 20

_CAPTURE = pa.schema(
    [
        ("record_id", pa.string()),
        ("uri", pa.string()),
        ("ip", pa.string()),
        ("date", pa.string()),
        ("sequence", pa.int64()),
        ("http", pa.binary()),
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
        ("error", pa.string()),
    ]
)
CAPTURE_COLUMNS = (
    "record_id string, uri string, ip string, date string, sequence bigint,"
    " http binary, payload binary, payload_digest string, error string"
)
RECORD_COLUMNS = (
    "record_id string, record_type string, uri string, date string, refers_to string,"
    " payload_digest string, sequence bigint, payload binary"
)


def sha1_digest(payload: bytes) -> str:
    """The digest that WARC files state: upper-case base32 of SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's head, with its closing blank line, and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, end, payload = block.partition(RECORD_END)
    return head + end, payload


def _batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows, each with a ``payload``, in batches of bounded size."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += len(row.get("payload") or b"") + 500
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_pylist(waiting, schema)


def _sequence(head: bytes) -> int | None:
    for line in head.split(b"\r\n"):
        name, _, value = line.partition(b":")
        if name.lower() == SEQUENCE_HEADER:
            return int(value) if value.strip().isdigit() else None
    return None


def arc_records(archive: bytes, name: str = "archive") -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and content of each record after the file's own; damage raises a ``ValueError`` that names its place."""
    data = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
    at, fields = 0, ["url", "ip-address", "archive-date", "content-type", "archive-length"]
    while at < len(data):
        if data[at : at + 1] == b"\n":  # records end with a line feed that their length leaves out
            at += 1
            continue
        end = data.find(b"\n", at)
        values = data[at : max(end, at)].decode("utf-8", "replace").split(" ")
        first = at == 0 and values[0].startswith("filedesc:")
        if (not first and len(values) != len(fields)) or not values[-1].isdigit():
            raise ValueError(f"{name}: no ARC header line at byte {at}")
        content = data[end + 1 : end + 1 + int(values[-1])]
        if len(content) < int(values[-1]):
            raise ValueError(f"{name}: record at byte {at} is cut off")
        at = end + 1 + len(content)
        if first:
            fields = content.decode("utf-8").split("\n")[1].lower().split(" ")
        else:
            yield dict(zip(fields, values, strict=True)), content


def _arc_captures(path: str, archive: bytes) -> Iterator[dict]:
    try:
        for number, (fields, block) in enumerate(arc_records(archive, path)):
            head, payload = _http_parts(block)
            at = datetime.strptime(fields["archive-date"], "%Y%m%d%H%M%S")
            key = hashlib.sha1(f"{path} {number} {fields['url']} {fields['archive-date']} ".encode() + block).digest()
            yield {
                "record_id": f"<urn:uuid:{uuid.UUID(bytes=key[:16])}>",
                "uri": fields["url"],
                "ip": fields["ip-address"],
                "date": at.strftime("%Y-%m-%dT%H:%M:%SZ"),
                "sequence": _sequence(head),
                "http": head,
                "payload": payload,
                "payload_digest": sha1_digest(payload),
            }
    except (ValueError, LookupError, EOFError, OSError, zlib.error) as damage:
        yield {"error": str(damage) if path in str(damage) else f"{path}: {damage}"}


def captures(archives: DataFrame) -> DataFrame:
    """Each record of ARC files, given as rows (``path``, ``content``) as Spark's ``binaryFile`` source reads them."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                yield from _batched(_arc_captures(path.as_py() or "archive", content.as_py() or b""), _CAPTURE)

    return archives.select("path", "content").mapInArrow(parsed, CAPTURE_COLUMNS)


def write_warc(found: DataFrame, folder: str, smallest_revisit: int = 0) -> None:
    """Write captures as gzipped WARC files to a new ``folder``.

    Of equal payloads of at least ``smallest_revisit`` bytes one is written;
    smaller ones are all written.
    """
    shared_root(found.sparkSession)
    found = found.where("error is null")
    latest = (
        found.where(F.octet_length("payload") >= smallest_revisit)
        .groupBy("payload_digest")
        .agg(F.count("*").alias("copies"), F.max(F.struct("date", "sequence", "record_id", "uri")).alias("kept"))
        .where("copies > 1")
        .select("payload_digest", "kept")
        .checkpoint()
    )
    revisits = (F.octet_length("payload") >= smallest_revisit) & (F.col("record_id") != F.col("kept.record_id"))
    joined = found.join(latest, "payload_digest", "left").withColumn("revisit", F.coalesce(revisits, F.lit(False)))
    http = F.octet_length("http") > 0
    block = F.concat("http", F.when(F.col("revisit"), F.lit(b"")).otherwise(F.col("payload")))
    kind = F.when(F.col("revisit"), "revisit").when(http, "response").otherwise("resource")
    lines = [
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "uri"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: "), "kept.record_id")),
        F.when(F.col("revisit"), F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.when(http, F.lit("Content-Type: application/http; msgtype=response")),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    record = F.concat(F.concat_ws("\r\n", *lines).cast("binary"), F.lit(RECORD_END), block)
    # The text writer puts out each value's bytes as they are, and the record's end after it.
    (
        joined.select(record.cast("string").alias("value"))
        .write.option("lineSep", RECORD_END.decode())
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(folder)
    )


def warc_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields, names in lower case, and the block of each record."""
    data, at = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive, 0
    while at < len(data):
        end = data.index(RECORD_END, at)
        _, *lines = data[at:end].decode("utf-8").split("\r\n")
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        start = end + len(RECORD_END)
        at = start + int(fields["content-length"])
        yield fields, data[start:at]
        at += len(RECORD_END)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the WARC files in a folder; a revisit's payload is empty."""
    schema = pa.schema(
        [(n, pa.string()) for n in ("record_id", "record_type", "uri", "date", "refers_to", "payload_digest")]
        + [("sequence", pa.int64()), ("payload", pa.binary())]
    )

    def rows(archive: bytes) -> Iterator[dict]:
        for fields, block in warc_records(archive):
            head, payload = _http_parts(block)
            yield {
                "record_id": fields["warc-record-id"],
                "record_type": fields["warc-type"],
                "uri": fields["warc-target-uri"],
                "date": fields["warc-date"],
                "refers_to": fields.get("warc-refers-to"),
                "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
                "sequence": _sequence(head),
                "payload": payload,
            }

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from _batched(rows(content.as_py()), schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(parsed, RECORD_COLUMNS)
