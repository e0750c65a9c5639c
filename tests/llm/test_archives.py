"""ARC archives converted to WARC files and read back."""

from __future__ import annotations

import gzip

import pytest

from lotledger.llm import archives


def arc(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    """A made-up ARC file of (url, date, content)."""
    fields = "URL IP-address Archive-date Content-type"
    extra = " Result-code Checksum Location Offset Filename" if version == 2 else ""
    head = f"{version} 0 test\n{fields}{extra} Archive-length\n".encode()
    more = " 200 - - 0 made.arc" if version == 2 else ""
    rows = [("filedesc://made.arc", "20200101000000", head), *records]
    return b"".join(
        f"{url} 1.2.3.4 {date} text/html{more if i else ''} {len(content)}\n".encode() + content + b"\n"
        for i, (url, date, content) in enumerate(rows)
    )


def response(payload: bytes, sequence: int | None = None) -> bytes:
    number = b"" if sequence is None else b"X-Crawl-Sequence: %d\r\n" % sequence
    return b"HTTP/1.1 200 OK\r\n" + number + b"\r\n" + payload


def test_both_versions_round_trip(spark, tmp_path):
    hard = b"WARC/1.0\r\n\r\n\x00\xff\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\n"
    first = arc(1, [("http://a/", "20200101000001", response(b"same", 1)), ("http://b/", "20200101000002", response(hard))])
    second = arc(2, [("http://c/", "20200101000003", response(b"same", 2)), ("dns:x", "20200101000004", b"10.0.0.1\n")])
    second += arc(2, [])[:0]
    rows = [("1.arc", bytearray(first)), ("2.arc.gz", bytearray(gzip.compress(second))), ("empty", bytearray())]
    files = spark.createDataFrame(rows, "path string, content binary")
    archives.write_warc(archives.captures(files), f"{tmp_path}/out")
    found = {r.uri: r for r in archives.read_warc(spark, f"{tmp_path}/out").collect()}
    assert {uri: (r.record_type, bytes(r.payload)) for uri, r in found.items()} == {
        "http://a/": ("revisit", b""),
        "http://b/": ("response", hard),
        "http://c/": ("response", b"same"),
        "dns:x": ("resource", b"10.0.0.1\n"),
    }
    assert found["http://a/"].refers_to == found["http://c/"].record_id
    assert found["http://a/"].payload_digest == found["http://c/"].payload_digest == archives.sha1_digest(b"same")
    assert found["http://b/"].date == "2020-01-01T00:00:02Z"


def test_a_damaged_header_names_the_archive():
    with pytest.raises(ValueError, match="bad.arc"):
        list(archives.arc_records(b"no header here\n", "bad.arc"))


def test_damage_is_set_aside_and_the_rest_converted(spark, tmp_path):
    good = arc(1, [("http://a/", "20200101000001", response(b"one"))])
    # Made-up damage: a record cut short, a header line that is none, half a gzip file, a date that is none.
    damaged = {
        "cut": arc(1, [("http://b/", "20200101000001", response(b"two")), ("http://c/", "20200101000002", response(b"three"))])[:-4],
        "header": good + b"no header here",
        "zip": gzip.compress(good)[:-20],
        "date": arc(1, [("http://d/", "2020", response(b"four"))]),
    }
    rows = [("good", bytearray(good)), *((name, bytearray(content)) for name, content in damaged.items()), ("none", None)]
    found = archives.captures(spark.createDataFrame(rows, "path string, content binary"))
    errors = [r.error for r in found.where("error is not null").collect()]
    assert sorted(e.split(":")[0] for e in errors) == sorted(damaged)
    archives.write_warc(found, f"{tmp_path}/out")
    records = archives.read_warc(spark, f"{tmp_path}/out").collect()
    assert sorted((r.uri, r.record_type) for r in records) == [
        ("http://a/", "response"), ("http://a/", "revisit"), ("http://b/", "response")
    ]
    assert len({r.record_id for r in records}) == 3


def test_no_archives_and_further_columns(spark, tmp_path):
    files = spark.createDataFrame([], "path string, content binary, record_id long, error string")
    archives.write_warc(archives.captures(files), f"{tmp_path}/out")
    assert archives.read_warc(spark, f"{tmp_path}/out").count() == 0
