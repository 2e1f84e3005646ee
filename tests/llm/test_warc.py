"""Tests for reading and writing WARC files. All pages and archives are synthetic."""

from __future__ import annotations

import gzip
import re
import zlib
from base64 import b32encode
from hashlib import sha1

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from cellcohort.llm import jobs, warc, warc_files
from cellcohort.llm.tables import read_table
from cellcohort.operators import joins
from tests.llm.corpus import write_corpus
from tests.support import assert_same_rows

RECORD_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\né\0\r\n"
)
PAGES = [
    (1, "https://a.example/x?q=1#top", "<p>same</p>"),
    (9, "https://b.example/", "<p>same</p>"),
    (9, "https://b.example/", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (2, "http://c.example/a b\r\nWARC-Type: forged", None),
    (3, "", ""),
    (4, "no scheme é", RECORD_LIKE_PAYLOAD),
    (4, "http://d.example", "x" * (17 << 20)),
]


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def make_warc_record(
    record_type: str, record_id: str, block: bytes, *extra_headers: str
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n <{record_id}>",
        *extra_headers,
    ]
    if record_type != "metadata":
        lines.append("Content-Type: application/http; msgtype=any")
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_pages_round_trip_with_duplicates_as_revisits_of_last_page(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    original_ids = [9, None, 9, 9, 3, None, None, None]
    expected = []
    for (page_id, _, html), original_id in zip(PAGES, original_ids, strict=True):
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (page_id, len(payload), digest(payload), record_type, original_id)
        )
    actual = jobs.warc_round_trip(spark, write_corpus(tmp_path, "pages", PAGES))
    assert_same_rows(actual.drop("request_line"), expected)


def test_each_record_is_a_separate_gzip_member_with_valid_framing(spark, tmp_path):
    pages = read_table(spark, write_corpus(tmp_path, "pages", PAGES[:-1]), "pages")
    warc.write_pages(pages, str(tmp_path / "out"), captures_per_file=2)
    archives = list((tmp_path / "out").glob("[!._]*"))
    record_ids = set()
    assert len(archives) == 4 and all(
        path.name.endswith(".warc.gz") for path in archives
    )
    for data in (path.read_bytes() for path in archives):
        while data:
            decompressor = zlib.decompressobj(warc_files.GZIP_FORMAT)
            header, _, block = decompressor.decompress(data).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (
                decompressor.eof and version == "WARC/1.1" and len(fields) == len(lines)
            )
            assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            assert re.fullmatch(r"<urn:uuid:[-0-9a-f]{36}>", fields["WARC-Record-ID"])
            record_ids.add(fields["WARC-Record-ID"])
            data = decompressor.unused_data
    assert len(record_ids) == 3 * len(PAGES[:-1])


def test_assembles_captures_across_files_regardless_of_link_direction(spark, tmp_path):
    body = b"\xff\x00not text"
    plain_records = [
        make_warc_record("warcinfo", "info", b""),
        make_warc_record("request", "q1", b"POST /1 HTTP/1.1\r\n\r\nform"),
        make_warc_record("metadata", "m1", b"via request", "WARC-Concurrent-To: <q1>"),
        make_warc_record(
            "metadata",
            "m2",
            b"both",
            "WARC-Concurrent-To: <r1>",
            "WARC-Concurrent-To: <r2>",
        ),
        make_warc_record(
            "revisit", "r2", b"HTTP/1.1 304 Same\r\n\r\n", "WARC-Refers-To: <r1>"
        ),
        make_warc_record(
            "request", "stray", b"GET / HTTP/1.1", "WARC-Concurrent-To: <absent>"
        ),
    ]
    gzip_records = [
        make_warc_record(
            "response", "r1", b"HTTP/1.1 200 OK\n\n" + body, "WARC-Concurrent-To: <q1>"
        ),
        make_warc_record(
            "request", "q2", b"GET /2 HTTP/1.1\r\n\r\n", "WARC-Concurrent-To: <r2>"
        ),
        make_warc_record("revisit", "r3", b"", "WARC-Refers-To: <absent>"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures = warc.assemble_captures(
        warc_files.read_records(spark, str(tmp_path))
    ).selectExpr(
        "record_id",
        "request.record_id AS request",
        "metadata.content",
        "payload",
        "original.record_id AS original",
    )
    assert_same_rows(
        captures,
        [
            ("<r1>", "<q1>", ["via request", "both"], body, None),
            ("<r2>", "<q2>", ["both"], body, "<r1>"),
            ("<r3>", None, [], None, None),
        ],
    )


def test_shared_concurrent_to_id_does_not_cross_join_records(spark, tmp_path):
    crawl_link = "WARC-Concurrent-To: <crawl>"
    records = [make_warc_record("metadata", "crawl", b"crawl")]
    for n in range(50):
        response_link = f"WARC-Concurrent-To: <r{n}>"
        records.append(
            make_warc_record(
                "response", f"r{n}", b"HTTP/1.1 200 OK\r\n\r\n", crawl_link
            )
        )
        records.append(
            make_warc_record("metadata", f"m{n}", b"%d" % n, crawl_link, response_link)
        )
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    captures = warc.assemble_captures(warc_files.read_records(spark, str(tmp_path)))
    expected = [(f"<r{n}>", ["crawl", str(n)]) for n in range(50)]
    assert_same_rows(captures.select("record_id", "metadata.content"), expected)


@pytest.mark.parametrize("wrap", [bytes, gzip.compress])
def test_truncated_archive_raises_error_with_filename(spark, tmp_path, wrap):
    (tmp_path / "cut.warc").write_bytes(
        wrap(make_warc_record("response", "r", bytes(range(200))))[:-20]
    )
    with pytest.raises(PythonException, match="cut.warc is not a whole WARC file"):
        warc_files.read_records(spark, str(tmp_path)).collect()


def test_gzipped_archive_is_streamed_to_python_one_record_at_a_time(spark, tmp_path):
    bodies = [b"WARC/1.WARC/1." + bytes([n]) * 9000 + b"WARC/1." for n in range(256)]
    records = [
        make_warc_record("metadata", f"m{n}", body) for n, body in enumerate(bodies)
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records[:200])))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[200:])))
    chunks = warc_files.read_archive_chunks(spark, str(tmp_path))
    assert chunks.selectExpr("max(length(content))").first()[0] < len(records[0])
    actual = warc_files.read_records(spark, str(tmp_path)).collect()
    assert sorted(row.payload for row in actual) == bodies


def test_truncated_streamed_archive_raises_error_with_filename(spark, tmp_path):
    member = gzip.compress(make_warc_record("response", "r", bytes(range(200))))
    (tmp_path / "cut.warc.gz").write_bytes(member + member[:-20])
    with pytest.raises(Py4JJavaError, match="cut.warc.gz"):
        warc_files.read_records(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert jobs.warc_round_trip(spark, empty_corpus).collect() == []
