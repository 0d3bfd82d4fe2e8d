"""Tests for lossless WARC round trips and for parsing hand-written records with simulated corruption."""

import gzip
import random

import pytest

from fairskies.llm.queries import warc_round_trip
from fairskies.llm.queries_sql import ARCHIVED_PAGES_SQL
from fairskies.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from fairskies.llm.warc_format import MalformedRecordError, extract_response_payload
from tests.builders import frame
from tests.comparing import assert_tables_equal, run_sql, values
from tests.llm.corpora import generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"


def build_warc_record(
    record_type: str, record_id: str, block: bytes, *headers: str
) -> bytes:
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def segment(
    origin_id: str, number: int, block: bytes, total_length: int | None = None
) -> bytes:
    headers = [
        f"WARC-Segment-Number: {number}",
        *([f"WARC-Segment-Total-Length: {total_length}"] if total_length else []),
    ]
    if number == 1:
        return build_warc_record("response", origin_id, block, *headers)
    return build_warc_record(
        "continuation",
        f"{origin_id}-{number}",
        block,
        f"WARC-Segment-Origin-ID: {origin_id}",
        *headers,
    )


def test_pages_round_trip_with_segments_chunks_and_revisits(spark, tmp_path):
    long_text = generate_text(random.Random(1), 3000)
    warc_like_text = "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 4
    html_by_id = {
        5: long_text,
        -(2**63): long_text,
        7: "é" * 50,
        8: "é" * 50,
        9: "x" * 99,
        10: "x" * 99,
        11: None,
        12: warc_like_text,
    }
    rows = [
        (page_id, "http://pages.example/a b\r\n", html)
        for page_id, html in html_by_id.items()
    ]
    archive_dir = str(tmp_path / "my archives 100%")
    write_archives(
        frame(spark, rows, PAGES_SCHEMA),
        archive_dir,
        ArchiveLayout(segment_bytes=97, chunk_bytes=33),
    )

    captures_df = resolve_revisits(read_archives(spark, archive_dir))
    original_ids = {5: -(2**63), 8: 7}
    assert values(captures_df, "page_id", "payload", "original_page_id", "fault") == [
        (page_id, (html or "").encode(), original_ids.get(page_id), None)
        for page_id, html in sorted(html_by_id.items())
    ]
    assert set(values(captures_df, "url")) == {("http://pages.example/a%20b%0D%0A",)}
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert archive_bytes.count(b"WARC-Type: continuation") > len(long_text) // 97
    with pytest.raises(FileExistsError):
        write_archives(frame(spark, rows, PAGES_SCHEMA), archive_dir)


def test_reassembles_segments_across_files_and_reports_each_fault_type(spark, tmp_path):
    block = (
        CHUNKED_RESPONSE_HEADER
        + b"5;note=1\r\nhello\r\nA\r\n, segments\r\n0\r\nExpires: never\r\n\r\n"
    )
    first = block[:20]
    second = block[20:65]
    third = block[65:]
    total_length = len(block)
    uncompressed_records = [
        build_warc_record("warcinfo", "about", b"software: none"),
        segment("whole", 3, third, total_length),
        b"stray bytes\r\n",
        *(
            segment(record_id, 1, first)
            for record_id in ("gap", "no end", "length", "twice")
        ),
        segment("gap", 3, third, total_length),
        segment("no start", 2, second + third, total_length),
        segment("length", 2, second + third, total_length + 1),
        segment("twice", 2, second + third, total_length),
        segment("twice", 2, third + second, total_length),
        build_warc_record("response", "chunks", block[:70]),
        build_warc_record(
            "response", "digest", block, "WARC-Payload-Digest: sha1:AAAA"
        ),
        build_warc_record("response", "protocol", b"20240101 A 192.0.2.1"),
        build_warc_record("response", "short", block)[:-20],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(uncompressed_records))
    gzip_members = [
        segment("whole", 2, second),
        segment("whole", 1, first),
        segment("whole", 2, second),
    ]
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_members))
        + gzip.compress(uncompressed_records[0])[:15]
    )

    assert values(
        read_archives(spark, str(tmp_path)), "record_id", "fault", "payload"
    ) == [
        (None, "bad_gzip", None),
        ("chunks", "bad_chunking", None),
        ("digest", "wrong_digest", None),
        ("gap", "missing_segment", None),
        ("length", "wrong_total_length", None),
        ("no end", "missing_segment", None),
        ("no start", "missing_segment", None),
        ("protocol", "bad_http", None),
        ("short", "cut_off", None),
        ("twice", "conflicting_segments", None),
        ("whole", None, b"hello, segments"),
    ]


@pytest.mark.parametrize(
    "body",
    [b"", b"3\r\nabcd\r\n0\r\n\r\n", b"-3\r\nabc\r\n0\r\n\r\n", b"F" * 30 + b"\r\nabc"],
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(MalformedRecordError, match="bad_chunking"):
        extract_response_payload(CHUNKED_RESPONSE_HEADER + body)


def test_round_trip_with_duplicate_pages_matches_reference_sql(
    spark, sample_dir, tmp_path
):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    duplicates_df = pages_df.selectExpr(
        "page_id + 100000", "url", "if(page_id % 2 = 0, html, left(html, 20))"
    )
    pages_df.union(duplicates_df).write.parquet(str(tmp_path / "pages.parquet"))
    assert_tables_equal(
        warc_round_trip(spark, str(tmp_path)),
        run_sql(ARCHIVED_PAGES_SQL, str(tmp_path), ["pages"]),
    )
