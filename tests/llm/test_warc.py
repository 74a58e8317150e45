"""Tests for writing, reading and deduplicating WARC archives."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from tallyhouse.llm.revisits import (
    deduplicate_archives,
    deduplicate_responses,
    resolve_headers,
    resolve_payloads,
)
from tallyhouse.llm.warc import read_archives, build_response_records, write_archives
from tests.llm.corpora import collect_row_counts, table, with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
DATE = "2025-07-01T00:00:00Z"
# A payload that mimics a WARC record boundary.
EDGE_CASE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
ROWS = [
    *[
        (7, "http://a.example/", EDGE_CASE_PAYLOAD),
        (3, None, EDGE_CASE_PAYLOAD),
        (None, "http://b.example/", EDGE_CASE_PAYLOAD),
    ],
    *[
        (10, "u", "é" * 50),
        (10, "u", "é" * 50),
        (11, "u", "x" * 99),
        (12, "u", "x" * 99),
    ],
    *[
        (13, "u\r\nWARC-Type: revisit", None),
        (14, "u", ""),
        (15, "u", "y" * 17_000_000),
    ],
]


def round_trip_archives(spark, output_dir, rows, min_bytes=100):
    responses = build_response_records(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)), DATE
    )
    write_archives(deduplicate_responses(responses, min_bytes), str(output_dir))
    return read_archives(spark, str(output_dir))


def assert_payloads_match_rows(records):
    revisits = [(7, "revisit", 3), (None, "revisit", 3), (10, "revisit", 10)]
    responses = [(page_id, "response", None) for page_id in (3, 10, 11, 12, 13, 14, 15)]
    headers = resolve_headers(records)
    assert collect_row_counts(
        headers, "page_id", "record_type", "refers_to"
    ) == Counter(revisits + responses)

    payloads = [(page_id, (html or "").encode()) for page_id, _, html in ROWS]
    metadata = [
        (page_id, len(payload), hashlib.sha256(payload).hexdigest())
        for page_id, payload in payloads
    ]
    assert collect_row_counts(
        headers, "page_id", "payload_bytes", "payload_digest"
    ) == Counter(metadata)
    assert collect_row_counts(
        resolve_payloads(records), "page_id", "payload"
    ) == Counter(payloads)


def test_round_trip_preserves_pages_and_deduplicates_large_payloads(spark, tmp_path):
    records = round_trip_archives(spark, tmp_path / "out", ROWS)
    assert_payloads_match_rows(records)
    records_by_id = {row.record_id: row for row in records.collect()}
    assert len(records_by_id) == len(ROWS)
    for revisit in (
        row for row in records_by_id.values() if row.record_type == "revisit"
    ):
        original = records_by_id[revisit.refers_to_id]
        assert (revisit.payload, revisit.payload_digest) == (
            b"",
            original.payload_digest,
        )
        assert (revisit.refers_to_url, revisit.refers_to_date) == (original.url, DATE)


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    round_trip_archives(spark, tmp_path / "out", ROWS[:-1])
    records = []
    for file in (tmp_path / "out").glob("part-*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            records.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(records) == len(ROWS) - 1
    for record in records:
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))


@pytest.mark.parametrize("min_bytes", [0, 10**9])
def test_existing_archives_are_rewritten_with_new_record_ids(
    spark, tmp_path, min_bytes
):
    before = round_trip_archives(spark, tmp_path / "in", ROWS, min_bytes)
    deduplicate_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    after = read_archives(spark, str(tmp_path / "out"))
    assert_payloads_match_rows(after)
    assert not collect_row_counts(before, "record_id") & collect_row_counts(
        after, "record_id"
    )


def test_reads_uncompressed_third_party_archive_with_unresolved_revisit(
    spark, tmp_path
):
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 4\r\n\r\ninfo\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha256:ab\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
    )
    headers = resolve_headers(read_archives(spark, str(tmp_path)))
    assert collect_row_counts(
        headers, "payload_digest", "payload_bytes", "refers_to"
    ) == {("ab", None, None): 1}


def test_sha1_revisits_are_resolved_or_keep_original_digest(spark, tmp_path):
    def sha1_digest(payload):
        return (
            f"sha1:{base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()}"
        )

    def format_record(page_id, record_type, payload):
        block = payload if record_type == "response" else ""
        return (
            f"WARC/1.0\r\nWARC-Type: {record_type}\r\nPage-ID: {page_id}\r\n"
            f"WARC-Payload-Digest: {sha1_digest(payload)}\r\n"
            f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
        )

    page = "x" * 100
    source = tmp_path / "in"
    target = tmp_path / "out"
    source.mkdir()
    records = [
        (1, "response", page),
        (2, "revisit", page),
        (3, "revisit", "kept elsewhere"),
    ]
    (source / "crawl.warc").write_bytes(
        "".join(format_record(*record) for record in records).encode()
    )
    deduplicate_archives(spark, str(source), str(target))

    digest = hashlib.sha256(page.encode()).hexdigest()
    expected = Counter(
        [(1, digest, None), (2, digest, 1), (3, sha1_digest("kept elsewhere"), None)]
    )
    for archive_dir in (source, target):
        headers = resolve_headers(read_archives(spark, str(archive_dir)))
        assert (
            collect_row_counts(headers, "page_id", "payload_digest", "refers_to")
            == expected
        )


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    # The record is intentionally truncated.
    record = b"WARC/1.1\r\nContent-Length: 9\r\n\r\nab"
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record))
    with pytest.raises(PythonException, match="cut.warc.gz is not a whole"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        resolve_headers(round_trip_archives(spark, tmp_path / "out", [])).collect()
        == []
    )
