"""Tests for WARC archiving: exact round trips, revisits, integrity checks and edge cases."""

import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from lendscope.llm import queries, warc
from lendscope.llm.statements import ARCHIVED_PAGES_SQL
from lendscope.llm.tables import PAGES
from tests.comparison import assert_same_rows, sorted_rows, run_sql
from tests.llm.corpus import with_clashing_columns

# Synthetic pages, including one whose payload looks like a WARC record.
_FORGED_RECORD = (
    "a\r\n\r\nWARC/1.1\r\nWARC-Refers-To-Page-ID: 5\r\nContent-Length: 0\r\n\r\n\r\n"
)
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "é" * 500),
    (9, "http://b.example/\r\nWARC-Type: revisit", "é" * 500),
    (9, "http://b.example/\r\nWARC-Type: revisit", "é" * 500),
    (None, None, "é" * 500),
    (2, "http://c.example/", "x" * 999),
    (3, "", "x" * 999),
    (4, "http://d.example/", None),
    (5, "http://e.example/", ""),
    (6, "http://f.example/", _FORGED_RECORD),
    (7, "http://g.example/", "long\0\r" * 800_000),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    warc.archive_pages(
        with_clashing_columns(spark.createDataFrame(EDGE_CASE_PAGES, PAGES.ddl)),
        archive_dir,
    )
    return archive_dir


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_records_match_reference_sql(spark, tmp_path, pages):
    spark.createDataFrame(pages, PAGES.ddl).write.parquet(f"{tmp_path}/pages.parquet")
    expected = run_sql(ARCHIVED_PAGES_SQL, tmp_path)
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_digests_and_revisits_match_reference_implementation(spark, tmp_path):
    spark.createDataFrame(EDGE_CASE_PAGES, PAGES.ddl).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = []
    for page_id, _, html in EDGE_CASE_PAGES:
        payload = (html or "").encode()
        canonical_id = max(
            other_id or 0
            for other_id, _, other_html in EDGE_CASE_PAGES
            if other_html == html
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    actual = sorted_rows(queries.archived_pages(spark, str(tmp_path)))
    assert actual == sorted(expected, key=lambda row: row[0] or 0)


def test_sample_pages_match_reference_sql(spark, tiny_data):
    assert_same_rows(
        queries.archived_pages(spark, tiny_data), run_sql(ARCHIVED_PAGES_SQL, tiny_data)
    )


def test_payloads_are_deduplicated_by_digest(archive):
    stored_digests = pq.read_table(f"{archive}/payloads")["digest"].to_pylist()
    payloads = {(html or "").encode() for _, _, html in EDGE_CASE_PAGES}
    assert sorted(stored_digests) == sorted(
        hashlib.sha256(payload).digest() for payload in payloads
    )


def test_records_are_well_formed_and_revisits_reference_original_response(
    spark, archive
):
    headers = []
    for row in warc.read_archive(spark, archive).collect():
        header, _, rest = row.record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha1:{hashlib.sha1(row.payload).hexdigest()}"
        )
        headers.append(fields)
    (original_id,) = {
        fields["WARC-Record-ID"]
        for fields in headers
        if fields.get("WARC-Page-ID") == "9"
    }
    revisits = [fields for fields in headers if fields["WARC-Type"] == "revisit"]
    assert [fields["WARC-Refers-To"] for fields in revisits] == [
        original_id,
        original_id,
    ]


def test_warc_files_round_trip_byte_for_byte(spark, archive, tmp_path):
    records = warc.read_archive(spark, archive)
    warc.write_warc_files(records, f"{tmp_path}/files")
    binary_payload = bytes(range(256)) + b"\r\n"
    header = b"WARC/1.0\r\nwarc-type:resource\r\ncontent-length:  258\r\n\r\n"
    external_record = header + binary_payload + b"\r\n\r\n"
    (tmp_path / "files/foreign.warc.gz").write_bytes(gzip.compress(external_record) * 2)

    warc.archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/files"), f"{tmp_path}/again"
    )

    rebuilt = sorted_rows(
        warc.read_archive(spark, f"{tmp_path}/again"), "record", "payload"
    )
    expected = [record for (record,) in sorted_rows(records, "record")] + [
        external_record
    ] * 2
    assert [record for record, _ in rebuilt] == sorted(expected)
    assert {binary_payload, _FORGED_RECORD.encode()} <= {
        payload for _, payload in rebuilt
    }


def test_truncated_file_is_rejected(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nab")
    )
    with pytest.raises(Exception, match="declared length"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_corrupt_payload_is_rejected(spark, archive, tmp_path):
    payloads = pq.read_table(f"{archive}/payloads")
    corrupted = pa.array([zstandard.compress(b"other bytes")] * len(payloads))
    pq.write_table(payloads.set_column(1, "packed", corrupted), tmp_path / "payloads")
    pq.write_table(pq.read_table(f"{archive}/heads"), tmp_path / "heads")
    with pytest.raises(Exception, match="missing or damaged"):
        warc.read_archive(spark, str(tmp_path)).collect()
