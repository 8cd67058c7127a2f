"""Test raw feed ingestion: quarantine, file-based feeds and end-to-end report generation."""

import json
import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendscope import Period
from lendscope.expected_sql import expected_sql
from lendscope.jobs import ingestion
from lendscope.jobs.feeds import FeedReader
from lendscope.schemas import EMODE_FILES
from lendscope.sources.csv_objects import parse_emode_files
from lendscope.sources.raw import read_bodies
from tests.builders import utc, write_market
from tests.comparison import assert_same_rows, sorted_rows, run_sql
from tests.odd_market import edge_case_tables
from tests.saved_feeds import configure_feed

FOLDER = "users_balances_snapshot_date=2025-03-02"


def test_rejected_responses_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic responses, deliberately malformed.
    bodies = [
        '[{"decimals": 6}]',
        "[]",
        None,
        "<html>",
        '{"detail": "slow down"}',
        '[{"a"',
        "[1]",
    ]
    responses = [
        (i, "2025-Mar-02", utc(2025, 3, 3), body) for i, body in enumerate(bodies)
    ]
    responses.append((7, "yesterday", utc(2025, 3, 3), bodies[0]))
    data_dir = write_market(tmp_path / "in", balance_responses=responses)
    records_df = ingestion.ingest_balance_responses(spark, data_dir, str(tmp_path))
    assert sorted_rows(records_df, "response_id", "record_no", "decimals") == [
        (0, 0, 6)
    ]
    assert (tmp_path / "balance_records/snapshot_day=2025-03-02").is_dir()
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine/balance_responses"))
    assert sorted_rows(quarantine_df, "response_id", "reason", "body") == [
        (2, "no_body", None),
        (3, "not_an_array", bodies[3]),
        (4, "not_an_array", bodies[4]),
        (5, "malformed_array", bodies[5]),
        (6, "malformed_array", bodies[6]),
        (7, "bad_date", bodies[0]),
    ]


def test_rejects_json_injection_in_response_body(spark, tmp_path):
    # Synthetic responses, deliberately malformed.
    suffixes = [
        ',"x":1',
        ',"closed":true} <html>',
        ',"records":[{"decimals":7}]',
        ",[{}]",
        ",[{}]]} x",
    ]
    bodies = [
        *('[{"decimals":6}]' + suffix for suffix in suffixes),
        '[{"decimals":NaN}]',
    ]
    bodies += ['[{"decimals":6}]],"arrays":[[{"decimals":7}]']
    responses = [
        (i, "2025-Mar-02", utc(2025, 3, 3), body) for i, body in enumerate(bodies)
    ]
    data_dir = write_market(tmp_path / "in", balance_responses=responses)
    assert ingestion.ingest_balance_responses(spark, data_dir, str(tmp_path)).isEmpty()
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine/balance_responses"))
    assert sorted_rows(quarantine_df, "reason") == [("malformed_array",)] * len(bodies)


def test_chunked_read_matches_whole_file_read(spark, tmp_path):
    # Synthetic lines that deliberately cover CSV edge cases.
    lines = [
        f'#{n},"u""{n}","two\nlines",{n if n % 7 else "soon"},1.0\r\n\r\n'
        for n in range(300)
    ]
    header = '\ufeff,"active_user_address",note,snapshot_block,emode\r\n'
    (tmp_path / "emode_files" / FOLDER).mkdir(parents=True)
    (tmp_path / "emode_files" / FOLDER / "a.csv").write_bytes(
        "".join([header, *lines]).encode()
    )
    unchunked = read_bodies(spark, str(tmp_path), EMODE_FILES)
    configure_feed(tmp_path, "emode_files", piece_bytes=500)
    chunked = read_bodies(spark, str(tmp_path), EMODE_FILES)
    assert (
        unchunked.pieces.count() == 1
        and max(len(row.body) for row in chunked.pieces.collect()) <= 501
    )
    parsed = parse_emode_files(chunked)
    assert parsed.records.count() == 257
    assert_same_rows(parsed.rows, parse_emode_files(unchunked).rows)


def test_two_feeds_can_share_partition_directories(spark, tmp_path):
    (tmp_path / "store" / FOLDER).mkdir(parents=True)
    contents = {
        "emode_files": (
            "modes.csv",
            "active_user_address,snapshot_block,emode\nu1,5,1",
        ),
        "symbol_files": ("assets.csv", "underlyingAsset,symbol\nA,AAA"),
    }
    settings = {}
    for feed, (filename, body) in contents.items():
        (tmp_path / "store" / FOLDER / filename).write_text(body)
        settings[feed] = {"root": f"{tmp_path}/store", "pattern": filename}
    (tmp_path / "feeds.json").write_text(json.dumps(settings))
    reader = FeedReader(spark, str(tmp_path), str(tmp_path))
    assert sorted_rows(reader.emode_records(), "active_user_address") == [("u1",)]
    assert sorted_rows(reader.symbol_records(), "symbol") == [("AAA",)]
    assert all(
        spark.read.parquet(f"{tmp_path}/quarantine/{feed}").isEmpty()
        for feed in contents
    )


def test_rejected_files_and_lines_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic files, deliberately malformed.
    header = "emode,snapshot_block,active_user_address\n"
    objects = [
        (f"{FOLDER}/a.csv", f"{header}1.0,5,u1\n\n0,soon,u2\n0,6\n"),
        (f"{FOLDER}/b.csv", ""),
        (f"{FOLDER}/c.csv", "active_user_address,snapshot_block\nu3,7\n"),
        (f"{FOLDER}/d.csv", header),
        ("elsewhere.csv", f"{header}0,8,u4\n"),
    ]
    data_dir = write_market(tmp_path / "in", emode_files=objects)
    records_df = ingestion.ingest_emode_files(spark, data_dir, str(tmp_path))
    assert sorted_rows(
        records_df, "snapshot_block", "active_user_address", "emode"
    ) == [
        (5, "u1", 1),
        (6, None, 0),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine/emode_files"))
    assert sorted_rows(quarantine_df, "reason", "object_key", "text") == [
        ("bad_block", objects[0][0], "0,soon,u2"),
        ("empty_file", *objects[1]),
        ("missing_column", *objects[2]),
        ("no_date", *objects[4]),
    ]


@pytest.fixture(scope="module")
def saved_twice(tmp_path_factory):
    """Write the edge-case feeds as tables and as individual files, and return both directories."""
    tables = edge_case_tables()
    root = tmp_path_factory.mktemp("saved") / "with space+plus"

    def write_body(path: Path, body: str | None) -> Path:
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((body or "").encode())
        return path

    for feed in ("balance_responses", "reserve_responses", "event_responses"):
        tables[feed] = [
            (response_id, day, fetched_at.replace(second=response_id), *rest)
            for response_id, day, fetched_at, *rest in tables[feed]
        ]
        for response_id, day, fetched_at, body, *event_type in tables[feed]:
            folder = root.joinpath(
                feed, *(f"event={name}" for name in event_type), f"date={day}"
            )
            os.utime(
                write_body(folder / f"{response_id}.json", body),
                (0, fetched_at.timestamp()),
            )
    for key, body in tables["emode_files"]:
        write_body(root / "emode_files" / key, body)
    return write_market(tmp_path_factory.mktemp("tables"), **tables), str(root)


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_balance_responses,
        ingestion.ingest_reserve_responses,
        ingestion.ingest_event_responses,
        ingestion.ingest_emode_files,
    ],
)
def test_file_ingestion_matches_table_ingestion(spark, saved_twice, job):
    from_tables, from_files = (
        job(spark, folder).drop("response_id") for folder in saved_twice
    )
    assert not from_tables.isEmpty()
    assert_same_rows(from_files, from_tables)


def test_partition_pruning_skips_files_outside_date_range(spark, tmp_path):
    # The second file is deliberately corrupted for the test, and its checksum is wrong as well.
    for day, body in (("2025-Mar-02", '[{"decimals": 6}]'), ("2025-Mar-01", "[{")):
        folder = tmp_path / f"balance_responses/date={day}"
        folder.mkdir(parents=True)
        (folder / "page.json").write_text(body)
    (folder / ".page.json.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4, "big") + bytes(4)
    )
    reader = FeedReader(spark, str(tmp_path), str(tmp_path))
    day = date(2025, 3, 2)
    assert sorted_rows(reader.balance_records(Period(day, day)), "decimals") == [(6,)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        reader.balance_records()


@pytest.mark.parametrize("source", ["tiny_data", "odd_data"])
def test_reports_from_raw_feeds_equal_reports_from_loaded_tables(
    spark, request, tmp_path, source
):
    data_dir = request.getfixturevalue(source)
    load_queries = {
        "balances": f"""
            FROM ({expected_sql("ingest_balance_responses")})
            JOIN balance_responses USING (response_id)
            WHERE user_address IS NOT NULL AND underlying_asset IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY snapshot_day, user_address, underlying_asset
                ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1""",
        "reserves": f"""
            SELECT * REPLACE (coalesce(liquidation_threshold, 0) AS liquidation_threshold)
            FROM ({expected_sql("ingest_reserve_responses")})""",
        "symbols": f"""
            WITH symbols AS (FROM main.symbols LIMIT 0)
            FROM ({expected_sql("refresh_symbols")})""",
        "emodes": expected_sql("ingest_emode_files"),
        "actions": expected_sql("ingest_event_responses"),
    }
    for table_name, sql in load_queries.items():
        pq.write_table(run_sql(sql, data_dir), tmp_path / f"{table_name}.parquet")
    reports_sql = (
        expected_sql("run_reports")
        .replace("2023-01-27", "2025-03-02")
        .replace("2025-03-01", "2025-03-05")
    )
    assert_same_rows(
        ingestion.run_reports_from_raw_feeds(spark, data_dir),
        run_sql(reports_sql, str(tmp_path)),
    )
