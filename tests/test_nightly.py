"""Test nightly jobs against full rebuilds with late-arriving data, rewritten files and failures."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pytest import approx

from lendscope.errors import DataQualityError
from lendscope.expected_sql import expected_sql
from lendscope.jobs import nightly, reports
from lendscope.jobs.published import PublishedReports
from lendscope.jobs.report_tables import (
    DAILY_HEALTH,
    DAILY_MATRIX,
    DEBT_SIZES,
    DEPOSIT_SIZES,
)
from lendscope.jobs.store import MarketStore
from lendscope.period import Period
from lendscope.rules import LAST_FEED_DAY
from tests.builders import balance_row, reserve, utc, write_market
from tests.comparison import assert_same_rows, sorted_rows, run_sql
from tests.faults import commit_faults

DAYS = {number: date(2024, 1, number) for number in range(1, 6)}

# Expected source tables after an update, defined independently of the job code.
UPDATED_TABLE_SQL = {
    "balances": f"SELECT * EXCLUDE (outcome) FROM ({expected_sql('merge_balance_snapshots')})",
    "reserves": f"""
        WITH fetched AS (
            SELECT * EXCLUDE (config_frozen) FROM ({expected_sql('ingest_reserve_responses')})
            WHERE liquidity_index || variable_borrow_index || liquidation_threshold IS NOT NULL)
        FROM fetched UNION ALL BY NAME
        FROM reserves ANTI JOIN fetched USING (snapshot_day, underlying_asset)""",
    "emodes": f"FROM emodes UNION ALL BY NAME FROM ({expected_sql('ingest_emode_files')})",
    "symbols": expected_sql("refresh_symbols"),
    "actions": f"""
        SELECT DISTINCT * FROM actions UNION ALL BY NAME
        SELECT fetched.* FROM ({expected_sql('ingest_event_responses')}) AS fetched
        JOIN event_responses USING (response_id) ANTI JOIN actions USING (block_number, log_index)
        WHERE block_number IS NOT NULL AND log_index IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY block_number, log_index
            ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1""",
}


def _full_rebuild(spark, data_dir: str, folder: Path, **sql_overrides: str):
    """Rebuild all seven reports, replacing the given source tables with SQL query results."""
    folder.mkdir()
    for name in UPDATED_TABLE_SQL:
        arrow_table = run_sql(sql_overrides.get(name, f"FROM {name}"), data_dir)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return reports.run_reports(spark, str(folder), f"{folder}/out", stop=LAST_FEED_DAY)


def _open_published_reports(spark, folder) -> PublishedReports:
    store = MarketStore(spark, "unused", str(folder))
    return PublishedReports(store, f"{folder}/published", Period.within())


def _write_steady_market(folder: Path, **feeds) -> str:
    """Write a market with one account that is healthy only in e-mode. Day 3 has no snapshot."""
    return write_market(
        folder,
        balances=[balance_row(DAYS[n], "u1", "A", 2000, 1700) for n in (1, 2, 4, 5)],
        reserves=[reserve(day, "A") for day in DAYS.values()],
        emodes=[(DAYS[1], "u1", 10, 1), (DAYS[5], "u1", 50, 1)],
        **feeds,
    )


def _balance_page(deposit: int, debt: int) -> str:
    position = {"user_address": "u1", "underlyingAsset": "A", "decimals": 0}
    return json.dumps(
        [{**position, "scaledATokenBalance": deposit, "scaledVariableDebt": debt}]
    )


def _save(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def _create_feed_folders(root: Path) -> Path:
    """Create empty file feeds, with both CSV feeds sharing the same daily partition folders."""
    for name in ("balance_responses", "reserve_responses", "event_responses", "daily"):
        (root / name).mkdir(parents=True)
    patterns = {"emode_files": "modes*.csv", "symbol_files": "assets*.csv"}
    feeds = {
        name: {"root": f"{root}/daily", "pattern": glob}
        for name, glob in patterns.items()
    }
    _save(root / "feeds.json", json.dumps(feeds))
    return root


@pytest.mark.parametrize("source", ["tiny_data", "odd_data"])
def test_jobs_sharing_a_store_match_full_rebuilds(spark, request, tmp_path, source):
    data_dir = request.getfixturevalue(source)
    store_dir = f"{tmp_path}/store"
    changes = nightly.restate_daily_reports(spark, data_dir, store_dir)

    daily_sql = {
        name: UPDATED_TABLE_SQL[name] for name in ("balances", "reserves", "emodes")
    }
    dedup_sql = "SELECT DISTINCT * FROM balances"
    old, new = (
        {
            row[:3]: row.measure
            for row in rebuilt.filter("report LIKE '%over_time'").collect()
        }
        for rebuilt in (
            _full_rebuild(spark, data_dir, tmp_path / "a", balances=dedup_sql),
            _full_rebuild(spark, data_dir, tmp_path / "b", **daily_sql),
        )
    )
    expected = {
        key: (approx(old.get(key)), approx(new.get(key)))
        for key in {*old, *new}
        if old.get(key, 0) != approx(new.get(key, 0), rel=1e-6, abs=0)
    }
    assert expected
    assert {
        (row.report, str(row.day), row.item): row[3:] for row in changes.collect()
    } == expected
    for table, stored in _open_published_reports(spark, store_dir).reports.items():
        assert_same_rows(stored.read(), table.read(spark, f"{tmp_path}/b/out"))

    assert_same_rows(
        nightly.update_and_run_reports(spark, data_dir, store_dir=store_dir),
        _full_rebuild(spark, data_dir, tmp_path / "c", **UPDATED_TABLE_SQL),
    )


def test_late_or_rewritten_files_rebuild_only_affected_days(spark, tmp_path):
    data_dir = _write_steady_market(tmp_path / "in")
    feeds_dir = _create_feed_folders(tmp_path / "feeds")

    def get_versions() -> set:
        stored = _open_published_reports(spark, tmp_path).reports
        return {
            (t, day.day, *versions)
            for t in stored
            for day, versions in stored[t].versions.items()
        }

    def restate() -> tuple[set, list]:
        previous_versions = get_versions()
        changes = nightly.restate_daily_reports(
            spark, data_dir, str(tmp_path), str(feeds_dir)
        )
        rebuilt = {version[:2] for version in get_versions() - previous_versions}
        return rebuilt, sorted_rows(
            changes.filter(changes.report == DAILY_HEALTH.name).drop("report")
        )

    modes_path = feeds_dir / f"daily/users_balances_snapshot_date={DAYS[2]}/modes.csv"
    _save(modes_path, "active_user_address,snapshot_block,emode\nu1,20,0\n")
    bands = [("[0, 1[", None, 1), ("[1, 1.25[", 1, None)]
    downgrades = [(DAYS[n], *band) for n in (2, 4) for band in bands]
    assert restate()[1] == downgrades
    assert restate() == (set(), downgrades)

    _save(modes_path, "active_user_address,snapshot_block,emode\n")
    upgrades = [(day, band, new, old) for day, band, old, new in downgrades]
    assert restate() == ({(DAILY_HEALTH, 2), (DAILY_HEALTH, 4)}, upgrades)

    _save(
        feeds_dir / "balance_responses/date=2024-Jan-01/same.json",
        _balance_page(2000, 1700),
    )
    _save(
        feeds_dir / "balance_responses/date=2024-Jan-03/late.json",
        _balance_page(2000, 1700),
    )
    rebuilt, changes = restate()
    assert rebuilt == {
        (t, 3) for t in (DEPOSIT_SIZES, DEBT_SIZES, DAILY_HEALTH, DAILY_MATRIX)
    }
    assert changes == [(DAYS[3], "[1, 1.25[", None, 1)]
    assert _open_published_reports(spark, tmp_path).log.read().count() == 3 * 4


def test_interrupted_restatement_logs_only_published_changes(spark, tmp_path):
    def restate(deposit: int, debt: int):
        page = (1, "2024-Jan-02", utc(2024, 1, 6), _balance_page(deposit, debt))
        data_dir = _write_steady_market(
            tmp_path / f"in-{debt}", balance_responses=[page]
        )
        return nightly.restate_daily_reports(spark, data_dir, str(tmp_path))

    with commit_faults() as fail_before_commit:
        with fail_before_commit(tmp_path / "published" / DAILY_MATRIX.name, 2):
            restate(deposit=20_000, debt=17_000)
    changes = restate(deposit=20_000, debt=16_000)

    small = "between 1000 and 10000"
    large = "between 10000 and 100000"
    expected = [(DAILY_MATRIX.name, DAYS[2], "A>A", approx(1700), approx(16_000))] + [
        (table.name, DAYS[2], *band)
        for table in (DEBT_SIZES, DEPOSIT_SIZES)
        for band in ((small, 1, None), (large, None, 1))
    ]
    assert sorted_rows(changes) == expected
    assert (
        sorted_rows(_open_published_reports(spark, tmp_path).log.read().drop("edition"))
        == expected
    )


def test_interrupted_update_resumes_without_duplicating_quarantined_records(
    spark, tmp_path
):
    data_dir = _write_steady_market(tmp_path / "in")
    feeds_dir = _create_feed_folders(tmp_path / "feeds")
    store = MarketStore(spark, data_dir, f"{tmp_path}/store")

    def run():
        paths = (data_dir, f"{tmp_path}/out", str(feeds_dir), store.folder)
        return nightly.update_and_run_reports(
            spark, *paths, DAYS[1], DAYS[5], strict=True
        )

    event = {"user": "u1", "blockNumber": 7, "logIndex": 0, "timestamp": 1704240000}
    _save(
        feeds_dir / "event_responses/event=repay/date=2024-Jan-03/a.json",
        json.dumps([event]),
    )
    partition_dir = feeds_dir / f"daily/users_balances_snapshot_date={DAYS[3]}"
    _save(partition_dir / "assets.csv", "underlyingAsset,symbol\nA,NEW\n")
    # Synthetic test data: an intentionally malformed CSV row and JSON page.
    _save(
        partition_dir / "modes.csv",
        "active_user_address,snapshot_block,emode\nu1,soon,0\nu1,30,1\n",
    )
    page_path = feeds_dir / "balance_responses/date=2024-Jan-03/a.json"
    _save(page_path, '[{"user_addr')

    with commit_faults() as fail_before_commit:
        with fail_before_commit(tmp_path / "store/stored_mode_log", 2):
            run()
    with pytest.raises(DataQualityError, match="missing_days.*2024-01-03"):
        run()
    assert not (tmp_path / "out" / DAILY_MATRIX.name).exists()
    _save(page_path, _balance_page(2000, 1700))
    written = run().filter("pair_label = 'NEW=>NEW' AND slice = '2024-01-03'")

    assert sorted_rows(written, "measure") == [(approx(1700),)]
    assert (store.market().actions().count(), store.market().emodes().count()) == (1, 3)
    for name, reason in (
        ("balance_responses", "malformed_array"),
        ("emode_files", "bad_block"),
    ):
        quarantined = spark.read.parquet(f"{store.folder}/quarantine_log/{name}")
        assert sorted_rows(quarantined, "reason") == [(reason,)]
