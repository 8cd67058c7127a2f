"""Stored tables: a stopped job can be run again, and running one twice changes nothing."""

import json
from datetime import date

import pytest

from lendscope import Market
from lendscope.expected_sql import expected_sql
from lendscope.jobs import ingestion, maintenance, reports
from lendscope.sources.maintained import STORED_BALANCES
from lendscope.storage.stored_tables import DailyTable
from tests.ahead import start_scenarios
from tests.builders import balance_row, append_input_file, utc, write_market
from tests.comparison import assert_same_rows, sorted_rows, run_sql
from tests.faults import commit_faults
from tests.worked_example import DAY_1, DAY_2, worked_example_tables

# Each job with the table, and the number of the commit, before which it is stopped.
INTERRUPTION_POINTS = {
    maintenance.refresh_symbols: ("stored_symbols", 1),
    maintenance.merge_balance_snapshots: ("stored_balances", 2),
    maintenance.append_new_events: ("stored_events", 2),
    maintenance.upsert_emode_state: ("stored_modes", 3),
    maintenance.refresh_daily_health_report: ("stored_health_modes", 2),
}


@pytest.fixture(scope="module")
def two_runs_after_a_stop(request, spark, odd_data, tmp_path_factory):
    root = tmp_path_factory.mktemp("stopped")

    def scenario(job):
        folder = root / job.__name__
        table, commit = INTERRUPTION_POINTS[job]
        with stop_before_commit(folder / table, commit):
            job(spark, odd_data, str(folder))
        return [job(spark, odd_data, str(folder)).toArrow() for _ in range(2)]

    with commit_faults() as stop_before_commit:
        yield from start_scenarios(request, "job", scenario)


@pytest.mark.parametrize("job", INTERRUPTION_POINTS)
def test_a_stopped_job_is_finished_by_the_next_and_repeats_change_nothing(
    two_runs_after_a_stop, odd_data, job
):
    for result in two_runs_after_a_stop[job].result():
        assert_same_rows(result, run_sql(expected_sql(job.__name__), odd_data))


def test_a_merge_keeps_the_last_fetch_across_runs_and_leaves_other_days_alone(
    spark, tmp_path
):
    def merge(hour: int, deposit: int):
        record = {"user_address": "u1", "underlyingAsset": "A", "decimals": 0}
        body = json.dumps(
            [{**record, "scaledATokenBalance": deposit, "scaledVariableDebt": "0"}]
        )
        data_dir = write_market(
            tmp_path / f"delivery-{hour}",
            balances=[
                balance_row(DAY_1, "u1", "A", 5),
                balance_row(DAY_2, "u1", "A", 5),
            ],
            balance_responses=[(hour, "2024-Jan-02", utc(2024, 1, 3, hour), body)],
        )
        merged = maintenance.merge_balance_snapshots(spark, data_dir, str(tmp_path))
        return sorted_rows(merged, "snapshot_day", "scaled_atoken_balance", "outcome")[
            1
        ][1:]

    assert merge(hour=2, deposit=7) == ("7", "updated")
    assert merge(hour=1, deposit=6) == ("7", "updated")
    assert merge(hour=3, deposit=5) == ("5", "kept")
    stored = DailyTable(spark, str(tmp_path), STORED_BALANCES, "snapshot_day")
    (first_day_file,) = stored.read([DAY_1]).inputFiles()
    assert "/update=1-" in first_day_file


def test_incomplete_balance_records_are_quarantined(spark, tmp_path):
    page = (
        1,
        "2024-Jan-02",
        utc(2024, 1, 3),
        '[{"user_address": "u1", "underlyingAsset": "A"}]',
    )
    data_dir = write_market(tmp_path / "in", balance_responses=[page])
    assert maintenance.merge_balance_snapshots(spark, data_dir, str(tmp_path)).isEmpty()
    quarantine = spark.read.parquet(str(tmp_path / "quarantine/balance_records"))
    assert sorted_rows(quarantine, "response_id", "record_no", "reason") == [
        (1, 0, "missing_field")
    ]


def test_only_days_with_new_mode_files_are_merged_again(spark, tmp_path):
    def mode_file(day: date, name: str, line: str):
        key = f"users_balances_snapshot_date={day}/{name}.csv"
        return key, f"active_user_address,snapshot_block,emode\n{line}\n"

    def upsert():
        state = maintenance.upsert_emode_state(spark, data_dir, str(tmp_path))
        return sorted_rows(state), len(list(tmp_path.glob("stored_modes/update=*")))

    objects = [mode_file(DAY_1, "a", "u1,5,1"), mode_file(DAY_2, "a", "u1,4,0")]
    data_dir = write_market(tmp_path / "in", emode_files=objects)
    assert upsert() == upsert() == ([("u1", 5, DAY_1, 1)], 3)
    append_input_file(
        tmp_path / "in", "emode_files", [mode_file(DAY_1, "late", "u1,6,")]
    )
    assert upsert() == ([("u1", 6, DAY_1, None)], 4)


def test_the_health_report_needs_no_input_of_days_already_reported(spark, tmp_path):
    dated = {
        name: worked_example_tables()[name]
        for name in ("balances", "reserves", "emodes")
    }
    for day in (DAY_1, DAY_2):
        delivery = {
            name: [row for row in rows if row[0] == day] for name, rows in dated.items()
        }
        data_dir = write_market(tmp_path / str(day), **delivery)
        report = maintenance.refresh_daily_health_report(spark, data_dir, str(tmp_path))
    whole = write_market(tmp_path / "whole", **dated)
    assert_same_rows(
        report, run_sql(expected_sql("refresh_daily_health_report"), whole)
    )


def test_a_day_filled_in_behind_the_finished_ones_is_reported(spark, tmp_path):
    tables = worked_example_tables()
    early, late = (
        [row for row in tables["balances"] if row[0] == day] for day in (DAY_1, DAY_2)
    )
    data_dir = write_market(tmp_path / "in", **{**tables, "balances": late})
    maintenance.refresh_daily_health_report(spark, data_dir, str(tmp_path))
    append_input_file(tmp_path / "in", "balances", early)
    report = maintenance.refresh_daily_health_report(spark, data_dir, str(tmp_path))
    assert_same_rows(
        report, run_sql(expected_sql("refresh_daily_health_report"), data_dir)
    )


def test_a_rewritten_mode_file_is_merged_and_other_days_keep_their_quarantine(
    spark, tmp_path
):
    def save_and_upsert(day: date, lines: str):
        folder = tmp_path / f"in/emode_files/users_balances_snapshot_date={day}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / "a.csv").write_text(
            f"active_user_address,snapshot_block,emode\n{lines}"
        )
        state = maintenance.upsert_emode_state(spark, f"{tmp_path}/in", str(tmp_path))
        quarantine = spark.read.parquet(f"{tmp_path}/quarantine/emode_files")
        return sorted_rows(state, "active_user_address"), sorted_rows(
            quarantine, "file_day"
        )

    append_input_file(tmp_path / "in", "emodes", [])
    # Deliberately corrupted lines, made up for the test.
    assert save_and_upsert(DAY_1, "u1,soon,1") == ([], [(DAY_1,)])
    assert save_and_upsert(DAY_2, "u2,soon,1") == ([], [(DAY_1,), (DAY_2,)])
    assert save_and_upsert(DAY_2, "u2,7,1") == ([("u2",)], [(DAY_1,)])


def test_the_reports_see_what_maintenance_has_added(spark, tmp_path):
    def page(record: dict, *feed: str) -> tuple:
        return 1, "2024-Jan-03", utc(2024, 1, 4), json.dumps([record]), *feed

    held = {
        "user_address": "u7",
        "decimals": 0,
        "scaledATokenBalance": 900,
        "scaledVariableDebt": 300,
    }
    terms = {
        "liquidityIndex": 10**27,
        "variableBorrowIndex": 10**27,
        "underlyingTokenPriceUSD": 1,
    }
    event = {"user": "u7", "blockNumber": 900, "logIndex": 0, "timestamp": 1704240000}
    data_dir = write_market(
        tmp_path / "in",
        **worked_example_tables(),
        balance_responses=[page({"underlyingAsset": "N", **held})],
        reserve_responses=[page({"underlyingAsset": "N", **terms})],
        event_responses=[page(event, "repay")],
        symbol_files=[
            (
                "users_balances_snapshot_date=2024-01-03/a",
                "underlyingAsset,symbol\nN,NEW",
            )
        ],
    )
    for job in (
        maintenance.merge_balance_snapshots,
        maintenance.append_new_events,
        maintenance.refresh_symbols,
        ingestion.ingest_reserve_responses,
    ):
        job(spark, data_dir, f"{tmp_path}/kept")

    current = f"{data_dir}|{tmp_path}/kept"
    new_day = date(2024, 1, 3)
    reports.run_reports(spark, current, f"{tmp_path}/out", DAY_1, new_day)

    lines = [
        line
        for path in tmp_path.glob("out/*/*.csv")
        for line in path.read_text().splitlines()
    ]
    assert any(str(new_day) in line and "NEW=>NEW" in line for line in lines)
    assert any(str(DAY_1) in line and "AAA=>BBB" in line for line in lines)
    assert (
        Market.from_folder(spark, current)
        .events()
        .filter("user_address = 'u7'")
        .count()
        == 1
    )
