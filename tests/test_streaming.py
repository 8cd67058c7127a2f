"""Streams end in the batch result, whatever the order of arrival, the batches and the restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from lendscope.expected_sql import expected_sql
from lendscope.plans import valuation
from lendscope.streaming import account_state, balances, events
from tests.ahead import start_scenarios
from tests.builders import (
    action,
    balance_row,
    append_input_file,
    reserve,
    utc,
    write_market,
)
from tests.comparison import assert_same_rows, sorted_rows, run_sql
from tests.faults import commit_faults
from tests.odd_market import edge_case_tables
from tests.worked_example import DAY_1, DAY_2, worked_example_tables

# Each stream with its input, and the table whose second commit fails.
STREAMS = {
    account_state.stream_emode_state: ("emodes", "live_modes"),
    account_state.stream_interaction_counts: ("actions", "live_counts"),
    balances.stream_size_distributions: ("balances", "live_sizes"),
    balances.stream_debt_attribution: ("balances", "live_pairs_archive"),
    balances.stream_health_alerts: ("balances", "live_alerts"),
    events.stream_daily_flows: ("actions", "live_flows_archive"),
    events.stream_activity_sessions: ("actions", "live_sessions"),
    events.stream_leverage_loops: ("actions", "live_loops"),
}


@pytest.fixture(scope="module")
def two_runs_after_a_crash(request, spark, tmp_path_factory):
    """The odd market's rows arrive in three files, one per batch; the second batch crashes."""
    root = tmp_path_factory.mktemp("crashed")

    def scenario(job):
        folder = root / job.__name__
        tables = edge_case_tables()
        source, failing_table = STREAMS[job]
        first, second, third = (tables[source][part::3] for part in range(3))
        data_dir = write_market(folder / "in", **{**tables, source: first})
        run = partial(job, spark, data_dir, str(folder), files_per_batch=1)
        append_input_file(folder / "in", source, second)
        with stop_before_commit(folder / failing_table, 2):
            run()
        append_input_file(folder / "in", source, third)
        return [run().toArrow() for _ in range(2)]

    with commit_faults() as stop_before_commit:
        yield from start_scenarios(request, "job", scenario)


@pytest.mark.parametrize("job", STREAMS)
def test_shuffled_arrivals_and_a_crash_change_nothing(
    two_runs_after_a_crash, odd_data, job
):
    expected = run_sql(expected_sql(job.__name__), odd_data)
    assert expected.num_rows > 0
    for result in two_runs_after_a_crash[job].result():
        assert_same_rows(result, expected)


def test_a_polling_stream_takes_up_files_until_it_is_stopped(spark, tmp_path):
    def await_commits(count: int) -> None:
        deadline = time.monotonic() + 120
        while len(list(tmp_path.glob("live_modes/_commits/*.json"))) < count:
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.1)

    data_dir = write_market(tmp_path / "in", emodes=[(DAY_1, "u1", 1, 0)])
    with ThreadPoolExecutor(max_workers=1) as pool:
        job = account_state.stream_emode_state
        running = pool.submit(job, spark, data_dir, str(tmp_path), poll_seconds=1)
        try:
            await_commits(1)
            append_input_file(tmp_path / "in", "emodes", [(DAY_2, "u1", 2, 1)])
            await_commits(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted_rows(running.result()) == [("u1", 2, DAY_2, 1)]


def test_a_late_row_of_the_day_before_withdraws_the_only_alert(spark, tmp_path):
    data_dir = write_market(tmp_path / "in", **worked_example_tables())
    alerts = balances.stream_health_alerts(spark, data_dir, str(tmp_path))
    assert sorted_rows(alerts, "day", "user_address") == [(DAY_2, "u1")]
    append_input_file(
        tmp_path / "in", "balances", [balance_row(DAY_1, "u1", "C", debt=1000)]
    )
    assert balances.stream_health_alerts(spark, data_dir, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        balances.stream_size_distributions,
        balances.stream_debt_attribution,
        balances.stream_health_alerts,
    ],
)
def test_balances_may_arrive_before_their_reserves_and_modes(spark, tmp_path, job):
    tables = worked_example_tables()
    data_dir = write_market(tmp_path / "in", balances=tables["balances"])
    for late in ("reserves", "emodes"):
        job(spark, data_dir, str(tmp_path))
        append_input_file(tmp_path / "in", late, tables[late])
    expected = run_sql(expected_sql(job.__name__), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, data_dir, str(tmp_path)), expected)


def test_a_late_row_has_only_its_own_account_valued_and_shuffled(
    spark, tmp_path, monkeypatch
):
    def counting(amounts, reserves):
        valued.append(amounts.count())
        return value_tokens(amounts, reserves)

    crowd = [balance_row(DAY_1, f"u{number}", "A", 500) for number in range(1000)]
    data_dir = write_market(
        tmp_path / "in", balances=crowd, reserves=[reserve(DAY_1, "A")]
    )
    balances.stream_size_distributions(spark, data_dir, str(tmp_path))
    append_input_file(
        tmp_path / "in", "balances", [balance_row(DAY_1, "u7", "A", 5000)]
    )
    valued, value_tokens = [], valuation.value_tokens
    monkeypatch.setattr(valuation, "value_tokens", counting)
    sizes = balances.stream_size_distributions(spark, data_dir, str(tmp_path))
    assert sorted_rows(sizes.filter("side = 'deposit'"), "count") == [(1,), (999,)]
    assert valued == [2, 1]


def test_withdrawing_a_huge_piece_leaves_the_small_ones_exact(spark, tmp_path):
    held = [
        balance_row(DAY_1, "small", "A", 900, 300),
        balance_row(DAY_1, "whale", "A", 1, 10**30),
    ]
    reserves = [reserve(DAY_1, asset) for asset in "AB"]
    data_dir = write_market(tmp_path / "in", balances=held, reserves=reserves)
    balances.stream_debt_attribution(spark, data_dir, str(tmp_path))
    append_input_file(
        tmp_path / "in", "balances", [balance_row(DAY_1, "whale", "B", 10**30)]
    )
    pairs = balances.stream_debt_attribution(spark, data_dir, str(tmp_path))
    assert sorted_rows(pairs.filter("collateral_asset = 'A'"), "debt_usd") == [
        (pytest.approx(301),)
    ]


def test_a_late_event_joins_sessions_that_span_days(spark, tmp_path):
    def sessions():
        stored = events.stream_activity_sessions(spark, data_dir, str(tmp_path))
        minutes = (F.unix_seconds("session_end") - F.unix_seconds("session_start")) / 60
        return sorted_rows(stored.select("event_count", minutes))

    half_hourly = [
        action(
            utc(2025, 1, 1) + timedelta(minutes=30 * step), "supply", "bot", block=step
        )
        for step in range(300)
    ]
    at_third_midnight = half_hourly.pop(3 * 48)
    data_dir = write_market(tmp_path / "in", actions=half_hourly)
    assert sessions() == [(144, 143 * 30), (155, 154 * 30)]
    append_input_file(tmp_path / "in", "actions", [at_third_midnight, half_hourly[0]])
    assert sessions() == [(300, 299 * 30)]


def test_a_late_borrow_before_midnight_takes_over_a_loop(spark, tmp_path):
    def loops():
        stored = events.stream_leverage_loops(spark, data_dir, str(tmp_path))
        return sorted_rows(stored, "block_number", "borrow_asset", "gap_seconds")

    delivered = [
        action(utc(2025, 1, 1, 23, 55), "borrow", "u1", block=1, asset="early"),
        action(utc(2025, 1, 2, 0, 5), "supply", "u1", block=3),
        action(utc(2025, 1, 2, 0, 5, 1), "supply", "u1", block=4),
    ]
    data_dir = write_market(tmp_path / "in", actions=delivered)
    assert loops() == [(3, "early", 600)]
    late = action(utc(2025, 1, 1, 23, 59), "borrow", "u1", block=2, asset="late")
    append_input_file(tmp_path / "in", "actions", [late])
    assert loops() == [(3, "late", 360), (4, "late", 361)]
