"""Test the query plans and skew handling that keep jobs fast on large datasets."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from lendscope import Market, Period
from lendscope.jobs import audits, deposits, engagement, positions, reports, risk
from lendscope.operators.joins import broadcast_if_small
from lendscope.operators.snapshots import SnapshotCalendar
from lendscope.plans import (
    activity,
    attribution,
    emodes,
    event_patterns,
    health,
    history,
    sizes,
)
from lendscope.schemas import BALANCE_RESPONSES
from lendscope.sources.bodies import UnsplitBodies
from lendscope.sources.responses import parse_balance_responses
from lendscope.sources.tables import read_table
from lendscope.streaming.balances import stream_size_distributions
from lendscope.streaming.events import LIVE_SESSIONS
from tests.builders import balance_row, write_market
from tests.comparison import assert_same_rows
from tests.odd_market import edge_case_tables
from tests.worked_example import DAY_1, DAY_2, worked_example_tables

HOT_ROWS = 100_000


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_keys(df: DataFrame) -> list[str]:
    """Return the partition keys of each account-level shuffle, in reverse execution order."""
    plan = re.sub(r"#\d+L?", "", executed_plan(df))
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return [key for key in keys if "user_address" in key]


def max_shuffle_rows(df: DataFrame) -> int:
    """Execute the query and return the row count of its largest shuffle."""

    def iter_shuffle_row_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_row_counts(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_row_counts(node.children().apply(index))

    df.collect()
    return max(
        iter_shuffle_row_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so small tables are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def market(spark, tiny_data):
    return Market.from_folder(spark, tiny_data)


def test_deposit_report_prunes_scan_and_shuffles_accounts_once(market):
    accounts = market.during(Period(date(2025, 2, 1), date(2025, 2, 7))).accounts()
    report = sizes.size_distribution(accounts, "deposit")
    (scan,) = [
        line
        for line in executed_plan(report).splitlines()
        if "balances.parquet" in line
    ]
    assert "GreaterThanOrEqual(snapshot_day,2025-02-01)" in scan
    assert "scaled_variable_debt" not in scan
    assert shuffle_keys(report) == ["day, user_address"]


def test_day_filter_uses_partition_pruning(spark, market, tmp_path):
    recent = market.balances().where("snapshot_day >= '2025-03-01'")
    recent.write.parquet(str(tmp_path / "balances.parquet"), partitionBy="snapshot_day")
    plan = executed_plan(
        Market.from_folder(spark, str(tmp_path)).on(date(2025, 3, 1)).balances()
    )
    assert re.search(r"PartitionFilters: \[[^]]*2025-03-01", plan)


def test_balances_bucketed_by_account_are_never_shuffled(spark, market, tiny_data):
    spark.sql("CREATE DATABASE bucketed")
    market.balances().write.bucketBy(8, "user_address").saveAsTable("bucketed.balances")
    market.reserves().write.saveAsTable("bucketed.reserves")
    for job in (audits.reconcile_attributed_debt, positions.position_changes):
        from_catalog = job(spark, "catalog:bucketed")
        assert shuffle_keys(from_catalog) == []
        assert_same_rows(from_catalog, job(spark, tiny_data))
    streamed = stream_size_distributions(spark, "catalog:bucketed")
    assert_same_rows(streamed, sizes.size_distributions(market.accounts()))


def test_account_filter_is_pushed_down(spark, tiny_data):
    plan = executed_plan(positions.account_statement(spark, tiny_data, "someone"))
    assert "EqualTo(user_address,someone)" in plan


def test_position_history_needs_a_single_shuffle(market):
    intervals = history.position_history(
        market.balances(), SnapshotCalendar((date(2025, 1, 1),))
    )
    assert shuffle_keys(intervals) == ["user_address, underlying_asset"]


def test_json_page_is_parsed_once_for_all_fields(spark, tiny_data, monkeypatch):
    pages = UnsplitBodies(read_table(spark, tiny_data, BALANCE_RESPONSES))
    # Parsed rows are normally materialized eagerly, which would leave only a scan in the plan.
    monkeypatch.setattr("lendscope.sources.bodies.materialize", lambda df: df)
    records = parse_balance_responses(pages).records
    assert executed_plan(records).count("from_json") == 1


def test_report_run_scans_full_period_of_balances_only_twice(spark, tmp_path):
    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return {
            executions.apply(index).executionId() for index in range(executions.size())
        }

    status_store = spark._jsparkSession.sharedState().statusStore()
    prior_ids = get_execution_ids()
    reports.run_reports(
        spark,
        write_market(tmp_path, **worked_example_tables()),
        start=DAY_1,
        stop=DAY_2,
    )
    graphs = (
        status_store.planGraph(exec_id).allNodes()
        for exec_id in get_execution_ids() - prior_ids
    )
    nodes = "\n".join(
        graph.apply(i).desc() for graph in graphs for i in range(graph.size())
    )
    assert (
        len(
            re.findall(
                f"balances.parquet.*GreaterThanOrEqual.snapshot_day,{DAY_1}", nodes
            )
        )
        == 2
    )


def test_top_n_limit_is_applied_before_shuffle(spark, tiny_data):
    plan = executed_plan(risk.liquidation_watchlist(spark, tiny_data))
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)


def test_lookup_is_broadcast_only_within_size_threshold(market):
    def get_join_plan(lookup: DataFrame) -> str:
        return executed_plan(market.balances().join(lookup, "underlying_asset"))

    assert "BroadcastHashJoin" in get_join_plan(broadcast_if_small(market.symbols()))
    assert "Broadcast" not in get_join_plan(
        broadcast_if_small(market.symbols(), max_bytes=100)
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.interaction_counts,
        risk.debt_at_risk_by_pair,
        risk.health_band_transitions,
        risk.historical_stress,
        risk.price_shock_exposure,
        deposits.market_totals,
        deposits.deposit_concentration,
        engagement.rolling_activity_distribution,
        positions.borrower_debt_attribution,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, tiny_data, job):
    plan = executed_plan(job(spark, tiny_data))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan)


def _sessions(market: Market) -> DataFrame:
    events = event_patterns.account_events(market.actions())
    return event_patterns.extend_sessions(
        LIVE_SESSIONS.empty(events.sparkSession), events
    )


_SKEW_PRONE_QUERIES = {
    "health": lambda market: health.band_transitions(
        market.with_health(market.accounts())
    ),
    "pairs": lambda market: attribution.aggregate_by_asset_pair(market.portfolios()),
    "modes": lambda market: emodes.build_mode_intervals(market.emodes()),
    "history": lambda market: history.position_history(
        market.balances(), market.calendar()
    ),
    "activity": lambda market: activity.rolling_activity(
        market.accounts(), market.events()
    ),
    "sessions": _sessions,
}


def make_skewed_market(spark, folder: Path, junk_assets: int = 0) -> Market:
    """Build the edge-case market, skewed by duplicates of one balance row and a hot account."""
    tables = edge_case_tables()
    day, *_, timestamp = tables["actions"][0]
    tables["balances"] += tables["balances"][:1] * HOT_ROWS
    tables["balances"] += [
        balance_row(day, "bot", f"junk{n}", 1) for n in range(junk_assets)
    ]
    tables["emodes"] += [(day, "bot", block, block % 2) for block in range(HOT_ROWS)]
    tables["actions"] += [
        (day, "repay", "bot", None, "0xAa", "1", 5000, log_index, timestamp)
        for log_index in range(HOT_ROWS)
    ]
    return Market.from_folder(spark, write_market(folder, **tables))


@pytest.mark.parametrize("name", _SKEW_PRONE_QUERIES)
def test_hot_key_is_aggregated_before_shuffle(spark, tmp_path, name):
    df = _SKEW_PRONE_QUERIES[name](make_skewed_market(spark, tmp_path))
    assert max_shuffle_rows(df) < HOT_ROWS / 20


def test_many_unlisted_assets_do_not_inflate_portfolio_shuffle(spark, tmp_path):
    portfolios = make_skewed_market(spark, tmp_path, junk_assets=HOT_ROWS).portfolios()
    assert max_shuffle_rows(portfolios) < HOT_ROWS / 20
