"""Jobs on large tables shuffle the balances at most once."""

from collections import Counter

import pytest

from lendscope import Market, Period
from lendscope.jobs import maintenance, nightly, positions, report_run, report_tables
from lendscope.operators import copies, gathering
from lendscope.plans import attribution
from lendscope.storage import splits
from lendscope.storage.workspace import materialize
from lendscope.streaming import balances as streams
from tests.builders import balance_row, make_df, make_market, reserve
from tests.comparison import assert_same_rows
from tests.large_tables import (
    DAYS,
    borrowers,
    capture_shuffles_at_scale,
    treat_as_large,
)
from tests.test_scaling import HOT_ROWS, make_skewed_market, max_shuffle_rows


def test_nightly_job_shuffles_balances_once(spark, monkeypatch, tmp_path):
    shuffle_keys = capture_shuffles_at_scale(
        spark, monkeypatch, tmp_path, nightly.update_and_run_reports
    )
    assert shuffle_keys == ["row_hash", "user_address"]


def test_repartitioning_preserves_results_and_preaggregates_hot_keys(
    spark, monkeypatch, tmp_path
):
    def compute_results():
        return market.accounts_with_health(), attribution.aggregate_by_asset_pair(
            market.portfolios()
        )

    market = make_skewed_market(spark, tmp_path, junk_assets=HOT_ROWS)
    expected = compute_results()
    treat_as_large(monkeypatch)
    monkeypatch.setattr(gathering, "TASK_ROWS", HOT_ROWS // 10)
    for actual_df, expected_df in zip(compute_results(), expected, strict=True):
        assert max_shuffle_rows(actual_df) < HOT_ROWS / 20
        assert_same_rows(actual_df, expected_df)


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(gathering, "TASK_ROWS", 100)
    repartitioned = (
        gathering.repartition_by_key(spark.range(n), "id", lambda df: df)
        for n in (2000, 6000)
    )
    assert [df.rdd.getNumPartitions() for df in repartitioned] == [20, 60]


def test_publishing_shuffles_balances_once(spark, monkeypatch, tmp_path):
    shuffle_keys = capture_shuffles_at_scale(
        spark, monkeypatch, tmp_path, nightly.restate_daily_reports
    )
    assert shuffle_keys == ["row_hash", "user_address"]


def test_daily_input_keeps_only_data_used_by_reports(spark):
    amounts = {"dust": (5, 0), "saver": (500, 0), "borrower": (50, 200)}
    balances = [
        balance_row(DAYS[0], account, "A", *position)
        for account, position in amounts.items()
    ]
    portfolios = make_market(
        spark, balances=balances, reserves=[reserve(DAYS[0], "A")]
    ).portfolios()
    rows = report_run.build_daily_input(
        portfolios, [report_tables.DAILY_MATRIX]
    ).collect()
    assert {round(row.deposit_usd): bool(row.collateral) for row in rows} == {
        500: False,
        50: True,
    }


def test_resumed_run_materializes_only_required_columns(spark, monkeypatch, tmp_path):
    def materialize_spy(df):
        materialized_columns.append(df.drop("day", "deposit_usd", "debt_usd").columns)
        return materialize(df)

    materialized_columns = []
    market = Market.from_folder(spark, borrowers(tmp_path))
    monkeypatch.setattr(report_run, "materialize", materialize_spy)
    run = report_run.ReportRun(
        spark, market, Period(*DAYS), f"{tmp_path}/out", "borrowers"
    )
    run.write(run.unfinished()[:3])
    run.write(run.unfinished()[:1])
    assert materialized_columns == [["health_factor"], ["collateral", "debts"]]


def test_initial_load_shuffles_only_row_hashes(spark, monkeypatch, tmp_path):
    shuffle_keys = capture_shuffles_at_scale(
        spark, monkeypatch, tmp_path, maintenance.merge_balance_snapshots
    )
    assert shuffle_keys == ["row_hash"]


@pytest.mark.parametrize("max_hashes", [0, 100])
def test_deduplication_keeps_distinct_rows_on_hash_collision(
    spark, monkeypatch, max_hashes
):
    treat_as_large(monkeypatch)
    monkeypatch.setattr(copies, "MAX_REPEATED_HASHES", max_hashes)
    # Hashing skips nulls, so the first two rows collide.
    distinct_rows = [("x", None), (None, "x"), (None, None), ("x", "y"), ("y", "x")]
    df = make_df(spark, distinct_rows + distinct_rows[2:4], a="string", b="string")
    with copies.without_copies(df) as deduplicated_df:
        assert Counter(map(tuple, deduplicated_df.collect())) == Counter(distinct_rows)


def test_split_size_is_restored_when_outermost_context_exits(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(config_key)
    with splits.small_splits(spark):
        with splits.small_splits(spark):
            pass
        assert spark.conf.get(config_key) == str(splits.SPLIT_BYTES)
    assert spark.conf.get(config_key) == original_value


def test_attribution_stream_archives_without_a_shuffle(spark, monkeypatch, tmp_path):
    shuffle_keys = capture_shuffles_at_scale(
        spark, monkeypatch, tmp_path, streams.stream_debt_attribution
    )
    assert shuffle_keys == ["user_address"]


def test_alert_stream_aggregates_and_compares_in_one_shuffle(
    spark, monkeypatch, tmp_path
):
    shuffle_keys = capture_shuffles_at_scale(
        spark, monkeypatch, tmp_path, streams.stream_health_alerts
    )
    assert shuffle_keys == ["user_address"]


def test_account_aggregation_and_emode_join_share_partitioning(
    spark, monkeypatch, tmp_path
):
    shuffle_keys = capture_shuffles_at_scale(
        spark, monkeypatch, tmp_path, positions.account_health
    )
    assert shuffle_keys == ["day", "user_address"]
