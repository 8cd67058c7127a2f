"""Test that sketch estimates match exact counts and ranks within the jobs' error bounds."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from lendscope import Period
from lendscope.jobs import deposits, engagement
from lendscope.plans import sketches
from tests.comparison import query


@pytest.fixture(params=["odd_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    exact = query(
        """SELECT 'day' AS grain, day AS period_start, deposit_usd FROM ranked UNION ALL
           SELECT 'month', date_trunc('month', day)::DATE, deposit_usd FROM ranked""",
        data_dir,
    )
    periods = {
        key: rows.deposit_usd for key, rows in exact.groupby(["grain", "period_start"])
    }
    estimates = deposits.approx_deposit_quantiles(spark, data_dir).collect()
    assert len(estimates) == 10 * len(periods)
    for grain, start, pct, observations, estimate in estimates:
        amounts = periods[grain, start]
        assert observations == len(amounts)
        assert (amounts < estimate * (1 - 1e-12)).sum() <= len(amounts) * (
            pct / 100 + 0.001
        ) + 1
        assert (amounts <= estimate * (1 + 1e-12)).sum() >= len(amounts) * (
            pct / 100 - 0.001
        ) - 1


def test_approx_deciles_are_within_tolerance_and_monotonic(spark, data_dir):
    estimates = deposits.approx_deposit_deciles(spark, data_dir).toArrow().to_pandas()
    assert len(estimates) == len(query("SELECT day FROM ranked", data_dir))
    for _, day_df in estimates.sort_values("deposit_usd").groupby("day"):
        count = len(day_df)
        rank, tolerance = (
            day_df.deposit_usd.rank(method="max"),
            math.ceil(0.001 * count) + 1,
        )
        min_decile, max_decile = (
            (1 + 10 * ((rank + offset).clip(1, count) - 1) // (count - 1)).clip(
                upper=10
            )
            for offset in (-tolerance, tolerance)
        )
        assert day_df.decile.between(min_decile, max_decile).all()
        assert day_df.decile.is_monotonic_increasing
        assert day_df.groupby("deposit_usd").decile.nunique().max() == 1


def test_approx_active_accounts_are_within_tolerance_for_windows_and_periods(
    spark, data_dir, tmp_path
):
    events = query(
        "SELECT feed_day, dense_rank() OVER (ORDER BY user_address) AS account FROM credited",
        data_dir,
    )
    days = events.feed_day.to_numpy("datetime64[D]")
    accounts = events.account.to_numpy()

    def get_expected_counts(start: date, stop: date):
        in_period = accounts[
            (days >= np.datetime64(start)) & (days <= np.datetime64(stop))
        ]
        return len(in_period), pytest.approx(len(np.unique(in_period)), rel=0.03, abs=1)

    windows = engagement.approx_active_accounts(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert len(windows) == 3 * len(np.unique(days))
    for day, window_days, *counts in windows:
        assert tuple(counts) == get_expected_counts(
            day - timedelta(window_days - 1), day
        )

    period = Period(date(2024, 11, 15), date(2025, 2, 27))
    stored = spark.read.parquet(str(tmp_path / "daily_activity"))
    assert sketches.estimate_period_activity(
        stored, period
    ).first() == get_expected_counts(period.start, period.stop)


def test_detects_all_heavy_hitters_and_excludes_low_activity_accounts(spark, data_dir):
    exact = query(
        """SELECT date_trunc('month', feed_day)::DATE AS month_start, user_address,
                  count(*) AS events, sum(count(*)) OVER (PARTITION BY month_start)::BIGINT AS total
           FROM credited GROUP BY month_start, user_address""",
        data_dir,
    )
    estimates = engagement.approx_heavy_accounts(spark, data_dir).toArrow().to_pandas()
    joined = exact.merge(estimates, how="outer")
    reported = joined.dropna(subset="estimated_events")
    assert joined[joined.events >= 0.01 * joined.total].estimated_events.notna().all()
    assert (reported.events >= 0.005 * reported.total).all()
    assert (reported.month_events == reported.total).all()
    assert (
        (reported.estimated_events - reported.events).abs() <= 0.001 * reported.total
    ).all()
