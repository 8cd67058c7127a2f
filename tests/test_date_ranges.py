"""Test that running a daily job in date-range batches matches a single full-history run."""

from datetime import date

import pyarrow as pa
import pytest

from lendscope.jobs import audits, deposits, engagement, positions, risk
from tests.comparison import assert_same_rows

# One range starts after a gap in the snapshots, and another right after a snapshot day.
_DATE_RANGES = [
    (None, date(2025, 2, 24)),
    (date(2025, 2, 25), date(2025, 2, 28)),
    (date(2025, 3, 1), None),
]


@pytest.mark.parametrize(
    "job",
    [
        audits.check_thresholds,
        audits.exact_asset_totals,
        audits.reconcile_attributed_debt,
        audits.reconcile_balances_with_events,
        deposits.deposit_change_breakdown,
        deposits.market_totals,
        engagement.rolling_activity_distribution,
        positions.position_changes,
        risk.emode_switches,
        risk.suspected_liquidations,
    ],
)
def test_batched_runs_match_full_run(spark, odd_data, job):
    batches = [
        job(spark, odd_data, start=start, stop=stop).toArrow()
        for start, stop in _DATE_RANGES
    ]
    assert_same_rows(pa.concat_tables(batches), job(spark, odd_data))


def test_rejects_reversed_range_even_with_lookback(spark, odd_data):
    with pytest.raises(ValueError, match="is after stop"):
        deposits.market_totals(
            spark, odd_data, start=date(2025, 3, 2), stop=date(2025, 3, 1)
        )
