"""Check daily money flows against hand-computed values."""

from datetime import date

from lendscope.jobs import engagement
from tests.builders import action, balance_row, reserve, utc, write_market
from tests.comparison import sorted_rows

DAYS = {number: date(2024, 1, number) for number in range(1, 5)}


def test_events_use_event_day_price_and_previous_snapshot_decile(spark, tmp_path):
    def make_event(
        day: int, event_type: str, account: str, block: int, **kwargs
    ) -> tuple:
        """Build an event for one base unit at 23:00 UTC on `day`, with the last day as its feed day."""
        return (
            DAYS[4],
            *action(utc(2024, 1, day, 23), event_type, account, block, **kwargs)[1:],
        )

    data_dir = write_market(
        tmp_path,
        # Day 2 has no snapshot, and by day 3 the two accounts have swapped deposit ranks.
        balances=[
            balance_row(DAYS[day], account, "A", deposit, decimals=decimals)
            for day, account, deposit, decimals in (
                (1, "u1", 200, 0),
                (1, "u2", 900, 0),
                (3, "u1", 9000, 1),
                (3, "u2", 2000, 1),
            )
        ],
        reserves=[
            reserve(day, "A", 10.0 * n, earning=2 * 10**27) for n, day in DAYS.items()
        ],
        actions=[
            make_event(1, "supply", "u1", 1),
            *[make_event(3, "borrow", "u1", 2, sender="u2")] * 2,
            make_event(3, "repay", "u1", 3, asset="unlisted"),
            make_event(3, "flashloan", "u1", 4),
            make_event(4, "withdraw", "u1", 5),
            make_event(4, "repay", "U1", 6),
        ],
    )
    expected = [
        (DAYS[1], 0, 1, 0, 1, 1, 0, 0, 0),
        (DAYS[3], 1, 2, 1, 1, 0, 0, 3, 0),
        (DAYS[4], 0, 1, 0, 1, 0, 0, 0, 4),
        (DAYS[4], 10, 1, 0, 1, 0, 4, 0, 0),
    ]
    assert sorted_rows(engagement.daily_money_flows(spark, data_dir)) == expected
    assert (
        sorted_rows(engagement.daily_money_flows(spark, data_dir, DAYS[3], DAYS[3]))
        == expected[1:2]
    )
