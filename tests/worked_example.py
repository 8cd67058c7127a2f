"""A synthetic market with five accounts over two days, small enough to verify by hand.

The price of A halves on day 2. Deposits in B have accrued 10% interest and debts in B 25%.

=======  ======================  ======================  ==========================================
account  day 1: deposit / debt   day 2: deposit / debt   cases covered
=======  ======================  ======================  ==========================================
u1       6000 / 2600             3000 / 2600             becomes liquidatable; stale e-mode ignored
u2       4400 / 3000             3300 / 2500             2 deposit x 2 debt assets; enables e-mode
u3       40000 / 0               20000 / 0               amount exceeds 64 bits; no debt
u4       55 / 200                55 / 200                borrower below the minimum deposit
u5       1100 / 900              1100 / 900              has no e-mode record
=======  ======================  ======================  ==========================================
"""

from datetime import date

from tests.builders import action, balance_row, reserve, utc

DAY_1, DAY_2 = date(2024, 1, 1), date(2024, 1, 2)


def worked_example_tables() -> dict[str, list[tuple]]:
    """Return the rows of the five input tables, keyed by table name."""
    positions = [
        ("u1", "A", 3 * 10**18, 0, 18),
        ("u1", "B", 0, 2080 * 10**6, 6),
        ("u2", "A", 11 * 10**17, 5 * 10**17, 18),
        ("u2", "B", 2000 * 10**6, 1600 * 10**6, 6),
        ("u3", "A", 20 * 10**18, 0, 18),
        ("u4", "B", 50 * 10**6, 160 * 10**6, 6),
        ("u5", "B", 1000 * 10**6, 720 * 10**6, 6),
    ]
    events = [("supply", "u1", "u9")] * 6 + [("borrow", "u9", "u2")]
    events += [("repay", "u2", None)] * 5 + [("withdraw", "u3", None)] * 27
    return {
        "balances": [
            balance_row(day, *row) for day in (DAY_1, DAY_2) for row in positions
        ],
        "reserves": [
            row
            for day, price in ((DAY_1, 2000.0), (DAY_2, 1000.0))
            for row in (
                reserve(day, "A", price, 8000),
                reserve(day, "B", 1.0, 7500, earning=11 * 10**26, owing=125 * 10**25),
                reserve(day, "C", 5.0, 0),
            )
        ],
        "symbols": [("A", "AAA"), ("B", "BBB")],
        "emodes": [(DAY_1, f"u{i}", 99 + i, 0) for i in (1, 2, 3, 4)]
        + [(DAY_2, "u2", 200, 1), (DAY_2, "u1", 90, 1)],
        "actions": [
            action(utc(2024, 1, 2), action_type, account, block, sender)
            for block, (action_type, account, sender) in enumerate(events)
        ],
    }
