"""Check loan lifetimes against hand-computed values and a reference FIFO implementation."""

import random
from collections import defaultdict, deque
from datetime import timedelta

import pytest

from lendscope.plans import loans
from tests.builders import action, arrow_table, make_market, utc
from tests.comparison import assert_same_rows, sorted_rows

COLUMNS = {
    "block_number": "bigint",
    "log_index": "bigint",
    "user_address": "string",
    "underlying_asset": "string",
    "opened_at": "timestamp",
    "closed_at": "timestamp",
    "repayments": "bigint",
    "outstanding": "string",
}


def action_row(
    seq: int, event_type: str, amount, account: str | None = "u1", **kwargs
) -> tuple:
    """Build an action row, with ten events per block and timestamps out of sequence order."""
    event_time = utc(2024, 1, 1) + timedelta(minutes=seq * 37 % 1009)
    leading_fields = action(event_time, event_type, account, 0, **kwargs)[:5]
    return (
        *leading_fields,
        None if amount is None else str(amount),
        *divmod(seq, 10),
        event_time,
    )


def reference_fifo_loans(actions: list[tuple]) -> list[list]:
    all_loans, queues = [], defaultdict(deque)
    for (
        _,
        event_type,
        sender,
        owner,
        asset,
        raw_amount,
        block,
        log_index,
        event_time,
    ) in actions:
        account, amount = owner or sender, int(raw_amount)
        queue = queues[account, asset]
        if event_type == "borrow":
            all_loans.append(
                dict(
                    zip(
                        COLUMNS,
                        (block, log_index, account, asset, event_time, None, 0, amount),
                    )
                )
            )
            queue.append(all_loans[-1])
        while event_type == "repay" and amount and queue:
            paid = min(amount, queue[0]["outstanding"])
            amount -= paid
            queue[0]["outstanding"] -= paid
            queue[0]["repayments"] += 1
            if not queue[0]["outstanding"]:
                queue.popleft()["closed_at"] = event_time
    return [
        list({**loan, "outstanding": str(loan["outstanding"])}.values())
        for loan in all_loans
    ]


def test_repayments_apply_fifo_and_overpayment_is_ignored(spark):
    actions = [
        action_row(0, "repay", 99),
        *[action_row(1, "borrow", "0010", sender="router")] * 2,
        action_row(2, "borrow", 5),
        *[action_row(3, "repay", 4)] * 2,
        action_row(4, "repay", 50),
        action_row(5, "repay", 50),
        action_row(6, "borrow", 10**77),
        action_row(7, "borrow", 3),
        action_row(8, "repay", 1),
        action_row(9, "repay", 1, account="U1"),
        action_row(10, "borrow", 1, account=None),
        action_row(11, "withdraw", 1),
        *(
            action_row(20 + n, "borrow", bad)
            for n, bad in enumerate([None, "", "00", "1.0", "-1", "7\n"])
        ),
    ]
    actual = loans.compute_loan_lifetimes(make_market(spark, actions=actions).events())
    actual = actual.withColumn("is_open", actual.closed_at.isNull())
    assert sorted_rows(actual, "log_index", "is_open", "repayments", "outstanding") == [
        (1, False, 2, "0"),
        (2, False, 1, "0"),
        (6, True, 1, "9" * 77),
        (7, True, 0, "3"),
    ]


@pytest.mark.parametrize("stretches", [1, 23])
def test_loans_match_fifo_reference_for_any_partitioning(spark, stretches):
    rng = random.Random(5)
    amounts = {
        "small": range(1, 6),
        "wide": [1, 10**26 - 1, 10**26, 10**52 - 1, 10**52 + 1, 2**256 - 1, 10**78 - 1],
    }
    actions = []
    for seq in range(4_000):
        asset = rng.choice(list(amounts))
        account = rng.choice(["hot", f"u{seq % 50}"])
        event_type = rng.choice(["borrow", "repay"])
        actions.append(
            action_row(
                seq, event_type, rng.choice(amounts[asset]), account, asset=asset
            )
        )
    actions += [action_row(4_000, "borrow", 10**30, "slow")]
    actions += [action_row(seq, "repay", 1, "slow") for seq in range(4_001, 5_000)]
    actions += [action_row(seq, "borrow", 1, "sudden") for seq in range(5_000, 6_000)]
    actions += [action_row(6_000, "repay", 900, "sudden")]

    input_rows = rng.sample(actions, len(actions)) + actions[::7]
    actual = loans.compute_loan_lifetimes(
        make_market(spark, actions=input_rows).events(), stretches
    )
    assert_same_rows(actual, arrow_table(reference_fifo_loans(actions), **COLUMNS))


def test_amount_over_78_digits_raises_instead_of_truncating(spark):
    events = make_market(spark, actions=[action_row(0, "borrow", 10**78)]).events()
    with pytest.raises(Exception, match="more than 78 digits"):
        loans.compute_loan_lifetimes(events)
