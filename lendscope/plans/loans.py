"""FIFO matching of repayments to loans.

Instead of simulating a queue, an account's loans in each asset are mapped to consecutive intervals
of cumulative amount, as are the applied portions of its repayments. A repayment pays exactly the
loans whose intervals it overlaps. Both steps use only running sums and maxima, so even a single
account can be distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions import wide_amounts as wide
from lendscope.functions.numbers import is_digits
from lendscope.operators.running import KeyedOrder
from lendscope.plans.event_patterns import EVENT_KEY
from lendscope.storage.workspace import materialize, release

_DEBT_KEY = ("user_address", "underlying_asset")
_EVENT_ORDER = KeyedOrder(_DEBT_KEY, EVENT_KEY)

# Tie-breaker: a repayment that starts exactly where a loan ends sorts after that loan.
_CUMULATIVE_AMOUNT_ORDER = KeyedOrder(_DEBT_KEY, ("position", "is_repay"))


def compute_loan_lifetimes(
    events: DataFrame, num_splits: int | None = None
) -> DataFrame:
    """Return one row per credited borrow event, with its repayment count and outstanding amount.

    Events are deduplicated, and dropped unless their amount is a positive integer string. Any
    repayment in excess of the open loans is ignored. ``num_splits`` affects only parallelism.
    """
    flows = _EVENT_ORDER.split(_get_debt_flows(events), num_splits)
    intervals = materialize(_assign_amount_intervals(flows))
    partitioned_intervals = _CUMULATIVE_AMOUNT_ORDER.split(intervals, num_splits)
    release(flows, intervals)
    return _match_repayments_fifo(partitioned_intervals)


def _get_debt_flows(events: DataFrame) -> DataFrame:
    is_positive = is_digits("amount") & F.col("amount").rlike("[1-9]")
    is_repay = (F.col("event_type") == "repay").alias("is_repay")
    return (
        events.filter(F.col("event_type").isin("borrow", "repay") & is_positive)
        .select(*_DEBT_KEY, *EVENT_KEY, "block_time", is_repay, "amount")
        .distinct()
        .withColumn("amount", wide.from_digits(F.col("amount")))
    )


def _assign_amount_intervals(flows: DataFrame) -> DataFrame:
    """Assign cumulative ``start`` and ``end`` amounts to each loan and each applied repayment.

    The total overpayment dropped so far is the running maximum of the amount by which repayments
    exceed borrows. ``position`` is the ``end`` of a loan and the ``start`` of a repayment.
    """
    amount = F.col("amount")
    is_repay = F.col("is_repay")
    side_conditions = {"lent": ~is_repay, "repaid": is_repay}
    sum_exprs = {
        f"{side}_{part}": F.when(condition, amount[part])
        for side, condition in side_conditions.items()
        for part in wide.PARTS
    }
    lent, repaid = (
        {part: F.col(f"{side}_{part}") for part in wide.PARTS}
        for side in side_conditions
    )
    excess = wide.from_part_totals(
        [repaid[part] + amount[part] - lent[part] for part in wide.PARTS]
    )
    running_totals = _EVENT_ORDER.before(flows, sums=sum_exprs)
    with_overpayment = _EVENT_ORDER.before(
        running_totals, maxima={"dropped": F.when(is_repay, excess)}
    )

    overpayment = F.greatest("dropped", wide.zero())
    start = {
        part: F.when(is_repay, repaid[part] - overpayment[part]).otherwise(lent[part])
        for part in wide.PARTS
    }
    uncapped_end = wide.from_part_totals(
        [start[part] + amount[part] for part in wide.PARTS]
    )
    repayment_cap = F.when(is_repay, wide.from_part_totals(list(lent.values())))
    return (
        with_overpayment.select(
            *_DEBT_KEY,
            *EVENT_KEY,
            "block_time",
            "is_repay",
            wide.from_part_totals(list(start.values())).alias("start"),
            F.least(uncapped_end, repayment_cap).alias("end"),
        )
        .filter(F.col("start") < F.col("end"))
        .withColumn(
            "position", F.when(is_repay, F.col("start")).otherwise(F.col("end"))
        )
    )


def _match_repayments_fifo(intervals: DataFrame) -> DataFrame:
    """Match each loan to the repayments that start before its interval ends.

    Repayments fully consumed by earlier loans are excluded.
    """
    is_repay, end = F.col("is_repay"), F.col("end")
    last_repay_end = F.col("last_repay.end")
    with_repayments = _CUMULATIVE_AMOUNT_ORDER.before(
        intervals,
        sums={"begun": is_repay.cast("int")},
        maxima={"last_repay": F.when(is_repay, F.struct("end", "block_time"))},
    )
    consumed_count = F.col("begun") - F.when(last_repay_end > end, 1).otherwise(0)
    outstanding = wide.subtract(end, F.least(end, F.greatest("start", last_repay_end)))
    return (
        _CUMULATIVE_AMOUNT_ORDER.before(
            with_repayments, maxima={"spent": F.when(~is_repay, consumed_count)}
        )
        .filter(~is_repay)
        .select(
            *EVENT_KEY,
            *_DEBT_KEY,
            F.col("block_time").alias("opened_at"),
            F.when(last_repay_end >= end, F.col("last_repay.block_time")).alias(
                "closed_at"
            ),
            (F.col("begun") - F.zeroifnull("spent")).alias("repayments"),
            wide.to_digits(outstanding).alias("outstanding"),
        )
    )
