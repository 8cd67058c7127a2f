"""Position changes between consecutive snapshots. Duplicate rows count once.

Amounts are compared as strings to keep full precision, using null-safe equality.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.aggregates import sum_if
from lendscope.functions.big_integers import difference
from lendscope.functions.dates import month_start, utc_day
from lendscope.functions.lending import scaled_tokens, usd_value
from lendscope.functions.numbers import digits_to_double, is_digits
from lendscope.operators.joins import broadcast_if_small
from lendscope.operators.snapshots import (
    SnapshotCalendar,
    pair_snapshots,
    with_previous_day,
)
from lendscope.plans.valuation import parse_reserve_terms
from lendscope.schemas import BALANCES

_POSITION_KEY = ("user_address", "underlying_asset")
_DEPOSIT = "scaled_atoken_balance"
_DEBT = "scaled_variable_debt"
_DAY_SECONDS = 86_400

# A liquidator seizes the repaid value plus a bonus, and prices can drift before the next snapshot.
_SEIZED_TO_REPAID_BOUNDS = (0.5, 2)


def position_changes(balances: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    """Derive CDC records (inserts, updates and deletes) between consecutive snapshots."""
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        _diff_snapshots(balances, (_DEPOSIT, _DEBT), calendar)
        .filter(~F.col("day").isin(*calendar.days[:1]))
        .select(
            "day",
            *_POSITION_KEY,
            change_type.alias("change_type"),
            old[_DEPOSIT].alias("old_deposit"),
            new[_DEPOSIT].alias("new_deposit"),
            old[_DEBT].alias("old_debt"),
            new[_DEBT].alias("new_debt"),
        )
    )


def position_history(balances: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    """Build an SCD Type 2 history with one row per position version. ``valid_to`` is exclusive."""
    next_change_day = F.lead("day").over(
        Window.partitionBy(*_POSITION_KEY).orderBy("day")
    )
    return (
        _diff_snapshots(balances, ("decimals", _DEPOSIT, _DEBT), calendar)
        .withColumn("valid_to", next_change_day)
        .filter(F.col("new").isNotNull())
        .select(*_POSITION_KEY, F.col("day").alias("valid_from"), "valid_to", "new.*")
    )


def restore_snapshot(intervals: DataFrame, day: date) -> DataFrame:
    """Reconstruct a snapshot day's distinct balance rows from ``position_history`` alone."""
    is_valid_on_day = (F.col("valid_from") <= day) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > day)
    )
    return BALANCES.conform(
        intervals.filter(is_valid_on_day).withColumn("snapshot_day", F.lit(day))
    )


def reconcile_with_events(
    balances: DataFrame, events: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    """Per day and asset, count the positions that changed overnight, had an event, or both."""
    # A closed position is equivalent to a missing one, so it can be dropped before the shuffle.
    is_closed = F.col(_DEPOSIT).eqNullSafe("0") & F.col(_DEBT).eqNullSafe("0")
    changes = _diff_snapshots(balances.filter(~is_closed), (_DEPOSIT, _DEBT), calendar)
    changes_and_events = changes.select(
        "day", *_POSITION_KEY, F.lit(True).alias("is_change")
    ).union(events.select(utc_day("block_time"), *_POSITION_KEY, F.lit(False)))
    changed = F.col("changed")
    active = F.col("active")
    return (
        changes_and_events.filter(calendar.has_previous_day(F.col("day")))
        .groupBy("day", *_POSITION_KEY)
        .agg(
            F.bool_or("is_change").alias("changed"),
            (~F.bool_and("is_change")).alias("active"),
        )
        .groupBy("day", "underlying_asset")
        .agg(
            F.count_if(changed & active).alias("explained"),
            F.count_if(~active).alias("changed_only"),
            F.count_if(~changed).alias("active_only"),
        )
    )


def find_suspected_liquidations(
    losses: DataFrame, accounts: DataFrame, events: DataFrame, max_factor: float
) -> DataFrame:
    """Filter the output of ``find_unexplained_losses`` to likely liquidations.

    A loss qualifies if the account was fully valued and below ``max_factor`` the day before, and
    lost about as much collateral as debt. ``accounts`` needs ``is_valued`` and ``health_factor``.
    When ``feeds_complete`` is false, missing events could equally explain the loss.
    """
    at_risk = accounts.filter(
        F.col("is_valued") & (F.col("health_factor") < max_factor)
    ).select(
        F.date_add("day", 1).alias("day"),
        "user_address",
        F.col("health_factor").alias("previous_factor"),
    )
    return (
        losses.filter(
            F.try_divide("seized_usd", "repaid_usd").between(*_SEIZED_TO_REPAID_BOUNDS)
        )
        .join(at_risk, ["day", "user_address"])
        .join(_feed_coverage(events), "day", "left")
        .fillna(False, "feeds_complete")
    )


def _feed_coverage(events: DataFrame) -> DataFrame:
    """Flag whether both the repay and withdraw feeds have events up to the end of each UTC day."""
    last_event_second = F.max(F.pmod(F.unix_seconds("block_time"), _DAY_SECONDS))
    mean_gap = _DAY_SECONDS / F.count("*")
    reaches_day_end = _DAY_SECONDS - last_event_second <= F.greatest(
        10 * mean_gap, F.lit(_DAY_SECONDS / 24)
    )
    return (
        events.filter(F.col("event_type").isin("repay", "withdraw"))
        .groupBy(utc_day("block_time").alias("day"), "event_type")
        .agg(reaches_day_end.alias("runs_on"))
        .groupBy("day")
        .agg((F.count_if("runs_on") == 2).alias("feeds_complete"))
    )


def find_unexplained_losses(
    balances: DataFrame,
    reserves: DataFrame,
    events: DataFrame,
    calendar: SnapshotCalendar,
) -> DataFrame:
    """Find accounts whose debt and collateral both fell overnight with no repay or withdraw event.

    A decrease counts if the account has no matching event for that asset on that UTC day, and is
    valued using that day's reserve. Amounts that are unparseable on either day are ignored.
    """
    balance_exprs = {"withdraw": scaled_tokens(_DEPOSIT), "repay": scaled_tokens(_DEBT)}
    decreases = (
        pair_snapshots(
            balances.withColumns(balance_exprs),
            _POSITION_KEY,
            "snapshot_day",
            [*balance_exprs],
            calendar,
        )
        .filter(calendar.has_previous_day(F.col("day")))
        .withColumns(
            {
                name: _field_or_zero("old", name) - _field_or_zero("new", name)
                for name in balance_exprs
            }
        )
        .unpivot(["day", *_POSITION_KEY], [*balance_exprs], "event_type", "fall")
        .filter(F.col("fall") > 0)
    )
    event_keys = events.select(
        utc_day("block_time").alias("day"), *_POSITION_KEY, "event_type"
    )
    is_debt = F.col("event_type") == "repay"
    return (
        decreases.join(event_keys.distinct(), event_keys.columns, "left_anti")
        .join(
            broadcast_if_small(parse_reserve_terms(reserves)),
            ["day", "underlying_asset"],
        )
        .withColumn(
            "index",
            F.when(is_debt, F.col("debt_index")).otherwise(F.col("deposit_index")),
        )
        .withColumn("usd", usd_value(F.col("fall"), "index"))
        .groupBy("day", "user_address")
        .agg(
            sum_if(is_debt, "usd").alias("repaid_usd"),
            sum_if(~is_debt, "usd").alias("seized_usd"),
        )
        .filter(F.least("repaid_usd", "seized_usd") > 0)
    )


def deposit_change_breakdown(
    balances: DataFrame, reserves: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    """Split each asset's overnight change in deposit value into flows, interest and price effect.

    Accounts whose amount is unparseable on either day are excluded from that day's change.
    """
    token_balances = balances.withColumn("tokens", scaled_tokens(_DEPOSIT))
    nonzero_deposits = token_balances.filter(~F.col(_DEPOSIT).eqNullSafe("0"))
    old_tokens = _field_or_zero("old", "tokens")
    new_tokens = _field_or_zero("new", "tokens")
    flows = (
        pair_snapshots(
            nonzero_deposits, _POSITION_KEY, "snapshot_day", ["tokens"], calendar
        )
        .filter(old_tokens.isNotNull() & new_tokens.isNotNull())
        .groupBy("day", "underlying_asset")
        .agg(
            F.sum(F.greatest(new_tokens - old_tokens, F.lit(0.0))).alias("added"),
            F.sum(F.greatest(old_tokens - new_tokens, F.lit(0.0))).alias("removed"),
            F.sum(old_tokens).alias("opening"),
        )
    )
    reserve_changes = (
        _compute_overnight_reserve_changes(reserves)
        .filter(calendar.has_previous_day(F.col("day")))
        .dropna(subset=["deposit_index_change", "price_change"])
    )
    opening_balance = F.zeroifnull("opening")
    return reserve_changes.join(flows, ["day", "underlying_asset"], "left").select(
        "day",
        "underlying_asset",
        usd_value(F.zeroifnull("added"), "deposit_index").alias("inflow_usd"),
        usd_value(F.zeroifnull("removed"), "deposit_index").alias("outflow_usd"),
        usd_value(opening_balance, "deposit_index_change").alias("interest_usd"),
        usd_value(opening_balance, "opening_deposit_index", "price_change").alias(
            "price_effect_usd"
        ),
    )


def nightly_interest(balances: DataFrame, reserves: DataFrame) -> DataFrame:
    """Compute the interest each distinct position earns and owes overnight after its snapshot.

    Unknown interest defaults to 0.
    """
    reserve_changes = _compute_overnight_reserve_changes(reserves).withColumn(
        "snapshot_day", F.date_sub("day", 1)
    )

    def compute_interest(amount_column: str, index_change_column: str) -> Column:
        return F.zeroifnull(
            usd_value(scaled_tokens(amount_column), index_change_column)
        )

    return (
        balances.join(
            broadcast_if_small(reserve_changes),
            ["snapshot_day", "underlying_asset"],
            "left",
        )
        .select(
            F.col("snapshot_day").alias("day"),
            *_POSITION_KEY,
            compute_interest(_DEPOSIT, "deposit_index_change").alias("earned_usd"),
            compute_interest(_DEBT, "debt_index_change").alias("owed_usd"),
        )
        .distinct()
    )


def monthly_interest(accruals: DataFrame) -> DataFrame:
    """Sum ``nightly_interest`` per account and calendar month."""
    # A bitmask with one bit per day of the month counts distinct days without an extra shuffle.
    day_bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth("day") - 1)
    return accruals.groupBy(
        "user_address", month_start("day").alias("month_start")
    ).agg(
        F.sum("earned_usd").alias("earned_usd"),
        F.sum("owed_usd").alias("owed_usd"),
        F.bit_count(F.bit_or(day_bit)).alias("snapshots"),
    )


def interest_margin(accruals: DataFrame) -> DataFrame:
    """Sum ``nightly_interest`` per calendar month and asset, with the margin (owed minus earned)."""
    return (
        accruals.groupBy(month_start("day").alias("month_start"), "underlying_asset")
        .agg(
            F.sum("earned_usd").alias("earned_usd"), F.sum("owed_usd").alias("owed_usd")
        )
        .withColumn("margin_usd", F.col("owed_usd") - F.col("earned_usd"))
    )


def _field_or_zero(struct_column: str, field: str) -> Column:
    """Read a field of ``old`` or ``new``: 0 if the position is missing, null if unparseable."""
    return F.when(F.col(struct_column).isNull(), 0.0).otherwise(
        F.col(struct_column)[field]
    )


def _diff_snapshots(
    balances: DataFrame, value_columns: Sequence[str], calendar: SnapshotCalendar
) -> DataFrame:
    pairs = pair_snapshots(
        balances, _POSITION_KEY, "snapshot_day", value_columns, calendar
    )
    return pairs.filter(~F.col("old").eqNullSafe(F.col("new")))


def _compute_overnight_reserve_changes(reserves: DataFrame) -> DataFrame:
    """Compute each reserve's index and price changes since the previous day; null if unknown."""

    def compute_index_change(index_column: str) -> Column:
        columns = (index_column, f"old_{index_column}")
        closing, opening = (F.when(is_digits(name), F.col(name)) for name in columns)
        return difference(closing, opening)

    cleaned_reserves = reserves.withColumn(
        "price_usd", F.when(~F.isnan("price_usd"), F.col("price_usd"))
    )
    tracked_columns = ("liquidity_index", "variable_borrow_index", "price_usd")
    lag_columns = {f"old_{name}": name for name in tracked_columns}
    return with_previous_day(
        cleaned_reserves, "underlying_asset", "snapshot_day", lag_columns
    ).select(
        F.col("snapshot_day").alias("day"),
        "underlying_asset",
        "price_usd",
        (F.col("price_usd") - F.col("old_price_usd")).alias("price_change"),
        digits_to_double("liquidity_index").alias("deposit_index"),
        digits_to_double("old_liquidity_index").alias("opening_deposit_index"),
        compute_index_change("liquidity_index").alias("deposit_index_change"),
        compute_index_change("variable_borrow_index").alias("debt_index_change"),
    )
