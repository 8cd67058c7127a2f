"""Row-level lending market formulas."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.numbers import digits_to_double
from lendscope.rules import (
    DELEGABLE_EVENTS,
    FLOOR_USD,
    INDEX_UNIT,
    NO_DEBT_FACTOR,
    OWN_EVENTS,
)


def scaled_tokens(amount_column: str) -> Column:
    """Convert a raw amount to token units before interest, using the row's ``decimals``.

    Returns null if the amount is not a digit string.
    """
    return F.try_divide(digits_to_double(amount_column), F.pow(10.0, "decimals"))


def usd_value(
    tokens: Column, index_column: str, price_column: str = "price_usd"
) -> Column:
    """Compute the USD value of scaled tokens, including accrued interest.

    Operand order affects floating-point rounding, which determines the band of boundary values.
    """
    return tokens * F.col(index_column) * INDEX_UNIT * F.col(price_column)


def is_depositor(floor_usd: float = FLOOR_USD) -> Column:
    """Check whether an account's ``deposit_usd`` exceeds ``floor_usd``."""
    return F.col("deposit_usd") > floor_usd


def is_borrower(floor_usd: float = FLOOR_USD) -> Column:
    """Check whether an account's ``debt_usd`` exceeds ``floor_usd``."""
    return F.col("debt_usd") > floor_usd


def weighted_collateral() -> Column:
    """Return the threshold-weighted collateral value for the row's ``emode``.

    Per-reserve thresholds apply only in mode 0. An unknown mode is treated as e-mode enabled.
    """
    return F.when(F.col("emode") == 0, F.col("weighted_off_usd")).otherwise(
        F.col("weighted_on_usd")
    )


def health_factor(weighted_usd: Column, debt_usd: Column) -> Column:
    """Return weighted collateral divided by debt, or ``NO_DEBT_FACTOR`` if debt is zero.

    An account with a health factor below 1 is liquidatable.
    """
    return F.when(debt_usd == 0, NO_DEBT_FACTOR).otherwise(
        F.try_divide(weighted_usd, debt_usd)
    )


def credited_account() -> Column:
    """Return the account whose position an event changes, or null if no position changes."""
    event_type = F.col("event_type")
    return F.when(event_type.isin(*DELEGABLE_EVENTS), F.col("on_behalf_of")).when(
        event_type.isin(*OWN_EVENTS), F.col("user_address")
    )
