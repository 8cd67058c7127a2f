"""Token amounts of up to 78 digits as values that Spark can add, subtract, compare and sort.

A *wide amount* is a struct of three decimals, most significant first. The lower two are in
[0, 10^26) and the first holds the sign, so struct ordering matches numeric ordering. Each part has
12 digits of headroom, so the built-in ``sum`` can add 10^12 values before carry propagation.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTS = ("high", "middle", "low")

_PART_DIGITS = 26
_MAX_DIGITS = _PART_DIGITS * len(PARTS)
_PART_TYPE = "decimal(38, 0)"


def from_digits(digits: Column) -> Column:
    """Parse ASCII digits into a wide amount. Fails above 78 digits, excluding leading zeros."""
    significant_digits = F.ltrim(digits, F.lit("0"))
    padded = F.when(
        F.length(significant_digits) > _MAX_DIGITS,
        F.raise_error(f"an amount has more than {_MAX_DIGITS} digits"),
    ).otherwise(F.lpad(significant_digits, _MAX_DIGITS, "0"))
    starts = range(1, _MAX_DIGITS, _PART_DIGITS)
    return _build_amount_struct(
        [F.substring(padded, start, _PART_DIGITS) for start in starts]
    )


def to_digits(amount: Column) -> Column:
    """Format a non-negative wide amount as a digit string without leading zeros."""
    high, *lower_parts = (amount[part].cast("string") for part in PARTS)
    padded = F.concat(high, *(F.lpad(part, _PART_DIGITS, "0") for part in lower_parts))
    return F.regexp_replace(padded, r"\A0+(?=[0-9])", "")


def zero() -> Column:
    """Return zero as a wide amount."""
    return _build_amount_struct([F.lit(0)] * len(PARTS))


def from_part_totals(totals: Sequence[Column]) -> Column:
    """Build a wide amount from per-part sums or differences, propagating carries.

    ``totals`` must be in ``PARTS`` order.
    """
    high, middle, low = totals
    carry, low = _floor_divide(low)
    carry, middle = _floor_divide(middle + carry)
    return _build_amount_struct([high + carry, middle, low])


def subtract(minuend: Column, subtrahend: Column) -> Column:
    """Subtract two wide amounts. The result may be negative."""
    return from_part_totals([minuend[part] - subtrahend[part] for part in PARTS])


def _floor_divide(total: Column) -> tuple[Column, Column]:
    base = F.lit(Decimal(10**_PART_DIGITS))
    remainder = F.pmod(total, base)
    return F.call_function("div", total - remainder, base), remainder


def _build_amount_struct(parts: Sequence[Column]) -> Column:
    return F.struct(
        *(part.cast(_PART_TYPE).alias(name) for part, name in zip(parts, PARTS))
    )
