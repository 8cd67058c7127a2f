"""Exact arithmetic on digit strings that exceed the precision of Spark's numeric types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Five 18-digit limbs fit any 256-bit amount (at most 78 digits).
_LIMB_DIGITS = 18
_LIMBS = 5
_MAX_DIGITS = _LIMB_DIGITS * _LIMBS


def exact_sum(column: str) -> Column:
    """Sum digit strings exactly, returning a string without leading zeros.

    Nulls are ignored. Each limb uses the built-in ``sum``, so Spark can partially aggregate before
    the shuffle. Carries are propagated once per group.
    """
    base = F.lit(10**_LIMB_DIGITS)
    carry = F.lit(0)
    limb_strings = []
    for limb_index in range(_LIMBS):
        total = F.coalesce(F.sum(_extract_limb(column, limb_index)), F.lit(0)) + carry
        limb_strings.append(F.lpad((total % base).cast("string"), _LIMB_DIGITS, "0"))
        carry = F.call_function("div", total, base)
    padded_sum = F.concat(carry.cast("string"), *reversed(limb_strings))
    overflow_error = F.raise_error(
        f"{column} holds a number of more than {_MAX_DIGITS} digits"
    )
    return F.when(
        F.max(F.octet_length(column)) > _MAX_DIGITS, overflow_error
    ).otherwise(F.regexp_replace(padded_sum, r"\A0+(?=[0-9])", ""))


def difference(minuend: Column, subtrahend: Column) -> Column:
    """Subtract two digit strings and return a double, or null if either is null.

    Numbers of up to 38 digits are subtracted before rounding to avoid catastrophic cancellation.
    """
    exact = minuend.try_cast("decimal(38, 0)") - subtrahend.try_cast("decimal(38, 0)")
    return F.coalesce(
        exact.cast("double"), minuend.cast("double") - subtrahend.cast("double")
    )


def _extract_limb(column: str, limb_index: int) -> Column:
    """Extract a limb by index (0 is least significant), or null if the number is too short."""
    digits = F.substring(column, -(limb_index + 1) * _LIMB_DIGITS, _LIMB_DIGITS)
    has_limb = F.octet_length(column) > limb_index * _LIMB_DIGITS
    return F.when(has_limb, digits.cast("bigint").cast("decimal(28, 0)"))
