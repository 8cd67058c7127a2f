"""Strict parsing of numeric strings. A plain cast would accept ``NaN`` or ``7d``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Use ``\z`` because ``$`` also matches before a trailing newline.
_DIGITS = r"\A[0-9]+\z"
_INTEGER = r"\A-?[0-9]+\z"
_WHOLE_NUMBER = r"\A(-?[0-9]+)(?:\.0+)?\z"
_DECIMAL_NUMBER = r"\A-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?\z"


def is_digits(column: str) -> Column:
    """Check whether a string is non-empty and all ASCII digits. Returns false for null."""
    return F.col(column).isNotNull() & F.col(column).rlike(_DIGITS)


def digits_to_double(column: str) -> Column:
    """Parse an unsigned integer of any length to the nearest double, returning null if invalid."""
    text = F.col(column)
    # Fast path: half of all amounts are "0" and can skip the regex and the cast.
    return F.when(text == "0", 0.0).when(text.rlike(_DIGITS), text.cast("double"))


def to_integer(column: str, sql_type: str) -> Column:
    """Parse an integer as ``sql_type``, returning null on invalid input or overflow."""
    return F.when(F.col(column).rlike(_INTEGER), F.col(column).try_cast(sql_type))


def to_whole_number(column: str) -> Column:
    """Parse a 32-bit integer formatted like ``1`` or ``1.0``, returning null if invalid."""
    return F.regexp_extract(column, _WHOLE_NUMBER, 1).try_cast("int")


def to_finite_double(column: str) -> Column:
    """Parse decimal or scientific notation, returning null on invalid input or overflow."""
    number = F.col(column).try_cast("double")
    return F.when(
        F.col(column).rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number
    )


def round_for_ranking(column: str) -> Column:
    """Round a double to 41 significant bits (about 12 digits) using Veltkamp splitting.

    The low-order bits of a floating-point sum depend on summation order. Rank sums by this value
    so that accounts with identical holdings tie regardless of row order or partitioning.
    """
    scaled = F.col(column) * float(2**12 + 1)
    return scaled - (scaled - F.col(column))
