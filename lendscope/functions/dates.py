"""Feed date parsing and formatting, and UTC conversions independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The JSON feeds format dates like 2025-Mar-02; the object store is partitioned by ISO date.
_FEED_DATE_FORMAT = "yyyy-MMM-dd"
_FEED_DATE = r"\A[0-9]{4}-[A-Z][a-z]{2}-[0-9]{2}\z"
_FOLDER_DATE = r"users_balances_snapshot_date=([0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])"

MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400

# Minimum and maximum Unix timestamps, in seconds, for the years 1 to 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def parse_feed_date(column: str) -> Column:
    """Parse a date formatted like ``2025-Mar-02``, returning null for any other input."""
    return F.when(
        F.col(column).rlike(_FEED_DATE), F.try_to_date(column, _FEED_DATE_FORMAT)
    )


def format_feed_date(column: str) -> Column:
    """Format a date like ``2025-Mar-02``."""
    return F.date_format(column, _FEED_DATE_FORMAT)


def folder_date(column: str) -> Column:
    """Extract the partition date from an object key, returning null if it has none."""
    return F.regexp_extract(column, _FOLDER_DATE, 1).try_cast("date")


def month_start(column: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column, "month")


def time_slot(column: str, slot_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    micros = F.unix_micros(column)
    slot_micros = F.lit(slot_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, slot_micros), slot_micros)


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(column, _SECONDS_PER_DAY).cast("int"))


def from_unix_seconds(seconds: Column) -> Column:
    """Convert Unix seconds to a timestamp, returning null outside the supported years 1 to 9999."""
    return F.when(
        seconds.between(_FIRST_SECOND, _LAST_SECOND), F.timestamp_seconds(seconds)
    )
