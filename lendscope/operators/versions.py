"""Operators for versioned records: deduplication, validity intervals and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to ``order``, with nulls sorting lowest.

    Ties are broken by the remaining columns, so the result does not depend on row order.
    Using an aggregate instead of a ranking window reduces hot keys before the shuffle and also
    works on streaming DataFrames.
    """
    tiebreakers = [name for name in rows.columns if name not in (*keys, *order)]
    latest_rows = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *tiebreakers)).alias("winner")
    )
    return latest_rows.select(*keys, "winner.*").select(*rows.columns)


def build_validity_intervals(
    log: DataFrame, key: str, known_on: str, order: Sequence[str], value_column: str
) -> DataFrame:
    """Build an SCD Type 2 history from a log, with one row per key and period of unchanged value.

    A record applies from its ``known_on`` day, but ``order`` sets precedence, so late-arriving stale
    records have no effect. ``valid_to`` is exclusive, and null for the current interval. The log is
    first deduplicated by key and day, which bounds each window partition by the number of days.
    """
    window = Window.partitionBy(key).orderBy(known_on)
    version = F.struct(*dict.fromkeys([*order, value_column]))
    daily_values = latest(
        log, [key, known_on], [name for name in order if name != known_on]
    ).select(
        key, known_on, F.max(version).over(window)[value_column].alias(value_column)
    )
    is_first = F.lag(known_on).over(window).isNull()
    has_changed = ~F.lag(value_column).over(window).eqNullSafe(F.col(value_column))
    return (
        daily_values.withColumn("starts_run", is_first | has_changed)
        .filter("starts_run")
        .select(
            key,
            F.col(known_on).alias("valid_from"),
            F.lead(known_on).over(window).alias("valid_to"),
            value_column,
        )
    )


def as_of_join(
    rows: DataFrame, intervals: DataFrame, key: str, day_column: str
) -> DataFrame:
    """Left join each row to its key's interval valid on that day. Unmatched rows get nulls."""
    history = intervals.withColumnRenamed(key, "interval_key")
    join_condition = (
        (F.col(key) == F.col("interval_key"))
        & (F.col("valid_from") <= F.col(day_column))
        & (F.col("valid_to").isNull() | (F.col(day_column) < F.col("valid_to")))
    )
    return rows.join(history, join_condition, "left").drop(
        "interval_key", "valid_from", "valid_to"
    )
