"""Daily snapshot calendars and comparisons between consecutive snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SnapshotCalendar:
    """The dates on which a snapshot was taken, in ascending order."""

    days: tuple[date, ...]

    @classmethod
    def of(cls, snapshots: DataFrame, day_column: str) -> SnapshotCalendar:
        """Build a table's calendar. Collects one row per day, regardless of table size."""
        return cls(
            tuple(
                sorted(
                    row[0] for row in snapshots.select(day_column).distinct().collect()
                )
            )
        )

    def next_day(self, day: Column) -> Column:
        """Return the snapshot date following the given one, or null for the last snapshot."""
        day_pairs = zip(self.days, (*self.days[1:], None), strict=False)
        gaps = [
            pair for pair in day_pairs if not pair[1] or (pair[1] - pair[0]).days > 1
        ]
        if not gaps:
            return F.lit(None).cast("date")
        gap_map = F.create_map(*(F.lit(bound) for pair in gaps for bound in pair))
        return F.when(F.map_contains_key(gap_map, day), gap_map[day]).otherwise(
            F.date_add(day, 1)
        )

    def has_previous_day(self, day: Column) -> Column:
        """Check whether both ``day`` and the previous calendar day have a snapshot."""
        days_with_previous = [
            curr for prev, curr in pairwise(self.days) if (curr - prev).days == 1
        ]
        return day.isin(days_with_previous)


def pair_snapshots(
    snapshots: DataFrame,
    keys: Sequence[str],
    day_column: str,
    values: Sequence[str],
    calendar: SnapshotCalendar,
) -> DataFrame:
    """Pair each key's ``new`` values in a snapshot with its ``old`` values in the previous one.

    Both are structs of ``values``, null where the key is absent; no row is emitted if both are null.
    Rows with the same key and day must be exact duplicates. They are deduplicated before the only
    shuffle, so a task holds at most one entry per key and snapshot day.
    """
    entry = F.struct(F.col(day_column).alias("day"), F.struct(*values).alias("state"))
    history = (
        snapshots.groupBy(*keys)
        .agg(F.sort_array(F.collect_set(entry)).alias("series"))
        .select("*", F.posexplode("series").alias("place", "entry"))
        .select(
            *keys,
            "entry.*",
            calendar.next_day(F.get("series", F.col("place") - 1)["day"]).alias(
                "due_on"
            ),
            calendar.next_day(F.col("entry.day")).alias("next_day"),
            F.get("series", F.col("place") + 1).alias("successor"),
        )
    )

    def build_pair(pair_day_column: str, old: Column, new: Column) -> Column:
        return F.struct(
            F.col(pair_day_column).alias("day"), old.alias("old"), new.alias("new")
        )

    state = F.col("state")
    was_absent = ~F.col("due_on").eqNullSafe(F.col("day"))
    next_state = F.when(
        F.col("successor.day") == F.col("next_day"), F.col("successor.state")
    )
    pairs = F.array(
        F.when(was_absent, build_pair("day", F.lit(None), state)),
        build_pair("next_day", state, next_state),
    )
    return history.select(*keys, F.inline(pairs)).filter(F.col("day").isNotNull())


def with_previous_day(
    df: DataFrame, key: str, day_column: str, lag_columns: Mapping[str, str]
) -> DataFrame:
    """Add each key's values from the previous calendar day, dropping rows that have no such day.

    ``lag_columns`` maps each new column to its source column. Expects one row per key and day.
    """
    window = Window.partitionBy(key).orderBy(day_column)
    lagged = {name: F.lag(source).over(window) for name, source in lag_columns.items()}
    return (
        df.withColumns(
            {
                **lagged,
                "days_apart": F.datediff(day_column, F.lag(day_column).over(window)),
            }
        )
        .filter(F.col("days_apart") == 1)
        .drop("days_apart")
    )
