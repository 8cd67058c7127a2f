"""Change detection for daily input and the published measures derived from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_snapshot_digests(df: DataFrame) -> DataFrame:
    """Compute an order-independent digest per ``snapshot_day``. Input rows must be distinct."""
    # xxhash64 skips nulls, so hash null flags too to detect a value moving between columns.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return df.groupBy("snapshot_day").agg(F.bit_xor(row_hash).alias("digest"))


def compute_mode_toggle_hashes(intervals: DataFrame) -> DataFrame:
    """XOR the hashes of the accounts that enter or leave mode 0 on each day.

    The cumulative XOR up to a day fingerprints the accounts then in mode 0, which is the only
    e-mode state that affects health. A late-arriving record changes it only on the affected days.
    """
    boundary_days = F.explode(F.array_compact(F.array("valid_from", "valid_to")))
    return (
        intervals.filter(F.col("emode") == 0)
        .select("user_address", boundary_days.alias("day"))
        .groupBy("day")
        .agg(F.bit_xor(F.xxhash64("user_address")).alias("toggle"))
    )


def find_changed_measures(
    published: DataFrame,
    restated: DataFrame,
    item_columns: Sequence[str],
    measure: str,
    tolerance: float,
) -> DataFrame:
    """Find measures, per day and item, that differ by more than ``tolerance`` times the larger one.

    A row missing from one version has a null measure on that side, which is compared as 0.
    """

    def select_measure(report: DataFrame, alias: str) -> DataFrame:
        label = F.concat_ws(">", *item_columns).alias("item")
        return report.select("day", label, F.col(measure).cast("double").alias(alias))

    old = F.zeroifnull("old_measure")
    new = F.zeroifnull("new_measure")
    return (
        select_measure(published, "old_measure")
        .join(select_measure(restated, "new_measure"), ["day", "item"], "full")
        .filter(F.abs(new - old) > tolerance * F.greatest(old, new))
    )
