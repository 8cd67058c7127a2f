"""Current and historical efficiency mode (e-mode) per account."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.versions import as_of_join, latest, build_validity_intervals

# The highest block takes precedence, then the latest file, then the highest mode. Nulls sort lowest.
_PRECEDENCE = ("snapshot_block", "file_day", "emode")


def latest_modes(log: DataFrame) -> DataFrame:
    """Return the latest record per account. Can be applied incrementally to batches in any order."""
    return latest(_get_valid_records(log), ["active_user_address"], _PRECEDENCE)


def build_mode_intervals(log: DataFrame) -> DataFrame:
    """Build each account's e-mode validity intervals, treating null as a distinct mode."""
    records = _get_valid_records(log).withColumnRenamed(
        "active_user_address", "user_address"
    )
    return build_validity_intervals(
        records, "user_address", "file_day", _PRECEDENCE, "emode"
    )


def count_mode_switches(intervals: DataFrame) -> DataFrame:
    """Count daily transitions between non-null modes in the output of ``build_mode_intervals``."""
    window = Window.partitionBy("user_address").orderBy("valid_from")
    return (
        intervals.dropna(subset="emode")
        .withColumn("from_emode", F.lag("emode").over(window))
        .filter(F.col("from_emode") != F.col("emode"))
        .groupBy(
            F.col("valid_from").alias("day"),
            "from_emode",
            F.col("emode").alias("to_emode"),
        )
        .agg(F.count("*").alias("accounts"))
    )


def with_mode(df: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add the ``emode`` known as of each row's day, or null if there is no record."""
    return as_of_join(df, intervals, "user_address", "day")


def with_latest_mode(df: DataFrame, log: DataFrame) -> DataFrame:
    """Add the latest ``emode`` in the log. Avoids building the full history for a single day."""
    modes = latest_modes(log).select(
        F.col("active_user_address").alias("user_address"), "emode"
    )
    return df.join(modes, "user_address", "left")


def _get_valid_records(log: DataFrame) -> DataFrame:
    return log.select("active_user_address", *_PRECEDENCE).dropna(
        subset="active_user_address"
    )
