"""Gap-based sessionization of time spans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.dates import MICROS_PER_SECOND, time_slot


def merge_spans(
    spans: DataFrame, key: str, gap_seconds: int, sum_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's spans that are at most ``gap_seconds`` apart, summing ``sum_columns``.

    A span runs from ``session_start`` to ``session_end`` and may be a single event or the result of
    an earlier merge. Spans starting in the same ``gap_seconds`` time bucket always share a session,
    so they are pre-aggregated before the shuffle, reducing even a hot key to one row per bucket.
    """

    def aggregate_spans(df: DataFrame, group_id: Column) -> DataFrame:
        merged = df.groupBy(key, group_id.alias("group")).agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        return merged.drop("group")

    window = Window.partitionBy(key).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("session_start") - F.unix_micros(max_previous_end)
    sessionized = (
        aggregate_spans(spans, time_slot("session_start", gap_seconds))
        .withColumn("opens", gap_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("session", F.count_if("opens").over(window))
    )
    return aggregate_spans(sessionized, F.col("session"))
