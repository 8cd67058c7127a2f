"""As-of matching of events to their latest precursor within a time limit, without a self-join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.dates import MICROS_PER_SECOND, time_slot
from lendscope.operators.versions import latest


def match_last_precursors(
    events: DataFrame,
    key: str,
    order: Sequence[str],
    time_col: str,
    is_precursor: Column,
    limit_seconds: int,
) -> DataFrame:
    """Match each non-precursor ``event`` to its key's latest ``precursor``, both as row structs.

    A precursor qualifies if it comes earlier in ``order``, which must be unique, and its timestamp
    is 0 to ``limit_seconds`` seconds before the event's. Unmatched events are dropped. Time is
    split into slots of ``limit_seconds``, and each precursor is replicated into the next slot. This
    spreads hot keys across many tasks, and each slot needs one ordered pass.
    """
    limit_micros = limit_seconds * MICROS_PER_SECOND
    row_struct = F.struct(*dict.fromkeys([*order, *events.columns]))
    slot = time_slot(time_col, limit_seconds)
    slotted = events.select(
        key,
        *order,
        F.unix_micros(time_col).alias("micros"),
        F.when(is_precursor, row_struct).alias("precursor"),
        F.when(~is_precursor, row_struct).alias("event"),
        F.explode(F.sequence(slot, slot + is_precursor.cast("int"))).alias("slot"),
    )

    slot_window = Window.partitionBy(key, "slot")
    is_out_of_order = F.col("micros") < F.lag("micros").over(
        slot_window.orderBy(*order)
    )
    bucket_window = Window.partitionBy(key, "slot", "span").orderBy(*order)
    gap_micros = F.col("micros") - F.unix_micros(F.col("precursor")[time_col])
    candidates = (
        slotted.withColumn("runs_backwards", is_out_of_order)
        .withColumn("disordered", F.bool_or("runs_backwards").over(slot_window))
        .withColumn(
            "span",
            F.explode_outer(F.when(F.col("disordered"), _time_buckets(limit_micros))),
        )
        .withColumn("precursor", F.max("precursor").over(bucket_window))
        .filter(F.col("event").isNotNull() & gap_micros.between(0, limit_micros))
        .select(key, "slot", "event", "precursor")
    )
    return latest(candidates, [key, "slot", "event"], ["precursor"]).select(
        "event", "precursor"
    )


def _time_buckets(limit_micros: int) -> Column:
    """Return the time buckets a row belongs to, for slots with out-of-order timestamps.

    In such slots the latest precursor may be outside the time limit while an earlier one is within
    it. Buckets are dyadic intervals (aligned, with power-of-two widths). An event gets the first
    and last bucket of each width that fit in its lookback window, which together cover the window;
    a precursor gets the bucket of each width that contains it. A precursor is then within an
    event's time limit if and only if they share a bucket.
    """
    micros = F.col("micros")

    def buckets_at_level(level: Column) -> Column:
        def bucket_id(timestamp: Column) -> Column:
            return F.call_function("shiftright", timestamp, level)

        first = bucket_id(micros - limit_micros - 1) + 1
        last = bucket_id(micros + 1) - 1
        bucket_ids = F.when(
            F.col("precursor").isNotNull(), F.array(bucket_id(micros))
        ).when(first <= last, F.array(first, last))
        return F.transform(bucket_ids, lambda bucket: F.array(level, bucket))

    levels = F.sequence(F.lit(0), F.lit(limit_micros.bit_length()))
    return F.flatten(F.array_compact(F.transform(levels, buckets_at_level)))
