"""Daily flows, sessions and leverage loops from the event feeds. Duplicate rows count once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.dates import MICROS_PER_SECOND, utc_day
from lendscope.functions.numbers import digits_to_double
from lendscope.operators.precursors import match_last_precursors
from lendscope.operators.sessions import merge_spans
from lendscope.plans.activity import get_credited_events
from lendscope.rules import POSITION_EVENTS

# These columns uniquely identify an event and define the event order.
EVENT_KEY = ("block_number", "log_index")

SESSION_GAP_SECONDS = 30 * 60
LOOP_GAP_SECONDS = 600


def flow_events(actions: DataFrame) -> DataFrame:
    """Select the events that move tokens, regardless of address, dated by UTC block day."""
    day = utc_day("block_time")
    return actions.filter(F.col("event_type").isin(*POSITION_EVENTS)).select(
        day.alias("day"),
        *EVENT_KEY,
        "underlying_asset",
        "event_type",
        (F.col("feed_day") > day).alias("is_late"),
        F.zeroifnull(digits_to_double("amount")).alias("base_units"),
    )


def daily_flows(events: DataFrame) -> DataFrame:
    """Deduplicate ``flow_events`` and aggregate them by day, asset and event type."""
    return (
        events.distinct()
        .groupBy("day", "underlying_asset", "event_type")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if("is_late").alias("late_events"),
            F.sum("base_units").alias("base_units"),
        )
    )


def account_events(actions: DataFrame) -> DataFrame:
    """Select the events credited to an account, dated by UTC block day."""
    detail_columns = ("block_time", "user_address", "event_type", "underlying_asset")
    events = get_credited_events(actions)
    return events.select(
        utc_day("block_time").alias("day"), *EVENT_KEY, *detail_columns
    )


def extend_sessions(
    sessions: DataFrame, events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge new, deduplicated ``account_events`` into sessions. An event may bridge two sessions."""
    spans = events.select(
        "user_address",
        F.col("block_time").alias("session_start"),
        F.col("block_time").alias("session_end"),
        F.lit(1).alias("event_count"),
        (F.col("event_type") == "borrow").cast("int").alias("borrows"),
    )
    all_spans = sessions.select(*spans.columns).unionByName(spans)
    return merge_spans(
        all_spans, "user_address", gap_seconds, ["event_count", "borrows"]
    )


def leverage_loops(events: DataFrame, gap_seconds: int = LOOP_GAP_SECONDS) -> DataFrame:
    """Match each supply in ``account_events`` to its account's last borrow within ``gap_seconds``."""
    candidates = events.filter(F.col("event_type").isin("supply", "borrow")).distinct()
    is_borrow = F.col("event_type") == "borrow"
    loops = match_last_precursors(
        candidates, "user_address", EVENT_KEY, "block_time", is_borrow, gap_seconds
    )
    gap_micros = F.unix_micros("event.block_time") - F.unix_micros(
        "precursor.block_time"
    )
    return loops.select(
        "event.day",
        "event.block_number",
        "event.log_index",
        "event.user_address",
        F.col("event.underlying_asset").alias("supply_asset"),
        F.col("precursor.underlying_asset").alias("borrow_asset"),
        F.floor(gap_micros / MICROS_PER_SECOND).alias("gap_seconds"),
    )
