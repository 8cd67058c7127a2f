"""Parse saved pages of the balance, reserve and event feeds into typed records.

A page is accepted only if it has a valid date and its body is a complete JSON array of objects.
Within an accepted page, missing or unparseable fields become null and the record is kept.
A page that was split into chunks is still accepted or rejected as a whole.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.dates import from_unix_seconds, parse_feed_date
from lendscope.functions.json_text import parse_json_fragment
from lendscope.functions.numbers import to_finite_double, to_integer, to_whole_number
from lendscope.sources.bodies import Bodies, ParseResult

# Ordering columns present on every record. Deduplication keeps the greatest record per key.
FETCH_ORDER = ("fetched_at", "response_id", "record_no")

# Fields to extract from each feed's records.
_BALANCE_FIELDS = (
    "user_address",
    "underlyingAsset",
    "decimals",
    "scaledATokenBalance",
    "scaledVariableDebt",
)
_RESERVE_FIELDS = (
    "underlyingAsset",
    "liquidityIndex",
    "variableBorrowIndex",
    "underlyingTokenPriceUSD",
    "reserveLiquidationThreshold",
    "config",
)
_EVENT_FIELDS = (
    "user",
    "onBehalfOf",
    "reserve",
    "amount",
    "blockNumber",
    "logIndex",
    "timestamp",
)


def parse_balance_responses(responses: Bodies) -> ParseResult:
    """Parse accepted pages into one record per balance, using the balances table schema."""
    columns = {
        "snapshot_day": F.col("day"),
        "user_address": F.col("user_address"),
        "underlying_asset": F.col("underlyingAsset"),
        "decimals": to_integer("decimals", "int"),
        "scaled_atoken_balance": F.col("scaledATokenBalance"),
        "scaled_variable_debt": F.col("scaledVariableDebt"),
    }
    return _parse_responses(responses, _BALANCE_FIELDS, columns)


def parse_reserve_responses(responses: Bodies) -> ParseResult:
    """Parse accepted pages into one record per reserve, flattening the nested config."""
    columns = {
        "snapshot_day": F.col("day"),
        "underlying_asset": F.col("underlyingAsset"),
        "liquidity_index": F.col("liquidityIndex"),
        "variable_borrow_index": F.col("variableBorrowIndex"),
        "price_usd": to_finite_double("underlyingTokenPriceUSD"),
        "liquidation_threshold": to_whole_number("reserveLiquidationThreshold"),
        "config_frozen": F.from_json("config", "frozen boolean")["frozen"],
    }
    return _parse_responses(responses, _RESERVE_FIELDS, columns)


def parse_event_responses(responses: Bodies) -> ParseResult:
    """Parse accepted pages of any event feed into one record per event, in the actions schema."""
    columns = {
        "feed_day": F.col("day"),
        "event_type": F.col("event_type"),
        "user_address": F.col("user"),
        "on_behalf_of": F.col("onBehalfOf"),
        "underlying_asset": F.col("reserve"),
        "amount": F.col("amount"),
        "block_number": to_integer("blockNumber", "bigint"),
        "log_index": to_integer("logIndex", "bigint"),
        "block_time": from_unix_seconds(to_integer("timestamp", "bigint")),
    }
    return _parse_responses(responses, _EVENT_FIELDS, columns)


def _parse_responses(
    responses: Bodies, fields: Sequence[str], columns: Mapping[str, Column]
) -> ParseResult:
    """Return one row per record, plus rows for rejected pages. Only the latter keep their body."""
    day = parse_feed_date("date_param")
    chunk = F.col("piece")
    records = parse_json_fragment(
        F.col("body"), fields, chunk["start"] == 0, chunk["is_last"]
    )
    # Explode a single-element array so the optimizer does not inline the parser at every use.
    parsed_records = F.explode(
        F.array(F.when(day.isNotNull() & ~chunk["is_oversized"], records))
    )
    is_rejected = F.col("refusal").isNotNull()
    parsed_df = (
        responses.pieces.select("*", day.alias("day"), parsed_records.alias("records"))
        .withColumn("refusal", F.when(F.col("records").isNull(), _rejection_reason()))
        .withColumn("body", F.when(is_rejected, F.col("body")))
        .select("*", F.posexplode_outer("records").alias("place", "record"))
        .filter(is_rejected | F.col("place").isNotNull())
        .select("*", "record.*")
        .withColumns(dict(columns))
    )
    result_df = responses.settle(parsed_df, list(columns)).withColumns(
        {"record_no": F.col("place").cast("int"), "reason": F.col("refusal")}
    )
    return ParseResult(
        result_df, [*FETCH_ORDER, *columns], [*responses.labels, "part", "body"]
    )


def _rejection_reason() -> Column:
    """Return the reason code for a page that did not parse to an array of records."""
    body = F.col("body")
    return (
        F.when(F.col("day").isNull(), "bad_date")
        .when(body.isNull(), "no_body")
        .when((F.col("piece.start") == 0) & ~body.rlike(r"\A\s*\["), "not_an_array")
        .otherwise("malformed_array")
    )
