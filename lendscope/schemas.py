"""Schemas of the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.errors import MissingColumnsError


@dataclass(frozen=True, eq=False)
class Table:
    """A table name and an ordered mapping of its columns to Spark SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the schema's columns; raise ``MissingColumnsError`` if any is missing."""
        input_columns = set(rows.columns)
        missing = [name for name in self.columns if name not in input_columns]
        if missing:
            raise MissingColumnsError(
                f"{self.name} lacks the columns {', '.join(missing)}"
            )
        return rows.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )

    def pad(self, rows: DataFrame) -> DataFrame:
        """Add missing columns as nulls, then ``conform`` to the schema."""
        missing = set(self.columns) - set(rows.columns)
        return self.conform(rows.withColumns(dict.fromkeys(missing, F.lit(None))))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, which Spark prunes from joins and unions."""
        return self.pad(spark.range(0)).filter(F.lit(False))


# Token amounts and interest indices are digit strings because they can overflow decimal(38, 0).
BALANCES = Table(
    "balances",
    {
        "snapshot_day": "date",
        "user_address": "string",
        "underlying_asset": "string",
        "decimals": "int",
        "scaled_atoken_balance": "string",
        "scaled_variable_debt": "string",
    },
)
RESERVES = Table(
    "reserves",
    {
        "snapshot_day": "date",
        "underlying_asset": "string",
        "liquidity_index": "string",
        "variable_borrow_index": "string",
        "price_usd": "double",
        "liquidation_threshold": "int",
    },
)
SYMBOLS = Table("symbols", {"underlying_asset": "string", "symbol": "string"})
EMODES = Table(
    "emodes",
    {
        "file_day": "date",
        "active_user_address": "string",
        "snapshot_block": "bigint",
        "emode": "int",
    },
)
ACTIONS = Table(
    "actions",
    {
        "feed_day": "date",
        "event_type": "string",
        "user_address": "string",
        "on_behalf_of": "string",
        "underlying_asset": "string",
        "amount": "string",
        "block_number": "bigint",
        "log_index": "bigint",
        "block_time": "timestamp",
    },
)
LOADED_TABLES = (BALANCES, RESERVES, SYMBOLS, EMODES, ACTIONS)

_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "date_param": "string",
    "fetched_at": "timestamp",
    "body": "string",
}
BALANCE_RESPONSES = Table("balance_responses", _RESPONSE_COLUMNS)
RESERVE_RESPONSES = Table("reserve_responses", _RESPONSE_COLUMNS)
EVENT_RESPONSES = Table(
    "event_responses", {**_RESPONSE_COLUMNS, "event_type": "string"}
)

_FILE_COLUMNS = {"object_key": "string", "body": "string"}
EMODE_FILES = Table("emode_files", _FILE_COLUMNS)
SYMBOL_FILES = Table("symbol_files", _FILE_COLUMNS)

# Schema of the state tables in which jobs store each account's effective e-mode record.
MODE_STATE_COLUMNS = {
    "active_user_address": "string",
    "snapshot_block": "bigint",
    "file_day": "date",
    "emode": "int",
}
