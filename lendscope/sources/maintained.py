"""Read the input tables with updates from the ingestion and maintenance jobs applied."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendscope import schemas
from lendscope.plans import corrections
from lendscope.schemas import Table
from lendscope.storage import files
from lendscope.storage.stored_tables import DailyTable, KeyedTable

_FETCH_COLUMNS = {
    "fetched_at": "timestamp",
    "response_id": "bigint",
    "record_no": "int",
}

STORED_SYMBOLS = Table(
    "stored_symbols", {**schemas.SYMBOLS.columns, "file_day": "date"}
)
STORED_BALANCES = Table(
    "stored_balances",
    {
        **schemas.BALANCES.columns,
        **_FETCH_COLUMNS,
        "loaded": "struct<decimals:int,scaled_atoken_balance:string,scaled_variable_debt:string>",
    },
)
STORED_EVENTS = Table(
    "stored_events", {**schemas.ACTIONS.columns, "fetched_at": "timestamp"}
)
STORED_RESERVES = Table(
    "stored_reserves", {**schemas.RESERVES.columns, **_FETCH_COLUMNS}
)
STORED_MODE_LOG = Table(
    "stored_mode_log", {**schemas.EMODES.columns, "object_key": "string"}
)

INGESTED_RESERVES = "reserves"
INGESTED_EMODES = "emode_records"

_STORED_TABLE_FACTORIES = {
    schemas.BALANCES: partial(
        DailyTable, table=STORED_BALANCES, day_column="snapshot_day"
    ),
    schemas.RESERVES: partial(
        DailyTable,
        table=STORED_RESERVES,
        day_column="snapshot_day",
        days_per_folder=364,
    ),
    schemas.SYMBOLS: partial(
        KeyedTable, table=STORED_SYMBOLS, settle=corrections.latest_symbols
    ),
    schemas.EMODES: partial(
        DailyTable, table=STORED_MODE_LOG, day_column="file_day", days_per_folder=28
    ),
    schemas.ACTIONS: partial(
        DailyTable, table=STORED_EVENTS, day_column="feed_day", days_per_folder=7
    ),
}
_INGESTED_TABLE_NAMES = {
    schemas.RESERVES: INGESTED_RESERVES,
    schemas.EMODES: INGESTED_EMODES,
}


def open_stored_table(
    spark: SparkSession, folder: str, table: Table
) -> DailyTable | KeyedTable:
    """Open the stored table that the jobs maintain in ``folder`` for the given loaded table."""
    return _STORED_TABLE_FACTORIES[table](spark, folder)


def read_current(
    spark: SparkSession,
    folder: str,
    read_loaded: Callable[[Table], DataFrame],
    table: Table,
) -> DataFrame:
    """Read a table, applying any updates that the jobs have written to their output ``folder``.

    A stored table takes precedence over the loaded one. Otherwise, ingested e-modes are appended
    to the loaded rows, and ingested reserves are upserted by day and asset.
    """
    stored = open_stored_table(spark, folder, table)
    if stored.exists:
        return table.conform(stored.read())
    if table not in _INGESTED_TABLE_NAMES:
        return read_loaded(table)
    loaded = read_loaded(table)
    path = f"{folder}/{_INGESTED_TABLE_NAMES[table]}"
    if not files.exists(spark, path):
        return loaded
    ingested = table.conform(spark.read.schema(table.ddl).parquet(path))
    if table is schemas.RESERVES:
        loaded = loaded.join(ingested, ["snapshot_day", "underlying_asset"], "anti")
    return loaded.unionByName(ingested)
