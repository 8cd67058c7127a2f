"""Builders for small test input tables. All addresses, amounts and prices are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lendscope import Market, schemas
from lendscope.schemas import Table

ONE = str(10**27)

INPUT_TABLES = {
    table.name: table for table in vars(schemas).values() if isinstance(table, Table)
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "vector": pa.map_(pa.string(), pa.float64()),
}


def arrow_table(rows: Iterable[Sequence], **columns: str) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], **columns: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, **columns))


def make_market(spark: SparkSession, **tables: Iterable[Sequence]) -> Market:
    """Build a ``Market`` from the given rows. Unspecified tables are empty."""
    return Market(
        lambda table: make_df(spark, tables.get(table.name, []), **table.columns)
    )


def append_input_file(
    data_dir: Path, table_name: str, rows: Iterable[Sequence]
) -> None:
    """Atomically add a Parquet file to an input table, so streams never read a partial file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    staging_path = table_dir / "_draft"
    pq.write_table(arrow_table(rows, **INPUT_TABLES[table_name].columns), staging_path)
    staging_path.rename(path)


def write_market(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given rows to a data directory. Unspecified tables are empty."""
    for table_name in INPUT_TABLES:
        append_input_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def balance_row(
    day: date, account: str, asset: str, deposit="0", debt="0", decimals=0
) -> tuple:
    amounts = [None if amount is None else str(amount) for amount in (deposit, debt)]
    return day, account, asset, decimals, *amounts


def reserve(
    day: date, asset: str, price=1.0, threshold=8000, earning=ONE, owing=ONE
) -> tuple:
    return day, asset, str(earning), str(owing), price, threshold


def action(
    block_time: datetime,
    kind: str,
    account: str | None,
    block: int,
    sender: str | None = None,
    asset="A",
) -> tuple:
    """Build an event row credited to ``account``, using the block date as its feed day."""
    is_delegable = kind in ("supply", "borrow")
    parties = (sender or account, account) if is_delegable else (account, None)
    return block_time.date(), kind, *parties, asset, "1", block, 0, block_time
