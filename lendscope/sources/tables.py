"""Readers for input tables.

``data_dir`` is normally a directory that holds each table as a ``<name>.parquet`` file or
directory. Use ``catalog:<database>`` to read from a Spark catalog database instead. Only the
catalog tells Spark that a table is bucketed by account, which lets jobs avoid large shuffles.
"""

from pyspark.sql import DataFrame, SparkSession

from lendscope.schemas import Table
from lendscope.storage import files

_CATALOG_PREFIX = "catalog:"


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    """Return whether the table exists."""
    if qualified_name := _catalog_name(data_dir, table):
        return spark.catalog.tableExists(qualified_name)
    return files.exists(spark, _path(data_dir, table))


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table, failing fast if a declared column is missing.

    The stored schema is validated rather than overridden: overriding it would turn a missing
    column into nulls, which the reports count as zero.
    """
    qualified_name = _catalog_name(data_dir, table)
    return table.conform(
        spark.table(qualified_name)
        if qualified_name
        else spark.read.parquet(_path(data_dir, table))
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Read a table as a Parquet file stream with the declared schema."""
    # The default maxFileAge skips files more than a week older than the newest one seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    if qualified_name := _catalog_name(data_dir, table):
        return table.conform(reader.table(qualified_name))
    path = _path(data_dir, table)
    if files.is_file(spark, path):
        # A file stream requires a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{table.name}}}.parquet"
    return reader.schema(table.ddl).parquet(path)


def _path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def _catalog_name(data_dir: str, table: Table) -> str | None:
    name = f"{data_dir}.{table.name}"
    return (
        name.removeprefix(_CATALOG_PREFIX) if name.startswith(_CATALOG_PREFIX) else None
    )
