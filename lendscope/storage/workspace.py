"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lendscope.storage import files

_log = logging.getLogger(__name__)

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# By default, Parquet checks its buffer size only after a hundred rows or more, and Spark later
# reads thousands of rows of a row group at once.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 8 * 2**20,
}

_folder_of_table: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = (
    WeakKeyDictionary()
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. The setting is optional only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendscope-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path under the shared directory."""
    if output_dir:
        return output_dir.rstrip("/")
    folder = f"{shared_folder(spark)}/lendscope-output-{uuid.uuid4().hex}"
    _log.info("no output folder was given; writing to %s", folder)
    return folder


def scratch_folder(spark: SparkSession) -> files.TemporaryFolder:
    """Create a temporary directory in shared storage, deleted at application exit at the latest."""
    return files.TemporaryFolder(spark, shared_folder(spark), "lendscope-scratch")


def materialize(df: DataFrame, bulky: bool = False) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss, and keeps floating-point sums
    bit-identical across later reads. Unlike a checkpoint, the table supports column pruning, and
    Spark sees its true size when choosing between a broadcast and a shuffle. Set ``bulky`` if a
    single row may hold megabytes, so that only a few rows are in memory at a time.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark)
    df.write.options(**(_LARGE_ROW_PARQUET_OPTIONS if bulky else {})).parquet(
        folder.path, mode="append"
    )
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _folder_of_table[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by ``materialize``; ignore any others."""
    for df in dfs:
        if folder := _folder_of_table.pop(df, None):
            folder.remove()
