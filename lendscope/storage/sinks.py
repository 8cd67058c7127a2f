"""Output writers: Parquet for downstream jobs, CSV for charts and manual review.

Each result is written to its own subdirectory of the output directory. A rebuilt result overwrites
only its own previous version and is read back from storage, so callers never recompute it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendscope.period import Period
from lendscope.storage import files

# Addresses and amounts are strings over a small alphabet, which Snappy compresses poorly.
PARQUET_CODEC = "zstd"

# Standard CSV: quotes are escaped by doubling, and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Null is written as an empty field and an empty string as "". Spark's reader distinguishes them
# only if its null marker is not the empty string.
_UNUSED_NULL_MARKER = "\uffff"


def write_parquet(
    df: DataFrame,
    output_dir: str,
    name: str,
    partition_by: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Write a Parquet table, optionally partitioned by ``partition_by``.

    There is no shuffle: each task writes one file per partition value it holds. This suits data
    still clustered by day from ingestion. Rebalance first if a shuffle has mixed the values.
    With ``period``, overwrite only the partitions that receive rows, and return only that period.
    """
    path = f"{output_dir}/{name}"
    overwrite_mode = "dynamic" if period else "static"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.parquet(path, partitionBy=partition_by, compression=PARQUET_CODEC)
    written_df = (
        df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
    )
    return written_df.filter(period.covers(partition_by)) if period else written_df


def append_new_rows(df: DataFrame, output_dir: str, name: str) -> None:
    """Append only the rows not already in a Parquet table, making the write idempotent."""
    spark = df.sparkSession
    path = f"{output_dir}/{name}"
    is_new_table = not files.exists(spark, path)
    existing_df = (
        df.limit(0) if is_new_table else spark.read.schema(df.schema).parquet(path)
    )
    df.subtract(existing_df).write.parquet(path, mode="append")


def write_csv(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a CSV table with a header. Part files sorted by name preserve the row order."""
    path = f"{output_dir}/{name}"
    df.write.csv(path, mode="overwrite", **_CSV_DIALECT)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table written by ``write_csv``. Fails if the header does not match the schema."""
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=_UNUSED_NULL_MARKER,
        **_CSV_DIALECT,
    )
