"""Parquet tables that jobs update incrementally across runs.

Spark cannot safely overwrite files that it is reading, and a job may stop at any time. Each update
is therefore written to a new directory, and a numbered JSON commit then records the table's active
directories and the job's progress. Data and progress are committed atomically. This module never
deletes data; ``superseded_folders`` lists what can be cleaned up. Use one writer per table.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import nullcontext
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.copies import without_copies
from lendscope.operators.gathering import is_large
from lendscope.schemas import Table
from lendscope.storage import files
from lendscope.storage.sinks import PARQUET_CODEC

Progress = Mapping[str, Any]

# Rebalance by day if the output files would otherwise average fewer rows than this.
MIN_FILE_ROWS = 5_000

# Up to this many days, each large enough for its own partition, fill their files in any row order.
_FEW_DAYS = 7


class StoredTable:
    """A table in ``<folder>/<table name>``, tracked by a commit log."""

    def __init__(self, spark: SparkSession, folder: str, table: Table) -> None:
        self._spark = spark
        self._table = table
        self.path = f"{folder}/{table.name}"
        last_commit = files.read_latest_log_entry(spark, f"{self.path}/_commits")
        self._head = last_commit or {"number": 0, "folders": {}, "progress": {}}

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._head["number"] > 0

    @property
    def progress(self) -> Progress:
        """The progress metadata recorded with the latest commit."""
        return self._head["progress"]

    def superseded_folders(self) -> list[str]:
        """List replaced or orphaned directories. Call only while no update is in progress."""
        active_folders = self._head["folders"]
        partitioned_updates = {
            name.partition("/")[0] for name in active_folders if "/" in name
        }
        existing_folders = (
            set(files.list_sizes(self._spark, self.path)) - partitioned_updates
        )
        for update in partitioned_updates:
            subfolders = files.list_sizes(self._spark, f"{self.path}/{update}")
            existing_folders |= {f"{update}/{name}" for name in subfolders}
        return [
            f"{self.path}/{name}"
            for name in sorted(existing_folders)
            if name not in active_folders
        ]

    def _new_update(self) -> str:
        return f"update={self._head['number'] + 1}-{uuid.uuid4().hex[:8]}"

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return self._table.empty(self._spark)
        reader = self._spark.read.schema(self._table.ddl).option("basePath", self.path)
        return reader.parquet(*paths).select(*self._table.columns)

    def _commit(
        self, update: str, folders: Mapping[str, list[str]], progress: Progress
    ) -> None:
        number = self._head["number"] + 1
        head = {
            "number": number,
            "update": update,
            "folders": folders,
            "progress": progress,
        }
        files.append_to_log(self._spark, f"{self.path}/_commits", number, head)
        self._head = head


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, whose upserts write only the incoming rows.

    ``settle`` deduplicates to one row per key, regardless of row order or batching. It is applied
    across recent upserts on read, and periodically to compact them into a single directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: Table,
        settle: Callable[[DataFrame], DataFrame],
        max_folders: int = 16,
    ) -> None:
        super().__init__(spark, folder, table)
        self._settle = settle
        self._max_folders = max_folders

    def read(self) -> DataFrame:
        """Return the table deduplicated to one row per key."""
        folders = self._head["folders"]
        df = self._scan(folders)
        return self._settle(df) if len(folders) > 1 else df

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table from rows that may be missing some of its columns."""
        self.upsert(self._table.pad(rows))

    def upsert(self, rows: DataFrame, **progress: Any) -> None:
        """Upsert rows, using ``settle`` to resolve key conflicts with stored rows."""
        rows = self._table.conform(rows)
        retained_folders = self._head["folders"]
        if len(retained_folders) >= self._max_folders:
            rows = self._scan(retained_folders).unionByName(rows)
            retained_folders = {}
        update = self._new_update()
        self._settle(rows).write.parquet(f"{self.path}/{update}")
        self._commit(update, {**retained_folders, update: []}, progress)


class DailyTable(StoredTable):
    """A date-partitioned table whose read and update costs scale with the days involved.

    Each partition holds ``days_per_folder`` consecutive days. Use more than one when daily
    partitions would produce small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: Table,
        day_column: str = "day",
        days_per_folder: int = 1,
    ) -> None:
        super().__init__(spark, folder, table)
        self._day_column = day_column
        self._days_per_folder = days_per_folder

    @property
    def days(self) -> set[date]:
        """The days that have rows."""
        return self._days_in(self._head["folders"])

    @property
    def versions(self) -> dict[date, list[str]]:
        """The directories that hold each day. If they are unchanged, so are the day's rows."""
        versions: dict[date, list[str]] = {}
        for name in sorted(self._head["folders"]):
            for day in self._days_in([name]):
                versions.setdefault(day, []).append(name)
        return versions

    @property
    def last_written_days(self) -> set[date]:
        """The days written by the latest commit."""
        folders = self._head["folders"]
        return self._days_in(
            name for name in folders if name.startswith(self._head["update"])
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given days (all by default), scanning only the partitions that contain them."""
        if days is None:
            return self._scan(self._head["folders"])
        requested_days = set(days)
        folders = self._folders_with(requested_days)
        df = self._scan(folders)
        return (
            df
            if self._days_in(folders) <= requested_days
            else df.filter(self._is_one_of(requested_days))
        )

    def seed(self, rows: DataFrame, distinct: bool = False) -> None:
        """Initialize the table from rows in any order, which may be missing some of its columns.

        With ``distinct``, duplicate rows are dropped. A large input that is already roughly
        clustered by day is copied without a shuffle.
        """
        is_clustered = is_large(rows) and self._rows_per_file(rows) >= MIN_FILE_ROWS
        with without_copies(rows) if distinct else nullcontext(rows) as seed_df:
            clustered_df = (
                seed_df if is_clustered else seed_df.hint("rebalance", self._day_column)
            )
            self.append(self._table.pad(clustered_df))

    def append(self, rows: DataFrame, **progress: Any) -> None:
        """Append rows without a shuffle, leaving existing rows unchanged."""
        self._write(rows, self._head["folders"], progress)

    def replace_days(
        self,
        days: Iterable[date],
        rows: DataFrame,
        has_large_days: bool = False,
        **progress: Any,
    ) -> None:
        """Replace the stored rows for ``days`` with ``rows`` in a single commit.

        Rows are rebalanced by day, unless ``has_large_days`` is set and few days are replaced.
        """
        replaced_days = set(days)
        stale_folders = self._folders_with(replaced_days)
        retained_df = self._scan(stale_folders).filter(
            self._is_one_of(self._days_in(stale_folders) - replaced_days)
        )
        retained_folders = {
            name: dates
            for name, dates in self._head["folders"].items()
            if name not in stale_folders
        }
        output_df = retained_df.unionByName(self._table.conform(rows))
        if not has_large_days or len(replaced_days) > _FEW_DAYS:
            output_df = output_df.hint("rebalance", self._day_column)
        self._write(output_df, retained_folders, progress)

    def _write(
        self,
        rows: DataFrame,
        retained_folders: Mapping[str, list[str]],
        progress: Progress,
    ) -> None:
        update = self._new_update()
        path = f"{self.path}/{update}"
        day = F.col(self._day_column)
        partition_start = self._first_day()
        (
            self._table.conform(rows)
            .withColumn("days_from", partition_start)
            .sortWithinPartitions("days_from", self._day_column)
            .write.parquet(path, partitionBy="days_from", compression=PARQUET_CODEC)
        )
        written_df = self._spark.read.schema(self._table.ddl).parquet(path)
        folders = dict(retained_folders)
        for start_day, written_day in (
            written_df.select(partition_start, day).distinct().collect()
        ):
            folders.setdefault(f"{update}/days_from={start_day}", []).append(
                written_day.isoformat()
            )
        self._commit(update, folders, progress)

    def _first_day(self) -> Column:
        """Return the first day of a row's partition, used as the partition value."""
        day = F.col(self._day_column)
        return F.date_sub(day, F.pmod(F.unix_date(day), F.lit(self._days_per_folder)))

    def _rows_per_file(self, rows: DataFrame) -> float:
        """Return the average row count per file if the rows were written without a shuffle."""
        partitions_df = rows.select(
            F.spark_partition_id().alias("task"), self._first_day().alias("day")
        )
        return (
            partitions_df.groupBy("task", "day").count().agg(F.avg("count")).first()[0]
            or 0
        )

    def _is_one_of(self, days: set[date]) -> Column:
        return F.col(self._day_column).isin(sorted(days))

    def _days_in(self, folders: Iterable[str]) -> set[date]:
        return {
            date.fromisoformat(day)
            for name in folders
            for day in self._head["folders"][name]
        }

    def _folders_with(self, days: set[date]) -> list[str]:
        return [name for name in self._head["folders"] if self._days_in([name]) & days]
