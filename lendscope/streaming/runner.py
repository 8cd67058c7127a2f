"""Helpers for writing a file stream to stored tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.storage.splits import small_splits
from lendscope.storage.stored_tables import DailyTable, StoredTable

# Maximum files per micro-batch, so progress is checkpointed while processing a backlog.
FILES_PER_BATCH = 10_000

BatchWriter = Callable[[DataFrame, int], None]


def run_stream(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    target_table: StoredTable,
    poll_seconds: int | None,
) -> None:
    """Call ``write_batch`` on each batch of new or updated rows, resuming from the checkpoint.

    The checkpoint is stored in the ``target_table`` directory, since neither is valid alone.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    with small_splits(stream_df.sparkSession):
        query = writer.start(checkpointLocation=f"{target_table.path}/_stream")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    """Return whether the table has yet to commit a batch. Spark may replay the last on restart."""
    last_batch_id = table.progress.get("batch_id", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of its stream; was the checkpoint removed?"
        )
    return last_batch_id < batch_id


@dataclass(frozen=True)
class DailyReportUpdater:
    """Appends each batch to a date-partitioned archive and recomputes the affected report days.

    Rows can arrive arbitrarily late, so no watermark could evict state and Spark's state store
    would grow without bound. Rows are archived as Parquet instead, and each batch reads only the
    days it needs. ``prepare`` transforms a batch into the input of ``report_on``. ``days_back``
    sets the lookback window for reports that also depend on earlier days.
    """

    archive: DailyTable
    report: DailyTable
    prepare: Callable[[DataFrame], DataFrame]
    report_on: Callable[[DataFrame], DataFrame]
    days_back: int = 0

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.archive, batch_id):
            self.archive.append(self.prepare(batch_df), batch_id=batch_id)
        if is_batch_pending(self.report, batch_id):
            stale_days = self._widen(self.archive.last_written_days, +1)
            updated_df = self.report_on(self.archive.read(self._widen(stale_days, -1)))
            in_stale_days = F.col("day").isin(sorted(stale_days))
            self.report.replace_days(
                stale_days, updated_df.filter(in_stale_days), batch_id=batch_id
            )

    def _widen(self, days: set[date], direction: int) -> set[date]:
        offsets = [timedelta(direction * step) for step in range(self.days_back + 1)]
        return {day + offset for day in days for offset in offsets}
