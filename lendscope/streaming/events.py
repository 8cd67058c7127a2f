"""Streaming jobs over events, deduplicated across micro-batches."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope import schemas
from lendscope.functions.dates import utc_day
from lendscope.operators.snapshots import SnapshotCalendar
from lendscope.plans import event_patterns
from lendscope.plans.event_patterns import EVENT_KEY
from lendscope.schemas import Table
from lendscope.sources.tables import stream_table
from lendscope.storage.stored_tables import DailyTable
from lendscope.storage.workspace import output_folder
from lendscope.streaming.runner import (
    FILES_PER_BATCH,
    DailyReportUpdater,
    is_batch_pending,
    run_stream,
)

_KEY_COLUMNS = dict.fromkeys(EVENT_KEY, "bigint")
_FLOW_GROUP_COLUMNS = {
    "day": "date",
    "underlying_asset": "string",
    "event_type": "string",
}
_ACCOUNT_EVENT_COLUMNS = {
    **_KEY_COLUMNS,
    **_FLOW_GROUP_COLUMNS,
    "block_time": "timestamp",
    "user_address": "string",
}

FLOW_ARCHIVE = Table(
    "live_flows_archive",
    {
        **_KEY_COLUMNS,
        **_FLOW_GROUP_COLUMNS,
        "is_late": "boolean",
        "base_units": "double",
    },
)
LIVE_FLOWS = Table(
    "live_flows",
    {
        **_FLOW_GROUP_COLUMNS,
        "event_count": "bigint",
        "late_events": "bigint",
        "base_units": "double",
    },
)
SESSION_ARCHIVE = Table(
    "live_sessions_archive", {**_ACCOUNT_EVENT_COLUMNS, "batch_id": "bigint"}
)
LIVE_SESSIONS = Table(
    "live_sessions",
    {
        "user_address": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "event_count": "bigint",
        "borrows": "bigint",
        "day": "date",
    },
)
LOOP_ARCHIVE = Table("live_loops_archive", _ACCOUNT_EVENT_COLUMNS)
LIVE_LOOPS = Table(
    "live_loops",
    {
        **_KEY_COLUMNS,
        "user_address": "string",
        "supply_asset": "string",
        "borrow_asset": "string",
        "gap_seconds": "bigint",
        "day": "date",
    },
)


def stream_daily_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain event counts and amounts by asset, event type and UTC block date."""
    folder = output_folder(spark, output_dir)
    updater = DailyReportUpdater(
        archive=DailyTable(spark, folder, FLOW_ARCHIVE, days_per_folder=7),
        report=DailyTable(spark, folder, LIVE_FLOWS, days_per_folder=91),
        prepare=event_patterns.flow_events,
        report_on=event_patterns.daily_flows,
    )
    actions = stream_table(spark, data_dir, schemas.ACTIONS, files_per_batch)
    run_stream(actions, updater, updater.report, poll_seconds)
    return updater.report.read()


def stream_activity_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Sessionize each account's events, starting a new session after a gap of over 30 minutes."""
    folder = output_folder(spark, output_dir)
    writer = _SessionBatchWriter(
        archive=DailyTable(spark, folder, SESSION_ARCHIVE, days_per_folder=7),
        sessions=DailyTable(spark, folder, LIVE_SESSIONS, days_per_folder=7),
    )
    actions = stream_table(spark, data_dir, schemas.ACTIONS, files_per_batch)
    run_stream(actions, writer, writer.sessions, poll_seconds)
    return writer.sessions.read().drop("day")


def stream_leverage_loops(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of supply events within ten minutes after a borrow by the same account."""
    folder = output_folder(spark, output_dir)
    updater = DailyReportUpdater(
        archive=DailyTable(spark, folder, LOOP_ARCHIVE, days_per_folder=7),
        report=DailyTable(spark, folder, LIVE_LOOPS, days_per_folder=28),
        prepare=event_patterns.account_events,
        report_on=event_patterns.leverage_loops,
        days_back=1,
    )
    actions = stream_table(spark, data_dir, schemas.ACTIONS, files_per_batch)
    supplies_and_borrows = actions.filter(F.col("event_type").isin("supply", "borrow"))
    run_stream(supplies_and_borrows, updater, updater.report, poll_seconds)
    return updater.report.read().drop("day")


@dataclass(frozen=True)
class _SessionBatchWriter:
    """Deduplicates events against earlier batches and merges them into the stored sessions.

    Sessions are partitioned by end date, and only days with a session near a new event are
    overwritten.
    """

    archive: DailyTable
    sessions: DailyTable

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.archive, batch_id):
            events = event_patterns.account_events(batch_df).withColumn(
                "batch_id", F.lit(batch_id)
            )
            self.archive.append(events, batch_id=batch_id)
        affected_days = self.archive.last_written_days
        if not affected_days or not is_batch_pending(self.sessions, batch_id):
            return

        new_events = (
            self.archive.read(affected_days)
            .groupBy(*EVENT_KEY, "user_address", "block_time", "event_type")
            .agg(F.min("batch_id").alias("first_batch"))
            .filter(F.col("first_batch") == batch_id)
        )
        overwrite_days = self._open_days(affected_days)
        merged_sessions = event_patterns.extend_sessions(
            self.sessions.read(overwrite_days), new_events
        )
        sessions_with_day = merged_sessions.withColumn("day", utc_day("session_end"))
        self.sessions.replace_days(overwrite_days, sessions_with_day, batch_id=batch_id)

    def _open_days(self, affected_days: set[date]) -> set[date]:
        """Return affected and adjacent days, plus the end dates of sessions overlapping them."""
        nearby_days = {
            day + timedelta(offset) for day in affected_days for offset in (-1, 0, 1)
        }
        later_days = {
            day for day in self.sessions.days - nearby_days if day > min(nearby_days)
        }
        if not later_days:
            return nearby_days
        session_days = F.sequence(utc_day("session_start"), "day")
        overlapping_df = self.sessions.read(later_days).filter(
            F.arrays_overlap(session_days, F.lit(sorted(nearby_days)))
        )
        return nearby_days.union(SnapshotCalendar.of(overlapping_df, "day").days)
