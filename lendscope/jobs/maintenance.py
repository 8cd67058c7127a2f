"""Jobs that incrementally update the stored tables.

A job's first run in an output folder seeds its table from the loaded input; later runs add new
data. Any run can be safely interrupted and rerun. Other jobs read these tables instead of the
loaded ones if their data folder is given as ``<data_dir>|<output_dir>``.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope import schemas
from lendscope.jobs.feeds import FeedReader
from lendscope.jobs.report_tables import DAILY_HEALTH
from lendscope.jobs.store import MarketStore
from lendscope.market import Market
from lendscope.operators.snapshots import SnapshotCalendar
from lendscope.period import Period
from lendscope.plans import corrections, emodes, health, valuation
from lendscope.schemas import Table
from lendscope.sources.tables import read_table
from lendscope.storage.sinks import write_parquet
from lendscope.storage.stored_tables import DailyTable, KeyedTable
from lendscope.storage.workspace import output_folder

STORED_MODES = Table("stored_modes", schemas.MODE_STATE_COLUMNS)
STORED_HEALTH = Table("stored_health_report", DAILY_HEALTH.columns)
STORED_HEALTH_MODES = Table("stored_health_modes", schemas.MODE_STATE_COLUMNS)


def refresh_symbols(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest symbols for new and renamed assets from the reserve CSV files."""
    return _update_and_read(spark, data_dir, output_dir, schemas.SYMBOLS)


def merge_balance_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched balances into the stored snapshots, rewriting only the affected days.

    Returns the whole table, with each row's merge ``outcome`` relative to the loaded balances.
    """
    return corrections.with_merge_outcome(
        _update_and_read(spark, data_dir, output_dir, schemas.BALANCES)
    )


def append_new_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each fetched event to the stored events exactly once; existing rows never change.

    Returns the total and appended event counts per feed day and event type.
    """
    return (
        _update_and_read(spark, data_dir, output_dir, schemas.ACTIONS)
        .groupBy("feed_day", "event_type")
        .agg(F.count("*").alias("event_count"), F.count("fetched_at").alias("appended"))
    )


def upsert_emode_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each account's latest e-mode record from the CSV files, one day at a time.

    Each commit records the files merged for its day. A restart resumes at the first unmerged day,
    and a merged day is reprocessed if any of its files have since been added or rewritten.
    """
    folder = output_folder(spark, output_dir)
    table = KeyedTable(spark, folder, STORED_MODES, emodes.latest_modes)
    if not table.exists:
        emode_log = read_table(spark, data_dir, schemas.EMODES)
        table.upsert(emode_log.filter(F.col("active_user_address") != ""), merged={})

    reader = FeedReader(spark, data_dir, folder)
    deliveries, merged = (
        reader.deliveries(schemas.EMODE_FILES),
        table.progress["merged"],
    )
    pending_days = sorted(
        day for day in deliveries if day and merged.get(str(day)) != deliveries[day]
    )
    records = write_parquet(
        reader.of_days(pending_days).emode_records(), folder, "new_modes", "file_day"
    )
    for day in pending_days:
        merged = {**merged, str(day): deliveries[day]}
        table.upsert(records.filter(F.col("file_day") == day), merged=merged)
    return table.read()


def refresh_daily_health_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Add the days not yet reported, up to ``stop`` if given, to the stored daily health report.

    Each calendar month is a separate batch, so an interruption loses little work. A batch reads
    only its own days and takes earlier e-modes from the state table written by the previous batch.
    Days backfilled behind the checkpoint take their e-modes from the full e-mode log instead.
    """
    folder = output_folder(spark, output_dir)
    market = Market.from_folder(spark, data_dir).between(None, stop)
    report = DailyTable(spark, folder, STORED_HEALTH, days_per_folder=91)
    state = KeyedTable(spark, folder, STORED_HEALTH_MODES, emodes.latest_modes)
    checkpoint_day = _get_last_completed_day(state)
    is_reported = F.col("snapshot_day").isin(
        sorted(day for day in report.days if day <= checkpoint_day)
    )
    unreported = market.balances().filter(~is_reported).dropna(subset="snapshot_day")
    pending = SnapshotCalendar.of(unreported, "snapshot_day")

    if backfill_days := [day for day in pending.days if day <= checkpoint_day]:
        _update_health_report(
            report, market, backfill_days, market.on(backfill_days[-1]).emodes()
        )
    for _, month_days in groupby(
        pending.days[len(backfill_days) :], lambda day: (day.year, day.month)
    ):
        days = list(month_days)
        batch_market = market.on(days[-1])
        if state.exists:
            batch_market = batch_market.with_modes_since(
                _get_last_completed_day(state) + timedelta(1)
            )
        # Write the report before the checkpoint: if interrupted, a rerun just overwrites the days.
        _update_health_report(
            report, market, days, state.read().unionByName(batch_market.emodes())
        )
        state.upsert(batch_market.emodes(), finished_day=str(days[-1]))
    return report.read()


def _update_and_read(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: Table
) -> DataFrame:
    store = MarketStore(spark, data_dir, output_folder(spark, output_dir))
    store.update(FeedReader(spark, data_dir, store.folder), table)
    return store.open(table).read()


def _get_last_completed_day(state: KeyedTable) -> date:
    return (
        date.fromisoformat(state.progress["finished_day"]) if state.exists else date.min
    )


def _update_health_report(
    report: DailyTable, market: Market, days: Sequence[date], emode_log: DataFrame
) -> None:
    positions = (
        market.during(Period(days[0], days[-1]))
        .positions()
        .filter(F.col("day").isin(days))
    )
    accounts = valuation.accounts_by_address(positions)
    accounts = health.with_health_factor(
        emodes.with_mode(accounts, emodes.build_mode_intervals(emode_log))
    )
    report.replace_days(days, health.health_distribution(accounts))
