"""Nightly jobs that merge new feed data into the stored tables and refresh the reports.

``data_dir`` holds the loaded tables, which seed the store on the first run. ``feeds_dir`` holds
the raw feeds, as tables or as files, and defaults to ``data_dir``. ``store_dir`` holds the stored
tables and the ``quarantine_log`` of all runs, and defaults to the output folder. The two jobs can
share a store if run sequentially, and either can be safely interrupted and rerun.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendscope import schemas
from lendscope.jobs import report_tables as tables
from lendscope.jobs.feeds import FeedReader
from lendscope.jobs.published import PublishedReports
from lendscope.jobs.report_run import ReportRun
from lendscope.jobs.store import MarketStore
from lendscope.period import Period
from lendscope.rules import HISTORY_START, LAST_FEED_DAY
from lendscope.storage.workspace import output_folder

_DAILY_INPUTS = (schemas.BALANCES, schemas.RESERVES, schemas.EMODES)


def update_and_run_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feeds_dir: str | None = None,
    store_dir: str | None = None,
    start: date = HISTORY_START,
    stop: date = LAST_FEED_DAY,
    strict: bool = False,
) -> DataFrame:
    """Merge all five feeds into the stored tables, then write the seven reports from those tables.

    Malformed input is quarantined and never fails the run. Days that still have no snapshot, and
    rows without a value or threshold, are reported; with ``strict`` they fail the run after the
    merge and before any report is written.
    """
    period = Period(start, stop)
    folder = output_folder(spark, output_dir)
    store = MarketStore(spark, data_dir, output_folder(spark, store_dir or folder))
    store.update(_create_feed_reader(store, feeds_dir), *schemas.LOADED_TABLES)
    run = ReportRun(
        spark, store.market(), period, folder, source=f"{data_dir}|{store.folder}"
    )
    run.check_and_write(tables.REPORT_TABLES, strict)
    return tables.read_all_reports(spark, folder)


def restate_daily_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feeds_dir: str | None = None,
    store_dir: str | None = None,
    start: date = HISTORY_START,
    stop: date = LAST_FEED_DAY,
) -> DataFrame:
    """Rebuild the four daily reports for the days affected by new input, and return the changes.

    The first run begins by publishing the reports from the store's current state. They are written
    under ``published`` in the output folder, alongside the change log. A run with no new input
    rebuilds nothing and returns the latest restatement's changes again.
    """
    period = Period(start, stop)
    folder = output_folder(spark, output_dir)
    store = MarketStore(spark, data_dir, output_folder(spark, store_dir or folder))
    published = PublishedReports(store, f"{folder}/published", period)
    if not published.exist:
        store.seed(*_DAILY_INPUTS)
        published.refresh()
    store.update(_create_feed_reader(store, feeds_dir), *_DAILY_INPUTS)
    published.refresh()
    return published.last_changes()


def _create_feed_reader(store: MarketStore, feeds_dir: str | None) -> FeedReader:
    return FeedReader(
        store.spark, feeds_dir or store.data_dir, store.folder, keeps_log=True
    )
