"""Jobs that ingest raw feeds into typed tables or build reports directly from the feeds.

Malformed input never fails a job. It is written to ``<output_dir>/quarantine`` with a reason.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope import schemas
from lendscope.functions.lending import credited_account
from lendscope.jobs import report_tables as tables
from lendscope.jobs.concurrency import side_by_side
from lendscope.jobs.feeds import FeedReader
from lendscope.jobs.report_run import ReportRun
from lendscope.market import Market
from lendscope.period import Period
from lendscope.plans import corrections, sizes
from lendscope.rules import LAST_FEED_DAY, POSITION_EVENTS
from lendscope.schemas import Table
from lendscope.sources.maintained import INGESTED_EMODES, INGESTED_RESERVES
from lendscope.sources.responses import FETCH_ORDER
from lendscope.storage.sinks import write_parquet
from lendscope.storage.workspace import materialize, output_folder

# The first day of raw feed data not yet loaded after the standard reporting run.
_RAW_START = date(2025, 3, 2)


def ingest_balance_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all records from the saved balance pages at full precision, partitioned by day."""
    folder = output_folder(spark, output_dir)
    records = FeedReader(spark, data_dir, folder).balance_records()
    return write_parquet(records, folder, "balance_records", "snapshot_day").drop(
        "fetched_at"
    )


def ingest_reserve_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the most recently fetched reserve for each day and asset as one flattened row."""
    folder = output_folder(spark, output_dir)
    reserves = corrections.get_latest_reserves(
        FeedReader(spark, data_dir, folder).reserve_records()
    )
    return write_parquet(reserves.drop(*FETCH_ORDER), folder, INGESTED_RESERVES)


def ingest_event_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four event feeds to one table partitioned by day, adding the credited account."""
    folder = output_folder(spark, output_dir)
    records = FeedReader(spark, data_dir, folder).event_records(POSITION_EVENTS)
    events = records.withColumn("credited_address", credited_account())
    return write_parquet(events, folder, "event_records", "feed_day").drop("fetched_at")


def ingest_emode_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows from the daily e-mode files, partitioned by their source folder's date."""
    folder = output_folder(spark, output_dir)
    records = FeedReader(spark, data_dir, folder).emode_records()
    return write_parquet(records, folder, INGESTED_EMODES, "file_day")


def run_reports_from_raw_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = _RAW_START,
    stop: date = LAST_FEED_DAY,
    strict: bool = False,
) -> DataFrame:
    """Run the same reports as ``run_reports``, reading all five inputs from the raw feeds.

    Refetched balances and reserves are deduplicated by keeping the latest fetch. A reserve's null
    liquidation threshold is treated as zero, so that reserve backs no debt.
    """
    period = Period(start, stop)
    folder = output_folder(spark, output_dir)
    market = _load_market(FeedReader(spark, data_dir, folder), period)
    run = ReportRun(spark, market, period, folder, source=f"raw feeds in {data_dir}")
    run.check_and_write(tables.REPORT_TABLES, strict)
    return tables.read_all_reports(spark, folder)


def size_reports_from_raw_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deposit and debt size reports for all days in the raw feeds, and return both."""
    folder = output_folder(spark, output_dir)
    market = Market.from_frames(
        balances=corrections.get_latest_balances(
            FeedReader(spark, data_dir, folder).balance_records()
        ),
        reserves=ingest_reserve_responses(spark, data_dir, folder),
    )
    distributions = materialize(sizes.size_distributions(market.accounts()))
    for side, table in (("deposit", tables.DEPOSIT_SIZES), ("debt", tables.DEBT_SIZES)):
        report = distributions.filter(F.col("side") == side).withColumnRenamed(
            "category", f"{side}_category"
        )
        table.write(report, folder)
    return distributions


def _load_market(reader: FeedReader, period: Period) -> Market:
    """Parse and materialize the feed data required for the period, once for all reports."""
    loaders = {
        schemas.BALANCES: lambda: corrections.get_latest_balances(
            reader.balance_records(period)
        ),
        schemas.RESERVES: lambda: corrections.get_latest_reserves(
            reader.reserve_records(period).fillna(0, "liquidation_threshold")
        ),
        schemas.SYMBOLS: lambda: corrections.latest_symbols(reader.symbol_records()),
        schemas.EMODES: reader.emode_records,
        schemas.ACTIONS: lambda: reader.event_records(
            POSITION_EVENTS, Period.lookback(period.stop)
        ),
    }

    def load_table(table: Table) -> DataFrame:
        return materialize(table.conform(loaders[table]()))

    with side_by_side(reader.spark) as submit:
        futures = {table.name: submit(load_table, table) for table in loaders}
    return Market.from_frames(
        **{name: future.result() for name, future in futures.items()}
    )
