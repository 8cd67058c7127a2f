"""Streaming jobs over balances, which may arrive before or after their reserves and e-modes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendscope import schemas
from lendscope.market import Market
from lendscope.plans import attribution, health, sizes, valuation
from lendscope.schemas import Table
from lendscope.sources.tables import stream_table
from lendscope.storage.stored_tables import DailyTable
from lendscope.storage.workspace import output_folder
from lendscope.streaming.revisions import AccountReportUpdater
from lendscope.streaming.runner import FILES_PER_BATCH, run_stream

_ACCOUNT_COLUMNS = {"day": "date", "user_address": "string"}
_ARCHIVE_COLUMNS = {
    **_ACCOUNT_COLUMNS,
    "underlying_asset": "string",
    "deposit_tokens": "double",
    "debt_tokens": "double",
    "batch_id": "bigint",
}

LIVE_SIZES = Table(
    "live_sizes",
    {"day": "date", "side": "string", "category": "string", "count": "bigint"},
)
LIVE_PAIRS = Table(
    "live_pairs",
    {
        "day": "date",
        "collateral_asset": "string",
        "debt_asset": "string",
        "debt_usd": "double",
        "borrowers": "bigint",
    },
)
LIVE_ALERTS = Table(
    "live_alerts",
    {
        **_ACCOUNT_COLUMNS,
        "previous_factor": "double",
        "health_factor": "double",
        "debt_usd": "double",
    },
)


def stream_size_distributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain daily account counts by deposit and debt band, reclassifying on late data."""
    folder = output_folder(spark, output_dir)
    updater = AccountReportUpdater(
        archive=_archive(spark, folder, LIVE_SIZES),
        report=DailyTable(spark, folder, LIVE_SIZES, days_per_folder=91),
        open_market=partial(Market.from_folder, spark, data_dir),
        report_on=lambda positions, _: sizes.size_distributions(
            valuation.accounts(positions)
        ),
        totals=["count"],
    )
    return _run_balance_stream(spark, data_dir, updater, files_per_batch, poll_seconds)


def stream_debt_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain daily debt totals by collateral and borrowed asset, including late data."""
    folder = output_folder(spark, output_dir)
    updater = AccountReportUpdater(
        archive=_archive(spark, folder, LIVE_PAIRS),
        report=DailyTable(spark, folder, LIVE_PAIRS, days_per_folder=91),
        open_market=partial(Market.from_folder, spark, data_dir),
        report_on=lambda positions, _: attribution.aggregate_by_asset_pair(
            valuation.portfolios(positions)
        ),
        totals=["debt_usd", "borrowers"],
    )
    return _run_balance_stream(spark, data_dir, updater, files_per_batch, poll_seconds)


def stream_health_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of depositors that became liquidatable since the previous day.

    A late row can create, update or retract an alert for its own day or the following day.
    """
    folder = output_folder(spark, output_dir)

    def compute_alerts(positions: DataFrame, market: Market) -> DataFrame:
        accounts = valuation.accounts_by_address(positions)
        return health.liquidation_alerts(market.with_health(accounts))

    updater = AccountReportUpdater(
        archive=_archive(spark, folder, LIVE_ALERTS),
        report=DailyTable(spark, folder, LIVE_ALERTS, days_per_folder=28),
        open_market=partial(Market.from_folder, spark, data_dir),
        report_on=compute_alerts,
        days_back=1,
    )
    return _run_balance_stream(spark, data_dir, updater, files_per_batch, poll_seconds)


def _archive(spark: SparkSession, folder: str, report: Table) -> DailyTable:
    return DailyTable(
        spark,
        folder,
        Table(f"{report.name}_archive", _ARCHIVE_COLUMNS),
        days_per_folder=7,
    )


def _run_balance_stream(
    spark: SparkSession,
    data_dir: str,
    revise: AccountReportUpdater,
    files_per_batch: int,
    poll_seconds: int | None,
) -> DataFrame:
    balances = stream_table(spark, data_dir, schemas.BALANCES, files_per_batch)
    run_stream(balances, revise, revise.report, poll_seconds)
    revise.catch_up()
    return revise.report.read()
