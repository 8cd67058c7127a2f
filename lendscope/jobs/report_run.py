"""Orchestration of the seven reports over shared intermediate tables."""

import logging
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope import schemas
from lendscope.functions.lending import is_borrower, is_depositor
from lendscope.jobs import report_tables as tables
from lendscope.jobs.concurrency import side_by_side
from lendscope.jobs.findings import FindingsReporter
from lendscope.jobs.report_tables import REPORT_TABLES, ReportTable
from lendscope.market import Market
from lendscope.period import Period
from lendscope.plans import activity, attribution, deciles, health, quality, sizes
from lendscope.rules import HISTORY_START
from lendscope.storage import files
from lendscope.storage.workspace import materialize

_log = logging.getLogger(__name__)


def build_daily_input(
    portfolios: DataFrame, reports: Collection[ReportTable]
) -> DataFrame:
    """Materialize the portfolio rows and columns required by the given daily reports."""
    columns = ["day", "deposit_usd", "debt_usd"]
    if tables.DAILY_HEALTH in reports:
        columns.append("health_factor")
    if tables.DAILY_MATRIX in reports:
        sides = ("collateral", "debts")
        columns += [F.when(is_borrower(), F.col(side)).alias(side) for side in sides]
    return materialize(
        portfolios.filter(is_depositor() | is_borrower()).select(*columns)
    )


def build_daily_report(
    table: ReportTable, portfolios: DataFrame, market: Market
) -> DataFrame:
    """Build one of the four daily reports."""
    match table:
        case tables.DEPOSIT_SIZES:
            return sizes.size_distribution(portfolios, "deposit")
        case tables.DEBT_SIZES:
            return sizes.size_distribution(portfolios, "debt")
        case tables.DAILY_HEALTH:
            return health.health_distribution(portfolios)
        case tables.DAILY_MATRIX:
            return attribution.build_daily_matrix(
                portfolios, market.reserves(), market.symbols()
            )
    raise ValueError(f"{table.name} is not a daily report")


class ReportRun:
    """Writes the daily reports for a period and the decile reports for its last day.

    Balances are valued once for all daily tables and ranked once for all decile tables. Tables are
    computed concurrently and marked complete in a fixed order, so earlier ones stay complete after
    a failure. ``source`` identifies the input; it and the period determine if a table is up to date.
    """

    def __init__(
        self,
        spark: SparkSession,
        market: Market,
        period: Period,
        folder: str,
        source: str,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._parameters = {
            "source": str(source).rstrip("/"),
            "start": str(period.start),
            "stop": str(period.stop),
        }
        self._lookback = Period.lookback(period.stop)
        # Daily reports use e-modes recorded within the period; decile reports use the full history.
        self._all_days = market.during(period).with_modes_since(period.start)
        self._last_day = market.on(period.stop).with_modes_since(HISTORY_START)

    def unfinished(self) -> list[ReportTable]:
        """Return tables not marked complete for these parameters or left pending by the last run."""
        last_run = self._last_run()

        def is_finished(table: ReportTable) -> bool:
            marker = table.receipt(self._spark, self._folder)
            is_pending = (
                table.name in last_run["tables"]
                and marker.get("run") != last_run["run"]
            )
            return marker.get("parameters") == self._parameters and not is_pending

        return [table for table in REPORT_TABLES if not is_finished(table)]

    def check_and_write(self, reports: Sequence[ReportTable], strict: bool) -> None:
        """Fail on missing columns or duplicate reserves, report other issues, and write tables."""
        with side_by_side(self._spark) as submit:
            for table in schemas.LOADED_TABLES:
                submit(self._all_days.open_table, table)
        quality.require_unique_reserves(self._all_days.reserves())
        reporter = FindingsReporter(self._spark, self._all_days, self._folder, strict)
        with reporter.guarding(lambda: reporter.check_snapshots(with_thresholds=True)):
            self.write(reports)

    def write(self, reports: Sequence[ReportTable]) -> None:
        """Log the run, then build and write each table and mark it complete."""
        metadata = {"run": self._last_run()["run"] + 1, "parameters": self._parameters}
        entry = {**metadata, "tables": [table.name for table in reports]}
        files.append_to_log(
            self._spark, f"{self._folder}/_runs", metadata["run"], entry
        )
        input_builders = {
            "day": partial(self._daily_input, reports),
            "decile": self._ranked_portfolios,
        }
        with side_by_side(self._spark) as submit:
            input_futures = {
                grain: submit(input_builders[grain])
                for grain in {table.slice_by for table in reports}
            }

            def write_report(table: ReportTable) -> None:
                table.write(
                    self._build(table, input_futures[table.slice_by].result()),
                    self._folder,
                )

            for table, future in [
                (table, submit(write_report, table)) for table in reports
            ]:
                future.result()
                table.sign_off(self._spark, self._folder, metadata)
                _log.info("finished %s/%s", self._folder, table.name)

    def _last_run(self) -> dict:
        return files.read_latest_log_entry(self._spark, f"{self._folder}/_runs") or {
            "run": 0,
            "tables": [],
        }

    def _daily_input(self, reports: Sequence[ReportTable]) -> DataFrame:
        """Build the daily input, using assets only for the matrix and e-modes only for health."""
        market = self._all_days
        needs_health = tables.DAILY_HEALTH in reports
        if tables.DAILY_MATRIX in reports:
            df = (
                market.with_health(market.portfolios())
                if needs_health
                else market.portfolios()
            )
        else:
            df = market.accounts_with_health() if needs_health else market.accounts()
        return build_daily_input(df, reports)

    def _ranked_portfolios(self) -> DataFrame:
        portfolios = self._last_day.with_health(self._last_day.portfolios())
        required_columns = (
            "user_address",
            "debt_usd",
            "health_factor",
            "collateral",
            "debts",
        )
        return deciles.with_account_and_row_deciles(portfolios, required_columns)

    def _build(self, table: ReportTable, portfolios: DataFrame) -> DataFrame:
        snapshot = self._last_day
        match table:
            case tables.DECILE_HEALTH:
                return health.health_by_decile(portfolios)
            case tables.DECILE_MATRIX:
                row_decile_df = portfolios.drop("decile").withColumnRenamed(
                    "row_decile", "decile"
                )
                return attribution.build_decile_matrix(
                    row_decile_df, snapshot.reserves(), snapshot.symbols()
                )
            case tables.DECILE_ACTIVITY:
                counts = activity.interaction_counts(snapshot.events(self._lookback))
                return activity.activity_by_decile(portfolios, counts)
        return build_daily_report(table, portfolios, self._all_days)
