"""Jobs that write the chart reports as sorted CSV tables, together or individually."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendscope.jobs import report_tables as tables
from lendscope.jobs.findings import FindingsReporter
from lendscope.jobs.report_run import ReportRun
from lendscope.market import Market
from lendscope.period import Period
from lendscope.plans import activity, attribution, deciles, health, sizes
from lendscope.rules import HISTORY_START, SNAPSHOT_DAY
from lendscope.storage.workspace import output_folder


def run_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = HISTORY_START,
    stop: date = SNAPSHOT_DAY,
    strict: bool = False,
) -> DataFrame:
    """Rebuild all seven report tables and return their rows as read back from storage.

    Daily tables cover ``start`` to ``stop``; decile tables are as of ``stop``. Missing days, rows
    that cannot be valued and rows without a threshold are reported; with ``strict`` they fail the
    run before any table is modified.
    """
    period = Period(start, stop)
    folder = output_folder(spark, output_dir)
    run = ReportRun(
        spark, Market.from_folder(spark, data_dir), period, folder, source=data_dir
    )
    run.check_and_write(tables.REPORT_TABLES, strict)
    return tables.read_all_reports(spark, folder)


def resume_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = HISTORY_START,
    stop: date = SNAPSHOT_DAY,
    strict: bool = False,
) -> DataFrame:
    """Resume an interrupted report run and return each table's row count, total and run number.

    Tables already completed for the same input folder and date range are skipped.
    """
    period = Period(start, stop)
    folder = output_folder(spark, output_dir)
    run = ReportRun(
        spark, Market.from_folder(spark, data_dir), period, folder, source=data_dir
    )
    if pending_tables := run.unfinished():
        run.check_and_write(pending_tables, strict)
    return tables.summarize_reports(spark, folder)


def deposit_distribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = HISTORY_START,
    stop: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Count depositors per day in five USD deposit bands."""
    accounts = (
        Market.from_folder(spark, data_dir).during(Period(start, stop)).accounts()
    )
    report = sizes.size_distribution(accounts, "deposit")
    return tables.DEPOSIT_SIZES.write(report, output_folder(spark, output_dir))


def debt_distribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = HISTORY_START,
    stop: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Count depositors per day in five USD debt bands; the first band includes zero debt."""
    accounts = (
        Market.from_folder(spark, data_dir).during(Period(start, stop)).accounts()
    )
    report = sizes.size_distribution(accounts, "debt")
    return tables.DEBT_SIZES.write(report, output_folder(spark, output_dir))


def health_distribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = HISTORY_START,
    stop: date = SNAPSHOT_DAY,
    strict: bool = False,
) -> DataFrame:
    """Count depositors per day in nine health factor bands.

    Only e-mode records filed on or after ``start`` are used. Rows without a threshold are
    reported, and with ``strict`` they fail the job.
    """
    market = (
        Market.from_folder(spark, data_dir)
        .during(Period(start, stop))
        .with_modes_since(start)
    )
    folder = output_folder(spark, output_dir)
    reporter = FindingsReporter(spark, market, folder, strict)
    accounts = market.accounts_with_health()
    with reporter.guarding(reporter.check_thresholds):
        return tables.DAILY_HEALTH.write(health.health_distribution(accounts), folder)


def debt_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = HISTORY_START,
    stop: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Build the full daily debt matrix by collateral asset (from) and borrowed asset (to)."""
    market = Market.from_folder(spark, data_dir).during(Period(start, stop))
    report = attribution.build_daily_matrix(
        market.portfolios(), market.reserves(), market.symbols()
    )
    return tables.DAILY_MATRIX.write(report, output_folder(spark, output_dir))


def health_by_decile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = SNAPSHOT_DAY,
    history_start: date = HISTORY_START,
    strict: bool = False,
) -> DataFrame:
    """Count one day's depositors by deposit decile and health band.

    Rows without a threshold are reported, and with ``strict`` they fail the job.
    """
    market = Market.from_folder(spark, data_dir).on(day).with_modes_since(history_start)
    folder = output_folder(spark, output_dir)
    reporter = FindingsReporter(spark, market, folder, strict)
    accounts = market.accounts_with_health()
    with reporter.guarding(reporter.check_thresholds):
        ranked = deciles.rank_depositors(accounts, ["health_factor"])
        return tables.DECILE_HEALTH.write(health.health_by_decile(ranked), folder)


def debt_attribution_by_decile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Build one day's collateral-to-debt matrix for each deposit decile.

    These deciles split by the depositors' balance row count rather than by depositor count.
    """
    market = Market.from_folder(spark, data_dir).on(day)
    passthrough_cols = ["debt_usd", "collateral", "debts"]
    ranked = deciles.rank_depositors(
        market.portfolios(), passthrough_cols, by_rows=True
    )
    report = attribution.build_decile_matrix(
        ranked, market.reserves(), market.symbols()
    )
    return tables.DECILE_MATRIX.write(report, output_folder(spark, output_dir))


def interaction_counts(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Count each account's supplies, borrows, withdrawals and repayments in a period.

    If ``start`` is omitted, the period is the default lookback window before ``stop``.
    """
    period = Period(start, stop) if start else Period.lookback(stop)
    return activity.interaction_counts(
        Market.from_folder(spark, data_dir).events(period)
    )


def activity_by_decile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = SNAPSHOT_DAY,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Count one day's depositors by deposit decile and transaction frequency.

    ``counts`` defaults to ``interaction_counts`` over the lookback window before ``day``.
    """
    if counts is None:
        counts = interaction_counts(spark, data_dir, stop=day)
    accounts = Market.from_folder(spark, data_dir).on(day).accounts()
    ranked = deciles.rank_depositors(accounts, ["user_address"])
    report = activity.activity_by_decile(ranked, counts)
    return tables.DECILE_ACTIVITY.write(report, output_folder(spark, output_dir))
