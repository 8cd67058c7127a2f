"""Input tables of a lending market and the derived views that most jobs start from."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope import schemas
from lendscope.operators.joins import broadcast_if_small
from lendscope.operators.snapshots import SnapshotCalendar
from lendscope.period import Period
from lendscope.plans import activity, emodes, health, valuation
from lendscope.schemas import Table
from lendscope.sources.maintained import read_current
from lendscope.sources.tables import read_table


@dataclass(frozen=True)
class Market:
    """Lazily loaded balance, reserve, symbol, e-mode and action tables."""

    open_table: Callable[[Table], DataFrame]
    period: Period | None = None
    history_start: date | None = None
    mode_accounts: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Market:
        """Create a market from the tables in a folder, or in a database named ``catalog:<name>``.

        ``<data_dir>|<output_dir>`` also includes the output of the ingestion and maintenance jobs.
        """
        input_dir, _, output_dir = str(data_dir).partition("|")
        read = partial(read_table, spark, input_dir)
        return cls(
            cache(
                partial(read_current, spark, output_dir, read) if output_dir else read
            )
        )

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> Market:
        """Create a market from DataFrames keyed by table name."""
        return cls(cache(lambda table: table.conform(frames[table.name])))

    def during(self, period: Period) -> Market:
        """Filter snapshots to ``period``. Earlier e-modes and all actions remain available."""
        return replace(self, period=period)

    def between(
        self, start: date | None, stop: date | None, lead_days: int = 0
    ) -> Market:
        """Filter snapshots like ``during``, but with optional bounds.

        Also includes ``lead_days`` of lookback before ``start``, for jobs that compare across days.
        """
        if not start and not stop:
            return self
        period = Period.within(start, stop)
        return self.during(Period(period.start - timedelta(lead_days), period.stop))

    def on(self, day: date) -> Market:
        """Filter snapshots to a single day."""
        return self.during(Period(day, day))

    def with_modes_since(self, day: date) -> Market:
        """Exclude e-mode records whose ``file_day`` is before ``day``."""
        return replace(self, history_start=day)

    def with_modes_of(self, accounts: DataFrame) -> Market:
        """Filter e-mode records to the accounts in a materialized single-column DataFrame."""
        return replace(self, mode_accounts=accounts.toDF("active_user_address"))

    def balances(self) -> DataFrame:
        """Return end-of-day balances per day, account and asset."""
        return self._snapshots(schemas.BALANCES)

    def reserves(self) -> DataFrame:
        """Return interest indices, price and liquidation threshold per day and listed asset."""
        return self._snapshots(schemas.RESERVES)

    def symbols(self) -> DataFrame:
        """Return the ticker of each asset."""
        return self.open_table(schemas.SYMBOLS)

    def actions(self) -> DataFrame:
        """Return all actions from the event feeds."""
        return self.open_table(schemas.ACTIONS)

    def emodes(self) -> DataFrame:
        """Return the efficiency mode records that can affect the selected snapshots."""
        records = self.open_table(schemas.EMODES)
        if self.history_start:
            records = records.filter(F.col("file_day") >= self.history_start)
        if self.period:
            records = records.filter(F.col("file_day") <= self.period.stop)
        if self.mode_accounts is not None:
            records = records.join(
                broadcast_if_small(self.mode_accounts), "active_user_address", "semi"
            )
        return records

    def calendar(self) -> SnapshotCalendar:
        """Return the calendar of days with balances. This scans the ``snapshot_day`` column."""
        return SnapshotCalendar.of(self.balances(), "snapshot_day")

    def events(self, period: Period | None = None) -> DataFrame:
        """Return position-changing actions, attributed to the account that holds the position.

        If given, ``period`` restricts the feed days.
        """
        return activity.get_credited_events(self.actions(), period)

    def positions(self) -> DataFrame:
        """Return every balance row valued in USD."""
        return valuation.value_positions(self.balances(), self.reserves())

    def holdings(self) -> DataFrame:
        """Return USD totals per day, account and asset. Unvalued positions have a null asset."""
        return valuation.aggregate_valued_holdings(self.positions())

    def accounts(self) -> DataFrame:
        """Return USD totals per day and account."""
        return valuation.accounts(self.positions())

    def portfolios(self) -> DataFrame:
        """Return accounts with lists of their collateral and debt positions."""
        return valuation.portfolios(self.positions())

    def with_mode(self, df: DataFrame) -> DataFrame:
        """Add the ``emode`` of each row's account as of the row's day."""
        if self.period and self.period.start == self.period.stop:
            return emodes.with_latest_mode(df, self.emodes())
        return emodes.with_mode(df, emodes.build_mode_intervals(self.emodes()))

    def with_health(self, accounts: DataFrame) -> DataFrame:
        """Add ``emode``, ``weighted_usd`` and ``health_factor`` to accounts or portfolios."""
        return health.with_health_factor(self.with_mode(accounts))

    def accounts_with_health(self) -> DataFrame:
        """Return USD totals per day and account, with the columns that ``with_health`` adds."""
        return self.with_health(valuation.accounts_by_address(self.positions()))

    def _snapshots(self, table: Table) -> DataFrame:
        df = self.open_table(table)
        return df.filter(self.period.covers("snapshot_day")) if self.period else df
