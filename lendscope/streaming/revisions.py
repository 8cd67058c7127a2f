"""Incremental daily report updates for the accounts affected by a batch of balance rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import xor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.market import Market
from lendscope.operators.joins import broadcast_if_small
from lendscope.operators.snapshots import SnapshotCalendar
from lendscope.plans import valuation
from lendscope.storage.stored_tables import DailyTable
from lendscope.storage.workspace import materialize, release
from lendscope.streaming.runner import is_batch_pending

# A sum below this fraction of the subtracted value has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4


@dataclass(frozen=True)
class AccountReportUpdater:
    """Archives each batch as aggregated token amounts and incrementally updates the report.

    Valuation is deferred until reporting, so balances may arrive before their reserves. A day is
    fully recomputed when it is new or its reserves or e-modes have changed. For other days, only
    the accounts in the batch are shuffled, and their previous contributions are replaced.

    ``report_on`` maps positions to report rows. If these aggregate over accounts, ``totals`` lists
    the summed columns, with the account count last. Otherwise each row belongs to one account, and
    may depend on its e-mode and on a lookback window of ``days_back`` days.
    """

    archive: DailyTable
    report: DailyTable
    open_market: Callable[[], Market]
    report_on: Callable[[DataFrame, Market], DataFrame]
    totals: Sequence[str] = ()
    days_back: int = 0

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.archive, batch_id):
            amounts = valuation.token_holdings(batch_df).withColumn(
                "batch_id", F.lit(batch_id)
            )
            self.archive.append(amounts, batch_id=batch_id)
        if is_batch_pending(self.report, batch_id):
            self._revise(batch_id, self.archive.last_written_days)

    def catch_up(self) -> None:
        """Refresh the report with reserves and e-modes that arrived after the last batch."""
        if self.report.exists:
            self._revise(self.report.progress["batch_id"], set())

    def _revise(self, batch_id: int, affected_days: set[date]) -> None:
        market = self.open_market()
        fingerprints = self._input_fingerprints(market)
        stored_fingerprints = (
            self.report.progress["inputs"] if self.report.exists else {}
        )
        changed_days = {
            day
            for day in self.archive.days
            if stored_fingerprints.get(str(day)) != fingerprints[str(day)]
        }
        recompute_days = self._widen(changed_days, +1)
        incremental_days = self._widen(affected_days, +1) - recompute_days
        if not recompute_days and not incremental_days:
            return

        materialized_dfs = []
        updated_df = self.report.read(())
        if incremental_days:
            batch_df = self.archive.read(self._widen(incremental_days, -1)).filter(
                F.col("batch_id") == batch_id
            )
            accounts = materialize(
                batch_df.select(F.col("user_address").alias("account")).distinct()
            )
            merged_df = materialize(
                self._trade(incremental_days, accounts, batch_id, market)
            )
            recompute_days |= set(
                SnapshotCalendar.of(merged_df.filter("is_imprecise"), "day").days
            )
            updated_df = merged_df.filter(
                ~F.col("day").isin(sorted(recompute_days))
            ).drop("is_imprecise")
            materialized_dfs = [accounts, merged_df]
        updated_df = updated_df.unionByName(
            self._compute(recompute_days, batch_id, market)
        )
        self.report.replace_days(
            recompute_days | incremental_days,
            updated_df,
            batch_id=batch_id,
            inputs=fingerprints,
        )
        release(*materialized_dfs)

    def _trade(
        self, days: set[date], accounts: DataFrame, batch_id: int, market: Market
    ) -> DataFrame:
        """Return the stored rows for ``days`` with the contributions of ``accounts`` updated."""
        stored_df = self.report.read(days)
        new_df = self._compute(days, batch_id, market, accounts)
        if not self.totals:
            unaffected_df = _join_accounts(stored_df, accounts, "anti")
            return unaffected_df.unionByName(new_df).withColumn(
                "is_imprecise", F.lit(False)
            )
        previous_df = self._compute(days, batch_id - 1, market, accounts)
        retractions_df = previous_df.withColumns(
            {name: -F.col(name) for name in self.totals}
        )
        sum_exprs = [F.sum(name).alias(name) for name in self.totals]
        is_imprecise = F.sum(self.totals[0]) < -_CANCELLATION_THRESHOLD * F.min(
            self.totals[0]
        )
        return (
            reduce(DataFrame.unionByName, (stored_df, new_df, retractions_df))
            .groupBy(*stored_df.drop(*self.totals).columns)
            .agg(*sum_exprs, is_imprecise.alias("is_imprecise"))
            .filter(F.col(self.totals[-1]) > 0)
        )

    def _compute(
        self,
        days: set[date],
        batch_id: int,
        market: Market,
        accounts: DataFrame | None = None,
    ) -> DataFrame:
        """Compute the report for ``days`` as of a batch, optionally filtered to ``accounts``."""
        if not days:
            return self.report.read(())
        amounts = self.archive.read(self._widen(days, -1)).filter(
            F.col("batch_id") <= batch_id
        )
        if accounts is not None:
            amounts = _join_accounts(amounts, accounts, "semi")
            market = market.with_modes_of(accounts)
        report_df = self.report_on(
            valuation.value_tokens(amounts, market.reserves()), market
        )
        return report_df.filter(F.col("day").isin(sorted(days)))

    def _input_fingerprints(self, market: Market) -> dict[str, int]:
        """Return a hash of each archived day's reserves and the e-modes known as of that day."""
        reserve_hashes = _daily_hashes(market.reserves(), "snapshot_day")
        mode_hashes = {} if self.totals else _daily_hashes(market.emodes(), "file_day")
        return {
            str(day): reduce(
                xor,
                (mode_hashes[d] for d in mode_hashes if d <= day),
                reserve_hashes.get(day, 0),
            )
            for day in self.archive.days
        }

    def _widen(self, days: set[date], direction: int) -> set[date]:
        offsets = [timedelta(direction * step) for step in range(self.days_back + 1)]
        return {day + offset for day in days for offset in offsets}


def _join_accounts(df: DataFrame, accounts: DataFrame, how: str) -> DataFrame:
    return df.join(
        broadcast_if_small(accounts), F.equal_null("user_address", "account"), how
    )


def _daily_hashes(df: DataFrame, day_col: str) -> dict[date, int]:
    hash_sum = F.sum(F.xxhash64(*df.columns).cast("decimal(38)"))
    return {
        day: int(value)
        for day, value in df.groupBy(day_col).agg(hash_sum).dropna().collect()
    }
