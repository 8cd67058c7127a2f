"""Data quality checks on report inputs, which log warnings or fail the job in strict mode."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.errors import DataQualityError
from lendscope.jobs.concurrency import side_by_side
from lendscope.market import Market
from lendscope.operators.snapshots import SnapshotCalendar
from lendscope.plans import quality
from lendscope.plans.valuation import listed_assets
from lendscope.storage.sinks import write_csv
from lendscope.storage.workspace import materialize

_log = logging.getLogger(__name__)

_RESERVE_KEY = ["day", "underlying_asset"]


@dataclass(frozen=True)
class FindingsReporter:
    """Writes each check's findings as CSV under ``<folder>/findings``, then warns or raises."""

    spark: SparkSession
    market: Market
    folder: str
    strict: bool

    @contextmanager
    def guarding(self, *checks: Callable[[], object]) -> Iterator[None]:
        """Run checks before the enclosed block in strict mode, otherwise concurrently with it."""
        with side_by_side(self.spark) as submit:
            futures = [submit(check) for check in checks]
            if self.strict:
                for future in futures:
                    future.result()
            yield

    def check_thresholds(self, days: Sequence[date] | None = None) -> DataFrame:
        """Report the rows without a liquidation threshold, by day and asset, and return them.

        Only rows with no matching reserve can lack a threshold, so the e-mode lookup is limited to
        their accounts. If given, ``days`` restricts the check to those snapshot days.
        """
        balances = self.market.balances()
        if days is not None:
            balances = balances.filter(F.col("snapshot_day").isin(list(days)))
        unlisted = materialize(
            quality.count_unlisted_holdings(balances, self.market.reserves())
        )
        market = self.market.with_modes_of(unlisted.select("user_address"))
        return self._report(
            "null_thresholds", quality.null_thresholds(market.with_mode(unlisted))
        )

    def check_snapshots(self, with_thresholds: bool = False) -> None:
        """Report rows that cannot be valued and days in the period that have no snapshot."""
        market = self.market
        balance_counts = materialize(
            quality.count_balances_by_reason(market.balances(), market.reserves())
        )

        def check_unlisted_days() -> None:
            unlisted = balance_counts.join(
                listed_assets(market.reserves()), _RESERVE_KEY, "anti"
            )
            self.check_thresholds(SnapshotCalendar.of(unlisted, "day").days)

        with self.guarding(*([check_unlisted_days] if with_thresholds else [])):
            self._report(
                "unvalued_rows", balance_counts.filter(F.col("reason").isNotNull())
            )
            feed_days = balance_counts.select(F.lit("balances").alias("feed"), "day")
            gaps = quality.find_calendar_gaps(feed_days, {"balances": market.period})
            self._report("missing_days", gaps)

    def _report(self, name: str, df: DataFrame) -> DataFrame:
        folder = f"{self.folder}/findings"
        findings = write_csv(df.sortWithinPartitions(*df.columns), folder, name)
        first_row = findings.orderBy(*df.columns).first()
        if first_row:
            details = ", ".join(
                f"{column} {value}" for column, value in first_row.asDict().items()
            )
            message = (
                f"found {name}, first: {details}; all are listed in {folder}/{name}"
            )
            if self.strict:
                raise DataQualityError(message)
            _log.warning(message)
        return findings
