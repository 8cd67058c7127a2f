"""The four daily reports as stored tables, refreshed incrementally for days whose input changed."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from operator import xor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope import schemas
from lendscope.jobs.concurrency import side_by_side
from lendscope.jobs.report_run import build_daily_input, build_daily_report
from lendscope.jobs.report_tables import (
    DAILY_HEALTH,
    DAILY_MATRIX,
    REPORT_TABLES,
    ReportTable,
)
from lendscope.jobs.store import MarketStore
from lendscope.period import Period
from lendscope.plans import emodes, health, quality, restatement, valuation
from lendscope.schemas import Table
from lendscope.storage import files
from lendscope.storage.stored_tables import DailyTable
from lendscope.storage.workspace import materialize, release

CHANGE_LOG = Table(
    "restated_figures",
    {
        "edition": "int",
        "report": "string",
        "day": "date",
        "item": "string",
        "old_measure": "double",
        "new_measure": "double",
    },
)

# Debt amounts within this relative tolerance are treated as unchanged. Counts are compared exactly.
_DEBT_TOLERANCE = 1e-6

_LOG_DAYS_PER_PARTITION = 91

# Maps each ISO date to a digest of the input that the day's report rows depend on.
Digests = dict[str, int]


class PublishedReports:
    """Maintains a period's daily reports in ``folder``, with a change log of restated figures.

    Each report commit records its edition and each day's input digest. A day is rebuilt whenever
    its digest no longer matches the store, whatever the cause. Changes are logged before reports
    are committed; after an interruption, the next edition rolls back the uncommitted log entries.
    """

    def __init__(self, store: MarketStore, folder: str, period: Period) -> None:
        self._store = store
        self._period = period
        self._digest_log = f"{folder}/_balance_digests"
        self.log = DailyTable(
            store.spark, folder, CHANGE_LOG, "day", _LOG_DAYS_PER_PARTITION
        )
        self.reports = {
            table: DailyTable(store.spark, folder, table)
            for table in REPORT_TABLES
            if table.slice_by == "day"
        }

    @property
    def exist(self) -> bool:
        """Whether all four reports have been published."""
        return all(report.exists for report in self.reports.values())

    def refresh(self) -> None:
        """Rebuild the days whose input has changed. The first publication is not logged."""
        market = (
            self._store.market()
            .during(self._period)
            .with_modes_since(self._period.start)
        )
        with side_by_side(self._store.spark) as submit:
            submit(quality.require_unique_reserves, market.reserves())
            digests_future = submit(self._snapshot_digests, market.reserves())
            intervals = materialize(emodes.build_mode_intervals(market.emodes()))
        input_digests = dict.fromkeys(self.reports, digests_future.result())
        input_digests[DAILY_HEALTH] = _add_modes_to_digests(
            digests_future.result(), intervals
        )
        stale_days = {
            table: self._stale_days(table, input_digests[table])
            for table in self.reports
        }

        if any(stale_days.values()) or not self.exist:
            balances = self._store.open(schemas.BALANCES).read(
                set().union(*stale_days.values())
            )
            positions = valuation.value_positions(balances, market.reserves())
            portfolios = emodes.with_mode(valuation.portfolios(positions), intervals)
            portfolios = build_daily_input(
                health.with_health_factor(portfolios), self.reports
            )

            def rebuild_report(table: ReportTable) -> DataFrame:
                df = build_daily_report(table, portfolios, market)
                return materialize(df.filter(F.col("day").isin(stale_days[table])))

            with side_by_side(self._store.spark) as submit:
                futures = {
                    table: submit(rebuild_report, table) for table in self.reports
                }
            rebuilt = {table: future.result() for table, future in futures.items()}
            self._publish(rebuilt, stale_days, input_digests)
            release(portfolios, *rebuilt.values())
        release(intervals)

    def last_changes(self) -> DataFrame:
        """Return the changes from the latest restatement, including its interrupted attempts."""
        return (
            self.log.read()
            .filter(F.col("edition") > self.log.progress.get("last_whole_edition", 0))
            .groupBy("report", "day", "item")
            .agg(
                F.min_by("old_measure", "edition").alias("old_measure"),
                F.max_by("new_measure", "edition").alias("new_measure"),
            )
        )

    def _publish(
        self,
        rebuilt: Mapping[ReportTable, DataFrame],
        stale_days: Mapping[ReportTable, list[date]],
        input_digests: Mapping[ReportTable, Digests],
    ) -> None:
        edition = max(self._editions().values()) + 1
        if self.exist:
            changes = (
                self._changes(table, stale_days[table], df)
                for table, df in rebuilt.items()
            )
            self._log_edition(reduce(DataFrame.union, changes), edition)

        def commit_report(table: ReportTable) -> None:
            digests = {**self._built_from(table), **input_digests[table]}
            report, df = self.reports[table], rebuilt[table]
            report.replace_days(
                stale_days[table], df, edition=edition, built_from=digests
            )

        with side_by_side(self._store.spark) as submit:
            for table in self.reports:
                submit(commit_report, table)

    def _changes(
        self, table: ReportTable, days: Iterable[date], rebuilt_df: DataFrame
    ) -> DataFrame:
        published_df = self.reports[table].read(days)
        tolerance = _DEBT_TOLERANCE if table is DAILY_MATRIX else 0
        changes = restatement.find_changed_measures(
            published_df, rebuilt_df, table.item, table.measure, tolerance
        )
        return changes.withColumn("report", F.lit(table.name))

    def _log_edition(self, changes: DataFrame, edition: int) -> None:
        entries = CHANGE_LOG.conform(changes.withColumn("edition", F.lit(edition)))
        editions = self._editions()
        progress = {"edition": edition, "last_whole_edition": min(editions.values())}
        if self.log.progress.get("edition", 0) <= min(editions.values()):
            self.log.append(entries, **progress)
            return
        edition_by_report = F.map_from_arrays(
            F.lit(list(editions)), F.lit(list(editions.values()))
        )
        committed_entries = self.log.read().filter(
            F.col("edition") <= edition_by_report[F.col("report")]
        )
        self.log.replace_days(
            self.log.days, committed_entries.union(entries), **progress
        )

    def _editions(self) -> dict[str, int]:
        return {
            table.name: report.progress.get("edition", 0)
            for table, report in self.reports.items()
        }

    def _built_from(self, table: ReportTable) -> Digests:
        return self.reports[table].progress.get("built_from", {})

    def _stale_days(self, table: ReportTable, digests: Digests) -> list[date]:
        stored_digests = self._built_from(table)
        return [
            date.fromisoformat(day)
            for day in digests
            if stored_digests.get(day) != digests[day]
        ]

    def _snapshot_digests(self, reserves: DataFrame) -> Digests:
        """Return a combined digest for each day in the period that has balances or reserves."""
        balance_digests = self._balance_digests()
        reserve_digests = _collect_snapshot_digests(reserves)
        return {
            day: balance_digests.get(day, 0) ^ reserve_digests.get(day, 0)
            for day in sorted({*balance_digests, *reserve_digests})
        }

    def _balance_digests(self) -> Digests:
        """Return daily balance digests, reading only days written since they were last cached."""
        spark = self._store.spark
        balances = self._store.open(schemas.BALANCES)
        cache = files.read_latest_log_entry(spark, self._digest_log)
        cache = cache or {"number": 0, "versions": {}, "digests": {}}
        versions = {
            str(day): version
            for day, version in balances.versions.items()
            if self._period.start <= day <= self._period.stop
        }
        if changed_days := [
            day for day in versions if cache["versions"].get(day) != versions[day]
        ]:
            df = schemas.BALANCES.conform(
                balances.read(map(date.fromisoformat, changed_days))
            )
            cache = {
                "number": cache["number"] + 1,
                "versions": {**cache["versions"], **versions},
                "digests": {**cache["digests"], **_collect_snapshot_digests(df)},
            }
            files.append_to_log(spark, self._digest_log, cache["number"], cache)
        return {day: cache["digests"][day] for day in versions}


def _collect_snapshot_digests(snapshots: DataFrame) -> Digests:
    return {
        str(day): digest
        for day, digest in restatement.compute_snapshot_digests(snapshots).collect()
    }


def _add_modes_to_digests(digests: Digests, intervals: DataFrame) -> Digests:
    """XOR the hashes of the e-modes known on each day into that day's digest."""
    toggles = [
        (str(day), toggle)
        for day, toggle in restatement.compute_mode_toggle_hashes(intervals).collect()
    ]
    return {
        day: reduce(
            xor,
            (toggle for effective_day, toggle in toggles if effective_day <= day),
            digest,
        )
        for day, digest in digests.items()
    }
