"""Parse raw feeds into typed records and quarantine malformed input."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope import schemas
from lendscope.functions.dates import folder_date, parse_feed_date
from lendscope.period import Period
from lendscope.plans import corrections
from lendscope.schemas import Table
from lendscope.sources import csv_objects, responses
from lendscope.sources.bodies import Bodies, ParseResult
from lendscope.sources.raw import is_paged, read_bodies, read_versions
from lendscope.storage.sinks import append_new_rows, write_parquet

# The partition value that Spark reads as null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Columns required for a fetched reserve to replace a stored one. The price is optional.
_RESERVE_PARAM_COLUMNS = (
    "liquidity_index",
    "variable_borrow_index",
    "liquidation_threshold",
)


@dataclass(frozen=True)
class FeedReader:
    """Reads the feeds in ``data_dir``, optionally restricted to the given ``days``.

    Malformed input never fails a job. Reading a feed's records writes rejected input, with a
    reason, to a table in ``<output_dir>/quarantine``. If ``keeps_log`` is set, it is instead
    appended to a table in ``<output_dir>/quarantine_log``, deduplicated across runs.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    keeps_log: bool = False
    days: Sequence[date] | None = None

    def of_days(self, days: Sequence[date]) -> FeedReader:
        """Return a reader limited to ``days``. Input without a valid date is still quarantined."""
        return replace(self, days=days)

    def deliveries(self, feed: Table) -> dict[date | None, int]:
        """Return a fingerprint of each day's pages or files. Undated input is keyed by ``None``."""
        versions = read_versions(self.spark, self.data_dir, feed).distinct()
        return dict(
            versions.groupBy(_feed_date_column(feed))
            .agg(F.bit_xor("version"))
            .collect()
        )

    def object_keys(self, feed: Table) -> DataFrame:
        """Return the ``object_key`` of every file in a CSV feed, including malformed files."""
        objects = read_versions(self.spark, self.data_dir, feed)
        return objects.filter(reduce(and_, self._day_tests(feed), F.lit(True))).select(
            "object_key"
        )

    def balance_records(self, period: Period | None = None) -> DataFrame:
        """Return all records from valid balance pages, optionally filtered by period."""
        pages = self._bodies(schemas.BALANCE_RESPONSES, period)
        return self._accept(
            responses.parse_balance_responses(pages), "balance_responses"
        )

    def complete_balance_records(self) -> DataFrame:
        """Return the balance records with no missing fields and quarantine the rest."""
        return self._complete(
            self.balance_records(), schemas.BALANCES.columns, "balance_records"
        )

    def reserve_records(self, period: Period | None = None) -> DataFrame:
        """Return all records from valid reserve pages, optionally filtered by period."""
        pages = self._bodies(schemas.RESERVE_RESPONSES, period)
        return self._accept(
            responses.parse_reserve_responses(pages), "reserve_responses"
        )

    def complete_reserves(self) -> DataFrame:
        """Return the latest reserve record per day and asset.

        If that record is missing an index or the liquidation threshold, it is quarantined instead.
        """
        keyed = self._complete(
            self.reserve_records(), ["underlying_asset"], "reserve_records"
        )
        return self._complete(
            corrections.get_latest_reserves(keyed), _RESERVE_PARAM_COLUMNS, "reserves"
        )

    def event_records(
        self, event_types: Sequence[str] | None = None, period: Period | None = None
    ) -> DataFrame:
        """Return all records from valid event pages, optionally filtered by type and period."""
        filters = (
            [] if event_types is None else [F.col("event_type").isin(list(event_types))]
        )
        pages = self._bodies(schemas.EVENT_RESPONSES, period, *filters)
        return self._accept(responses.parse_event_responses(pages), "event_responses")

    def emode_records(self) -> DataFrame:
        """Return all valid rows from the e-mode files.

        The quarantine table is partitioned by day. Partitions for days not read are left unchanged.
        """
        parsed = csv_objects.parse_emode_files(self._bodies(schemas.EMODE_FILES))
        if self.keeps_log:
            self._quarantine(parsed.rejected, "emode_files")
            return parsed.records
        if self.days is None:
            self._quarantine(parsed.rejected, "emode_files", split_by="file_day")
        # Overwrite each partition even when empty, to clear stale rejects from corrected files.
        for day in [*(self.days or ()), None]:
            rejected = parsed.rejected.filter(F.col("file_day").eqNullSafe(day)).drop(
                "file_day"
            )
            self._quarantine(rejected, f"emode_files/file_day={day or _NULL_PARTITION}")
        return parsed.records

    def symbol_records(self) -> DataFrame:
        """Return the rows of valid symbol files that specify an asset."""
        objects = self._bodies(schemas.SYMBOL_FILES)
        return self._accept(csv_objects.parse_symbol_files(objects), "symbol_files")

    def _day_tests(self, feed: Table, period: Period | None = None) -> list[Column]:
        """Build date filters to apply before parsing. Invalid dates are kept for quarantine."""
        day, filters = _feed_date_column(feed), []
        if self.days is not None:
            filters.append(day.isin(list(self.days)))
        if period is not None:
            filters.append(day.between(period.start, period.stop))
        return [condition | day.isNull() for condition in filters]

    def _bodies(
        self, feed: Table, period: Period | None = None, *filters: Column
    ) -> Bodies:
        filters = [*self._day_tests(feed, period), *filters]
        return read_bodies(
            self.spark, self.data_dir, feed, reduce(and_, filters) if filters else None
        )

    def _accept(self, parsed: ParseResult, table_name: str) -> DataFrame:
        self._quarantine(parsed.rejected, table_name)
        return parsed.records

    def _complete(
        self, df: DataFrame, required_cols: Iterable[str], table_name: str
    ) -> DataFrame:
        has_missing_field = F.array_contains(
            F.array(*map(F.isnull, required_cols)), True
        )
        incomplete = df.filter(has_missing_field).withColumn(
            "reason", F.lit("missing_field")
        )
        self._quarantine(incomplete, table_name)
        return df.filter(~has_missing_field)

    def _quarantine(
        self, df: DataFrame, table_name: str, split_by: str | None = None
    ) -> None:
        if self.keeps_log:
            append_new_rows(df, f"{self.output_dir}/quarantine_log", table_name)
        else:
            write_parquet(df, f"{self.output_dir}/quarantine", table_name, split_by)


def _feed_date_column(feed: Table) -> Column:
    """Return the feed date, parsed from a page's ``date_param`` or a file's ``object_key``."""
    return (
        parse_feed_date("date_param") if is_paged(feed) else folder_date("object_key")
    )
