"""A store for the five market tables, updated incrementally from the raw feeds."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from lendscope import schemas
from lendscope.jobs.concurrency import side_by_side
from lendscope.jobs.feeds import FeedReader
from lendscope.market import Market
from lendscope.operators.snapshots import SnapshotCalendar
from lendscope.plans import corrections
from lendscope.schemas import Table
from lendscope.sources.maintained import open_stored_table
from lendscope.sources.tables import read_table
from lendscope.storage.splits import small_splits
from lendscope.storage.stored_tables import DailyTable, KeyedTable
from lendscope.storage.workspace import materialize

# Tables that are stored without duplicate rows.
_DEDUPLICATED_TABLES = (schemas.BALANCES, schemas.ACTIONS)


@dataclass(frozen=True)
class MarketStore:
    """Stored tables in ``folder``, seeded from the source tables in ``data_dir``.

    Each table update is a single commit that also records a fingerprint of each day's feed data.
    Only days with new or rewritten pages or files are parsed and merged, and an interrupted update
    is safe to retry.
    """

    spark: SparkSession
    data_dir: str
    folder: str

    def open(self, table: Table) -> DailyTable | KeyedTable:
        """Open the stored copy of a source table at its latest commit."""
        return open_stored_table(self.spark, self.folder, table)

    def market(self) -> Market:
        """Return the current market, falling back to the source for tables not stored here."""
        return Market.from_folder(self.spark, f"{self.data_dir}|{self.folder}")

    def seed(self, *tables: Table) -> None:
        """Copy the given source tables into the store, skipping those that already exist."""
        with small_splits(self.spark), side_by_side(self.spark) as submit:
            for table in tables:
                submit(self._seed, table)

    def update(self, feeds: FeedReader, *tables: Table) -> None:
        """Merge new, late-arriving or corrected records into the tables, seeding them if needed."""
        with small_splits(self.spark), side_by_side(self.spark) as submit:
            for table in tables:
                submit(self._update, feeds, table)

    def _seed(self, table: Table) -> None:
        stored = self.open(table)
        if stored.exists:
            return
        source_df = read_table(self.spark, self.data_dir, table)
        if table in _DEDUPLICATED_TABLES:
            stored.seed(source_df, distinct=True)
        else:
            stored.seed(source_df)

    def _update(self, feeds: FeedReader, table: Table) -> None:
        self._seed(table)
        (feed, merge), stored = _MERGE_HANDLERS[table], self.open(table)
        fingerprints, merged = feeds.deliveries(feed), stored.progress.get("merged", {})
        if pending := [
            day for day in fingerprints if merged.get(str(day)) != fingerprints[day]
        ]:
            merged = {**merged, **{str(day): fingerprints[day] for day in pending}}
            days = sorted(day for day in pending if day)
            merge(stored, feeds.of_days(days), merged=merged)


def _merge_balances(stored: DailyTable, feeds: FeedReader, **progress: Any) -> None:
    records = feeds.complete_balance_records()
    days = SnapshotCalendar.of(records, "snapshot_day").days
    merged = corrections.merge_balances(stored.read(days), records)
    stored.replace_days(days, merged, has_large_days=True, **progress)


def _merge_reserves(stored: DailyTable, feeds: FeedReader, **progress: Any) -> None:
    merged = corrections.merge_reserves(
        stored.read(feeds.days), feeds.complete_reserves()
    )
    stored.replace_days(feeds.days, merged, **progress)


def _merge_symbols(stored: KeyedTable, feeds: FeedReader, **progress: Any) -> None:
    stored.upsert(feeds.symbol_records(), **progress)


def _merge_modes(stored: DailyTable, feeds: FeedReader, **progress: Any) -> None:
    """Replace e-mode records by source file, retaining those from files no longer in the feed."""
    incoming_keys = feeds.object_keys(schemas.EMODE_FILES)
    retained = stored.read(feeds.days).join(incoming_keys, "object_key", "anti")
    stored.replace_days(
        feeds.days, retained.unionByName(feeds.emode_records()), **progress
    )


def _merge_events(stored: DailyTable, feeds: FeedReader, **progress: Any) -> None:
    candidates = materialize(corrections.get_latest_events(feeds.event_records()))
    stored.append(corrections.find_new_events(candidates, stored.read()), **progress)


_MERGE_HANDLERS: dict[Table, tuple[Table, Callable[..., None]]] = {
    schemas.BALANCES: (schemas.BALANCE_RESPONSES, _merge_balances),
    schemas.RESERVES: (schemas.RESERVE_RESPONSES, _merge_reserves),
    schemas.SYMBOLS: (schemas.SYMBOL_FILES, _merge_symbols),
    schemas.EMODES: (schemas.EMODE_FILES, _merge_modes),
    schemas.ACTIONS: (schemas.EVENT_RESPONSES, _merge_events),
}
