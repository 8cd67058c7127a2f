"""Stateful streaming aggregations with one row per account, upserted into a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope import schemas
from lendscope.operators.versions import latest
from lendscope.plans.activity import get_credited_events
from lendscope.plans.emodes import latest_modes
from lendscope.schemas import Table
from lendscope.sources.tables import stream_table
from lendscope.storage.stored_tables import KeyedTable
from lendscope.storage.workspace import output_folder
from lendscope.streaming.runner import FILES_PER_BATCH, run_stream

LIVE_MODES = Table("live_modes", schemas.MODE_STATE_COLUMNS)
LIVE_COUNTS = Table(
    "live_counts", {"user_address": "string", "count": "bigint", "last_day": "date"}
)


def stream_emode_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the latest e-mode record for each account as files arrive.

    State never expires: evicting an inactive account would silently assign it the e-mode threshold.
    """
    table = KeyedTable(
        spark, output_folder(spark, output_dir), LIVE_MODES, latest_modes
    )
    modes = latest_modes(stream_table(spark, data_dir, schemas.EMODES, files_per_batch))
    return _upsert_stream(table, modes, poll_seconds)


def stream_interaction_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each account's credited event count and latest event date as files arrive."""
    table = KeyedTable(
        spark, output_folder(spark, output_dir), LIVE_COUNTS, highest_counts
    )
    events = get_credited_events(
        stream_table(spark, data_dir, schemas.ACTIONS, files_per_batch)
    )
    counts = events.groupBy("user_address").agg(
        F.count("*").alias("count"), F.max("feed_day").alias("last_day")
    )
    return _upsert_stream(table, counts, poll_seconds)


def highest_counts(counts: DataFrame) -> DataFrame:
    """Return each account's highest-count row, which is its latest since counts only increase."""
    return latest(counts, ["user_address"], ["count"])


def _upsert_stream(
    table: KeyedTable, aggregated_df: DataFrame, poll_seconds: int | None
) -> DataFrame:
    """Upsert the rows updated by each micro-batch.

    Replayed batches are not skipped: the upsert is idempotent, and Spark commits a batch's state
    only if its rows are consumed.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(updates_df, batch_id=batch_id)

    run_stream(aggregated_df, upsert_batch, table, poll_seconds)
    return table.read()
