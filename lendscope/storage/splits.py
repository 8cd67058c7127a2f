"""Limit the input split size per task.

Snapshots take at least ten times their Parquet size in memory. A task that reads Spark's default
128 MB and sorts it, as a write partitioned by day does, would spill all of it to disk.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SPLIT_BYTES = 16 * 2**20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

_lock = Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, str] = {}


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the file split size for queries and streams started inside this context.

    Contexts may overlap across threads; the last to exit restores the session's original setting.
    """
    with _lock:
        if not _active_context_counts[spark]:
            _original_settings[spark] = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
            if (
                spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
                > SPLIT_BYTES
            ):
                spark.conf.set(_MAX_PARTITION_BYTES_KEY, SPLIT_BYTES)
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                spark.conf.set(_MAX_PARTITION_BYTES_KEY, _original_settings.pop(spark))
