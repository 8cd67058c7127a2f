"""Spark session configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A report run compiles a few hundred classes, and many recur; Spark caches only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep one state row per account indefinitely, which exceeds executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "lendscope", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Its settings do not affect results, so jobs can use any session.

    The master, memory and ``spark.checkpoint.dir`` come from ``spark-submit`` or ``settings``.
    """
    merged_settings = {**_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
