"""Skew-aware repartitioning by key, with a single shuffle and bounded partition sizes.

Pre-aggregating before repartitioning protects against hot keys, but adds a shuffle and barely
reduces the row count of a typical key. For large tables it is cheaper to count the keys first.
"""

import math
from collections.abc import Callable
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to this size on disk, an extra shuffle is cheaper than profiling the key distribution.
LARGE_BYTES = 32 * 2**20

# Target rows per task; grouping and sorting this many takes a few hundred megabytes.
TASK_ROWS = 250_000

# Keys are counted per hash bucket, which bounds the histogram's size for any input.
_NUM_BUCKETS = 4096

# Pre-aggregates rows into fewer, equivalent rows with the same columns.
Combiner = Callable[[DataFrame], DataFrame]


def is_large(rows: DataFrame) -> bool:
    """Return whether any source table is large. Uses plan statistics, so no job runs."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return any(
        leaves.apply(i).stats().sizeInBytes() > LARGE_BYTES
        for i in range(leaves.size())
    )


def should_repartition(rows: DataFrame, key: str) -> bool:
    """Return whether the rows come from a large table that is not already bucketed by the key."""
    if not is_large(rows):
        return False
    physical_plan = rows.select(key).distinct()._jdf.queryExecution().executedPlan()
    return "Exchange hashpartitioning" in physical_plan.toString()


def repartition_by_key(rows: DataFrame, key: str, combiner: Combiner) -> DataFrame:
    """Pre-aggregate hot keys and repartition by key, scaling the partition count to the input."""
    sizes = _count_rows_per_bucket(rows, key)
    # With fewer partitions than the session default, a later join would shuffle these rows again.
    min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(min_partitions, math.ceil(sum(sizes) / TASK_ROWS))
    return _combine_hot_buckets(rows, key, combiner, sizes).repartition(
        n_partitions, key
    )


def combine_hot_keys(rows: DataFrame, key: str, combiner: Combiner) -> DataFrame:
    """Pre-aggregate the rows of hot keys without shuffling the remaining rows."""
    return _combine_hot_buckets(rows, key, combiner, _count_rows_per_bucket(rows, key))


def _combine_hot_buckets(
    rows: DataFrame, key: str, combiner: Combiner, sizes: list[int]
) -> DataFrame:
    skew_threshold = median(sizes) + TASK_ROWS
    hot_buckets = [bucket for bucket, size in enumerate(sizes) if size > skew_threshold]
    if not hot_buckets:
        return rows
    is_hot = _bucket_id(key).isin(hot_buckets)
    return rows.filter(~is_hot).unionByName(combiner(rows.filter(is_hot)))


def _count_rows_per_bucket(rows: DataFrame, key: str) -> list[int]:
    sizes = dict(
        rows.select(_bucket_id(key).alias("bucket")).groupBy("bucket").count().collect()
    )
    return [sizes.get(bucket, 0) for bucket in range(_NUM_BUCKETS)]


def _bucket_id(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_NUM_BUCKETS))
