"""Join helpers that mitigate data skew by broadcasting small lookups and salting hot keys."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast threshold, measured as compressed file size.
MAX_BROADCAST_BYTES = 32 * 2**20

# A key with more rows than this is salted across several tasks.
HOT_KEY_ROWS = 500_000

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_NUM_SALTS = 256


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a lookup table if its size is at most ``max_bytes``.

    Spark estimates the size from the source files, so the check runs no job. A larger or unknown
    size falls back to a regular join, where adaptive query execution handles any skew.
    """
    estimated_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(lookup) if estimated_bytes <= max_bytes else lookup


def find_hot_keys(
    counts: DataFrame, key: str, count_col: str, min_rows: int = HOT_KEY_ROWS
) -> list[Any]:
    """Return the most frequent keys with more than ``min_rows`` rows, given per-key row counts."""
    top_keys = (
        counts.filter(F.col(count_col) > min_rows)
        .orderBy(F.desc(count_col))
        .limit(_MAX_HOT_KEYS)
    )
    return [row[0] for row in top_keys.select(key).collect()]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: Sequence[Any],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting hot keys in ``rows`` and replicating them in ``lookup``.

    The salt is a hash of the row, not a random number, so task retries are deterministic.
    """
    if not hot_keys:
        return rows.join(lookup, key, how)
    n_salts = F.when(F.col(key).isin(list(hot_keys)), _NUM_SALTS).otherwise(1)
    salted_rows = rows.withColumn("salt", F.pmod(F.hash(*rows.columns), n_salts))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "salt"], how).drop("salt")
