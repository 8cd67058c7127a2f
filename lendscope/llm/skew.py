"""Join per-group results back to their rows when the join key is skewed.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
That does not hold for a side aggregated by the join key, so hot keys are salted explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.joins import HOT_KEY_ROWS, find_hot_keys

_NUM_SALTS = 1024


def join_skewed_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row per key, salting hot keys.

    Supports inner, left and semi joins, with the same result as an unsalted join. ``sizes`` gives
    the row ``count`` per key. If omitted, counts are computed from ``rows``, so materialize it
    first. Null keys never match but are salted like any other key. The salt is a hash of the row,
    so task retries are deterministic.
    """
    key_hash = F.xxhash64(*keys)
    if sizes is None:
        key_counts = rows.groupBy(key_hash.alias("key_hash")).count()
    else:
        key_counts = sizes.select(key_hash.alias("key_hash"), "count")
    hot_key_hashes = find_hot_keys(key_counts, "key_hash", "count", HOT_KEY_ROWS)
    if not hot_key_hashes:
        return rows.join(groups, list(keys), how)
    n_salts = F.when(key_hash.isin(hot_key_hashes), _NUM_SALTS).otherwise(1)
    salted_rows = rows.withColumn(
        "salt", F.pmod(F.xxhash64(*rows.columns), n_salts).cast("int")
    )
    replicated_groups = groups.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_groups, [*keys, "salt"], how).drop("salt")
