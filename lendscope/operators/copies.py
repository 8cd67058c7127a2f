"""Row deduplication that avoids shuffling unique rows."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.gathering import is_large
from lendscope.operators.joins import MAX_BROADCAST_BYTES
from lendscope.storage.workspace import materialize, release

MAX_REPEATED_HASHES = MAX_BROADCAST_BYTES // 8


@contextmanager
def without_copies(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield exactly the distinct rows. The result is only valid inside the ``with`` block.

    A row with a unique hash has no duplicates and skips the shuffle. Only the remaining rows are
    shuffled and compared in full. Falls back to a plain ``distinct()`` if the input is small or
    there are too many duplicate hashes to broadcast.
    """
    if not is_large(rows):
        yield rows.distinct()
        return
    row_hash = F.xxhash64(*rows.columns)
    hash_counts = rows.select(row_hash.alias("row_hash")).groupBy("row_hash").count()
    duplicate_hashes = materialize(hash_counts.filter(F.col("count") > 1).drop("count"))
    try:
        if duplicate_hashes.count() > MAX_REPEATED_HASHES:
            yield rows.distinct()
        else:
            unique_rows, candidate_duplicates = (
                rows.join(
                    F.broadcast(duplicate_hashes), row_hash == F.col("row_hash"), how
                )
                for how in ("anti", "semi")
            )
            yield unique_rows.union(candidate_duplicates.distinct())
    finally:
        release(duplicate_hashes)
