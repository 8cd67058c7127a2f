"""Running sums and maxima per key, for skewed keys with too many rows for a single task.

A window sends all rows of a key to one task. To avoid that, rows are first range-partitioned into
chunks of roughly equal size, regardless of key boundaries. Windows run within each chunk, and a key
that spans multiple chunks carries over the aggregates from its preceding chunks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.scans import preceding_window
from lendscope.storage.workspace import materialize

CHUNK_COLUMN = "stretch"


@dataclass(frozen=True)
class KeyedOrder:
    """A sort ``order`` within each group of ``keys``. It must have no ties; nulls sort first."""

    keys: Sequence[str]
    order: Sequence[str]

    def split(self, df: DataFrame, stretches: int | None = None) -> DataFrame:
        """Add a chunk ID column, ``stretch``. Defaults to one chunk per shuffle partition.

        Range boundaries are sampled, so the result is materialized to keep them stable across passes.
        """
        partition_args = [stretches] if stretches else []
        partitioned = df.repartitionByRange(*partition_args, *self.keys, *self.order)
        return materialize(partitioned.withColumn(CHUNK_COLUMN, F.spark_partition_id()))

    def before(
        self,
        df: DataFrame,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add the named running sums and maxima per key, excluding the current row.

        Nulls are ignored; an empty sum is 0 and an empty maximum is null. ``df`` must derive from
        ``split``. A call may use columns added by an earlier call, and the two then share a shuffle.
        """
        sums, maxima = sums or {}, maxima or {}
        agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
        inputs = df.withColumns({**sums, **maxima})
        window = preceding_window(
            Window.partitionBy(CHUNK_COLUMN, *self.keys).orderBy(*self.order)
        )
        partials = inputs.withColumns(
            {name: agg(name).over(window) for name, agg in agg_funcs.items()}
        )

        # Safe to broadcast: at most one key spans each boundary, so there are fewer rows than chunks.
        carryover = F.broadcast(self._carried(inputs, agg_funcs))
        carry = F.col("carry")
        return (
            partials.join(
                carryover,
                F.struct(CHUNK_COLUMN, *self.keys) == F.col("carried_to"),
                "left",
            )
            .withColumns(
                {name: F.zeroifnull(carry[name]) + F.zeroifnull(name) for name in sums}
            )
            .withColumns({name: F.greatest(carry[name], name) for name in maxima})
            .drop("carried_to", "carry")
        )

    def _carried(self, inputs: DataFrame, agg_funcs: Mapping) -> DataFrame:
        """Return the aggregates over a key's preceding chunks, for each chunk after its first."""
        window = Window.partitionBy(*self.keys).orderBy(CHUNK_COLUMN)
        prefix_aggs = [
            agg(name).over(preceding_window(window)).alias(name)
            for name, agg in agg_funcs.items()
        ]
        return (
            inputs.groupBy(CHUNK_COLUMN, *self.keys)
            .agg(*(agg(name).alias(name) for name, agg in agg_funcs.items()))
            .select(
                F.struct(CHUNK_COLUMN, *self.keys).alias("carried_to"),
                F.struct(*prefix_aggs).alias("carry"),
                (F.row_number().over(window) > 1).alias("continues"),
            )
            .filter("continues")
            .drop("continues")
        )
