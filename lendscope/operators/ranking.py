"""Exact ranks, quantiles and tiles for groups that are too large for one task.

``percentile`` and ``ntile`` process a whole group in a single task. This module range-partitions
each group by value instead. A small histogram gives the cumulative totals below each range, so
ranking only sorts within ranges, and a quantile needs only the range that contains its rank.

The input is read several times and must be deterministic, so materialize it if the values are
floating-point sums. Values must be finite and non-null, and weights must be positive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from lendscope.functions.aggregates import max_if
from lendscope.operators.joins import broadcast_if_small
from lendscope.storage.workspace import materialize

# A single task sorts a range's distinct values, so a range with more than this is subdivided.
MAX_RANGE_VALUES = 2_000_000

# Initial ranges are about 3% wide, which suits amounts that span many orders of magnitude.
_RANGES_PER_E_FOLD = 32

# An oversized range gets this many times the slices that uniformly distributed values would need.
_SLICING_MARGIN = 8


def top_rows(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a one-based row number in ``place``.

    Spark pushes limits of up to 1000 below the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= count)


def compute_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    value: Column,
    max_range_values: int = MAX_RANGE_VALUES,
) -> DataFrame:
    """Return running totals per group and distinct ``value``, with its row count as ``weight``.

    ``weight_below`` and ``sum_below`` are the count and sum of the group's smaller values;
    ``group_weight`` and ``group_sum`` are the count and sum of all its values.
    """
    values, ranges = _split_into_ranges(rows, by, value, None, max_range_values)
    return _rank_within_ranges(values, ranges, by)


def compute_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    value: Column,
    n_steps: int,
    max_range_values: int = MAX_RANGE_VALUES,
) -> DataFrame:
    """Compute the linearly interpolated ``quantile`` per group and ``step`` (0 to ``n_steps``)."""
    total = F.col("group_weight")

    def bounding_ranks(step: Column) -> Column:
        lower_rank = _floor_div((total - 1) * step, n_steps) + 1
        return F.array(lower_rank, F.least(lower_rank + 1, total))

    ranks = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(n_steps)), bounding_ranks))
    rank_values = _values_at_ranks(rows, by, value, None, ranks, max_range_values)
    is_upper = F.col("rank_no") % 2 == 1
    bounds = rank_values.groupBy(
        *by, total, (F.col("rank_no") / 2).cast("int").alias("step")
    ).agg(
        max_if(~is_upper, "value").alias("lower"),
        max_if(is_upper, "value").alias("upper"),
    )
    lower, upper = F.col("lower"), F.col("upper")
    fraction = (total - 1) * F.col("step") % n_steps / n_steps
    quantile = F.least(lower + (upper - lower) * fraction, upper)
    return bounds.select(*by, "step", quantile.alias("quantile"), "group_weight")


def compute_tile_boundaries(
    rows: DataFrame,
    by: Sequence[str],
    value: Column,
    n_tiles: int,
    weight_col: str | None = None,
    max_range_values: int = MAX_RANGE_VALUES,
) -> DataFrame:
    """Compute each group's ``cuts``, the lower boundaries of every tile except the first.

    A boundary is the smallest value at or above the interpolated quantile, so equal values always
    share a tile and a value equal to a quantile falls in the higher tile. ``weight_col`` gives
    optional frequency weights.
    """

    def first_rank_after(tile: Column) -> Column:
        return (
            _floor_div((F.col("group_weight") - 1) * tile + (n_tiles - 1), n_tiles) + 1
        )

    ranks = F.transform(F.sequence(F.lit(1), F.lit(n_tiles - 1)), first_rank_after)
    bounds = _values_at_ranks(rows, by, value, weight_col, ranks, max_range_values)
    return materialize(
        bounds.groupBy(*by).agg(F.sort_array(F.collect_list("value")).alias("cuts"))
    )


def assign_tiles(
    rows: DataFrame,
    bounds: DataFrame,
    by: Sequence[str],
    value: Column,
    n_tiles: int,
    output_col: str,
) -> DataFrame:
    """Add each row's one-based tile using its group's ``cuts``, or null if the group has none."""
    indicators = [
        (value >= F.col("cuts")[index]).cast("int") for index in range(n_tiles - 1)
    ]
    with_bounds = rows.join(broadcast_if_small(bounds), list(by), "left")
    return with_bounds.withColumn(output_col, sum(indicators, F.lit(1))).drop("cuts")


def _values_at_ranks(
    rows: DataFrame,
    by: Sequence[str],
    value: Column,
    weight_col: str | None,
    ranks: Column,
    max_range_values: int,
) -> DataFrame:
    """Return the ``value`` at each one-based rank in ``ranks``, which may use ``group_weight``."""
    values, ranges = _split_into_ranges(rows, by, value, weight_col, max_range_values)

    def contains_rank(rank: Column) -> Column:
        return (rank - F.col("weight_below")).between(1, F.col("weight"))

    return (
        _rank_within_ranges(values, ranges.filter(F.exists(ranks, contains_rank)), by)
        .select("*", F.posexplode(ranks).alias("rank_no", "rank"))
        .filter(contains_rank(F.col("rank")))
        .select(*by, "rank_no", "value", "group_weight")
    )


def _split_into_ranges(
    rows: DataFrame,
    by: Sequence[str],
    value: Column,
    weight_col: str | None,
    max_range_values: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the values with an order-preserving ``range`` key, and running totals per range."""
    as_double = value.cast("double")
    values = rows.select(
        *by,
        as_double.alias("value"),
        (F.col(weight_col) if weight_col else F.lit(1)).alias("weight"),
        F.rint(
            F.signum(as_double) * F.log1p(F.abs(as_double)) * _RANGES_PER_E_FOLD
        ).alias("range"),
    )
    min_slices = F.ceil(F.col("distinct_values") / max_range_values)
    n_slices = F.when(min_slices > 1, min_slices * _SLICING_MARGIN)
    histogram, max_distinct = _build_histogram(values, by)
    while max_distinct > max_range_values:
        values = _subdivide_ranges(values, histogram.withColumn("slices", n_slices), by)
        histogram, max_distinct = _build_histogram(values, by)

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return values, histogram.select(
        *by,
        "range",
        "weight",
        F.zeroifnull(F.sum("weight").over(preceding_window)).alias("weight_below"),
        F.zeroifnull(F.sum("sum").over(preceding_window)).alias("sum_below"),
        F.sum("weight").over(group_window).alias("group_weight"),
        F.sum("sum").over(group_window).alias("group_sum"),
    )


def _build_histogram(values: DataFrame, by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the materialized histogram and its largest distinct count, observed on write."""
    ranges = values.groupBy(*by, "range").agg(
        F.approx_count_distinct("value", rsd=0.2).alias("distinct_values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum(F.col("value") * F.col("weight")).alias("sum"),
        F.sum("weight").alias("weight"),
    )
    observation = Observation()
    histogram = materialize(
        ranges.observe(observation, F.max("distinct_values").alias("most"))
    )
    return histogram, observation.get["most"] or 0


def _subdivide_ranges(
    values: DataFrame, histogram: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Split ranges with ``slices`` into equal-width parts and rekey all ranges by lower bound."""
    low = F.col("low")
    high = F.col("high")
    n_slices = F.col("slices")
    slice_index = F.floor(F.try_divide(F.col("value") - low, high - low) * n_slices)
    lower_bound = F.least(
        low + (high - low) * F.zeroifnull(slice_index / n_slices), high
    )
    bounds = histogram.select(*by, "range", low, high, n_slices)
    return values.join(broadcast_if_small(bounds), [*by, "range"]).select(
        *by, "value", "weight", lower_bound.alias("range")
    )


def _rank_within_ranges(
    values: DataFrame, ranges: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute running totals of the distinct values in ``ranges``, combining ties map-side."""
    offsets = ranges.drop("weight")
    distinct_values = (
        values.join(broadcast_if_small(offsets), [*by, "range"])
        .groupBy(*offsets.columns, "value")
        .agg(F.sum("weight").alias("weight"))
    )
    preceding_window = (
        Window.partitionBy(*by, "range")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_weight = F.zeroifnull(F.sum("weight").over(preceding_window))
    running_sum = F.zeroifnull(
        F.sum(F.col("value") * F.col("weight")).over(preceding_window)
    )
    return distinct_values.withColumns(
        {
            "weight_below": F.col("weight_below") + running_weight,
            "sum_below": F.col("sum_below") + running_sum,
        }
    ).drop("range")


def _floor_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
