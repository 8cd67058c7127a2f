"""Exclusive prefix scans: aggregates over the preceding rows of an ordered window."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def preceding_window(order: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return order.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column | str, order: WindowSpec) -> Column:
    """Return the running sum excluding the current row, or 0 for the first row."""
    return F.coalesce(F.sum(value).over(preceding_window(order)), F.lit(0))


def with_previous_state(
    df: DataFrame, order: WindowSpec, if_off: Column, if_on: Column, name: str
) -> DataFrame:
    """Add the state of a boolean state machine before each row. The initial state is off.

    ``if_off`` and ``if_on`` give the next state for each current state and must not be null, so a
    row either preserves, toggles or overwrites the state. The state is derived from the last
    overwrite and the parity of the toggles since, so no row depends on the previous row's result.
    """
    toggles = F.col(name)
    last_set = F.last(
        F.when(if_off == if_on, if_on.cast("int") + toggles), ignorenulls=True
    )
    is_on = (
        F.coalesce(last_set.over(preceding_window(order)), F.lit(0)) + toggles
    ) % 2 == 1
    with_toggles = df.withColumn(name, sum_before((if_off & ~if_on).cast("int"), order))
    return with_toggles.withColumn(name, is_on)
