"""Shares of group totals and pro rata allocation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of_group(column: str, group_by: Sequence[str], scale: int = 1) -> Column:
    """Return a value's share of its group total times ``scale``, or null if the total is 0.

    Each group is processed by one task, so use this only for aggregated rows or other bounded
    groups. Values are summed in ascending order to make the total independent of input order.
    """
    window = Window.partitionBy(*group_by).orderBy(column)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.try_divide(scale * F.col(column), F.sum(column).over(full_window))


def split_pro_rata(
    df: DataFrame, amounts: str, weights: str, total_weight: str
) -> DataFrame:
    """Allocate each of a row's amounts in proportion to the row's weights.

    ``amounts`` and ``weights`` name arrays of (key, number). Returns one row per combination, with
    ``amount_key``, ``weight_key``, the weight's ``share`` of the total and the allocated amount as
    ``piece``. The arrays are exploded within each partition, so no join or shuffle is needed.
    """
    share = F.try_divide("weight", total_weight)
    return (
        df.select("*", F.inline(amounts).alias("amount_key", "amount"))
        .select("*", F.inline(weights).alias("weight_key", "weight"))
        .withColumns({"share": share, "piece": F.col("amount") * share})
        .drop(amounts, weights, "amount", "weight")
    )
