"""Conditional aggregates shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching a condition, returning 0 if none match."""
    return F.zeroifnull(F.sum(F.when(condition, F.col(column))))


def max_if(condition: Column, column: str) -> Column:
    """Return a column's maximum over the rows matching a condition, or null if none match."""
    return F.max(F.when(condition, F.col(column)))
