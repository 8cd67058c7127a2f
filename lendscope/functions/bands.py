"""Bucketing of numeric values into labelled ranges."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Labelled buckets with inclusive lower bounds. The first and last are open-ended."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.edges or len(self.labels) != len(self.edges) + 1:
            raise ValueError(
                "bands need at least one edge, and one label more than edges"
            )
        if any(lower >= upper for lower, upper in pairwise(self.edges)):
            raise ValueError("band edges must rise")

    def label(self, column: str) -> Column:
        """Return the label of the band containing the value, or null for null input."""
        return self._choose(F.col(column), self.labels)

    def number(self, column: str) -> Column:
        """Return the 1-based index of the band containing the value, or null for null input."""
        return self._choose(F.col(column), range(1, len(self.labels) + 1))

    def _choose(self, value: Column, band_values: Sequence[str | int]) -> Column:
        case_expr = F.when(value >= self.edges[-1], band_values[-1])
        for upper_edge, band_value in zip(self.edges, band_values[:-1], strict=True):
            case_expr = case_expr.when(value < upper_edge, band_value)
        return case_expr
