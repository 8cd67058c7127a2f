"""Test running sums and maxima against a sequential Python implementation."""

import random

from pyspark.sql import functions as F

from lendscope.operators.running import CHUNK_COLUMN, KeyedOrder
from tests.builders import make_df
from tests.comparison import sorted_rows


def test_hot_key_is_chunked_and_running_aggregates_match_reference(spark):
    rng = random.Random(1)
    rows = [
        (
            step,
            rng.choice(["hot", "hot", None, f"k{step % 40}"]),
            rng.choice([None, -step, step]),
        )
        for step in range(2_000)
    ]
    expected, values_by_key = [], {}
    for step, key, value in rows:
        prior_values = values_by_key.setdefault(key, [])
        expected.append((step, sum(prior_values), max(prior_values, default=None)))
        if value is not None:
            prior_values.append(value)

    ordering = KeyedOrder(["key"], ["step"])
    chunked = ordering.split(
        make_df(spark, rows, step="int", key="string", value="int"), stretches=20
    )
    actual = ordering.before(
        chunked, sums={"sum": F.col("value")}, maxima={"most": F.col("value")}
    )
    assert sorted_rows(actual, "step", "sum", "most") == expected
    assert max(sorted_rows(chunked.groupBy(CHUNK_COLUMN).count(), "count")) < (
        len(rows) / 10,
    )
