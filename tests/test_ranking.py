"""Test distributed ranking against NumPy, including range limits that force further splits."""

import random

import numpy as np
import pytest

from lendscope.operators import ranking
from tests.builders import make_df
from tests.comparison import sorted_rows


def _groups() -> dict[str, list[tuple[float, int]]]:
    rng = random.Random(3)
    values = {
        "lone": [250.0],
        "pair": [101.0, 5e9],
        "tied": [555.5] * 40,
        "eleven": [float(number) for number in range(11)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 70) for _ in range(300)],
        "mostly_tied": [
            rng.choice([1000.0, 1000.0, rng.uniform(990, 1010)]) for _ in range(300)
        ],
        "narrow": [1000 + rng.random() * 1e-7 for _ in range(200)] + [1001.0, 5.0],
    }
    return {
        name: [(x, rng.randint(1, 5)) for x in group] for name, group in values.items()
    }


GROUPS = _groups()


@pytest.fixture(scope="module")
def rows(spark):
    records = [(name, *row) for name, group in GROUPS.items() for row in group]
    return make_df(spark, records, group="string", x="double", copies="int")


@pytest.fixture(params=[ranking.MAX_RANGE_VALUES, 20], ids=["roomy", "crowded"])
def limit(request):
    return request.param


@pytest.mark.parametrize("weight", [None, "copies"])
def test_tiles_match_interpolated_quantile_bins(rows, limit, weight):
    boundaries = ranking.compute_tile_boundaries(
        rows, ["group"], rows.x, 10, weight, limit
    )
    tiled = ranking.assign_tiles(rows, boundaries, ["group"], rows.x, 10, "tile")
    expected = []
    for name, group in GROUPS.items():
        population = sorted(
            x for x, copies in group for _ in range(copies if weight else 1)
        )
        positions = (len(population) - 1) * np.arange(1, 10) / 10
        deciles = np.interp(positions, np.arange(len(population)), population)
        expected += [(name, x, 1 + int((x >= deciles).sum())) for x, _ in group]
    assert sorted_rows(tiled, "group", "x", "tile") == sorted(expected)


def test_quantiles_are_interpolated(rows, limit):
    actual = sorted_rows(ranking.compute_quantiles(rows, ["group"], rows.x, 10, limit))
    for name, group in GROUPS.items():
        expected = np.quantile([x for x, _ in group], np.arange(11) / 10)
        assert [row[2] for row in actual if row[0] == name] == pytest.approx(
            expected, rel=1e-12
        )


def test_running_totals_aggregate_strictly_smaller_values(rows, limit):
    totals = ranking.compute_running_totals(
        rows.filter("x >= 0"), ["group"], rows.x, limit
    ).collect()
    assert len(totals) == sum(
        len({x for x, _ in group if x >= 0}) for group in GROUPS.values()
    )
    for row in totals:
        values = [x for x, _ in GROUPS[row.group] if x >= 0]
        smaller = [x for x in values if x < row.value]
        assert (row.weight, row.weight_below) == (values.count(row.value), len(smaller))
        assert (row.sum_below, row.group_sum) == pytest.approx(
            (sum(smaller), sum(values))
        )
