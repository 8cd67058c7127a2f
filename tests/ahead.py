"""Run slow test cases concurrently, since a single job on small tables underutilizes Spark."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def start_scenarios(
    request: pytest.FixtureRequest, param_name: str, scenario: Callable
) -> Iterator[dict[object, Future]]:
    """Submit ``scenario`` for each parameter value in the selected tests that use the fixture."""
    param_values = [
        item.callspec.params[param_name]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=8)
    yield {value: pool.submit(scenario, value) for value in dict.fromkeys(param_values)}
    pool.shutdown(cancel_futures=True)
