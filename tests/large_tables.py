"""Helpers for forcing large-table code paths on small inputs and inspecting their shuffles."""

import re
from collections.abc import Callable
from datetime import date
from pathlib import Path

from lendscope.operators import gathering
from lendscope.storage import stored_tables
from tests.builders import balance_row, reserve, write_market
from tests.comparison import assert_same_rows

DAYS = date(2025, 2, 27), date(2025, 2, 28)


def treat_as_large(monkeypatch) -> None:
    monkeypatch.setattr(gathering, "LARGE_BYTES", 0)
    monkeypatch.setattr(stored_tables, "MIN_FILE_ROWS", 100)


def borrowers(folder: Path) -> str:
    """Write two days of data for 200 borrowers with three assets each. Many become liquidatable."""
    balances = [
        balance_row(day, f"account{n}", asset, deposit, debt)
        for day_index, day in enumerate(DAYS)
        for n in range(200)
        for asset, deposit, debt in (
            ("A", 200 + n, 0),
            ("B", 70, 0),
            ("C", 0, 150 + 150 * day_index),
        )
    ]
    return write_market(
        folder,
        balances=balances + balances[:3],
        reserves=[reserve(day, asset) for day in DAYS for asset in "ABC"],
        emodes=[(DAYS[0], f"account{n}", 1, n % 2) for n in range(20)],
    )


def capture_large_shuffles(
    spark, run_job: Callable[[], object], min_rows: int = 300
) -> list[str]:
    """Run a job and return the sorted partition keys of shuffles of at least ``min_rows`` rows."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in to_list(status_store.executionsList())
        }

    status_store = spark._jsparkSession.sharedState().statusStore()
    shuffle_keys = []
    previous_ids = get_execution_ids()
    run_job()
    for execution_id in get_execution_ids() - previous_ids:
        metrics_text = status_store.executionMetrics(execution_id).mkString(";")
        counts = dict(re.findall(r"(\d+) -> ([\d,]+)(?=;|$)", metrics_text))
        for node in to_list(status_store.planGraph(execution_id).allNodes()):
            if key_match := re.match(
                r"Exchange hashpartitioning\((.*), \d+\)", node.desc()
            ):
                (records_metric,) = [
                    m
                    for m in to_list(node.metrics())
                    if m.name().endswith("records written")
                ]
                if (
                    int(
                        counts.get(str(records_metric.accumulatorId()), "0").replace(
                            ",", ""
                        )
                    )
                    >= min_rows
                ):
                    shuffle_keys.append(re.sub(r"#\d+L?", "", key_match[1]))
    return sorted(shuffle_keys)


def capture_shuffles_at_scale(
    spark, monkeypatch, folder: Path, job: Callable
) -> list[str]:
    """Return a job's large-shuffle keys on the large-table path, asserting unchanged results."""
    data_dir = borrowers(folder)
    expected, results = job(spark, data_dir), []
    treat_as_large(monkeypatch)
    shuffle_keys = capture_large_shuffles(
        spark, lambda: results.append(job(spark, data_dir))
    )
    assert_same_rows(results[0], expected)
    # Ignore account skew detection, which uses a fixed number of buckets regardless of table size.
    return [key for key in shuffle_keys if key != "bucket"]
