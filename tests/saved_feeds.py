"""Helpers for writing feeds as files and making Spark read them in many small input splits."""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

DAY_FOLDER = "users_balances_snapshot_date=2025-03-02"


def save_feed(data_dir: Path, feed: str, bodies: Mapping[str, str | bytes]) -> str:
    """Write each body to ``data_dir/feed/key`` and return the data directory."""
    for key, body in bodies.items():
        path = data_dir / feed / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode() if isinstance(body, str) else body)
    return str(data_dir)


def configure_feed(data_dir: Path | str, feed: str, **settings) -> None:
    Path(data_dir, "feeds.json").write_text(json.dumps({feed: settings}))


@contextmanager
def splits_of(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily set Spark's maximum input split size to ``n_bytes``."""
    settings = {
        "spark.sql.files.maxPartitionBytes": n_bytes,
        "spark.sql.files.openCostInBytes": 0,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
