"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendscope.llm.arrays import run_offsets
from lendscope.storage import files
from lendscope.storage.workspace import scratch_folder

# A batch's columns in schema order, as lists, NumPy arrays or Arrow arrays.
Columns = Sequence[Any]

# Bounds worker memory, since intermediate arrays are tens of times larger than their input.
SLICE_BYTES = 3 * 2**20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with this package shipped to executors; ``func`` yields output columns."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        # Spark keeps idle workers alive, and each would otherwise retain its peak Arrow allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[..., Columns], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to the Arrow columns of each size-bounded slice of ``df``."""
    return map_batches(
        df,
        lambda batches: (
            func(*chunk.columns) for batch in batches for chunk in _split_batch(batch)
        ),
        schema,
    )


def with_computed_columns(
    df: DataFrame,
    source_col: str,
    func: Callable[[pa.Array], Columns],
    computed_ddl: str,
    keep_source: bool = False,
) -> DataFrame:
    """Append the columns that ``func`` computes from ``source_col``, one value per input row.

    Existing columns with the same name as a computed column are replaced; others pass through.
    """
    computed_schema = StructType.fromDDL(computed_ddl)
    df = df.drop(*(name for name in computed_schema.names if name != source_col))
    source_idx = df.columns.index(source_col)
    passthrough_indices = [
        i for i in range(len(df.columns)) if keep_source or i != source_idx
    ]
    return map_slices(
        df.toDF(*(f"column_{i}" for i in range(len(df.columns)))),
        lambda *columns: [
            *(columns[i] for i in passthrough_indices),
            *func(columns[source_idx]),
        ],
        StructType([*(df.schema[i] for i in passthrough_indices), *computed_schema]),
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing the group offsets with each batch.

    Batching avoids per-call overhead for small groups. Keys must be non-null integers, and the
    caller is responsible for bounding group size.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
            if offsets[-1]:
                yield func(batch[: offsets[-1]], offsets)
            pending = [batch[offsets[-1] :]]
        for batch in pending:
            yield func(batch, np.array([0, batch.num_rows]))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of nearly ``max_bytes``. An oversized row gets its own batch."""
    buffer, buffered_bytes = [], 0
    for chunk in (
        chunk for batch in batches for chunk in _split_batch(batch, max_bytes // 8 + 1)
    ):
        if buffer and buffered_bytes + chunk.nbytes > max_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


@contextmanager
def spent_shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup when a query ends, rather than at a later GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@lru_cache(maxsize=8)
def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors via a zip in the shared scratch directory."""
    package_dir = Path(__file__).resolve().parents[1]
    # A package imported from an archive was already distributed with --py-files.
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_folder(spark).path}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    files.create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _split_batch(
    batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively split a batch until each slice fits in ``max_bytes`` or has a single row."""
    if batch.nbytes > max_bytes and batch.num_rows > 1:
        n_slices = min(batch.nbytes // max_bytes + 1, batch.num_rows)
        for start, stop in pairwise(
            np.linspace(0, batch.num_rows, n_slices + 1, dtype=int)
        ):
            yield from _split_batch(batch[start:stop], max_bytes)
    elif batch.num_rows:
        yield batch
