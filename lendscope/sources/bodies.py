"""Feed bodies exposed to parsers as chunks (``pieces``) of complete records.

For each chunk, a parser emits either one row per record, with its index in the chunk as ``place``,
or a single row with a rejection reason as ``refusal``. ``settle`` then resolves indices and
rejections across each whole body. This lets one parser handle both bodies stored in table rows and
files split into chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.joins import broadcast_if_small
from lendscope.operators.scans import sum_before
from lendscope.sources.ranges import FileRanges
from lendscope.storage.workspace import materialize, release

# The full text of a rejected file is retained in numbered parts of this length.
PART_CHARS = 2**20


@dataclass(frozen=True)
class ParseResult:
    """The result of one pass over a feed: typed records, and rejected rows with a ``reason``."""

    rows: DataFrame
    record_columns: Sequence[str]
    rejected_columns: Sequence[str]

    @property
    def records(self) -> DataFrame:
        """The successfully parsed records."""
        return self.rows.filter(F.col("reason").isNull()).select(*self.record_columns)

    @property
    def rejected(self) -> DataFrame:
        """The input that failed to parse, with the rejection ``reason``."""
        return self.rows.filter(F.col("reason").isNotNull()).select(
            *self.rejected_columns, "reason"
        )


class UnsplitBodies:
    """Rows that each hold a complete ``body``, treated as a single chunk."""

    def __init__(self, rows: DataFrame) -> None:
        chunk_metadata = {"start": 0, "is_last": True, "is_oversized": False}
        chunk = F.struct(
            *(F.lit(value).alias(name) for name, value in chunk_metadata.items())
        )
        self.labels = [name for name in rows.columns if name != "body"]
        self.pieces = rows.withColumn("piece", chunk)

    def with_first(self, name: str, value: Column) -> DataFrame:
        """Return the chunks with each body's first non-null ``value`` added as column ``name``."""
        return self.pieces.withColumn(name, value)

    def settle(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Materialize the parsed rows with their labels, ``place``, ``refusal`` and ``columns``.

        A rejected body yields one row, with its text in ``body`` and ``part`` set to 0.
        """
        part = F.when(F.col("refusal").isNotNull(), 0).cast("bigint").alias("part")
        return materialize(
            rows.select(*_output_columns(self.labels, columns), "refusal", part, "body")
        )


class ChunkedFiles:
    """Files split into chunks. ``labels`` are expressions over path, size and modification time."""

    def __init__(
        self, ranges: FileRanges, labels: Mapping[str, Column], max_record_chars: int
    ) -> None:
        self._ranges = ranges
        self._labelled = [value.alias(name) for name, value in labels.items()]
        self._straddling = materialize(
            ranges.straddling_pieces(max_record_chars), bulky=True
        )
        self.labels = list(labels)
        chunks = ranges.inner_pieces().unionByName(self._straddling)
        self.pieces = chunks.select(*self._labelled, "path", "piece", "body")

    def with_first(self, name: str, value: Column) -> DataFrame:
        """Return the chunks with each file's first non-null ``value`` added as column ``name``."""
        chunk_values = self.pieces.select("path", "piece.start", value.alias(name))
        first_non_null = F.min_by(
            name, F.when(F.col(name).isNotNull(), F.col("start"))
        ).alias(name)
        first_per_file = materialize(chunk_values.groupBy("path").agg(first_non_null))
        return self.pieces.join(broadcast_if_small(first_per_file), "path")

    def settle(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Materialize the parsed rows with their labels, ``place``, ``refusal`` and ``columns``.

        ``place`` becomes relative to the start of the file. The first rejected chunk rejects the
        whole file, whose records are replaced by its raw text, one ``body`` per numbered ``part``.
        """
        output_columns = _output_columns(self.labels, columns)
        parsed = materialize(
            rows.select(*output_columns, "refusal", "path", "piece.start")
        )
        corrections = materialize(_compute_chunk_corrections(parsed))
        accepted = (
            parsed.drop("refusal")
            .join(broadcast_if_small(corrections), ["path", "start"], "left")
            .filter(F.col("refusal").isNull())
            .withColumn("place", F.col("place") + F.coalesce("places_before", F.lit(0)))
        )
        rejected_files = corrections.filter(
            F.col("refusal").isNotNull() & (F.col("start") == 0)
        )
        parts = self._ranges.parts(rejected_files.select("path", "refusal"), PART_CHARS)
        rejected = materialize(
            parts.select(*self._labelled, "refusal", "part", "body"), bulky=True
        )
        release(self._straddling, *self._ranges.tables)
        return accepted.select(*output_columns).unionByName(
            rejected, allowMissingColumns=True
        )


Bodies = UnsplitBodies | ChunkedFiles


def _output_columns(
    labels: Sequence[str], columns: Sequence[str]
) -> list[Column | str]:
    return [
        *dict.fromkeys([*labels, *columns]),
        F.col("place").cast("bigint").alias("place"),
    ]


def _compute_chunk_corrections(parsed: DataFrame) -> DataFrame:
    """Return the file's rejection reason and the record offset for each chunk that needs either."""
    by_file = Window.partitionBy("path")
    start = F.col("start")
    chunk_stats = parsed.groupBy("path", "start").agg(
        F.count("place").alias("n_places"), F.max("refusal").alias("refusal")
    )
    rejection_reason = F.min_by(
        "refusal", F.when(F.col("refusal").isNotNull(), start)
    ).over(by_file)
    record_offset = sum_before("n_places", by_file.orderBy(start))
    return chunk_stats.select(
        "path",
        "start",
        rejection_reason.alias("refusal"),
        record_offset.alias("places_before"),
    ).filter(F.col("refusal").isNotNull() | (F.col("places_before") > 0))
