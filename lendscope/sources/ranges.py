"""Split text files of any size into chunks of complete records, with many tasks per file.

Spark assigns each task a file split, but the task cannot find record boundaries on its own: a
separator may be inside quotes or a nested value. Boundaries are resolved in three steps.

1. Tasks pack their lines into ranges of bounded size and materialize them, each with a summary of
   its parser state transitions and candidate record boundaries (see ``boundaries``).
2. A prefix scan over a file's summaries gives each range its actual state and boundaries.
3. The text between a range's first and last boundary is already a complete chunk. Only records
   that span ranges are shuffled for reassembly.

Each file is read once. A non-splittable compressed file is decompressed by a single task in bounded
memory, and all downstream processing still runs in parallel.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendscope.functions.csv_text import BYTE_ORDER_MARK
from lendscope.operators.joins import broadcast_if_small
from lendscope.operators.scans import preceding_window, with_previous_state, sum_before
from lendscope.sources.boundaries import FileSyntax
from lendscope.storage.workspace import materialize

# Pickle this module's task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 4 * 2**20

# Far larger than any real record. Stops a stray quote from pulling much of a file into one row.
MAX_RECORD_CHARS = 64 * 2**20

# Source file metadata columns included in every range and chunk.
FILE_COLUMNS = ("path", "size", "modified_at")

_RANGE_KEY = ["path", "split_start", "range_no"]
_TRANSITION_SCHEMA = (
    "struct<ends_quoted: boolean, depth_change: bigint, cut_depth: bigint, "
    "first_cut: bigint, last_cut: bigint>"
)
_RANGE_SCHEMA = (
    "path string, size bigint, modified_at timestamp, split_start bigint, range_no bigint, "
    "n_bytes bigint, n_chars bigint, text string, "
    f"closes_quote boolean, if_unquoted {_TRANSITION_SCHEMA}, if_quoted {_TRANSITION_SCHEMA}"
)

# Extensions of files that Spark decompresses on read.
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"


def scan_ranges(
    lines_df: DataFrame, syntax: FileSyntax, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Pack lines split on ``syntax.separator`` into ranges, each with a parser state summary."""
    schema = StructType.fromDDL(_RANGE_SCHEMA)
    annotated_df = lines_df.select(
        *file_columns(),
        F.col("_metadata.file_block_start").alias("split_start"),
        (F.octet_length("value") + 1).alias("n_bytes"),
        F.make_valid_utf8("value").alias("line"),
    )
    scan_batches = partial(
        _scan_range_batches, syntax, piece_bytes, to_arrow_schema(schema)
    )
    return annotated_df.mapInArrow(scan_batches, schema)


@dataclass(frozen=True)
class FileRanges:
    """Materialized ranges of file text, each with its ``offset`` and surrounding boundaries."""

    rows: DataFrame
    separator: str
    # Scratch tables backing ``rows``. Release them when the text is no longer needed.
    tables: tuple[DataFrame, ...]

    @classmethod
    def store(cls, scanned_df: DataFrame, syntax: FileSyntax) -> FileRanges:
        """Materialize the output of ``scan_ranges`` and resolve its record boundaries."""
        ranges_df = materialize(scanned_df, bulky=True)
        bounds_df = materialize(
            _with_bounds(_with_offsets(ranges_df), syntax.record_depth)
        )
        text_df = ranges_df.select(*dict.fromkeys([*_RANGE_KEY, *FILE_COLUMNS]), "text")
        joined_df = text_df.join(broadcast_if_small(bounds_df), _RANGE_KEY)
        return cls(joined_df, syntax.separator, (ranges_df, bounds_df))

    def inner_pieces(self) -> DataFrame:
        """Return the chunks contained in a single range, without a shuffle."""
        inner_df = self._stretches().where(_is_within_range())
        return inner_df.select(
            *FILE_COLUMNS,
            _chunk_struct(F.lit(False)),
            _slice_range_text().alias("body"),
        )

    def straddling_pieces(self, max_chars: int) -> DataFrame:
        """Reassemble records that span multiple ranges, unless they exceed ``max_chars``.

        Longer records are flagged ``is_oversized`` and truncated at their first separator.
        """
        is_oversized = F.col("end") - F.col("start") > max_chars
        text = _slice_range_text()
        fragments_df = self._stretches().where(~_is_within_range())
        fragments_df = fragments_df.where(
            ~is_oversized | (F.col("start") >= F.col("offset"))
        )
        fragment = F.when(
            is_oversized, F.substring_index(text, self.separator, 1)
        ).otherwise(text)
        return fragments_df.groupBy(*FILE_COLUMNS, _chunk_struct(is_oversized)).agg(
            _concat_fragments(fragment)
        )

    def parts(self, files_df: DataFrame, part_chars: int) -> DataFrame:
        """Split the text of each ``path`` in ``files_df`` into numbered, fixed-length parts."""
        last_char = F.col("offset") + F.greatest(F.col("n_chars") - 1, F.lit(0))
        part_numbers = F.sequence(
            F.floor(F.col("offset") / part_chars), F.floor(last_char / part_chars)
        )
        start = F.col("part") * part_chars
        return (
            self.rows.join(broadcast_if_small(files_df), "path")
            .withColumn("part", F.explode(part_numbers))
            .withColumns({"start": start, "end": start + part_chars})
            .groupBy(*dict.fromkeys([*FILE_COLUMNS, *files_df.columns]), "part")
            .agg(_concat_fragments(_slice_range_text()))
        )

    def _stretches(self) -> DataFrame:
        """Explode each range into one row per overlapping chunk, with its ``start`` and ``end``."""
        bounds, offset = F.col("bounds"), F.col("offset")
        spans = F.transform(
            bounds,
            lambda bound, i: F.struct(
                bound.alias("start"), F.get(bounds, i + 1).alias("end")
            ),
        )
        overlaps = (F.col("end") > offset) & (
            F.col("start") < offset + F.col("n_chars")
        )
        return self.rows.select("*", F.inline(spans)).where(overlaps)


def file_columns() -> list[Column]:
    """Return the ``FILE_COLUMNS`` expressions for any file scan. The path is a URI."""
    fields = ("file_path", "file_size", "file_modification_time")
    return [
        F.col("_metadata")[field].alias(name)
        for field, name in zip(fields, FILE_COLUMNS)
    ]


def _with_offsets(ranges_df: DataFrame) -> DataFrame:
    """Add each range's file offset, correcting for information that the text scan loses.

    The scan strips the byte order mark (BOM) and does not report whether the last line had a
    separator. Both are inferred from the file size. Compressed files are assumed to have neither.
    """
    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("split_start", "range_no")
    unread_bytes = F.col("size") - F.sum("n_bytes").over(file_window)
    unread_bytes = F.when(
        F.col("path").rlike(_COMPRESSED_SUFFIX_PATTERN), -1
    ).otherwise(unread_bytes)
    bom_bytes = len(BYTE_ORDER_MARK.encode())
    lacks_separator = F.lead("path").over(ordered_window).isNull() & unread_bytes.isin(
        -1, bom_bytes - 1
    )
    offset_columns = {
        "offset": sum_before("n_chars", ordered_window),
        "n_chars": F.col("n_chars") - lacks_separator.cast("int"),
        "has_mark": unread_bytes > 0,
    }
    return ranges_df.withColumns(offset_columns).withColumn(
        "file_chars", F.sum("n_chars").over(file_window)
    )


def _with_bounds(ranges_df: DataFrame, record_depth: int) -> DataFrame:
    """Add each range's first and last record boundary, plus the nearest one on either side."""
    ordered_window = Window.partitionBy("path").orderBy("offset")
    following_window = preceding_window(
        Window.partitionBy("path").orderBy(F.desc("offset"))
    )
    # Treat an unclosed quote as a literal character.
    closes_later = F.coalesce(
        F.max("closes_quote").over(following_window), F.lit(False)
    )
    quote_state_df = with_previous_state(
        ranges_df.withColumn("closes_later", closes_later),
        ordered_window,
        if_off=F.col("if_unquoted.ends_quoted"),
        if_on=F.col("if_quoted.ends_quoted"),
        name="follows_quote",
    )
    starts_quoted = F.col("follows_quote") & (
        F.col("closes_quote") | F.col("closes_later")
    )
    transitions_df = quote_state_df.withColumn(
        "crossing",
        F.when(starts_quoted, F.col("if_quoted")).otherwise(F.col("if_unquoted")),
    )

    transition = F.col("crossing")
    offset = F.col("offset")
    n_chars = F.col("n_chars")
    boundary_depth = (
        sum_before(transition["depth_change"], ordered_window) + transition["cut_depth"]
    )
    has_boundaries = (boundary_depth == record_depth) & transition[
        "last_cut"
    ].isNotNull()
    last_boundary = offset + (
        F.when(n_chars == F.col("file_chars"), None)
        .when(transition["ends_quoted"] & ~F.col("closes_later"), n_chars)
        .when(has_boundaries, F.least(transition["last_cut"], n_chars))
    )
    first_boundary = F.when(
        F.col("last_cut").isNotNull(),
        F.least(offset + transition["first_cut"], "last_cut"),
    )
    bounds = F.array(
        F.coalesce(F.max("last_cut").over(preceding_window(ordered_window)), F.lit(0)),
        "first_cut",
        "last_cut",
        F.coalesce(F.min("first_cut").over(following_window), "file_chars"),
    )
    return (
        transitions_df.withColumn("last_cut", last_boundary)
        .withColumn("first_cut", first_boundary)
        .withColumn("bounds", F.array_distinct(F.array_compact(bounds)))
        .select(*_RANGE_KEY, "offset", "n_chars", "file_chars", "has_mark", "bounds")
    )


def _is_within_range() -> Column:
    offset = F.col("offset")
    return (F.col("start") >= offset) & (F.col("end") <= offset + F.col("n_chars"))


def _chunk_struct(is_oversized: Column) -> Column:
    is_last = F.col("end") == F.col("file_chars")
    fields = "start", is_last.alias("is_last"), is_oversized.alias("is_oversized")
    return F.struct(*fields).alias("piece")


def _slice_range_text() -> Column:
    """Return the part of a range's text between the file offsets ``start`` and ``end``."""
    slice_start = F.greatest(F.col("start") - F.col("offset"), F.lit(0))
    length = F.least(F.col("end") - F.col("offset"), "n_chars") - slice_start
    text = F.substr("text", (slice_start + 1).cast("int"), length.cast("int"))
    has_bom = F.col("has_mark") & (F.col("offset") + slice_start == 0)
    return F.when(has_bom, F.concat(F.lit(BYTE_ORDER_MARK), text)).otherwise(text)


def _concat_fragments(fragment: Column) -> Column:
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("offset", fragment.alias("text")))
    )
    return F.array_join(sorted_fragments["text"], "").alias("body")


def _scan_range_batches(
    syntax: FileSyntax,
    piece_bytes: int,
    layout: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per range. Input lines must be grouped by file split and in order."""

    def get_split_key(lines: pa.RecordBatch) -> list[pa.Scalar]:
        return [lines[name][0] for name in (*FILE_COLUMNS, "split_start")]

    for split_key, split_batches in groupby(
        _slice_batches_by_split(batches), get_split_key
    ):
        for range_no, lines in enumerate(_pack_lines(split_batches, piece_bytes)):
            line_list = pa.LargeListArray.from_arrays([0, len(lines)], lines["line"])
            separator = pa.scalar(syntax.separator, lines["line"].type)
            text = pc.binary_join(line_list, separator)[0].as_py() + syntax.separator
            sizes = pc.sum(lines["n_bytes"]).as_py(), len(text)
            row = (
                *(value.as_py() for value in split_key),
                range_no,
                *sizes,
                text,
                *syntax.survey(text),
            )
            yield pa.RecordBatch.from_arrays([[value] for value in row], schema=layout)


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends for name in ("path", "split_start")
        )
        for start, stop in pairwise([0, *np.union1d(*run_ends)]):
            yield batch[start:stop]


def _pack_lines(
    split_batches: Iterable[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack lines into batches of at most ``piece_bytes``. A longer line gets its own batch."""
    buffer, remaining_bytes = [], piece_bytes
    for lines in split_batches:
        sizes = lines["n_bytes"].to_numpy()
        while len(sizes):
            count = max(
                np.searchsorted(np.cumsum(sizes), remaining_bytes, "right"),
                0 if buffer else 1,
            )
            buffer.append(lines[:count])
            remaining_bytes = remaining_bytes - sizes[:count].sum()
            lines = lines[count:]
            sizes = sizes[count:]
            if len(sizes):
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], piece_bytes
    if buffer:
        yield pa.concat_batches(buffer)
