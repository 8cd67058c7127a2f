"""Exact substring deduplication: find and remove long repeated byte strings (Lee et al., 2022).

A single suffix array over the corpus would need one shuffle per column (byte position). Instead,
texts are split into segments such that segments with an identical window have the same anchor, and
the segments are hash-partitioned by anchor into many small collections. Each collection's suffixes
are sorted column by column. A window is a repeat if its suffix shares a prefix at least that long
with an adjacent suffix. Anchors only control partitioning, so a collision costs time but does not
affect the result.

Each pass processes a batch of columns. Between passes, the collections are stored as files in the
shared directory; a pass reads the previous generation sequentially and writes the next.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.arrays import to_list_array, text_bytes
from lendscope.llm.collection_bwt import CollectionBwt
from lendscope.llm.segments import split_into_segments
from lendscope.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_slices,
    spent_shuffles_freed,
)
from lendscope.llm.texts import readable
from lendscope.storage.workspace import materialize, release

MIN_BYTES = 200
COLUMNS_PER_PASS = 128

# Each iteration scans a whole collection, so it should fit in the CPU cache while holding enough
# strings to amortize the fixed cost per iteration.
COLLECTION_BYTES = 2**19

# An anchor is frequent if its distinct segments would fill more than this many collections.
_FREQUENT_ANCHOR_THRESHOLD = 8

# Segments with a frequent anchor are split again with the slack divided by this value.
_SLACK_DIVISOR = 4

_SEGMENT_SCHEMA = (
    "key binary, copies bigint, text_bytes int, "
    "start int, length int, anchor bigint, is_periodic boolean"
)
_COLLECTION_SCHEMA = "segments array<binary>, copies array<bigint>, state binary"
_COVERED_SPAN_SCHEMA = "key binary, start int, end int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    columns_per_pass: int = COLUMNS_PER_PASS,
    collection_bytes: int = COLLECTION_BYTES,
) -> DataFrame:
    """Add the ``spans`` of each full ``text`` covered by repeated substrings of ``min_bytes``.

    A substring is repeated if it also starts at another position, in the same text or another.
    Overlapping occurrences count, and matches never cross text boundaries. Spans are maximal,
    sorted UTF-8 byte ranges with an exclusive end. ``columns_per_pass`` and ``collection_bytes``
    control how the work is split and do not affect the result.

    Null text is treated as empty, and texts shorter than ``min_bytes`` have no spans. Every
    occurrence is marked, so no tie-breaking is needed. Each row is a separate document regardless
    of its id: duplicate rows count as repeats of each other and are all retained. Other columns
    pass through; an existing ``spans`` column is replaced. Empty input produces empty output.
    """
    if min(min_bytes, columns_per_pass, collection_bytes) < 1:
        raise ValueError("all sizes must be positive")
    text = readable().cast("binary")
    finder = _RepeatFinder(
        min_bytes, min_bytes * 2 // 3, columns_per_pass, collection_bytes
    )
    with spent_shuffles_freed(docs.sparkSession):
        spans = finder.spans(
            docs.select(
                _content_hash(text), text.alias("text"), F.lit(1).alias("copies")
            )
        )
    base_docs = docs.drop("spans")
    joined = base_docs.select(_content_hash(text), F.struct("*").alias("doc")).join(
        spans, "key", "left"
    )
    return joined.select(
        "doc.*", F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans")
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, **kwargs: int
) -> DataFrame:
    """Run ``find_repeats`` and add a ``kept`` column with the bytes outside the spans.

    The column is binary because a span may end mid-character. An existing ``kept`` is replaced.
    """
    return find_repeats(docs, min_bytes, **kwargs).withColumn(
        "kept", _bytes_outside_spans()
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds repeated windows using anchors that are ``slack`` bytes shorter than the window."""

    window: int
    slack: int
    columns_per_pass: int
    collection_bytes: int

    def spans(self, texts: DataFrame) -> DataFrame:
        """Materialize the ``spans`` per ``key`` from rows of ``key``, ``text`` and ``copies``.

        Identical texts are marked as fully repeated and compared with other texts only once.
        """
        segment_ranges = materialize(
            map_slices(
                texts.select("key", "copies", "text"), self._cut, _SEGMENT_SCHEMA
            )
        )
        occurrences = _find_shared_anchor_segments(texts, segment_ranges)
        first_values = F.first("anchor").alias("anchor"), F.first("text").alias("text")
        by_segment = occurrences.groupBy(F.col("segment").alias("key"))
        segments = materialize(
            by_segment.agg(*first_values, F.count("*").alias("copies"))
        )
        segment_spans = self._covered(segments)

        offset = F.col("offset")
        text_spans = occurrences.join(
            segment_spans.withColumnRenamed("key", "segment"), "segment"
        )
        text_spans = text_spans.select(
            "key", offset + F.col("start"), offset + F.col("end")
        )
        copy_counts = (
            segment_ranges.filter(F.col("start") == 0)
            .groupBy("key", "start", "text_bytes")
            .sum("copies")
        )
        duplicate_spans = copy_counts.filter(F.col("sum(copies)") > 1).select(
            "key", "start", "text_bytes"
        )
        spans = materialize(
            _merge_spans(text_spans.union(duplicate_spans).toDF("key", "start", "end"))
        )
        release(segment_ranges, occurrences, segments, segment_spans)
        return spans

    def _covered(self, segments: DataFrame) -> DataFrame:
        """Materialize the ``start`` and ``end`` of the repeated spans in the distinct segments.

        Anchors can be heavily skewed, for example at the edge of a passage shared by many texts.
        Segments with a frequent anchor are searched recursively with longer anchors to split them
        up. The recursion terminates because the longest anchor is the window itself and identical
        segments are deduplicated.
        """
        size = F.sum(F.octet_length("text")).alias("size")
        is_frequent = (
            F.col("size") > _FREQUENT_ANCHOR_THRESHOLD * self.collection_bytes
        ) & F.lit(self.slack > 0)
        frequent_anchors = materialize(
            segments.groupBy("anchor").agg(size).filter(is_frequent)
        )
        (n_bytes,) = segments.agg(size).first()
        if frequent_anchors.isEmpty():
            return self._sort_suffixes(segments, n_bytes or 1)
        unskewed_spans = self._sort_suffixes(
            segments.join(frequent_anchors, "anchor", "anti"), n_bytes
        )
        refined_finder = replace(self, slack=self.slack // _SLACK_DIVISOR)
        skewed_spans = refined_finder.spans(
            segments.join(frequent_anchors, "anchor", "semi")
        )
        segment_spans = materialize(
            unskewed_spans.union(skewed_spans.select("key", F.inline("spans")))
        )
        release(frequent_anchors, unskewed_spans, skewed_spans)
        return segment_spans

    def _sort_suffixes(self, segments: DataFrame, n_bytes: int) -> DataFrame:
        collection_id = F.pmod(
            F.xxhash64("anchor"), math.ceil(n_bytes / self.collection_bytes)
        )
        bucketed = segments.select(
            collection_id.alias("collection"), "key", "copies", "text"
        )
        collections = checkpoint = map_groups(
            bucketed, ["collection"], self._first_pass, _COLLECTION_SCHEMA
        )
        n_passes = math.ceil((self.window + self.slack) / self.columns_per_pass)
        for n_remaining in reversed(range(n_passes - 1)):
            previous_checkpoint = checkpoint
            checkpoint = materialize(collections, bulky=True)
            release(previous_checkpoint)
            collections = (
                map_slices(checkpoint, self._next_pass, _COLLECTION_SCHEMA)
                if n_remaining
                else checkpoint
            )
        segment_spans = materialize(
            map_batches(collections, self._last_pass, _COVERED_SPAN_SCHEMA)
        )
        release(checkpoint)
        return segment_spans

    def _cut(self, keys: pa.Array, copies: pa.Array, texts: pa.Array) -> Columns:
        data, offsets = text_bytes(texts)
        text_indices, *segment_cols = split_into_segments(
            data, offsets, self.window, self.slack
        )
        return (
            keys.take(text_indices),
            copies.take(text_indices),
            np.diff(offsets)[text_indices],
            *segment_cols,
        )

    def _first_pass(self, rows: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        lengths = pc.binary_length(rows["text"]).to_numpy()
        rows = rows.take(np.lexsort((-lengths, rows["collection"].to_numpy())))
        texts = (
            text_bytes(rows["text"][start:stop]) for start, stop in pairwise(offsets)
        )
        states = [
            self._advanced(CollectionBwt.start(*buffers, self.window))
            for buffers in texts
        ]
        return (
            to_list_array(offsets, rows["key"]),
            to_list_array(offsets, rows["copies"]),
            states,
        )

    def _next_pass(
        self, segments: pa.Array, copies: pa.Array, states: pa.Array
    ) -> Columns:
        collections = map(CollectionBwt.from_bytes, states.to_pylist())
        return segments, copies, list(map(self._advanced, collections))

    def _last_pass(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for segments, copies, state in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            collection = CollectionBwt.from_bytes(state.as_py())
            collection.insert_columns(self.columns_per_pass)
            first, last = collection.repeated_suffixes(copies.values.to_numpy())
            # All windows in a segment overlap, so its repeated windows form a single span.
            has_repeat = last >= 0
            yield segments.values.filter(has_repeat), first[has_repeat], last[
                has_repeat
            ] + self.window

    def _advanced(self, collection: CollectionBwt) -> bytes:
        collection.insert_columns(self.columns_per_pass)
        return collection.to_bytes()


def _find_shared_anchor_segments(
    texts: DataFrame, segment_ranges: DataFrame
) -> DataFrame:
    """Materialize the segments whose anchor occurs at multiple positions in the distinct texts."""
    position_hash = F.xxhash64("key", "start")
    is_shared = (
        (F.min(position_hash) < F.max(position_hash)) | F.bool_or("is_periodic")
    ).alias("recurs")
    # Materialize both sides of each join first so that Spark can split skewed keys.
    anchors = materialize(
        segment_ranges.groupBy("anchor").agg(is_shared).filter("recurs")
    )
    sorted_ranges = F.sort_array(
        F.collect_set(F.struct("start", "length", "anchor"))
    ).alias("wanted")
    ranges_by_text = materialize(
        segment_ranges.join(anchors, "anchor", "semi").groupBy("key").agg(sorted_ranges)
    )

    def extract_segment(segment: Column) -> Column:
        text = F.substr("text", segment["start"] + 1, segment["length"]).alias("text")
        return F.struct(
            segment["start"].alias("offset"), segment["anchor"].alias("anchor"), text
        )

    distinct_texts = texts.select("key", "text").dropDuplicates(["key"])
    segments = distinct_texts.join(ranges_by_text, "key").select(
        "key", F.inline(F.transform("wanted", extract_segment))
    )
    occurrences = materialize(
        segments.withColumn("segment", _content_hash(F.col("text")))
    )
    release(anchors, ranges_by_text)
    return occurrences


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans for each key."""
    spans_by_key = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("found")
    )
    starts, ends = F.col("starts"), F.col("ends")
    # With starts and ends sorted independently, a start greater than the previous end marks a gap.
    merged_starts = F.filter(
        starts, lambda start, i: start > F.coalesce(F.get(ends, i - 1), F.lit(-1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    sorted_bounds = {
        "starts": F.sort_array("found.start"),
        "ends": F.sort_array("found.end"),
    }
    merged = F.arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE).alias("spans")
    return spans_by_key.withColumns(sorted_bounds).select("key", merged)


def _bytes_outside_spans() -> Column:
    def concat_gaps(text: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
        ends = F.concat(F.col("spans.start"), F.array(F.octet_length(text)))
        # array_join only accepts strings; the casts preserve every byte.
        parts = F.zip_with(
            starts, ends, lambda a, b: F.substr(text, a + 1, b - a).cast("string")
        )
        return F.array_join(parts, "").cast("binary")

    # Bind the bytes to a lambda variable so they are computed once rather than once per gap.
    return F.transform(F.array(readable().cast("binary")), concat_gaps)[0]


def _content_hash(text: Column) -> Column:
    """Return the key of a text or segment: the first 128 bits of its SHA-256."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("key")
