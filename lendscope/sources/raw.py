"""Locate the raw feeds and load their bodies for parsing.

A feed is either the Parquet table ``<data_dir>/<name>.parquet`` or a directory of raw files. Both
produce the same records, and files may be of any size::

    balance_responses/date=2025-Mar-02/*.json
    reserve_responses/date=2025-Mar-02/*.json
    event_responses/event=supply/date=2025-Mar-02/*.json
    emode_files/<object key>.csv
    symbol_files/<object key>.csv

``<data_dir>/feeds.json`` can override a feed's root or glob pattern, for example when both kinds
of CSV file share the same daily directories, or when files are compressed::

    {"emode_files": {"root": "/store/daily", "pattern": "*modes.csv"},
     "symbol_files": {"root": "/store/daily", "pattern": "reserves*.csv"},
     "balance_responses": {"pattern": "*.json.gz"}}

It can also set ``piece_bytes``, the chunk size for parsing, which does not affect results; and
``max_record_chars``, above which a record is rejected instead of reassembled. CSV files are split
on line feeds. Files with only carriage returns produce the same records, but are processed in
parallel only if ``line_end`` is set to that character. Empty files are skipped, and invalid UTF-8
bytes are replaced with U+FFFD.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from lendscope.schemas import Table
from lendscope.sources.bodies import Bodies, ChunkedFiles, UnsplitBodies
from lendscope.sources.boundaries import CSV, JSON_ARRAY
from lendscope.sources.ranges import (
    MAX_RECORD_CHARS,
    CHUNK_BYTES,
    FileRanges,
    file_columns,
    scan_ranges,
)
from lendscope.sources.tables import has_table, read_table
from lendscope.storage import files


def is_paged(feed: Table) -> bool:
    """Return whether the feed consists of JSON pages rather than CSV objects."""
    return "date_param" in feed.columns


def read_bodies(
    spark: SparkSession, data_dir: str, feed: Table, predicate: Column | None = None
) -> Bodies:
    """Read a feed's pages or objects, optionally filtered by a ``predicate`` on non-body columns.

    For a page saved as a file, the fetch time is the file's modification time. Its id is a hash of
    its ``object_key``, which is kept so that a quarantined page can be traced to its file.
    """
    if has_table(spark, data_dir, feed):
        df = read_table(spark, data_dir, feed)
        return UnsplitBodies(df if predicate is None else df.filter(predicate))
    return _FileFeed.of(spark, data_dir, feed).cut(predicate)


def read_versions(spark: SparkSession, data_dir: str, feed: Table) -> DataFrame:
    """Return the feed's rows without bodies, plus a ``version`` hash for detecting rewrites."""
    if has_table(spark, data_dir, feed):
        df = read_table(spark, data_dir, feed)
        hash_columns = feed.columns
    else:
        df = _FileFeed.of(spark, data_dir, feed).listing()
        hash_columns = ["object_key", "size", "modified_at"]
    metadata_columns = (name for name in feed.columns if name != "body")
    return df.select(*metadata_columns, F.xxhash64(*hash_columns).alias("version"))


@dataclass(frozen=True)
class _FileFeed:
    """A feed's matching files under ``root``, keyed by relative path."""

    spark: SparkSession
    feed: Table
    root: str
    pattern: str
    piece_bytes: int = CHUNK_BYTES
    max_record_chars: int = MAX_RECORD_CHARS
    line_end: str = CSV.separator

    def __post_init__(self) -> None:
        if not 0 < self.piece_bytes <= self.max_record_chars:
            raise ValueError(
                "piece_bytes must be positive and at most max_record_chars"
            )
        if self.line_end not in ("\n", "\r"):
            raise ValueError("line_end must be a line feed or a carriage return")

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, feed: Table) -> _FileFeed:
        defaults = cls(
            spark,
            feed,
            f"{data_dir}/{feed.name}",
            "*.json" if is_paged(feed) else "*.csv",
        )
        config_path = f"{data_dir}/feeds.json"
        overrides = (
            files.read_json(spark, config_path)
            if files.exists(spark, config_path)
            else {}
        )
        return replace(defaults, **overrides.get(feed.name, {}))

    def listing(self) -> DataFrame:
        files_df = self._reader().load(self.root, "binaryFile")
        return files_df.select(*file_columns(), _folder().alias("folder")).withColumns(
            self._labels()
        )

    def cut(self, predicate: Column | None) -> ChunkedFiles:
        syntax = (
            JSON_ARRAY if is_paged(self.feed) else CSV._replace(separator=self.line_end)
        )
        lines_df = self._reader().text(self.root, lineSep=syntax.separator)
        metadata_columns = self._labels()
        if predicate is not None:
            # Spark prunes files with the filter but also evaluates it per line, so keep it cheap.
            # There are fewer directories to collect than files, which Spark lists anyway.
            folders = (
                self.listing().filter(predicate).select("folder").distinct().collect()
            )
            lines_df = lines_df.filter(_folder().isin([row.folder for row in folders]))
        ranges_df = scan_ranges(lines_df, syntax, self.piece_bytes)
        if predicate is not None:
            ranges_df = (
                ranges_df.withColumns(metadata_columns)
                .filter(predicate)
                .drop(*metadata_columns)
            )
        return ChunkedFiles(
            FileRanges.store(ranges_df, syntax), metadata_columns, self.max_record_chars
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=self.pattern
        )

    def _labels(self) -> dict[str, Column]:
        """Derive the feed's non-body columns from the file path and modification time."""
        # Spark returns a URI. Escape literal plus signs, which url_decode would turn into spaces.
        encoded_path = F.regexp_replace("path", r"\A[^:/]+:(//[^/]*)?", "")
        path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        key = F.substr(
            path, F.lit(len(files.absolute_path(self.spark, self.root)) + len("/") + 1)
        )
        if not is_paged(self.feed):
            return {"object_key": key}
        metadata_columns = {
            "response_id": F.xxhash64(key),
            "date_param": _extract_partition_value(key, "date"),
            "fetched_at": F.col("modified_at"),
            "event_type": _extract_partition_value(key, "event"),
        }
        declared_columns = {
            name: value
            for name, value in metadata_columns.items()
            if name in self.feed.columns
        }
        return {**declared_columns, "object_key": key}


def _folder() -> Column:
    path = F.col("_metadata.file_path")
    return F.left(path, F.length(path) - F.length("_metadata.file_name"))


def _extract_partition_value(key: Column, name: str) -> Column:
    return F.regexp_extract(key, rf"(?:\A|/){name}=([^/]*)/", 1)
