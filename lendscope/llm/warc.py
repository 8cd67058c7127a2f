"""A content-addressed archive of WARC records.

A record consists of its ``head`` (the WARC header and any HTTP header), its ``payload`` and two
CRLFs. An archive is a folder of two Parquet tables: ``heads`` stores the exact head of every
record, and ``payloads`` stores deduplicated, compressed payloads keyed by SHA-256. The digest is
computed from the bytes, never taken from a header, and is verified whenever a payload is read.
"""

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby, pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.errors import DataQualityError
from lendscope.llm.arrays import lengths_to_offsets, run_offsets
from lendscope.llm.skew import join_skewed_groups
from lendscope.llm.tasks import SLICE_BYTES, Columns, map_batches, with_computed_columns
from lendscope.llm.texts import readable
from lendscope.storage.workspace import materialize, release

MIN_REVISIT_BYTES = 1000

_BLANK_LINE = "\r\n\r\n"
_BLANK_LINE_BYTES = _BLANK_LINE.encode()

# The profile that the WARC standard defines for a revisit with an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADS_SCHEMA = "head binary, digest binary, holds_payload boolean"
_PAYLOADS_SCHEMA = "digest binary, packed binary"

_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML. Among pages that share a payload of at least
    ``min_revisit_bytes``, the one with the largest id gets a response record and the others get
    revisit records. Smaller payloads always get a response record, but are still stored only once.

    Null HTML is treated as empty. A null or empty URL becomes ``about:blank``, and line breaks in a
    URL are percent-encoded. A null id sorts lowest and is omitted from the head. Rows that tie for
    the largest id are all responses, and duplicate rows each get a record. Long pages are never
    truncated. Other columns are ignored, and empty input produces an empty archive.
    """
    content = pages.select(
        "page_id", "url", readable("html").cast("binary").alias("payload")
    )
    _write_payloads(content, folder)

    captures = materialize(
        content.select(
            "page_id",
            readable("url"),
            _digest("payload").alias("digest"),
            F.unhex(F.sha1("payload")).alias("sha1"),
            F.octet_length("payload").alias("size"),
        )
    )
    originals = captures.groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("original")
    )
    is_response = (F.col("size") < min_revisit_bytes) | F.equal_null(
        "page_id", "original.page_id"
    )
    head = _head(is_response, captured_at or datetime.now(timezone.utc))
    heads = join_skewed_groups(captures, originals, ["digest"]).select(
        head.alias("head"), "digest", is_response.alias("holds_payload")
    )
    heads.write.parquet(f"{folder}/heads", compression="zstd")
    release(captures)


def archive_records(records: DataFrame, folder: str) -> None:
    """Write a new archive from ``head`` and ``payload`` rows, treating null payloads as empty."""
    content = records.select("head", F.coalesce("payload", F.lit(b"")).alias("payload"))
    _write_payloads(content, folder)
    heads = content.select(
        "head", _digest("payload").alias("digest"), F.lit(True).alias("holds_payload")
    )
    heads.write.parquet(f"{folder}/heads", compression="zstd")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every ``record`` of an archive byte for byte, with its ``head`` and ``payload``.

    For a page's revisit record, ``payload`` is the referenced payload, which ``record`` omits. The
    job fails if a payload is missing or does not match its digest. Payloads stay compressed through
    the join, and the heads of a hot digest are spread over many tasks to avoid skew.
    """
    heads = spark.read.schema(_HEADS_SCHEMA).parquet(f"{folder}/heads")
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{folder}/payloads")
    joined = join_skewed_groups(heads, payloads, ["digest"], "left").select(
        *heads.columns, "packed"
    )
    error_msg = F.concat(
        F.lit("payload is missing or damaged: sha256:"), F.lower(F.hex("digest"))
    )
    verified = F.when(_digest("payload") == F.col("digest"), F.col("payload"))
    body = F.when(F.col("holds_payload"), F.col("payload")).otherwise(F.lit(b""))
    record = F.concat("head", body, F.lit(_BLANK_LINE_BYTES))
    return (
        map_batches(joined, _decompress, f"{_HEADS_SCHEMA}, payload binary")
        .withColumn("payload", verified.otherwise(F.raise_error(error_msg)))
        .select(record.alias("record"), "head", "payload")
    )


def extract_header_field(record_col: str, name: str) -> Column:
    """Extract a WARC header field from a column of records or heads, or null if it is absent."""
    header = F.substring_index(F.col(record_col).cast("string"), _BLANK_LINE, 1)
    values = F.regexp_extract_all(header, F.lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)"))
    return F.get(values, 0)


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Export a ``record`` column as gzipped WARC files, one per partition."""
    unterminated = F.substring(
        "record", F.lit(1), F.length("record") - len(_BLANK_LINE)
    )
    lines = records.select(unterminated.cast("string"))
    lines.write.text(folder, compression="gzip", lineSep=_BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``head`` and ``payload`` of each record in gzipped WARC files (``*.gz``).

    Files are streamed, so memory scales with record size, not file size. A malformed file fails
    the job.
    """
    chunks = spark.read.text(path, lineSep=_BLANK_LINE, pathGlobFilter="*.gz")
    chunks = chunks.select("_metadata.file_path", F.col("value").cast("binary"))
    return map_batches(chunks, _split_files, "head binary, payload binary")


def _digest(payload_col: str) -> Column:
    return F.unhex(F.sha2(payload_col, 256))


def _write_payloads(content: DataFrame, folder: str) -> None:
    keyed = content.select(_digest("payload").alias("digest"), "payload")
    compressed = with_computed_columns(keyed, "payload", _compress, "packed binary")
    compressed.dropDuplicates(["digest"]).write.parquet(
        f"{folder}/payloads", compression="none"
    )


def _compress(payloads: pa.Array) -> Columns:
    return [list(map(zstandard.ZstdCompressor().compress, payloads.to_pylist()))]


def _decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Decompress the last column, slicing by output size because a payload can expand 1000x."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        frames = batch["packed"].to_pylist()
        sizes = [
            zstandard.frame_content_size(frame) if frame else 0 for frame in frames
        ]
        for start, stop in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES)
        ):
            payloads = [frame and decompress(frame) for frame in frames[start:stop]]
            yield *batch[start:stop].columns[:-1], payloads


def _head(is_response: Column, captured_at: datetime) -> Column:
    http = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    date = F.lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")
    fields = {
        "WARC-Type": F.when(is_response, "response").otherwise("revisit"),
        "WARC-Record-ID": _record_id("page_id", "url", date),
        "WARC-Date": date,
        "WARC-Target-URI": _uri("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.lower(F.hex("sha1"))),
        "WARC-Profile": F.when(~is_response, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            ~is_response, _record_id("original.page_id", "original.url", date)
        ),
        "WARC-Refers-To-Target-URI": F.when(~is_response, _uri("original.url")),
        "WARC-Refers-To-Page-ID": F.when(~is_response, F.col("original.page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http)
        + F.when(is_response, F.col("size")).otherwise(0),
    }
    return F.concat(_build_header("WARC/1.1", fields), http).cast("binary")


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(_BLANK_LINE))


def _uri(url_col: str) -> Column:
    escaped = F.replace(
        F.replace(url_col, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    return F.when(F.col(url_col) == "", "about:blank").otherwise(escaped)


def _record_id(page_id_col: str, url_col: str, date: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    md5 = F.md5(
        F.concat_ws(
            " ", F.hex("digest"), date, F.col(page_id_col).cast("string"), url_col
        )
    )
    return F.regexp_replace(
        md5, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    records, size = [], 0
    for path, file_rows in groupby(rows, key=lambda row: row[0]):
        for head, payload in _parse_records(path, (chunk for _, chunk in file_rows)):
            records.append((head, payload))
            size += len(head) + len(payload)
            if size > SLICE_BYTES:
                yield list(zip(*records))
                records, size = [], 0
    if records:
        yield list(zip(*records))


def _parse_records(path: str, chunks: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Regroup the pieces between a file's blank lines into records, by their declared lengths."""
    buffer = bytearray()
    for chunk in chunks:
        header = bytes(buffer + chunk).lstrip(b"\r\n") + _BLANK_LINE_BYTES
        if not header.strip():
            continue
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise DataQualityError(f"{path} has a malformed record header")
        length, buffer = int(length_match[1]), bytearray()
        while (
            len(buffer) < length + 1 and (next_chunk := next(chunks, None)) is not None
        ):
            buffer += next_chunk + _BLANK_LINE_BYTES
        block = bytes(buffer[:length])
        buffer = buffer[length:]
        if not buffer or buffer.strip(b"\r\n"):
            raise DataQualityError(
                f"{path} has a record that differs from its declared length"
            )
        if _HTTP_CONTENT_TYPE_PATTERN.search(header):
            http, blank_line, block = block.partition(_BLANK_LINE_BYTES)
            header += http + blank_line
        yield header, block
