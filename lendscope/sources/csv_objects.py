"""Parse the daily CSV objects into typed records, resolving columns from each file's header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.csv_text import (
    csv_fields,
    csv_header,
    csv_lines,
    csv_value,
    has_csv_line,
)
from lendscope.functions.dates import folder_date
from lendscope.functions.numbers import to_integer, to_whole_number
from lendscope.schemas import EMODES
from lendscope.sources.bodies import Bodies, ParseResult


def parse_emode_files(objects: Bodies) -> ParseResult:
    """Parse e-mode lines, rejecting those without an integer block as they cannot be ordered."""
    column_names = ("active_user_address", "snapshot_block", "emode")
    bad_block_reason = F.when(F.col("snapshot_block").isNull(), "bad_block")
    lines = (
        _read_by_header(objects, column_names)
        .withColumn("snapshot_block", to_integer("snapshot_block", "bigint"))
        .withColumn("emode", to_whole_number("emode"))
        .withColumn("reason", F.coalesce("reason", bad_block_reason))
    )
    return ParseResult(
        _extract_data_lines(objects, lines, column_names),
        ["object_key", *EMODES.columns],
        ["object_key", "file_day", "line_no", "part", "text"],
    )


def parse_symbol_files(objects: Bodies) -> ParseResult:
    """Parse one record per line that has an asset. Empty symbols become null."""
    column_names = ("underlyingAsset", "symbol")
    rows = (
        _extract_data_lines(
            objects, _read_by_header(objects, column_names), column_names
        )
        .withColumnRenamed("underlyingAsset", "underlying_asset")
        .dropna("all", subset=["underlying_asset", "reason"])
    )
    return ParseResult(
        rows, ["underlying_asset", "symbol", "file_day"], ["object_key", "part", "text"]
    )


def _read_by_header(objects: Bodies, column_names: Sequence[str]) -> DataFrame:
    """Read the given columns as strings. A rejected file yields one ``refusal`` row per chunk."""
    body = F.col("body")
    chunk = F.col("piece")
    is_readable = F.col("refusal").isNull()
    # A byte order mark is skipped only at the very start, so later chunks must not begin with one.
    text = F.when(chunk["start"] == 0, body).otherwise(F.concat(F.lit("\n"), body))
    header_positions = F.array(
        *(F.array_position(csv_header(text), name) for name in column_names)
    )
    rejection_reason = (
        F.when(F.col("file_day").isNull(), "no_date")
        .when(body.isNull() | (body == ""), "empty_file")
        .when(
            F.col("positions").isNull() | F.array_contains("positions", 0),
            "missing_column",
        )
    )
    # Split lines into fields before exploding, or each downstream filter would repeat the split.
    split_lines = F.transform(
        F.when(chunk["is_oversized"], F.array(body)).otherwise(csv_lines(text)),
        lambda line: F.struct(line.alias("text"), csv_fields(line).alias("fields")),
    )
    field_values = {
        name: csv_value(F.get("line.fields", F.col("positions")[index].cast("int") - 1))
        for index, name in enumerate(column_names)
    }
    return (
        objects.with_first("positions", F.when(has_csv_line(text), header_positions))
        .withColumn("file_day", folder_date("object_key"))
        .withColumn("refusal", rejection_reason)
        .withColumn("lines", F.when(is_readable, split_lines))
        .withColumn("body", F.when(~is_readable, body))
        .select("*", F.posexplode_outer("lines").alias("place", "line"))
        .withColumns(
            {**field_values, "reason": F.when(chunk["is_oversized"], "oversized_line")}
        )
    )


def _extract_data_lines(
    objects: Bodies, lines: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Return data lines, numbered from 1, and rejected files. Rejected rows keep their raw text."""
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line.text"))
    output_columns = ["file_day", "text", "reason", *column_names]
    return (
        objects.settle(lines.withColumn("text", rejected_text), output_columns)
        .filter(F.col("refusal").isNotNull() | (F.col("place") > 0))
        .withColumnRenamed("place", "line_no")
        .withColumn("file_day", F.coalesce("file_day", folder_date("object_key")))
        .withColumn("reason", F.coalesce("refusal", "reason"))
        .withColumn("text", F.coalesce("body", "text"))
    )
