"""The seven CSV report tables read by the charts, and their completion markers."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.schemas import Table
from lendscope.storage import files
from lendscope.storage.sinks import read_csv, write_csv

# The marker is stored in the table's folder, so starting an overwrite also invalidates it.
_COMPLETION_MARKER = "_receipt.json"


@dataclass(frozen=True, eq=False)
class ReportTable(Table):
    """A report with one ``measure``, keyed by ``slice_by`` (day or decile) and ``item``."""

    slice_by: str
    item: tuple[str, ...]
    measure: str
    ratio: str | None = None
    pair_label: str | None = None

    def write(self, df: DataFrame, folder: str) -> DataFrame:
        """Overwrite the table, sorted by its key, and return the written rows."""
        return write_csv(
            self.conform(df).orderBy(self.slice_by, *self.item), folder, self.name
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table from its CSV files."""
        return read_csv(spark, f"{folder}/{self.name}", self.ddl)

    def sign_off(
        self, spark: SparkSession, folder: str, metadata: Mapping[str, Any]
    ) -> None:
        """Write a completion marker containing ``metadata`` and the table's file manifest."""
        path = f"{folder}/{self.name}"
        marker = {**metadata, "files": files.list_sizes(spark, path)}
        files.create_json(spark, f"{path}/{_COMPLETION_MARKER}", marker)

    def receipt(self, spark: SparkSession, folder: str) -> Mapping[str, Any]:
        """Return the completion marker, or ``{}`` if it is missing or the table's files changed."""
        path = f"{folder}/{self.name}"
        if not files.exists(spark, f"{path}/{_COMPLETION_MARKER}"):
            return {}
        marker = files.read_json(spark, f"{path}/{_COMPLETION_MARKER}")
        return marker if marker["files"] == files.list_sizes(spark, path) else {}


def _size_table(name: str, category_col: str) -> ReportTable:
    columns = {category_col: "string", "count": "bigint", "day": "date"}
    return ReportTable(
        name, columns, slice_by="day", item=(category_col,), measure="count"
    )


def _matrix_table(name: str, slice_by: str, slice_type: str) -> ReportTable:
    pair = ("underlyingAssetFrom", "underlyingAssetTo")
    columns = {
        **dict.fromkeys((*pair, "symbolFrom", "symbolTo"), "string"),
        "debt": "double",
        slice_by: slice_type,
        "debt_ratio": "double",
        "category": "string",
    }
    return ReportTable(
        name, columns, slice_by, pair, "debt", "debt_ratio", pair_label="category"
    )


# The charts depend on these table and column names.
DEPOSIT_SIZES = _size_table("deposits_repartition_over_time", "deposit_category")
DEBT_SIZES = _size_table("debt_repartition_over_time", "debt_category")
DAILY_HEALTH = ReportTable(
    "hf_over_time",
    {"category": "string", "quantity": "bigint", "day": "date", "hf_ratio": "double"},
    slice_by="day",
    item=("category",),
    measure="quantity",
    ratio="hf_ratio",
)
DAILY_MATRIX = _matrix_table("ata_rep_over_time", "day", "date")
DECILE_HEALTH = ReportTable(
    "hf_per_decile",
    {"decile": "int", "category": "string", "hf": "bigint", "hf_ratio": "double"},
    slice_by="decile",
    item=("category",),
    measure="hf",
    ratio="hf_ratio",
)
DECILE_MATRIX = _matrix_table("ata_rep_per_decile", "decile", "int")
DECILE_ACTIVITY = ReportTable(
    "inter_per_decile",
    {"decile": "int", "category": "string", "count": "bigint", "count_ratio": "double"},
    slice_by="decile",
    item=("category",),
    measure="count",
    ratio="count_ratio",
)

# Listed in write order.
REPORT_TABLES = (
    DEPOSIT_SIZES,
    DEBT_SIZES,
    DAILY_HEALTH,
    DAILY_MATRIX,
    DECILE_HEALTH,
    DECILE_MATRIX,
    DECILE_ACTIVITY,
)


def read_all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all seven report tables and union them under a common schema."""

    def read_normalized(table: ReportTable) -> DataFrame:
        label = F.col(table.pair_label) if table.pair_label else F.lit(None)
        ratio = F.col(table.ratio) if table.ratio else F.lit(None)
        return table.read(spark, folder).select(
            F.lit(table.name).alias("report"),
            F.col(table.slice_by).cast("string").alias("slice"),
            F.concat_ws(">", *table.item).alias("item"),
            label.cast("string").alias("pair_label"),
            F.col(table.measure).cast("double").alias("measure"),
            ratio.cast("double").alias("ratio"),
        )

    return reduce(DataFrame.union, map(read_normalized, REPORT_TABLES))


def summarize_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's row count, measure total and the run that completed it."""

    def summarize_table(table: ReportTable) -> DataFrame:
        return table.read(spark, folder).agg(
            F.lit(table.name).alias("report"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(table.measure)).cast("double").alias("total"),
            F.lit(table.receipt(spark, folder).get("run"))
            .cast("int")
            .alias("written_by"),
        )

    return reduce(DataFrame.union, map(summarize_table, REPORT_TABLES))
