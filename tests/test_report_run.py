"""Test the seven-report run: hand-calculated metrics, data quality findings and recovery."""

import csv
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendscope import DataQualityError, Market, MissingColumnsError, Period
from lendscope.jobs import audits, reports
from lendscope.jobs.report_run import ReportRun
from lendscope.jobs.report_tables import REPORT_TABLES
from tests.builders import balance_row, make_df, reserve, write_market
from tests.comparison import sorted_rows
from tests.worked_example import DAY_1, DAY_2, worked_example_tables

REPORT_NAMES = [table.name for table in REPORT_TABLES]


def read_csv_rows(folder: Path) -> list[dict]:
    texts = [part.read_text(encoding="utf-8") for part in sorted(folder.glob("*.csv"))]
    return [row for text in texts for row in csv.DictReader(text.splitlines())]


def data_files(folder: Path) -> dict[str, list[str]]:
    return {
        name: sorted(part.name for part in (folder / name).glob("*.csv"))
        for name in REPORT_NAMES
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("worked"), **worked_example_tables())


@pytest.fixture(scope="module")
def finished(spark, data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("reports")
    rows = reports.run_reports(
        spark, data_dir, str(folder), DAY_1, DAY_2, strict=True
    ).collect()
    return folder, rows


@pytest.fixture(scope="module")
def figures(finished):
    def get_metrics(report: str, slice_key: object, column: str = "measure") -> dict:
        rows = [
            row
            for row in finished[1]
            if (row.report, row.slice) == (report, str(slice_key))
        ]
        return {row.item: row[column] for row in rows}

    return get_metrics


@pytest.mark.parametrize("day", [DAY_1, DAY_2])
def test_size_reports_count_depositors_only(figures, day):
    assert figures("deposits_repartition_over_time", day) == {
        "between 1000 and 10000": 3,
        "between 10000 and 100000": 1,
    }
    assert figures("debt_repartition_over_time", day) == {
        "less than 1000": 2,
        "between 1000 and 10000": 2,
    }


def test_health_report_returns_percentages(figures):
    assert figures("hf_over_time", DAY_1, "ratio") == {
        "[1, 1.25[": 50,
        "[1.50, 2.00[": 25,
        "[100, +inf[": 25,
    }
    bands = ["[0, 1[", "[1, 1.25[", "[1.25, 1.50[", "[100, +inf["]
    assert figures("hf_over_time", DAY_2) == dict.fromkeys(bands, 1)


@pytest.mark.parametrize(
    "day, debts",
    [(DAY_1, (500, 3600, 500, 2100)), (DAY_2, (166.67, 3266.67, 333.33, 2433.33))],
)
def test_matrix_is_dense_and_maps_collateral_to_debt(figures, day, debts):
    zero_pairs = dict.fromkeys(["A>C", "B>C", "C>A", "C>B", "C>C"], 0)
    expected = {
        **zero_pairs,
        **dict(zip(["A>A", "A>B", "B>A", "B>B"], debts, strict=True)),
    }
    assert figures("ata_rep_over_time", day) == pytest.approx(expected, abs=0.01)
    labels = figures("ata_rep_over_time", day, "pair_label")
    assert (labels["A>B"], labels["A>C"]) == ("AAA=>BBB", None)


def test_health_and_activity_deciles_rank_accounts(figures):
    def get_nonempty_deciles(report):
        return {n: list(figures(report, n)) for n in range(1, 11) if figures(report, n)}

    assert get_nonempty_deciles("hf_per_decile") == {
        1: ["[1, 1.25["],
        4: ["[0, 1["],
        7: ["[1.25, 1.50["],
        10: ["[100, +inf["],
    }
    assert get_nonempty_deciles("inter_per_decile") == {
        1: ["< 1/month"],
        4: ["1/month to 1/week"],
        7: ["< 1/month"],
        10: ["1/week to 1/day"],
    }


def test_matrix_deciles_rank_balance_rows(figures):
    totals = [
        sum(figures("ata_rep_per_decile", decile).values()) for decile in range(1, 11)
    ]
    assert totals == pytest.approx([900, 0, 0, 0, 2600, 0, 0, 0, 2500, 0])
    assert figures("ata_rep_per_decile", 9)["A>B"] == pytest.approx(666.67, abs=0.01)
    assert list(figures("ata_rep_per_decile", 2, "ratio").values()) == [None] * 9


def test_events_are_attributed_to_position_owner_not_sender(spark, data_dir):
    counts = reports.interaction_counts(spark, data_dir, DAY_2, DAY_2)
    assert sorted_rows(counts) == [("u1", 6), ("u2", 5), ("u3", 27), ("u9", 1)]
    assert reports.interaction_counts(spark, data_dir, stop=DAY_1).isEmpty()


def test_activity_report_accepts_precomputed_counts(spark, data_dir):
    counts = make_df(spark, [("u5", 915)], user_address="string", count="bigint")
    report = reports.activity_by_decile(spark, data_dir, day=DAY_2, counts=counts)
    assert sorted_rows(report)[0] == (1, "> 5/day", 1, 1.0)


@pytest.mark.parametrize("table", REPORT_TABLES, ids=REPORT_NAMES)
def test_files_have_a_header_and_are_sorted_by_key(finished, table):
    rows = read_csv_rows(finished[0] / table.name)
    assert list(rows[0]) == list(table.columns)
    keys = [
        (row[table.slice_by].zfill(2), *(row[name] for name in table.item))
        for row in rows
    ]
    assert keys == sorted(keys)


def test_daily_mode_history_begins_at_period_start(spark, data_dir):
    """Excluding day 1 leaves only u1's stale record, which puts u1 in e-mode."""
    report = reports.health_distribution(spark, data_dir, start=DAY_2, stop=DAY_2)
    assert ("[1, 1.25[", 2) in sorted_rows(report, "category", "quantity")


def run_until_symbols_fail(spark, data_dir: str, folder: Path) -> None:
    """Inject a symbol read error so the run fails at the fourth table, the first to use symbols."""
    valid_market = Market.from_folder(spark, data_dir)

    def open_table(table):
        return valid_market.open_table(table).withColumn(
            "symbol", F.raise_error("lost").cast("string")
        )

    market = Market(lambda table: table.conform(open_table(table)))
    with pytest.raises(Exception, match="lost"):
        ReportRun(spark, market, Period(DAY_1, DAY_2), str(folder), data_dir).write(
            REPORT_TABLES
        )


def test_failed_run_resumes_without_rewriting_completed_tables(
    spark, data_dir, finished, tmp_path
):
    args = (spark, data_dir, str(tmp_path), DAY_1, DAY_2)
    run_until_symbols_fail(spark, data_dir, tmp_path)
    after_failure = data_files(tmp_path)

    summary = {row.report: row for row in reports.resume_reports(*args).collect()}
    after_resume = data_files(tmp_path)
    assert [summary[name].written_by for name in REPORT_NAMES] == [1, 1, 1, 2, 2, 2, 2]
    assert all(after_resume[name] == after_failure[name] for name in REPORT_NAMES[:3])
    assert all(
        read_csv_rows(tmp_path / name) == read_csv_rows(finished[0] / name)
        for name in REPORT_NAMES
    )
    assert summary["ata_rep_over_time"][1:3] == (18, pytest.approx(12900))

    reports.resume_reports(*args)
    assert data_files(tmp_path) == after_resume


def test_failed_rerun_invalidates_tables_it_did_not_rewrite(
    spark, data_dir, finished, tmp_path
):
    folder = shutil.copytree(finished[0], tmp_path / "copy")
    run_until_symbols_fail(spark, data_dir, folder)
    market = Market.from_folder(spark, data_dir)
    next_run = ReportRun(spark, market, Period(DAY_1, DAY_2), str(folder), data_dir)
    assert [table.name for table in next_run.unfinished()] == REPORT_NAMES[3:]


def test_resume_rewrites_corrupted_table(spark, data_dir, finished, tmp_path):
    folder = shutil.copytree(finished[0], tmp_path / "copy")
    next((folder / "hf_over_time").glob("*.csv")).write_text("category\n")
    summary = reports.resume_reports(spark, data_dir, str(folder), DAY_1, DAY_2)
    assert sorted_rows(summary.filter("written_by = 2"), "report", "row_count") == [
        ("hf_over_time", 7)
    ]


def test_resume_with_different_parameters_rewrites_all_tables(
    spark, data_dir, finished, tmp_path
):
    folder = shutil.copytree(finished[0], tmp_path / "copy")
    summary = reports.resume_reports(spark, data_dir, str(folder), DAY_1, DAY_1)
    assert sorted_rows(summary, "written_by") == [(2,)] * 7
    assert {row["day"] for row in read_csv_rows(folder / "hf_over_time")} == {
        str(DAY_1)
    }


def test_rejects_start_date_after_stop_date(spark, data_dir):
    with pytest.raises(ValueError, match="is after stop"):
        reports.run_reports(spark, data_dir, start=DAY_2, stop=DAY_1)


def test_missing_column_fails_before_writing_output(spark, tmp_path):
    data_dir = write_market(tmp_path / "in", **worked_example_tables())
    part_file = tmp_path / "in/actions.parquet/part-0.parquet"
    pq.write_table(pq.read_table(part_file).drop_columns("on_behalf_of"), part_file)
    with pytest.raises(
        MissingColumnsError, match="actions lacks the columns on_behalf_of"
    ):
        reports.run_reports(spark, data_dir, str(tmp_path / "out"), DAY_1, DAY_2)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("job", [reports.run_reports, audits.quarantine_balances])
def test_duplicate_reserve_error_identifies_asset_and_day(spark, tmp_path, job):
    tables = worked_example_tables()
    tables["reserves"].append(reserve(DAY_2, "B"))
    with pytest.raises(DataQualityError, match="asset B has 2 reserves on 2024-01-02"):
        job(spark, write_market(tmp_path, **tables))


class TestFindings:
    """Asset X has no reserve, so its threshold is null for u1 (in mode 0) but not for u5."""

    @pytest.fixture(scope="class")
    @staticmethod
    def faulty(tmp_path_factory):
        tables = worked_example_tables()
        tables["balances"] += [
            balance_row(DAY_2, account, "X", 5) for account in ("u1", "u1", "u5")
        ]
        tables["balances"].append(balance_row(DAY_1, "u3", "B", "NaN"))
        return write_market(tmp_path_factory.mktemp("faulty"), **tables)

    def test_findings_are_written_without_failing_the_run(
        self, spark, faulty, tmp_path, caplog
    ):
        reports.run_reports(spark, faulty, str(tmp_path), date(2023, 12, 30), DAY_2)
        findings = {
            folder.name: [tuple(row.values()) for row in read_csv_rows(folder)]
            for folder in (tmp_path / "findings").iterdir()
        }
        assert findings == {
            "null_thresholds": [("2024-01-02", "X", "2")],
            "unvalued_rows": [
                ("2024-01-01", "B", "bad_amount", "1"),
                ("2024-01-02", "X", "no_reserve", "3"),
            ],
            "missing_days": [
                ("balances", "2023-12-30", "2023-12-31", "2", "2023-Dec-30")
            ],
        }
        assert all(name in caplog.text for name in findings)
        assert all(data_files(tmp_path).values())

    @pytest.mark.parametrize(
        "job, options",
        [
            (reports.run_reports, {"start": DAY_1, "stop": DAY_2}),
            (reports.health_distribution, {}),
            (reports.health_by_decile, {"day": DAY_2}),
            (audits.check_thresholds, {}),
        ],
    )
    def test_strict_mode_fails_on_null_threshold(
        self, spark, faulty, tmp_path, job, options
    ):
        with pytest.raises(
            DataQualityError, match="day 2024-01-02, underlying_asset X"
        ):
            job(spark, faulty, str(tmp_path), strict=True, **options)
        assert not any(data_files(tmp_path).values())

    def test_strict_mode_fails_on_unvalued_row(self, spark, faulty):
        with pytest.raises(
            DataQualityError, match="underlying_asset B, reason bad_amount"
        ):
            reports.run_reports(spark, faulty, start=DAY_1, stop=DAY_1, strict=True)
