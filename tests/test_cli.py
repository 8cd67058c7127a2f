"""Test the command-line interface."""

from datetime import date

import pytest

from lendscope import cli
from tests.builders import balance_row, write_market
from tests.comparison import sorted_rows
from tests.worked_example import DAY_1, worked_example_tables


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_options_are_derived_from_job_parameters():
    parser = cli.build_parser()
    argv = [
        "price_shock_exposure",
        "in",
        "--day",
        "2025-02-01",
        "--shocks-pct",
        "-20",
        "5",
    ]
    options = parser.parse_args(argv)
    assert (options.day, options.shocks_pct) == (date(2025, 2, 1), [-20, 5])
    assert all(name in parser.format_help() for name in cli.discover_jobs())


def test_prints_or_saves_result(spark, run, tmp_path, capsys):
    data_dir = write_market(tmp_path, **worked_example_tables())
    command = ("interaction_counts", data_dir, "--stop", "2024-02-01")
    run(*command)
    assert "u3" in capsys.readouterr().out
    run(*command, "--save", tmp_path / "counts")
    assert ("u3", 27) in sorted_rows(spark.read.parquet(str(tmp_path / "counts")))


def test_failed_check_exits_with_error_message(run, tmp_path):
    tables = worked_example_tables()
    tables["balances"].append(balance_row(DAY_1, "u1", "X"))
    with pytest.raises(
        SystemExit, match="check_thresholds stopped: .* underlying_asset X"
    ):
        run("check_thresholds", write_market(tmp_path, **tables), "--strict")
