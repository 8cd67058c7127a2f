"""Test each job against its DuckDB reference query on realistic, edge-case and empty tables."""

import re
from pathlib import Path

import pytest

from lendscope.cli import discover_jobs
from lendscope.expected_sql import jobs_with_expected_sql, expected_sql
from tests.ahead import start_scenarios
from tests.comparison import assert_same_rows, run_sql

JOBS = discover_jobs()
EXACT_JOBS = [name for name in JOBS if name in jobs_with_expected_sql()]
OTHER_JOBS = [name for name in JOBS if name not in EXACT_JOBS]


@pytest.fixture(scope="module", params=["tiny_data", "odd_data", "no_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    yield from start_scenarios(
        request, "job", lambda name: JOBS[name](spark, data_dir).toArrow()
    )


def test_all_expected_sql_maps_to_a_job():
    assert sorted(EXACT_JOBS) == sorted(jobs_with_expected_sql())


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_expected_sql(results, data_dir, job):
    assert_same_rows(results[job].result(), run_sql(expected_sql(job), data_dir))


@pytest.mark.parametrize("job", OTHER_JOBS)
def test_job_without_expected_sql_has_no_nulls_in_required_columns(results, job):
    table = results[job].result()
    nullable_cols = {"pair_label", "ratio", "old_measure", "new_measure"}
    assert (
        not table.to_pandas()
        .drop(columns=nullable_cols, errors="ignore")
        .isna()
        .any(axis=None)
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_its_documented_columns(results, job):
    docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    columns_text = (
        docs.partition(f"### {job}\n")[2].partition("**Columns:**")[2].partition("#")[0]
    )
    assert results[job].result().column_names == re.findall(r"\w+", columns_text)
