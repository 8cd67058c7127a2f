"""Reference DuckDB queries for the expected output of jobs run with default parameters.

They favour clarity over scale and share no code with the jobs, so tests and analysts can
cross-check the two. Each query is named after its job and stored in the adjacent ``sql`` directory.
It may use the views in ``jobs/sql/shared_views.sql`` and inline another query with ``{{name}}``.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_SHARED_VIEWS = "shared_views"


def jobs_with_expected_sql() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return [name for name in _SQL_FILES if name != _SHARED_VIEWS]


def expected_sql(job_name: str) -> str:
    """Build a self-contained reference query. The input tables must be registered by name."""
    query = re.sub(
        r"\{\{(\w+)\}\}", lambda m: f"({expected_sql(m[1])})", _read_sql(job_name)
    )
    return with_shared_views(query)


def with_shared_views(query: str) -> str:
    """Prepend the shared view definitions to a query."""
    return f"{_read_sql(_SHARED_VIEWS)}SELECT * FROM (\n{query})"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
