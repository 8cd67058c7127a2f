"""Fault injection that fails a job after its rows are written but before they are committed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from lendscope.storage import files


@contextmanager
def commit_faults() -> Iterator[Callable]:
    """Yield a function that makes a given table commit fail once and expects that error."""
    pending_faults = set()
    original_append = files.append_to_log

    def append_or_fail(spark, folder, number, entry):
        if (folder, number) in pending_faults:
            pending_faults.remove((folder, number))
            raise OSError("stopped on purpose")
        original_append(spark, folder, number, entry)

    def fail_before_commit(table_path: Path, commit_number: int):
        pending_faults.add((str(table_path / "_commits"), commit_number))
        return pytest.raises(Exception, match="stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "append_to_log", append_or_fail)
        yield fail_before_commit
