"""Test sinks, stored tables and the shared workspace."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lendscope.operators.versions import latest
from lendscope.schemas import Table
from lendscope.storage import sinks, workspace
from lendscope.storage.stored_tables import DailyTable, KeyedTable
from tests.builders import make_df
from tests.comparison import sorted_rows

NOTES = Table("notes", {"day": "date", "text": "string"})


def notes(spark, *rows):
    return make_df(spark, [(january(day), text) for day, text in rows], **NOTES.columns)


def january(day):
    return date(2025, 1, day)


def concat_texts(df):
    return "".join(text for (text,) in sorted_rows(df, "text"))


def test_csv_round_trip_preserves_special_characters_and_double_precision(
    spark, tmp_path
):
    labels = [
        None,
        "",
        " pad ",
        "[0, 1[",
        'say "hi"',
        "two\nlines",
        "back\\slash",
        "HALV€",
        "#1",
    ]
    rows = [(number, label, 1e-300 / 3**number) for number, label in enumerate(labels)]
    source = make_df(
        spark, [*rows, (99, None, None)], number="int", label="string", ratio="double"
    )
    source = source.select("label", "ratio", "number")
    assert sorted_rows(sinks.write_csv(source, str(tmp_path), "report")) == sorted_rows(
        source
    )


def test_overwrite_replaces_only_target_table(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("not ours")
    sinks.write_parquet(notes(spark, (1, "a"), (2, "b")), str(tmp_path), "notes", "day")
    assert (
        concat_texts(
            sinks.write_parquet(notes(spark, (3, "c")), str(tmp_path), "notes", "day")
        )
        == "c"
    )
    assert [path.name for path in tmp_path.glob("notes/day=*")] == ["day=2025-01-03"]
    assert (tmp_path / "keep.txt").exists()


def open_keyed(spark, folder: Path) -> KeyedTable:
    """Open a table that deduplicates by day, keeping the maximum text value."""
    deduplicate = partial(latest, keys=["day"], order=["text"])
    return KeyedTable(spark, str(folder), NOTES, deduplicate, max_folders=2)


def test_upserts_are_merged_on_read_and_periodically_compacted(spark, tmp_path):
    table = open_keyed(spark, tmp_path)
    assert not table.exists and table.read().isEmpty()
    table.upsert(notes(spark, (1, "a"), (1, "b"), (2, "x")))
    table.upsert(notes(spark, (1, "c"), (2, "w")))
    assert (concat_texts(table.read()), table.superseded_folders()) == ("cx", [])
    table.upsert(notes(spark, (3, "z")))
    assert (concat_texts(table.read()), len(table.superseded_folders())) == ("cxz", 2)


def test_failed_upsert_leaves_rows_and_progress_unchanged(spark, tmp_path):
    open_keyed(spark, tmp_path).upsert(notes(spark, (1, "a")), step=1)
    failing_df = notes(spark, (2, "b")).withColumn("text", F.raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        open_keyed(spark, tmp_path).upsert(failing_df, step=2)
    reopened = open_keyed(spark, tmp_path)
    assert (concat_texts(reopened.read()), reopened.progress) == ("a", {"step": 1})


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first = open_keyed(spark, tmp_path)
    second = open_keyed(spark, tmp_path)
    first.upsert(notes(spark, (1, "a")))
    with pytest.raises(FileExistsError):
        second.upsert(notes(spark, (1, "b")))


@pytest.mark.parametrize("days_per_folder", [1, 7])
def test_daily_table_appends_overwrites_and_deletes_days(
    spark, tmp_path, days_per_folder
):
    def open_table():
        return DailyTable(spark, str(tmp_path), NOTES, days_per_folder=days_per_folder)

    open_table().append(notes(spark, (2, "a"), (3, "b"), (4, "c"), (20, "d")))
    open_table().append(notes(spark, (3, "e")))
    assert open_table().last_written_days == {january(3)}
    assert concat_texts(open_table().read([january(3), january(9)])) == "be"
    unaffected_files = open_table().read([january(20)]).inputFiles()

    open_table().replace_days([january(3), january(4)], notes(spark, (3, "f")))
    assert concat_texts(open_table().read()) == "adf"
    assert open_table().days == {january(2), january(3), january(20)}
    assert open_table().read([january(20)]).inputFiles() == unaffected_files
    assert len(unaffected_files) == 1

    live_files = {Path(path).name for path in open_table().read().inputFiles()}
    unused = {
        str(path.parent)
        for path in tmp_path.rglob("*.parquet")
        if path.name not in live_files
    }
    superseded = tuple(open_table().superseded_folders())
    assert len(superseded) == len(unused) and all(
        path.startswith(superseded) for path in unused
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (path,) = workspace.materialize(notes(spark, (1, "a"))).inputFiles()
    assert Path(spark.conf.get("spark.checkpoint.dir")).as_uri() in path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
