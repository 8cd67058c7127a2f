"""Test splitting CSV files on either supported line ending, using synthetic files."""

import pytest
from pyspark.sql import functions as F

from lendscope.schemas import EMODE_FILES
from lendscope.sources.csv_objects import parse_emode_files
from lendscope.sources.raw import read_bodies
from tests.comparison import sorted_rows
from tests.saved_feeds import DAY_FOLDER, save_feed, configure_feed, splits_of


@pytest.mark.parametrize("ending", ["\r", "\r\n"], ids=["CR", "CRLF"])
def test_splits_files_on_carriage_returns(spark, tmp_path, ending):
    records = [(block, ["a\rb", "c\n\r", "d"][block % 3]) for block in range(3000)]
    lines = [f'{block},"{address}",1' for block, address in records]
    text = ending.join(["snapshot_block,active_user_address,emode", *lines])
    data_dir = save_feed(tmp_path, "emode_files", {f"{DAY_FOLDER}/modes.csv": text})
    configure_feed(data_dir, "emode_files", piece_bytes=500, line_end="\r")
    with splits_of(spark, 5000):
        files = read_bodies(spark, data_dir, EMODE_FILES)
        (max_chunk_length,) = files.pieces.agg(F.max(F.length("body"))).first()
        parsed = parse_emode_files(files)
    assert (
        sorted_rows(parsed.records, "snapshot_block", "active_user_address") == records
    )
    assert max_chunk_length <= 500 and parsed.rejected.isEmpty()


def test_rejects_unsupported_line_ending(spark, tmp_path):
    data_dir = save_feed(tmp_path, "emode_files", {f"{DAY_FOLDER}/modes.csv": "emode"})
    configure_feed(data_dir, "emode_files", line_end=";")
    with pytest.raises(ValueError, match="line_end"):
        read_bodies(spark, data_dir, EMODE_FILES)
