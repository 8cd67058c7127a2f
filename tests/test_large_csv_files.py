"""Test that CSV files produce the same valid and rejected records regardless of chunking.

The files are synthetic, and most are deliberately malformed.
"""

import bz2
import gzip
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from lendscope.jobs import ingestion
from lendscope.schemas import EMODE_FILES, SYMBOL_FILES
from lendscope.sources import bodies
from lendscope.sources.boundaries import CSV
from lendscope.sources.csv_objects import parse_emode_files, parse_symbol_files
from lendscope.sources.ranges import FileRanges, scan_ranges
from lendscope.sources.raw import read_bodies
from tests.builders import write_market
from tests.comparison import assert_same_rows, sorted_rows
from tests.saved_feeds import DAY_FOLDER, save_feed, configure_feed, splits_of

_HEADER = "active_user_address,snapshot_block,emode"
_HEADERS = [
    _HEADER,
    _HEADER,
    f"\ufeff{_HEADER},note",
    '\r\n\n"active_user_address","snapshot_block","emode","two\nlines"',
    f"\n\ufeff{_HEADER}",
    "active_user_address,emode",
]
_ADDRESSES = [
    *["0xAb", "é😀", "", "\uffff", "\ufeffu"],
    *['0x"bad', '"a\nb"', '"a""\r\n""b,"', '"open', '""', '"x"y"'],
]


def _edge_case_csv(seed):
    rng = Random(seed)
    blocks = rng.choices([*range(10), "soon", '"7"'], k=rng.randint(0, 12))
    lines = [f"{rng.choice(_ADDRESSES)},{block},1" for block in blocks]
    lines += ["".join(rng.choices('""",,\n\r5', k=8)) for _ in range(rng.randint(0, 2))]
    rng.shuffle(lines)
    line_endings = ["\n", "\n", "\r\n", "\n\n", "\r"]
    text = "".join(
        line + rng.choice(line_endings) for line in [rng.choice(_HEADERS), *lines]
    )
    return text.rstrip("\r\n") if seed % 3 == 0 else text


def _reference_split_csv(text):
    """Return the raw fields of each non-blank CSV record, scanning one character at a time."""
    records, fields, start, offset = [], [], 0, 0
    text = text.removeprefix("\ufeff") + "\n"
    while offset < len(text):
        if offset == start and text[offset] == '"':
            quoted_length = text[offset + 1 :].replace('""', "__").find('"')
            offset += quoted_length + 2
        elif text[offset] in ",\r\n":
            fields.append(text[start:offset])
            if text[offset] != ",":
                records = records + [fields] * (fields != [""])
                fields = []
            start = offset = offset + 1
        else:
            offset += 1
    return records


def _unquote(field):
    is_quoted = field.startswith('"') and field.endswith('"')
    return (
        None
        if field in ("", '""')
        else field[1:-1].replace('""', '"') if is_quoted else field
    )


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    """Return edge-case CSV texts, their data directory, and the result of parsing them unchunked."""
    texts = {f"{DAY_FOLDER}/{seed}.csv": _edge_case_csv(seed) for seed in range(250)}
    texts |= {
        "undated.csv": _edge_case_csv(1),
        f"{DAY_FOLDER}/blank.csv": "\ufeff\n\r\n",
    }
    table_dir = write_market(
        tmp_path_factory.mktemp("table"), emode_files=list(texts.items())
    )
    unchunked = parse_emode_files(read_bodies(spark, table_dir, EMODE_FILES))
    return (
        texts,
        save_feed(tmp_path_factory.mktemp("files"), "emode_files", texts),
        unchunked,
    )


def test_unchunked_parse_matches_reference_parser(awkward):
    texts, _, unchunked = awkward
    expected = []
    for key, text in texts.items():
        header, *lines = [
            [*map(_unquote, line), None] for line in _reference_split_csv(text)
        ] or [[]]
        if key.startswith(DAY_FOLDER) and header[:3] == _HEADER.split(","):
            valid_lines = (
                line for line in lines if re.fullmatch("[0-9]+", line[1] or "")
            )
            expected += [(key, line[0] or "", int(line[1])) for line in valid_lines]
    actual_df = unchunked.records.fillna("", "active_user_address")
    assert sorted_rows(
        actual_df, "object_key", "active_user_address", "snapshot_block"
    ) == sorted(expected)
    assert len(expected) > 500


@pytest.mark.parametrize("piece_bytes", [1, 23, 90, 10**6])
def test_valid_and_rejected_records_are_independent_of_chunk_size(
    spark, awkward, piece_bytes
):
    _, data_dir, unchunked = awkward
    configure_feed(data_dir, "emode_files", piece_bytes=piece_bytes)
    chunked = parse_emode_files(read_bodies(spark, data_dir, EMODE_FILES))
    assert_same_rows(chunked.records, unchunked.records)
    assert_same_rows(chunked.rejected, unchunked.rejected)


def test_large_file_is_split_across_many_partitions(spark, tmp_path):
    addresses = [
        '0x"bad',
        '"a\nb"',
        "\uffff",
        '"' + "long\n" * 3000 + '"',
        *map(str, range(996)),
    ]
    records = (f"{addresses[n % 1000]},{n},1" for n in range(20_000))
    text = "\r\n".join([f"\ufeff{_HEADER}", *records])
    data_dir = save_feed(
        tmp_path / "in", "emode_files", {f"{DAY_FOLDER}/day.csv": text}
    )
    configure_feed(data_dir, "emode_files", piece_bytes=10_000)
    with splits_of(spark, 40_000):
        lines_df = spark.read.text(
            f"{data_dir}/emode_files/{DAY_FOLDER}", lineSep=CSV.separator
        )
        scanned_df = scan_ranges(lines_df, CSV, 10_000)
        assert scanned_df.select(F.spark_partition_id()).distinct().count() > 10
        ranges = FileRanges.store(scanned_df, CSV)
        records = ingestion.ingest_emode_files(spark, data_dir, str(tmp_path))
    chunks = sorted_rows(
        ranges.inner_pieces().union(ranges.straddling_pieces(10**6)), "piece", "body"
    )
    assert "".join(body for _, body in chunks) == text
    assert max(len(body) for _, body in chunks) < 16_000
    assert sorted_rows(records, "snapshot_block", "active_user_address") == [
        (n, _unquote(addresses[n % 1000])) for n in range(20_000)
    ]


def test_unclosed_quote_does_not_affect_other_lines(spark, tmp_path):
    text = "\n".join([_HEADER, '"open,0,1', *(f'"",{n},1' for n in range(1, 2000))])
    data_dir = save_feed(tmp_path, "emode_files", {f"{DAY_FOLDER}/day.csv": text})
    configure_feed(data_dir, "emode_files", piece_bytes=500)
    files = read_bodies(spark, data_dir, EMODE_FILES)
    assert files.pieces.agg(F.max(F.length("body"))).first()[0] <= 500
    actual = sorted_rows(
        parse_emode_files(files).records, "snapshot_block", "active_user_address"
    )
    assert actual == [(0, '"open'), *((n, None) for n in range(1, 2000))]


@pytest.mark.parametrize("piece_bytes", [1, 200])
def test_rejects_oversized_record_without_reassembling_it(spark, tmp_path, piece_bytes):
    text = "\n".join(
        [_HEADER, "a,1,1", '"stray,2,1', *["b,3,1"] * 500, 'c",4,1', "d,5,1"]
    )
    data_dir = save_feed(tmp_path, "emode_files", {f"{DAY_FOLDER}/day.csv": text})
    configure_feed(
        data_dir, "emode_files", piece_bytes=piece_bytes, max_record_chars=200
    )
    parsed = parse_emode_files(read_bodies(spark, data_dir, EMODE_FILES))
    assert sorted_rows(parsed.records, "active_user_address") == [("a",), ("d",)]
    rejected_rows = sorted_rows(parsed.rejected, "line_no", "reason", "text")
    assert rejected_rows == [(2, "oversized_line", '"stray,2,1')]


@pytest.mark.parametrize("piece_bytes", [30, 10**6])
def test_rejected_file_is_fully_preserved_in_fixed_size_parts(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(bodies, "PART_CHARS", 100)
    text = "\n".join(["emode", *(f"é😀{n}" for n in range(150))])
    data_dir = save_feed(tmp_path, "emode_files", {f"{DAY_FOLDER}/day.csv": text})
    configure_feed(data_dir, "emode_files", piece_bytes=piece_bytes)
    rejected_df = parse_emode_files(read_bodies(spark, data_dir, EMODE_FILES)).rejected
    assert sorted_rows(rejected_df, "part", "text", "reason") == [
        (part, text[part * 100 :][:100], "missing_column")
        for part in range(len(text) // 100 + 1)
    ]


def test_reads_compressed_files_and_invalid_utf8(spark, tmp_path):
    content = b"\n".join([b"symbol,underlyingAsset", b'"A\nB",a', b"\xff,b", b""])
    compressed = {
        "y.csv.gz": gzip.compress(content),
        "z.csv.bz2": bz2.compress(content),
    }
    data_dir = save_feed(
        tmp_path, f"symbol_files/{DAY_FOLDER}", {"x.csv": content, **compressed}
    )
    configure_feed(data_dir, "symbol_files", pattern="*.csv*", piece_bytes=1)
    records_df = parse_symbol_files(read_bodies(spark, data_dir, SYMBOL_FILES)).records
    assert sorted_rows(records_df, "symbol") == [("A\nB",)] * 3 + [("\ufffd",)] * 3


def test_empty_file_produces_no_rows(spark, tmp_path):
    data_dir = save_feed(tmp_path, "emode_files", {f"{DAY_FOLDER}/empty.csv": ""})
    assert parse_emode_files(read_bodies(spark, data_dir, EMODE_FILES)).rows.isEmpty()


def test_rejects_chunk_size_above_max_record_size(spark, tmp_path):
    configure_feed(tmp_path, "emode_files", piece_bytes=11, max_record_chars=10)
    with pytest.raises(ValueError, match="piece_bytes"):
        read_bodies(spark, str(tmp_path), EMODE_FILES)
