"""JSON parsing yields the same accepted and rejected rows for any chunk size.

The pages are synthetic, and half are deliberately corrupted.
"""

import gzip
import json
from random import Random

import pytest
from pyspark.sql import functions as F

from lendscope.jobs import ingestion
from lendscope.schemas import BALANCE_RESPONSES, EVENT_RESPONSES
from lendscope.sources import bodies
from lendscope.sources.raw import read_bodies
from lendscope.sources.responses import parse_balance_responses, parse_event_responses
from tests.comparison import sorted_rows
from tests.saved_feeds import save_feed, configure_feed, splits_of

# Per feed: partition directory, parser, and a mapping of two JSON fields to output columns.
_FEEDS = {
    BALANCE_RESPONSES: (
        "date=2025-Mar-02",
        parse_balance_responses,
        {
            "user_address": "user_address",
            "scaledATokenBalance": "scaled_atoken_balance",
        },
    ),
    EVENT_RESPONSES: (
        "event=supply/date=2025-Mar-02",
        parse_event_responses,
        {"user": "user_address", "amount": "amount"},
    ),
}
_ADDRESSES = [
    "0xAb",
    "é😀",
    "},{",
    '"},{"',
    "\\",
    '\\"}',
    "]",
    "[{",
    "a,b\n}",
    "\uffff",
]
_EXTRAS = [None, {}, {"a": {"b": 1}, "c": [{}, {}]}, [[{"x": "}"}, {}], 1], "}"]

parametrize_feeds = pytest.mark.parametrize("feed", _FEEDS, ids=lambda feed: feed.name)


def _page(rng, fields, n_records):
    records = [
        dict(zip(fields, [rng.choice(_ADDRESSES), rng.getrandbits(200)]))
        | {"extra": rng.choice(_EXTRAS)}
        for _ in range(n_records)
    ]
    format_options = rng.choice([{}, {"indent": 1}, {"separators": (" ,\r\n", ":")}])
    return json.dumps(records, ensure_ascii=rng.random() < 0.5, **format_options)


def _corrupt_json(rng, text):
    offset = rng.randrange(1, len(text))
    return rng.choice(
        [
            text[:offset],
            text[:offset] + text[offset + 1 :],
            text[:offset] + rng.choice('"{}[],\\') + text[offset:],
            text.replace("}", rng.choice(["},", "},1", "},null", "}],[{}"]), 1),
            text + rng.choice(["}", ",", "]", text, " \n"]),
            rng.choice(["\ufeff", "<html>", '{"data":', " \t"]) + text,
        ]
    )


def _reference_parse_json(text):
    """Return the records of a valid JSON array of objects, or else the rejection reason."""
    if not text.lstrip(" \t\r\n").startswith("["):
        return "not_an_array"
    try:
        records = json.loads(text, parse_int=str)
    except ValueError:
        return "malformed_array"
    return (
        records
        if all(isinstance(record, dict) for record in records)
        else "malformed_array"
    )


@parametrize_feeds
@pytest.mark.parametrize("piece_bytes", [1, 300, 10**6])
def test_accepted_and_rejected_rows_match_reference_for_any_chunk_size(
    spark, tmp_path, feed, piece_bytes
):
    partition_dir, parse, columns = _FEEDS[feed]
    rng = Random(5)
    expected_records = []
    expected_rejected = []
    pages = (_page(rng, columns, n % 9) for n in range(360))
    texts = {
        f"{partition_dir}/{n}.json": _corrupt_json(rng, p) if n % 2 else p
        for n, p in enumerate(pages)
    }
    for key, text in texts.items():
        if isinstance(result := _reference_parse_json(text), str):
            expected_rejected.append((key, result, text))
        else:
            expected_records += [
                (key, n, *map(record.get, columns)) for n, record in enumerate(result)
            ]
    texts["date=soon/0.json"] = _page(rng, columns, 9)
    expected_rejected.append(
        ("date=soon/0.json", "bad_date", texts["date=soon/0.json"])
    )

    data_dir = save_feed(tmp_path, feed.name, texts)
    configure_feed(data_dir, feed.name, piece_bytes=piece_bytes)
    parsed = parse(read_bodies(spark, data_dir, feed))
    accepted_df = parsed.rows.filter(F.col("reason").isNull())
    assert sorted_rows(
        accepted_df, "object_key", "record_no", *columns.values()
    ) == sorted(expected_records)
    assert sorted_rows(parsed.rejected, "object_key", "reason", "body") == sorted(
        expected_rejected
    )
    assert len(expected_records) > 600 and len(expected_rejected) > 100


@parametrize_feeds
def test_large_page_is_chunked_and_fully_rejected_if_truncated(
    spark, tmp_path, monkeypatch, feed
):
    monkeypatch.setattr(bodies, "PART_CHARS", 50_000)
    partition_dir, parse, columns = _FEEDS[feed]
    text = _page(Random(1), columns, 6000)
    pages = {
        f"{partition_dir}/whole.json": text,
        f"{partition_dir}/cut_off.json": text[:-1],
    }
    data_dir = save_feed(tmp_path, feed.name, pages)
    configure_feed(data_dir, feed.name, piece_bytes=20_000)
    with splits_of(spark, 100_000):
        files = read_bodies(spark, data_dir, feed)
        sizes = files.pieces.select(F.spark_partition_id(), F.length("body")).collect()
        parsed = parse(files)
    assert (
        len({partition_id for partition_id, _ in sizes}) > 5
        and max(size for _, size in sizes) <= 20_000
    )
    assert sorted_rows(parsed.records, "record_no", *columns.values()) == [
        (n, *map(record.get, columns))
        for n, record in enumerate(_reference_parse_json(text))
    ]
    parts = sorted_rows(parsed.rejected, "part", "body", "reason")
    assert "".join(body for _, body, _ in parts) == text[:-1]
    assert all(
        len(body) <= 50_000 and reason == "malformed_array" for _, body, reason in parts
    )


@pytest.mark.parametrize("piece_bytes", [1, 100])
def test_page_with_oversized_record_is_rejected(spark, tmp_path, piece_bytes):
    pages = {
        "date=2025-Mar-02/long.json": json.dumps([{}, {"user_address": "}" * 200}, {}]),
        "date=2025-Mar-02/short.json": json.dumps([{"user_address": "}" * 70}] * 3),
    }
    data_dir = save_feed(tmp_path, "balance_responses", pages)
    configure_feed(
        data_dir, "balance_responses", piece_bytes=piece_bytes, max_record_chars=100
    )
    parsed = parse_balance_responses(read_bodies(spark, data_dir, BALANCE_RESPONSES))
    assert sorted_rows(parsed.records, "record_no", "user_address") == list(
        enumerate(["}" * 70] * 3)
    )
    assert sorted_rows(parsed.rejected, "object_key", "body") == list(pages.items())[:1]


def test_ingests_gzipped_pages_of_supported_event_types(spark, tmp_path):
    events = json.dumps(
        [{"user": "a", "onBehalfOf": "b", "logIndex": n} for n in range(50)]
    )
    event_types = ("supply", "repay", "flashloan")
    compressed = gzip.compress(events.encode())
    pages = {
        f"event={event_type}/date=2025-Mar-02/day.json.gz": compressed
        for event_type in event_types
    }
    data_dir = save_feed(tmp_path / "in", "event_responses", pages)
    configure_feed(data_dir, "event_responses", pattern="*.json.gz", piece_bytes=200)
    stored_df = ingestion.ingest_event_responses(spark, data_dir, str(tmp_path))
    assert sorted_rows(stored_df, "credited_address", "record_no", "log_index") == [
        (address, n, n) for address in "ab" for n in range(50)
    ]
