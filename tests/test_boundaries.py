"""Test record boundary detection in text chunks against character-by-character reference scans."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendscope.operators.scans import with_previous_state, sum_before
from lendscope.sources.boundaries import CSV, JSON_ARRAY
from tests.comparison import sorted_rows


def _reference_csv_scan(text, starts_quoted):
    """Return record boundaries, whether the text ends quoted, and whether the first quote closes."""
    state = "quoted" if starts_quoted else "start"
    record_ends = []
    closes_quote = False
    for offset, char in enumerate(text, 1):
        if state == "quoted":
            state = "quote" if char == '"' else "quoted"
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            state = "start" if char in ",\r\n" else "plain"
            closes_quote = True
            record_ends += [offset] * (char in "\r\n")
    return [0] * (not starts_quoted) + record_ends, state == "quoted", closes_quote


@settings(max_examples=2000, deadline=None, database=None)
@given(st.text('"",\r\naé', max_size=14), st.booleans())
def test_csv_scan_finds_record_boundaries(text, starts_quoted):
    scan = CSV.survey(text + "\n")
    transition = scan.if_quoted if starts_quoted else scan.if_unquoted
    boundaries, ends_quoted, closes_quote = _reference_csv_scan(
        text + "\n", starts_quoted
    )
    assert transition.ends_quoted == ends_quoted and transition.last_cut == max(
        boundaries, default=None
    )
    assert not boundaries or transition.first_cut == boundaries[0]
    assert not starts_quoted or scan.closes_quote == closes_quote


@settings(max_examples=2000, deadline=None, database=None)
@given(st.text('"\\{}[],,a😀', max_size=14), st.booleans())
def test_json_scan_finds_commas_at_minimum_depth(text, starts_quoted):
    is_quoted = starts_quoted
    is_escaped = False
    depth = 0
    commas_by_depth = {}
    for offset, char in enumerate(text + "}", 1):
        if is_escaped or char == "\\":
            is_escaped = not is_escaped
        elif char == '"':
            is_quoted = not is_quoted
        elif not is_quoted and char == ",":
            commas_by_depth.setdefault(depth, []).append(offset)
        elif not is_quoted:
            depth += (char in "{[") - (char in "}]")
    min_depth = min(commas_by_depth, default=0)
    boundaries = commas_by_depth.get(min_depth, [None])
    scan = JSON_ARRAY.survey(text + "}")
    transition = scan.if_quoted if starts_quoted else scan.if_unquoted
    assert transition == (is_quoted, depth, min_depth, boundaries[0], boundaries[-1])


def test_prefix_scan_matches_sequential_state_transitions(spark):
    rows, expected = [], []
    for series in range(4**5):
        is_on = False
        for step in range(5):
            next_states = divmod(series // 4**step % 4, 2)
            rows.append((series, step, *map(bool, next_states)))
            expected.append((series, step, is_on, sum(range(step))))
            is_on = bool(next_states[is_on])
    transitions_df = spark.createDataFrame(
        rows, "series int, step int, if_off boolean, if_on boolean"
    )
    window = Window.partitionBy("series").orderBy("step")
    scanned_df = with_previous_state(
        transitions_df, window, F.col("if_off"), F.col("if_on"), "is_on"
    )
    assert (
        sorted_rows(
            scanned_df.select("series", "step", "is_on", sum_before("step", window))
        )
        == expected
    )
