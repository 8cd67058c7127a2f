"""Record boundary detection for CSV or JSON text chunks whose initial parser state is unknown.

A chunk ends with its format's separator and starts after another. The only unknowns are whether it
starts inside quotes and its nesting depth, so it is scanned for both quote states, with depths
relative to the start of the chunk. Parsing the records is left to ``functions``.
"""

import re
import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from lendscope.functions.csv_text import QUOTED_TEXT, RECORD

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CSV_QUOTED = re.compile(QUOTED_TEXT)
_CSV_RECORD = re.compile(rf"{RECORD}[\r\n]")
_CSV_RECORDS = re.compile(rf"(?:{RECORD}[\r\n])*+")

_JSON_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_IS_JSON_STRUCTURAL_CHAR = np.isin(np.arange(128), list(b'"{}[],'))
_JSON_DEPTH_DELTA = np.array(
    [(byte in b"{[") - (byte in b"}]") for byte in range(128)], np.int8
)


class ScanTransition(NamedTuple):
    """The result of scanning a chunk from one quote state. Split points are character offsets."""

    ends_quoted: bool
    depth_change: int
    # Only minimum-depth split points are reported, since deeper ones cannot be record boundaries.
    cut_depth: int
    first_cut: int | None
    last_cut: int | None


class BoundaryScan(NamedTuple):
    """Whether a chunk would close an open quote, and its transition from each quote state."""

    closes_quote: bool
    if_unquoted: ScanTransition
    if_quoted: ScanTransition


class FileSyntax(NamedTuple):
    """Rules for splitting files of one format at record boundaries."""

    # A character present in every record. Chunks are split after it.
    separator: str
    # Nesting depth of the records.
    record_depth: int
    survey: Callable[[str], BoundaryScan]


def _scan_csv_boundaries(text: str) -> BoundaryScan:
    def scan(prefix: str) -> ScanTransition:
        # The appended quote closes any open field, so its record is not treated as complete.
        last_boundary = _CSV_RECORDS.match(f'{prefix}{text}"').end() - len(prefix)
        first_boundary = (
            _CSV_RECORD.match(prefix + text).end() - len(prefix) if prefix else 0
        )
        return ScanTransition(
            last_boundary < len(text),
            0,
            0,
            first_boundary,
            last_boundary if last_boundary >= 0 else None,
        )

    return BoundaryScan(bool(_CSV_QUOTED.match(f'"{text}')), scan(""), scan('"'))


def _scan_json_boundaries(text: str) -> BoundaryScan:
    data = np.frombuffer(
        _JSON_ESCAPE.sub(b"__", text.encode("ascii", "replace")), np.uint8
    )
    offsets = np.flatnonzero(_IS_JSON_STRUCTURAL_CHAR[data])
    tokens = data[offsets]
    is_quote = tokens == ord('"')
    quote_parity = np.logical_xor.accumulate(is_quote)
    n_quotes = int(is_quote.sum())

    def scan(starts_quoted: bool) -> ScanTransition:
        is_unquoted = quote_parity == starts_quoted
        depth_deltas = _JSON_DEPTH_DELTA[tokens] * is_unquoted
        end_state = (n_quotes + starts_quoted) % 2 == 1, int(depth_deltas.sum())
        comma_indices = np.flatnonzero(is_unquoted & (tokens == ord(",")))
        if not len(comma_indices):
            return ScanTransition(*end_state, 0, None, None)
        depths = np.cumsum(depth_deltas)[comma_indices]
        boundaries = offsets[comma_indices[depths == depths.min()]] + 1
        return ScanTransition(
            *end_state, int(depths.min()), int(boundaries[0]), int(boundaries[-1])
        )

    return BoundaryScan(n_quotes > 0, scan(False), scan(True))


# Split after the line break that ends a record.
CSV = FileSyntax("\n", 0, _scan_csv_boundaries)

# Split after the comma that follows an element of the top-level array.
JSON_ARRAY = FileSyntax("}", 1, _scan_json_boundaries)
