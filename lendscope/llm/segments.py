"""Split texts into segments so that identical byte windows share the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash over its substrings of
length ``window - slack``. It depends only on the window's contents. Adjacent windows usually share
an anchor, in which case they are merged into one segment.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from lendscope.llm.arrays import concat_ranges, run_offsets, splitmix64

# Hash windows in batches so that intermediate arrays fit in the CPU cache.
_WINDOW_BATCH_SIZE = 2**15

_HASH_MULTIPLIERS = splitmix64(np.arange(1, 65)) | np.uint64(1)


class Segments(NamedTuple):
    """Byte ranges within a batch of texts. Each window belongs to exactly one segment."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    # True if the anchor repeats within the segment, which may then contain duplicate windows.
    is_periodic: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, slack: int
) -> Segments:
    """Split the texts delimited by ``offsets`` into segments of at most ``slack`` + 1 windows."""
    anchors, is_boundary = _compute_anchors(data, window, slack)
    stops = np.maximum(offsets[:-1], offsets[1:] - window + 1)
    is_boundary[np.minimum(np.concatenate([offsets, stops]), len(anchors))] = True

    # Find runs of windows with the same anchor position, then merge adjacent runs by anchor value.
    bounds = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    valid_idx = np.flatnonzero(bounds[:-1] < stops[text_indices])
    runs = run_offsets(text_indices[valid_idx], anchors[bounds[valid_idx]])
    first_idx = valid_idx[runs[:-1]]
    last_idx = valid_idx[runs[1:] - 1]

    n_segments = (bounds[last_idx + 1] - bounds[first_idx] + slack) // (slack + 1)
    run_idx = np.repeat(np.arange(len(n_segments)), n_segments)
    starts = bounds[first_idx][run_idx] + concat_ranges(
        np.zeros_like(n_segments), n_segments
    ) * (slack + 1)
    lengths = np.minimum(bounds[last_idx + 1][run_idx] - starts, slack + 1) + window - 1
    text_indices = text_indices[first_idx][run_idx]
    return Segments(
        text_indices,
        starts - offsets[text_indices],
        lengths,
        anchors[starts],
        np.diff(runs)[run_idx] > 1,
    )


def _compute_anchors(
    data: np.ndarray, window: int, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether its position differs from the previous window's."""
    n_windows = max(0, len(data) - window + 1)
    anchors = np.empty(n_windows, np.int64)
    position_changed = np.ones(n_windows + 1, bool)
    positions = np.arange(_WINDOW_BATCH_SIZE + slack + 1, dtype=np.uint64)
    position_mask = np.uint64(2 ** len(positions).bit_length() - 1)
    for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
        chunk = data[start : start + _WINDOW_BATCH_SIZE + window].astype(np.uint64)
        hashes = _sliding_reduce(
            chunk, window - slack, lambda a, b, step: a * _HASH_MULTIPLIERS[step] + b
        )
        # Pack the position into the low bits so that ties resolve to the leftmost hash.
        sort_keys = (
            hashes * _HASH_MULTIPLIERS[-1] & ~position_mask | positions[: len(hashes)]
        )
        min_idx = (
            _sliding_reduce(sort_keys, slack + 1, lambda a, b, _: np.minimum(a, b))
            & position_mask
        )
        anchors[start : start + len(min_idx)] = hashes.view(np.int64)[
            min_idx.view(np.int64)
        ]
        position_changed[start + 1 : start + len(min_idx)] = min_idx[1:] != min_idx[:-1]
    return anchors, position_changed


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    for step in range((width - 1).bit_length()):
        shift = min(2**step, width - 2**step)
        values = combine(values[:-shift], values[shift:], step)
    return values
