"""Ragged arrays stored as flat NumPy arrays, with conversions to and from Arrow."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

_END_OF_BLOCK = zstandard.COMPRESSOBJ_FLUSH_BLOCK
_NO_BYTES = pa.scalar(b"", pa.large_binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_start = np.ones(len(keys[0]) + 1, bool)
    is_start[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_start)


def inserted(base: np.ndarray, indices: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Like ``np.insert`` for non-decreasing indices, but copies whole slices and needs no mask."""

    def split(values: np.ndarray, boundaries: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], boundaries, [len(values)]]) * values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(_NO_BYTES.type, len(boundaries) + 1, buffers)

    inserts = split(
        np.ascontiguousarray(items, base.dtype), np.arange(1, len(items) + 1)
    )
    joined = pc.call_function(
        "binary_join_element_wise", [split(base, indices), inserts, _NO_BYTES]
    )
    return np.frombuffer(joined.buffers()[2], base.dtype, len(base) + len(items))


def shared(values: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow view of a contiguous numeric array."""
    arrow_type = pa.from_numpy_dtype(values.dtype)
    return pa.Array.from_buffers(arrow_type, len(values), [None, pa.py_buffer(values)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def pack(table: np.ndarray) -> bytes:
    """Compress rows of unsigned integers by byte plane, omitting all-zero planes."""
    table = np.ascontiguousarray(table, "<u8")
    is_used = np.bitwise_or.reduce(table, axis=1).view(np.uint8).reshape(-1, 8) > 0
    planes = table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1)[is_used]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [
        compressor.compress(np.array(table.shape, "<u4").tobytes() + is_used.tobytes())
    ]
    for plane in planes:
        # Flush a block per plane, since each has its own byte distribution.
        chunks += compressor.compress(plane.tobytes()), compressor.flush(_END_OF_BLOCK)
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into rows of unsigned 64-bit integers."""
    payload = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    n_rows, n_cols = np.frombuffer(payload, "<u4", 2).tolist()
    is_used = np.frombuffer(payload, bool, 8 * n_rows, 8).reshape(n_rows, 8)
    planes = np.frombuffer(payload, np.uint8, offset=8 + 8 * n_rows)
    table = np.zeros((n_rows, n_cols, 8), np.uint8)
    table.transpose(0, 2, 1)[is_used] = planes.reshape(is_used.sum(), n_cols)
    return table.view("<u8")[..., 0]


def update_top_k(
    top_k: tuple[np.ndarray, np.ndarray],
    rows: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge scores and ids into the given rows of ``top_k`` in place. Ties go to the smaller id."""
    top_scores, top_ids = top_k
    scores = np.hstack([top_scores[rows], scores])
    ids = np.hstack([top_ids[rows], ids])
    order = np.lexsort((ids, -scores))[:, : top_scores.shape[1]]
    top_scores[rows] = np.take_along_axis(scores, order, axis=1)
    top_ids[rows] = np.take_along_axis(ids, order, axis=1)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def iter_matrices_by_length(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by length and yield each group's indices and stacked matrix."""
    lengths = list_lengths(vectors)
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, vectors.take(indices).flatten().to_numpy().reshape(
            len(indices), length
        )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the UTF-8 strings between consecutive byte offsets, without copying."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
