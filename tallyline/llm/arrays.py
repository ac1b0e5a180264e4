"""NumPy helpers for ragged arrays, represented as flat values and row offsets."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_to_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index for each given position in the flat array."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous row in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def join_sorted_keys(
    sorted_keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Equi-join the keys, returning indices into ``probe_keys`` and ``sorted_keys`` per match."""
    starts = np.searchsorted(sorted_keys, probe_keys)
    counts = np.searchsorted(sorted_keys, probe_keys, side="right") - starts
    return np.repeat(np.arange(len(probe_keys)), counts), concat_ranges(starts, counts)


def rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the window size.

    The two subwindows passed to ``combine`` may overlap.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``ngram_size`` symbols."""
    return mix64(
        rolling_reduce(symbols, ngram_size, lambda left, right: mix64(left) + right)
    )


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type=pa.large_binary()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the zero-copy inverse of :func:`raw_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Return row offsets into ``lists.flatten()``, treating null lists as empty."""
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def build_struct_lists(offsets: np.ndarray, **fields) -> pa.Array:
    """Build one list of structs per row from the flat values of each field."""
    structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(offsets, structs)
