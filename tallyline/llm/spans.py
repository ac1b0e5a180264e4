"""Remove spans from a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyline.llm.arrays import (
    sizes_to_offsets,
    positions_to_row_indices,
    mark_run_starts,
    build_struct_lists,
)

REMOVAL_SCHEMA = "n_removed long, removed array<struct<start: long, end: long>>"


class RemovalResult(NamedTuple):
    n_removed: np.ndarray  # Number of symbols removed per text
    runs: pa.Array  # Merged removed spans per text, relative to the start of that text
    keep: np.ndarray  # Boolean mask of the symbols to keep
    kept_offsets: np.ndarray


def remove_spans(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> RemovalResult:
    """Compute the result of removing spans, given as positions in the flattened texts.

    Spans may overlap but must not cross text boundaries.
    """
    order = starts.argsort()
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    rows = positions_to_row_indices(offsets, starts)
    is_start = mark_run_starts(rows)
    is_start[1:] |= starts[1:] > max_ends[:-1]
    rows = rows[is_start]
    starts = starts[is_start]
    ends = max_ends[np.roll(is_start, -1)]

    span_offsets = starts.searchsorted(offsets)
    removed_before = sizes_to_offsets(ends - starts)[span_offsets]
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=offsets[-1]
    )
    return RemovalResult(
        np.diff(removed_before),
        build_struct_lists(
            span_offsets, start=starts - offsets[rows], end=ends - offsets[rows]
        ),
        (np.arange(len(run_lengths)) % 2 == 0).repeat(run_lengths),
        offsets - removed_before,
    )
