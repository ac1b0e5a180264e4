"""Build Burrows-Wheeler transforms of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan (2014). Like Egidi and Manzini's Gap algorithm (2017), it also
computes the longest common prefix (LCP) array and skips blocks that have converged.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyline.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    mark_run_starts,
)

SYMBOL_BITS = 9
SYMBOLS_PER_KEY = 7
FULL_PASSES = 9
NONE = -1


class BWT(NamedTuple):
    """The BWT of k strings. Rows are the sorted suffixes, starting with the k empty ones."""

    symbols: np.ndarray  # the byte preceding each suffix
    whole_rows: np.ndarray  # rows of full strings, which have no preceding byte
    strings: np.ndarray  # the string index of each empty suffix


class MergedBWT(NamedTuple):
    """The result of merging several BWTs, with rows numbered consecutively across the inputs."""

    longer: (
        np.ndarray
    )  # LF mapping, per row: the row of the suffix one byte longer, or NONE
    place: np.ndarray  # per row: the start position of its block in the interleave
    common_prefix: (
        np.ndarray
    )  # per interleave position: LCP length with the previous suffix


def transform(data: np.ndarray, offsets: np.ndarray) -> BWT:
    """Compute the BWT of one shard's non-empty strings, discarding the suffix array."""
    text = np.insert(data.astype(np.int16) + 1, offsets[1:], 0)
    suffix_array = _build_suffix_array(text)
    prev_symbols = text[suffix_array - 1]
    terminators = offsets[1:] + np.arange(len(offsets) - 1)
    string_ids = terminators.searchsorted(suffix_array[: len(terminators)])
    return BWT(
        (prev_symbols - 1).astype(np.uint8),
        np.flatnonzero(prev_symbols == 0),
        string_ids,
    )


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    n = len(text)
    padded = np.pad(text, (0, SYMBOLS_PER_KEY))
    keys = np.zeros(n, np.int64)
    for shift in range(SYMBOLS_PER_KEY):
        keys <<= SYMBOL_BITS
        keys |= padded[shift : shift + n]
    suffix_array = np.empty(n, np.int64)
    rank = np.zeros(n + 1, np.int32)
    slots = tied = np.arange(n)
    depth = SYMBOLS_PER_KEY
    while len(tied):
        order = keys.argsort()
        tied = suffix_array[slots] = tied[order]
        is_run_start = mark_run_starts(keys[order])
        rank[tied] = np.maximum.accumulate(slots * is_run_start) + 1
        still_tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        slots, tied = slots[still_tied], tied[still_tied]
        keys = rank[tied].astype(np.int64) << 32 | rank[tied + depth]
        depth *= 2
    return suffix_array


def _build_lf_mapping(shard: BWT, first_row: int) -> np.ndarray:
    rows = np.delete(np.arange(len(shard.symbols)), shard.whole_rows)
    lf_map = np.full(len(shard.symbols), NONE)
    sorted_rows = rows[shard.symbols[rows].argsort(kind="stable")]
    lf_map[sorted_rows] = np.arange(
        first_row + len(shard.strings), first_row + len(lf_map)
    )
    return lf_map


def merge(shards: Sequence[BWT], depth: int) -> MergedBWT:
    """Merge the shards' BWTs, ordering rows by the first ``depth`` bytes of their suffixes.

    After pass h, the interleave consists of blocks of suffixes with the same h-byte prefix, and
    boundaries added in that pass have an LCP of h - 1. Each pass stably sorts rows by their
    preceding byte, which orders the suffixes one byte longer. No text is read or compared.

    Most blocks converge within the first few passes. Later passes process only blocks that have
    just split, and skip one sub-block of each. The other sub-blocks track whether they precede or
    follow the skipped one, so its rows can stay in the middle of the range.

    Identical suffixes stay in the same block and are treated as sharing ``depth`` bytes.
    """
    symbols = np.concatenate([shard.symbols for shard in shards])
    shard_offsets = sizes_to_offsets([len(shard.symbols) for shard in shards])
    lf_map = np.concatenate(list(map(_build_lf_mapping, shards, shard_offsets)))
    blocks, active = _run_full_passes(
        symbols, lf_map, _get_empty_suffix_rows(shards), depth
    )
    in_front = np.zeros(len(active), bool)
    for lcp in range(FULL_PASSES, depth):
        order = symbols.take(active).argsort(kind="stable")
        order = order[lf_map.take(active).take(order) != NONE]
        if not len(order):
            break
        active = active.take(order)
        labels = blocks.of_row.take(active)
        active, in_front = blocks.split(
            lf_map.take(active), labels, in_front.take(order), lcp
        )
    return MergedBWT(lf_map, blocks.start.take(blocks.of_row), blocks.common_prefix)


def _get_empty_suffix_rows(shards: Sequence[BWT]) -> np.ndarray:
    shard_offsets = sizes_to_offsets([len(shard.symbols) for shard in shards])[:-1]
    return concat_ranges(
        shard_offsets, np.array([len(shard.strings) for shard in shards])
    )


def _run_full_passes(
    symbols: np.ndarray, lf_map: np.ndarray, empty_rows: np.ndarray, depth: int
) -> tuple["_Blocks", np.ndarray]:
    """Run the passes that sort all rows. Return the blocks and the rows of those last split."""
    # Full strings go in the first bucket and are replaced by the empty suffixes, which sort lowest.
    buckets = (symbols + np.uint16(1)) * (lf_map != NONE)
    buckets = buckets.astype(np.min_scalar_type(buckets.max()))
    bucket_starts = sizes_to_offsets(np.bincount(buckets))[:-1]
    interleave = np.arange(len(symbols))
    labels, common_prefix = np.zeros((2, len(symbols)), np.int32)
    for _ in range(min(depth, FULL_PASSES)):
        order = buckets.take(interleave).argsort(kind="stable")
        interleave = lf_map.take(interleave).take(order)
        interleave[: len(empty_rows)] = empty_rows
        is_start = mark_run_starts(labels.take(order))
        is_start[: len(empty_rows)], is_start[bucket_starts] = False, True
        common_prefix += ~is_start
        prev_labels = labels
        labels = np.cumsum(is_start, dtype=np.int32)
    np.putmask(common_prefix, ~is_start, depth)
    has_split = np.bincount(prev_labels[is_start]) > 1
    return (
        _Blocks(interleave, is_start, common_prefix),
        interleave[has_split.take(prev_labels)],
    )


class _Blocks:
    """A partition of the interleave into numbered row blocks, each covering a position range."""

    def __init__(
        self, interleave: np.ndarray, is_start: np.ndarray, common_prefix: np.ndarray
    ):
        bounds = np.append(np.flatnonzero(is_start), len(is_start))
        self.count = len(bounds) - 1
        self.common_prefix = common_prefix
        self.of_row, self.start, self.end = np.zeros((3, len(is_start)), np.int32)
        self.of_row[interleave] = np.cumsum(is_start, dtype=np.int32) - 1
        self.start[: self.count], self.end[: self.count] = bounds[:-1], bounds[1:]

    def split(
        self, rows: np.ndarray, labels: np.ndarray, in_front: np.ndarray, lcp: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split ``rows`` by label into ordered sub-blocks at the front or back of their blocks.

        Returns the rows moved out of the middle of their block, and whether each now precedes it.
        """
        block_ids = self.of_row.take(rows)
        runs = np.flatnonzero(mark_run_starts(block_ids, labels))
        sizes, old_ids, front = (
            np.diff(runs, append=len(rows)),
            block_ids.take(runs),
            in_front[runs],
        )
        is_start = mark_run_starts(old_ids)
        first_runs, parent = np.flatnonzero(is_start), np.cumsum(is_start) - 1
        old_ids = old_ids.take(first_runs)
        bounds = np.append(runs.take(first_runs), len(rows))
        start = self.start.take(old_ids)
        end = self.end.take(old_ids)

        # If every row would move out of a block, leave its largest sub-block in the middle.
        run_ids = np.arange(len(runs))
        largest = (
            np.maximum.reduceat(sizes << 32 | run_ids, first_runs) & 0xFFFFFFFF
        ).take(parent)
        emptied = (end - start == np.diff(bounds)).take(parent)
        front = np.where(emptied, run_ids < largest, front)
        is_moved = ~emptied | (run_ids != largest)
        self.start[old_ids] = start + np.add.reduceat(sizes * front, first_runs)
        self.end[old_ids] = end - np.add.reduceat(
            sizes * (is_moved & ~front), first_runs
        )

        moved = np.flatnonzero(is_moved)
        runs, sizes, front, parent = (
            array.take(moved) for array in (runs, sizes, front, parent)
        )
        new_starts = runs + np.where(
            front, (start - bounds[:-1])[parent], (end - bounds[1:])[parent]
        )
        self.common_prefix[new_starts + sizes * front] = lcp
        added = slice(self.count, self.count + len(new_starts))
        self.start[added], self.end[added], self.count = (
            new_starts,
            new_starts + sizes,
            added.stop,
        )
        offsets = sizes_to_offsets(sizes)
        row_to_run = offsets_to_row_indices(offsets)
        rows = rows.take(
            (runs - offsets[:-1]).take(row_to_run) + np.arange(offsets[-1])
        )
        self.of_row[rows] = added.start + row_to_run
        return rows, front.take(row_to_run)


def locate(shards: Sequence[BWT], merged: MergedBWT) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's string index (in empty-suffix row order) and suffix length."""
    rows = _get_empty_suffix_rows(shards)
    row_to_string, suffix_lengths = np.zeros((2, len(merged.longer)), np.int32)
    string_ids, length = np.arange(len(rows)), 0
    while len(rows):
        row_to_string[rows], suffix_lengths[rows] = string_ids, length
        rows = merged.longer[rows]
        string_ids = string_ids[rows != NONE]
        rows = rows[rows != NONE]
        length = length + 1
    return row_to_string, suffix_lengths


def mark_repeated_intervals(
    merged: MergedBWT, weights: np.ndarray, min_length: int
) -> np.ndarray:
    """Flag rows in intervals with an LCP of at least ``min_length`` and a total weight >= 2."""
    interval_ids = np.cumsum(merged.common_prefix < min_length).take(merged.place)
    return (np.bincount(interval_ids, weights) >= 2)[interval_ids]
