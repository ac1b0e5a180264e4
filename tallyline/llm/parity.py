"""Parity sketches of shingle sets, and an exact similarity join of two bounded lists of sets.

Every shingle flips one bit of a sketch. Shared shingles cancel in the XOR of two sketches, so their
Hamming distance is at most the size d of the sets' symmetric difference. By the pigeonhole
principle, two sketches partitioned into the same blocks then differ in at most d blocks.

For candidate generation, the sketch has one bit per 64-bit hash, so unrelated blocks are never
equal, and a block's signature is the XOR of the indices of its set bits. For Hamming distance
filtering, the sketch is folded to a few bits per shingle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tallyline.llm.arrays import (
    join_sorted_keys,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    mark_run_starts,
)
from tallyline.llm.words import count_overlap

LOWEST_BAND = 6
BAND_BITS = 0b11111
BLOCKS_PER_DIFFERENCE = 1.5
SPARE_BLOCKS = 16
FOLDED_BITS_PER_SHINGLE = 8


class JaccardThreshold(NamedTuple):
    """A minimum Jaccard similarity in per cent (50 to 100), and the bounds derived from it."""

    percent: int

    def smallest_partner(self, size):
        return -(-size * self.percent // 100)

    def largest_partner(self, size):
        return size * 100 // self.percent

    def max_difference(self, size, other_size):
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def n_blocks(self, band):
        """Return a band's blocks per sketch: more than two similar sets in it can differ in."""
        max_diff = self.max_difference(1 << band, self.largest_partner(1 << band))
        return (BLOCKS_PER_DIFFERENCE * max_diff).astype(np.int64) + SPARE_BLOCKS

    def links(self, left: np.ndarray, right: np.ndarray) -> float:
        """Return the exact Jaccard similarity of two sorted sets, or 0 if below the threshold."""
        intersection_size = count_overlap(left, right)
        union_size = len(left) + len(right) - intersection_size
        return (
            intersection_size / union_size
            if 100 * intersection_size >= self.percent * union_size
            else 0.0
        )


def get_size_band(sizes: np.ndarray) -> np.ndarray:
    """Map set sizes 2^(b-1) to 2^b - 1 to band b, with ``LOWEST_BAND`` as the minimum."""
    return np.maximum(np.frexp(sizes)[1], LOWEST_BAND).astype(np.int64)


def build_sketch_blocks(
    hashes: np.ndarray, offsets: np.ndarray, threshold: JaccardThreshold
) -> tuple:
    """Sketch a batch of sorted sets and return the set index, join key and quorum of each block.

    A pair is joined in the band of its smaller set, so a set that may have matches in the band
    below is sketched there too; the low bits of a key encode its band. The quorum is the minimum
    number of blocks a sketch shares with any similar set. Empty blocks would cause spurious
    matches, so only as many are emitted as are needed to reach a quorum of one.
    """
    sizes = np.diff(offsets)
    primary_bands = get_size_band(sizes)
    min_bands = get_size_band(threshold.smallest_partner(sizes))
    non_empty = np.flatnonzero(sizes)
    cross_band = np.flatnonzero(min_bands < primary_bands)
    set_ids = np.append(non_empty, cross_band)
    bands = np.append(primary_bands[non_empty], min_bands[cross_band])
    max_match_sizes = np.append(
        threshold.largest_partner(sizes[non_empty]), (1 << min_bands[cross_band]) - 1
    )
    max_diffs = threshold.max_difference(sizes[set_ids], max_match_sizes)

    bits = hashes[concat_ranges(offsets[set_ids], sizes[set_ids])]
    sketch_ids = offsets_to_row_indices(sizes_to_offsets(sizes[set_ids]))
    n_blocks = threshold.n_blocks(bands)
    block_ids = (bits >> np.uint64(33)).view(np.int64) * n_blocks[sketch_ids] >> 31
    block_starts = np.flatnonzero(mark_run_starts(sketch_ids, block_ids))
    signatures = [np.bitwise_xor.reduceat(bits, block_starts)]
    sketch_ids = [sketch_ids[block_starts]]
    block_ids = block_ids[block_starts]
    bounds = sketch_ids[0].searchsorted(np.arange(len(set_ids) + 1))
    quorums = np.diff(bounds) - max_diffs
    for sketch_id in np.flatnonzero(quorums < 1):
        empty_blocks = np.delete(
            np.arange(n_blocks[sketch_id]),
            block_ids[bounds[sketch_id] : bounds[sketch_id + 1]],
        )
        signatures.append(empty_blocks[: 1 - quorums[sketch_id]].astype(np.uint64))
        sketch_ids.append(np.full(len(signatures[-1]), sketch_id))
    sketch_ids = np.concatenate(sketch_ids)
    keys = (
        mix64(np.concatenate(signatures)).view(np.int64) & ~BAND_BITS
        | bands[sketch_ids]
    )
    return set_ids[sketch_ids], keys, np.maximum(quorums, 1)[sketch_ids]


def build_folded_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of 64-bit words per set, with a fixed width based on the mean set size."""
    sizes = [len(shingles) for shingles in sets]
    n_words = FOLDED_BITS_PER_SHINGLE * sum(sizes) // (64 * len(sets)) + 1
    words, bits = np.divmod(
        np.concatenate(sets) % np.uint64(64 * n_words), np.uint64(64)
    )
    sketches = np.zeros(len(sets) * n_words, np.uint64)
    flat_indices = offsets_to_row_indices(
        sizes_to_offsets(sizes)
    ) * n_words + words.view(np.int64)
    np.bitwise_xor.at(sketches, flat_indices, np.uint64(1) << bits)
    return sketches.reshape(len(sets), n_words)


def tile_links(
    sets: Sequence[np.ndarray],
    keys: Sequence[np.ndarray],
    n_left: int,
    threshold: JaccardThreshold,
    spanning: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(left, right, similarity)`` edges between the first ``n_left`` sets and the rest.

    If there are no other sets, the left sets are self-joined. A candidate pair must share one of
    its block ``keys`` and pass the Hamming bound before it is verified exactly. With ``spanning``,
    pairs already in the same connected component are skipped.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = build_folded_sketches(sets)
    right_start = n_left % len(sets)
    index_keys = np.concatenate(keys[right_start:])
    set_ids = right_start + offsets_to_row_indices(
        sizes_to_offsets([len(set_keys) for set_keys in keys[right_start:]])
    )
    order = index_keys.argsort()
    index_keys = index_keys[order]
    set_ids = set_ids[order]
    component = np.arange(len(sets))
    for left in range(n_left):
        shares_key = (
            np.bincount(
                set_ids[join_sorted_keys(index_keys, keys[left])[1]],
                minlength=len(sets),
            )
            > 0
        )
        shares_key[: left + 1] = False
        candidates = np.flatnonzero(shares_key & (component != component[left]))
        distances = np.bitwise_count(sketches[candidates] ^ sketches[left]).sum(
            axis=1, dtype=np.int64
        )
        for right in candidates[
            distances <= threshold.max_difference(sizes[left], sizes[candidates])
        ]:
            is_disconnected = component[right] != component[left]
            if is_disconnected and (
                similarity := threshold.links(sets[left], sets[right])
            ):
                yield left, right, similarity
                if spanning:
                    component[component == component[right]] = component[left]
