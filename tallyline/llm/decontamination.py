"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity to a long document that fully contains it. Following
Zhu et al., "LSH Ensemble" (2016), items are therefore partitioned by size, and each partition is
matched against document chunks of a similar size.

Consider an item with q shingles, a fraction c of which occur in a document. Under a random
permutation, the item's minimum shingle is in the document with probability c, and is then also the
minimum of its w-shingle chunk with probability at least q / (q + w - 1). This holds wherever the
shingles occur, so each partition can use just enough permutations to meet the requested false
negative rate.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.arrays import (
    join_sorted_keys,
    sizes_to_offsets,
    concat_ranges,
    positions_to_row_indices,
)
from tallyline.llm.documents import sanitize_text
from tallyline.llm.indexes import build_broadcast_indexes, with_matches
from tallyline.llm.words import (
    SHINGLE_WORDS,
    count_overlap,
    split_normalized_words,
    build_shingle_sets,
    shingles,
)

LEAK_TYPE = "struct<item_id: long, containment: double>"
FILTER_SLOTS_PER_KEY = 16


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = 0.8,
    width: int = SHINGLE_WORDS,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Add ``leaks``: the ``item_id`` and ``containment`` of each benchmark item found in ``text``.

    Containment is the exact fraction of an item's distinct ``width``-word shingles that occur
    anywhere in the document; words are lowercased runs of letters and digits. Items that reach
    ``min_containment`` are sorted by id, and each is missed with probability below ``miss_rate``.

    A text with fewer than ``width`` words forms a single shingle, so such an item only matches
    documents consisting of the same words. Null and empty texts never match. Duplicate items count
    once, and an item without an id is reported with a null id. Each document is searched
    independently, regardless of length, and its other columns are preserved.
    """
    searched, leaks_col = _with_leaks(
        docs, benchmark, min_containment, width, miss_rate
    )
    return searched.withColumn("leaks", F.array_sort(F.array_distinct(leaks_col))).drop(
        leaks_col
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = 0.8,
    width: int = SHINGLE_WORDS,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Drop documents in which :func:`find_leaks` finds a match, leaving the rest unchanged."""
    searched, leaks_col = _with_leaks(
        docs, benchmark, min_containment, width, miss_rate
    )
    return searched.filter(F.size(leaks_col) == 0).drop(leaks_col)


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float,
    width: int,
    miss_rate: float,
) -> tuple[DataFrame, str]:
    if not (0 < min_containment <= 1 and 0 < miss_rate < 1 and width > 0):
        raise ValueError(
            "Containment and miss rate must be shares above 0, and width positive."
        )
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    build = partial(_build_index, min_containment, width, miss_rate)
    indexes = build_broadcast_indexes(items, F.octet_length("text"), build)
    search = partial(_search_index, min_containment, width)
    return with_matches(docs, [sanitize_text()], indexes, search, LEAK_TYPE)


def _build_index(
    min_containment: float,
    width: int,
    miss_rate: float,
    item_ids: pa.Array,
    texts: pa.Array,
) -> dict:
    hashes, offsets = build_shingle_sets(split_normalized_words(texts), width)
    sizes = np.diff(offsets)
    bit_lengths = np.frexp(sizes)[1]
    partitions = []
    for bits in np.unique(bit_lengths[sizes > 0]).tolist():
        items = np.flatnonzero(bit_lengths == bits)
        chunk_size = 1 << bits
        min_size = sizes[items].min()
        hit_rate = min_containment * min_size / (min_size + chunk_size - 1)
        n_perms = math.ceil(math.log(miss_rate) / math.log1p(-hit_rate))
        item_hashes = hashes[concat_ranges(offsets[items], sizes[items])].astype(
            np.uint32
        )
        partitions.append(
            _build_partition(
                items, item_hashes, sizes_to_offsets(sizes[items]), chunk_size, n_perms
            )
        )
    return {
        "ids": item_ids.to_pylist(),
        "sets": (hashes, offsets),
        "partitions": partitions,
    }


def _build_partition(
    items: np.ndarray,
    hashes: np.ndarray,
    offsets: np.ndarray,
    chunk_size: int,
    n_perms: int,
) -> tuple:
    """Build the items' sorted MinHash table. Each permutation multiplies by a random odd number."""
    perms = (
        np.random.default_rng(chunk_size).integers(
            1 << 32, size=n_perms, dtype=np.uint32
        )
        | 1
    )
    keys = np.concatenate(
        [np.minimum.reduceat(hashes * perm, offsets[:-1]) for perm in perms]
    )
    order = keys.argsort()
    prefilter = np.zeros(1 << (FILTER_SLOTS_PER_KEY * len(keys)).bit_length() - 1, bool)
    prefilter[keys & (len(prefilter) - 1)] = True
    return (
        chunk_size,
        perms,
        prefilter,
        keys[order],
        np.tile(items.astype(np.int32), n_perms)[order],
    )


def _find_candidate_pairs(
    partition: tuple, hashes: np.ndarray, offsets: np.ndarray
) -> set[tuple[int, int]]:
    """Return (document, item) pairs where an overlapping chunk shares a MinHash with the item."""
    chunk_size, perms, prefilter, keys, key_items = partition
    padded = np.pad(
        hashes.astype(np.uint32), (0, -len(hashes) % chunk_size), mode="edge"
    )
    chunk_matrix = np.ascontiguousarray(padded.reshape(-1, chunk_size).T)
    collisions = []
    for perm in perms:
        minhashes = (chunk_matrix * perm).min(axis=0)
        candidate_chunks = np.flatnonzero(prefilter[minhashes & (len(prefilter) - 1)])
        probes, entries = join_sorted_keys(keys, minhashes[candidate_chunks])
        collisions.append(candidate_chunks[probes] << 32 | key_items[entries])
    chunks, items = np.divmod(np.unique(np.concatenate(collisions)), 1 << 32)
    first_rows = positions_to_row_indices(offsets, chunks * chunk_size)
    n_rows = (
        positions_to_row_indices(
            offsets, np.minimum((chunks + 1) * chunk_size, len(hashes)) - 1
        )
        - first_rows
        + 1
    )
    return set(
        zip(
            concat_ranges(first_rows, n_rows).tolist(),
            np.repeat(items, n_rows).tolist(),
        )
    )


def _search_index(
    min_containment: float, width: int, index: dict, texts: pa.Array
) -> list[list]:
    hashes, offsets = shingles(split_normalized_words(texts), width)
    item_hashes, item_offsets = index["sets"]
    candidates: dict[int, list[int]] = {}
    for partition in index["partitions"] if len(hashes) else ():
        for row, item in _find_candidate_pairs(partition, hashes, offsets):
            candidates.setdefault(row, []).append(item)
    leaks = [[] for _ in range(len(texts))]
    for row, items in candidates.items():
        doc_hashes = np.sort(hashes[offsets[row] : offsets[row + 1]])
        for item in items if len(doc_hashes) else ():
            query = item_hashes[item_offsets[item] : item_offsets[item + 1]]
            if (
                containment := count_overlap(query, doc_hashes) / len(query)
            ) >= min_containment:
                leaks[row].append((index["ids"][item], containment))
    return leaks
