"""Partition a corpus into small buckets so that all occurrences of a window are co-located.

A window is a fixed number of symbols: bytes or words. Its key is its minimizer, the minimum hash of
the shorter n-grams inside it, so equal windows have equal keys. Consecutive windows usually share a
key and form one piece of text. Pieces with a unique key cannot repeat and are filtered out, and
identical pieces are deduplicated before the search. Neither step loses a repeated window.

The boundary of a passage shared by many documents causes skew: one hot key appears in many distinct
pieces. Those pieces are split again with longer n-grams. Once the n-gram spans the whole window,
each key has a single piece.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.arrays import (
    hash_ngrams,
    concat_ranges,
    positions_to_row_indices,
    mark_run_starts,
    rolling_reduce,
)
from tallyline.llm.documents import ROW_KEY
from tallyline.llm.recurrence import find_duplicate_key_records
from tallyline.llm.tasks import (
    compute_num_groups,
    checkpoint_and_clean_shuffle,
    sum_column,
)
from tallyline.stats.joins import broadcast_if_small

PIECE_KEY = ["key", "digest"]
MAX_PIECES_PER_KEY = 2000
RECUT_FACTOR = 14
SYMBOLS_PER_BUCKET = 1 << 18
WINDOWS_PER_STEP = 1 << 16

OCCURRENCE = np.dtype(
    [
        ("key", "i8"),
        ("digest", "i8"),
        ("owner", "i8"),
        ("version", "i8"),
        ("start", "i4"),
        ("length", "i4"),
    ]
)


class Alphabet(NamedTuple):
    """Defines how text is tokenised into symbols, in Python tasks and in column expressions."""

    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    bytes_per_symbol: int
    sequence: Callable[[Column], Column]
    part: Callable[
        [Column, Column, Column], Column
    ]  # 1-based slice of a sequence, as text


def search_pieces(
    texts: DataFrame,
    alphabet: Alphabet,
    window: int,
    search_fn: Callable[[DataFrame], DataFrame],
    across_owners: bool = False,
    gram: int | None = None,
) -> DataFrame:
    """Run ``search_fn`` on the distinct pieces of ``texts`` and join the results to each occurrence.

    ``texts`` has ``text``, ``owner`` and ``version``. ``search_fn`` receives one row per distinct
    piece: its ``bucket``, ``key``, ``digest``, ``text``, number of ``copies``, ``first_owner`` and
    ``last_owner``. It returns the key and digest, a ``start`` offset in the piece and any extra
    columns. The result has ``owner``, ``version``, the ``start`` offset in the source text and the
    extra columns. With ``across_owners``, windows that repeat only within one owner may be skipped.
    """
    gram = gram or max(1, window // 5)
    n_symbols = sum_column(texts, F.octet_length("text")) / alphabet.bytes_per_symbol
    occurrences = checkpoint_and_clean_shuffle(
        find_duplicate_key_records(
            texts.select("text", *ROW_KEY),
            partial(_find_piece_occurrences, alphabet.symbols, window, gram),
            OCCURRENCE,
            expected_records=2 * n_symbols / (window - gram + 2),
            across="owner" if across_owners else None,
        )
    )
    distinct_pieces = checkpoint_and_clean_shuffle(_deduplicate_pieces(occurrences))
    hot_key_counts = checkpoint_and_clean_shuffle(
        distinct_pieces.groupBy("key")
        .count()
        .filter(F.col("count") > MAX_PIECES_PER_KEY)
    )
    n_hot_keys = hot_key_counts.count() if gram < window else 0
    pieces = checkpoint_and_clean_shuffle(_with_text(distinct_pieces, texts, alphabet))
    n_buckets = compute_num_groups(
        texts.sparkSession, sum_column(distinct_pieces, "length"), SYMBOLS_PER_BUCKET
    )
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(n_buckets)))

    if n_hot_keys:
        hot_keys = broadcast_if_small(hot_key_counts.select("key"), n_hot_keys)
        longer_gram = window - (window - gram) // RECUT_FACTOR
        hot_key_matches = _search_pieces_as_texts(
            pieces.join(hot_keys, "key", "left_semi"),
            lambda piece_texts: search_pieces(
                piece_texts, alphabet, window, search_fn, across_owners, longer_gram
            ),
        )
        matches = checkpoint_and_clean_shuffle(hot_key_matches).unionByName(
            checkpoint_and_clean_shuffle(
                search_fn(pieces.join(hot_keys, "key", "left_anti"))
            )
        )
    else:
        matches = checkpoint_and_clean_shuffle(search_fn(pieces))
    piece_offsets = occurrences.select(
        *PIECE_KEY, *ROW_KEY, F.col("start").alias("shift")
    )
    joined = piece_offsets.join(matches.hint("merge"), PIECE_KEY)
    return joined.withColumn("start", F.expr("start + shift")).drop("shift", *PIECE_KEY)


def _deduplicate_pieces(occurrences: DataFrame) -> DataFrame:
    """Return one row per distinct piece, with its copy count, last owner and first occurrence."""
    return (
        occurrences.groupBy(*PIECE_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.max("owner").alias("last_owner"),
            F.min(F.struct(*ROW_KEY, "start", "length")).alias("first"),
        )
        .select(*PIECE_KEY, "copies", "last_owner", "first.*")
    )


def _with_text(
    distinct_pieces: DataFrame, texts: DataFrame, alphabet: Alphabet
) -> DataFrame:
    piece_struct = F.struct(*PIECE_KEY, "copies", "last_owner", "start", "length")
    pieces_by_text = distinct_pieces.groupBy(*ROW_KEY).agg(
        F.collect_list(piece_struct).alias("wanted")
    )
    source_texts = texts.dropDuplicates(ROW_KEY).join(
        pieces_by_text.hint("merge"), ROW_KEY
    )
    return (
        source_texts.select(
            "owner", "wanted", alphabet.sequence(F.col("text")).alias("sequence")
        )
        .select(F.col("owner").alias("first_owner"), "sequence", F.inline("wanted"))
        .withColumn(
            "text",
            alphabet.part(F.col("sequence"), F.col("start") + 1, F.col("length")),
        )
        .drop("sequence", "start", "length")
    )


def _search_pieces_as_texts(
    pieces: DataFrame, search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Search each piece as a standalone text, using its first and last copy as representatives."""
    pieces = checkpoint_and_clean_shuffle(
        pieces.withColumn("version", F.xxhash64(*PIECE_KEY))
    )
    owners = F.expr(
        "explode(slice(array(last_owner, first_owner), 1, least(copies, 2))) AS owner"
    )
    matches = search_fn(pieces.select("text", owners, "version"))
    key_lookup = pieces.select(
        *PIECE_KEY, F.col("last_owner").alias("owner"), "version"
    )
    return matches.join(key_lookup.hint("merge"), ROW_KEY).drop(*ROW_KEY)


def _find_piece_occurrences(
    read: Callable,
    window: int,
    gram: int,
    texts: pa.Array,
    owners: pa.Array,
    versions: pa.Array,
) -> np.ndarray:
    symbols, offsets = read(texts)
    keys, starts, ends = cut(symbols, offsets, window, gram)
    rows = positions_to_row_indices(offsets, starts)
    view = memoryview(symbols)
    digests = (
        xxhash.xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    occurrences = np.empty(len(keys), OCCURRENCE)
    occurrences["key"], occurrences["digest"] = keys, np.fromiter(
        digests, np.uint64, len(keys)
    )
    occurrences["owner"], occurrences["version"] = (
        owners.to_numpy()[rows],
        versions.to_numpy()[rows],
    )
    occurrences["start"], occurrences["length"] = starts - offsets[rows], ends - starts
    return occurrences


def _find_key_runs(
    symbols: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the key and first window of each run of equal keys, and the minimizer shifts.

    A minimizer shift is a window whose key is unchanged although the n-gram that produced it has
    just slid out, because a later n-gram has the same hash.
    """
    chunks = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for offset in range(0, len(symbols) - window + 1, WINDOWS_PER_STEP):
        hashes = hash_ngrams(symbols[offset : offset + WINDOWS_PER_STEP + window], gram)
        minimizers = rolling_reduce(hashes, window - gram + 1, np.minimum)
        is_run_start = mark_run_starts(minimizers)
        minimizer_shifts = np.flatnonzero(
            (hashes[: len(minimizers) - 1] == minimizers[1:]) & ~is_run_start[1:]
        )
        chunks.append(
            (
                minimizers[is_run_start],
                np.flatnonzero(is_run_start) + offset,
                minimizer_shifts + offset + 1,
            )
        )
    keys, starts, minimizer_shifts = map(np.concatenate, zip(*chunks))
    is_run_start = mark_run_starts(keys)
    return keys[is_run_start], starts[is_run_start], minimizer_shifts


def cut(
    symbols: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Split texts into pieces that cover each window once, and return their keys, starts and ends.

    A window can repeat within one run only across a minimizer shift, as in periodic text. Such a
    run is split at its first shift, so that its key is detected as a duplicate, and then into
    pieces of the usual length.
    """
    keys, key_starts, minimizer_shifts = _find_key_runs(symbols, window, gram)
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([key_starts, offsets, window_ends]))
    is_first_shift = mark_run_starts(bounds.searchsorted(minimizer_shifts))
    bounds = np.sort(np.concatenate([bounds, minimizer_shifts[is_first_shift]]))
    bounds = bounds[mark_run_starts(bounds)]
    in_text = bounds[:-1] < window_ends[positions_to_row_indices(offsets, bounds[:-1])]
    run_starts = bounds[:-1][in_text]
    run_ends = bounds[1:][in_text]

    max_windows = window - gram + 1
    n_pieces = (run_ends - run_starts + max_windows - 1) // max_windows
    starts = run_starts.repeat(n_pieces) + max_windows * concat_ranges(
        np.zeros_like(n_pieces), n_pieces
    )
    ends = np.minimum(starts + max_windows, run_ends.repeat(n_pieces)) + window - 1
    return keys[positions_to_row_indices(key_starts, starts)], starts, ends
