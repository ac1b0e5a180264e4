"""Remove long duplicate byte strings by merging per-shard Burrows-Wheeler transforms (BWTs).

A suffix array of the whole corpus would not fit in one task, so the corpus is first partitioned
into buckets that colocate all occurrences of any long string (see :mod:`tallyline.llm.pieces`).
Each shard of a bucket sorts its own suffixes and emits only its BWT. The BWTs of a bucket are then
merged by interleave refinement, and duplicates are found as intervals with long common prefixes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.arrays import (
    from_bytes,
    get_list_offsets,
    raw_bytes,
    mark_run_starts,
)
from tallyline.llm.bwt import BWT, locate, merge, mark_repeated_intervals, transform
from tallyline.llm.documents import select_keyed_texts, sanitize_text, with_findings
from tallyline.llm.pieces import Alphabet, search_pieces
from tallyline.llm.spans import REMOVAL_SCHEMA, remove_spans
from tallyline.llm.tasks import with_kernel_columns, map_groups

BYTE_ALPHABET = Alphabet(raw_bytes, 1, lambda text: text, F.substring)
SHARDS_PER_BUCKET = 4
SHARD_SCHEMA = {
    "symbols": "binary",
    "whole_rows": "array<int>",
    "keys": "array<long>",
    "digests": "array<long>",
    "copies": "array<long>",
}


def remove_repeated_bytes(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove every ``min_length``-byte substring that occurs more than once in the corpus.

    Texts are read as UTF-8. Matches never cross document boundaries, but may repeat within a
    document and may overlap. Matching uses the original input, and all occurrences are removed.
    Adds ``n_bytes``, ``n_removed``, ``removed`` (merged byte spans, end exclusive) and ``kept``,
    which is binary because a span may end inside a multibyte character.

    Null text is treated as empty. Each row is a separate document, so duplicate rows match each
    other, and ``doc_id`` may be null or non-unique. Texts are never truncated. Other columns are
    preserved, and empty input returns no rows.
    """
    if min_length < 1:
        raise ValueError("The minimum length must be positive.")
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    duplicates = search_pieces(
        texts, BYTE_ALPHABET, min_length, partial(_find_repeated_spans, min_length)
    )
    joined_df, spans_col = with_findings(docs, duplicates)
    schema = f"n_bytes long, {REMOVAL_SCHEMA}, kept binary"
    return with_kernel_columns(
        joined_df, [sanitize_text(), F.col(spans_col)], _remove_byte_spans, schema
    ).drop(spans_col)


def _find_repeated_spans(min_length: int, pieces: DataFrame) -> DataFrame:
    sharded_df = pieces.withColumn("shard", F.pmod("digest", F.lit(SHARDS_PER_BUCKET)))
    inputs = ["bucket", "text", "key", "digest", "copies"]
    bwt_df = map_groups(
        sharded_df.select("shard", *inputs).groupBy("bucket", "shard"),
        inputs,
        _transform_shard,
        ", ".join(["bucket long", *map(" ".join, SHARD_SCHEMA.items())]),
    )
    return map_groups(
        bwt_df.groupBy("bucket"),
        list(SHARD_SCHEMA),
        partial(_merge_bucket, min_length),
        "key long, digest long, start int, length int",
    )


def _transform_shard(buckets: pa.Array, texts: pa.Array, *labels: pa.Array) -> list:
    bwt = transform(*raw_bytes(texts))
    ordered_labels = [[label.to_numpy()[bwt.strings]] for label in labels]
    return [buckets[:1], [bwt.symbols.tobytes()], [bwt.whole_rows], *ordered_labels]


def _merge_bucket(
    min_length: int, symbols: pa.Array, whole_rows: pa.Array, *labels: pa.Array
):
    """Merge a bucket's shard BWTs and return the duplicate spans in each piece."""
    shards = [
        BWT(
            np.frombuffer(buffer, np.uint8),
            rows.values.to_numpy(),
            np.arange(len(rows)),
        )
        for buffer, rows in zip(symbols.to_pylist(), whole_rows)
    ]
    keys, digests, copies = (label.flatten().to_numpy() for label in labels)
    merged = merge(shards, min_length)
    row_to_piece, suffix_lengths = locate(shards, merged)
    rows = np.flatnonzero(
        mark_repeated_intervals(merged, copies.take(row_to_piece), min_length)
        & (suffix_lengths >= min_length)
    )
    piece_lengths = np.bincount(row_to_piece) - 1
    piece_ids = row_to_piece[rows].astype(np.int64)
    matches = np.sort(piece_ids << 32 | piece_lengths[piece_ids] - suffix_lengths[rows])
    run_starts = np.flatnonzero(mark_run_starts(matches - np.arange(len(matches))))
    piece_ids, starts = np.divmod(matches[run_starts], 1 << 32)
    return (
        keys[piece_ids],
        digests[piece_ids],
        starts,
        np.diff(run_starts, append=len(matches)) + min_length - 1,
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    data, offsets = raw_bytes(texts)
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    starts = starts + offsets[:-1].repeat(np.diff(get_list_offsets(spans)))
    removal = remove_spans(offsets, starts, starts + lengths)
    deduped_bytes = from_bytes(data[removal.keep], removal.kept_offsets)
    return np.diff(offsets), removal.n_removed, removal.runs, deduped_bytes
