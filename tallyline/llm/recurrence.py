"""Find records with duplicate keys when records far outnumber the rows of the corpus.

Most keys are unique and are shuffled only to confirm that. Records are therefore packed into one
binary value per bucket for the shuffle, and only those with duplicate keys become rows.

Key skew is handled on both sides of the shuffle. When a key is already hot within a map-side
buffer, one record goes to the key's bucket to flag it and the rest are salted across all buckets.
On the reduce side, records with hot keys are flushed early instead of staying in the buffer.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyline.llm.arrays import (
    from_bytes,
    join_sorted_keys,
    mix64,
    raw_bytes,
    mark_run_starts,
)
from tallyline.llm.tasks import limit_arrow_batch_size, compute_num_groups, iter_slices

LOAD_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20
HOT_IN_A_LOAD = 8
CROWDED = 4096
SPARK_TYPES = {"int64": "long", "int32": "int", "int16": "short"}
NO_KEYS = np.zeros(0, np.int64)


def find_duplicate_key_records(
    df: DataFrame,
    emit: Callable[..., np.ndarray],
    record_dtype: np.dtype,
    expected_records: float,
    across: str | None = None,
) -> DataFrame:
    """Return a row for each emitted record with a duplicate ``key``, using a single shuffle.

    ``emit`` maps a slice of the columns of ``df`` (a text and its identifying columns) to an array
    of ``record_dtype``. Each row includes the ``frequency`` of its key, reported as ``CROWDED`` for
    all hot keys. With ``across``, a key that is not hot is kept only if its records have more than
    one distinct value in that field.
    """

    def filter_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _filter_duplicate_keys(record_dtype, across, batches)

    limit_arrow_batch_size(df.sparkSession)
    n_buckets = compute_num_groups(
        df.sparkSession, expected_records * record_dtype.itemsize, BUCKET_BYTES
    )
    # Sort so that a retried task builds the same buffers.
    packed = df.sortWithinPartitions(df.columns[1:]).mapInArrow(
        partial(_pack_into_buckets, emit, n_buckets),
        "bucket long, hot boolean, records binary",
    )
    fields = [
        f"{name} {SPARK_TYPES.get(record_dtype[name].name, 'binary')}"
        for name in record_dtype.names
    ]
    return packed.groupBy("bucket").applyInArrow(
        filter_bucket, ", ".join([*fields, "frequency int"])
    )


def _count_key_frequencies(
    records: np.ndarray, across: str | None = None, hot_keys: np.ndarray = NO_KEYS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each record's key frequency (1 for non-duplicates) and one record index per key."""
    order = np.ascontiguousarray(records["key"]).argsort()
    keys = records["key"][order]
    is_run_start = mark_run_starts(keys)
    key_ids = np.cumsum(is_run_start) - 1
    counts = np.minimum(np.bincount(key_ids), CROWDED)
    counts[join_sorted_keys(keys[is_run_start], hot_keys)[1]] = CROWDED
    if across:
        duplicates = np.flatnonzero(~is_run_start)
        value_changes = duplicates[
            records[across][order[duplicates]] != records[across][order[duplicates - 1]]
        ]
        all_equal = np.bincount(key_ids[value_changes], minlength=len(counts)) == 0
        counts[all_equal & (counts < CROWDED)] = 1
    frequencies = np.empty(len(records), np.int32)
    frequencies[order] = counts[key_ids]
    return frequencies, order[is_run_start]


def _iter_record_buffers(
    emit: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        for columns in iter_slices(batch.columns):
            buffer.append(emit(*columns))
            if sum(records.nbytes for records in buffer) >= LOAD_BYTES:
                yield np.concatenate(buffer)
                buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _pack_into_buckets(
    emit: Callable, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for records in _iter_record_buffers(emit, batches):
        frequencies, representatives = _count_key_frequencies(records)
        is_hot = frequencies >= HOT_IN_A_LOAD
        salts = np.arange(len(records)) * is_hot
        salts[representatives] = 0
        buckets = (mix64(records["key"] + salts) % np.uint64(n_buckets)).astype(
            np.int64
        )
        group_ids = (2 * buckets + is_hot).astype(np.min_scalar_type(2 * n_buckets))
        order = group_ids.argsort(kind="stable")
        starts = np.flatnonzero(mark_run_starts(group_ids[order]))
        offsets = np.append(starts, len(records)) * records.itemsize
        packed = from_bytes(records.take(order).view(np.uint8), offsets).cast(
            pa.binary()
        )
        first_indices = order[starts]
        yield pa.record_batch(
            {
                "bucket": buckets[first_indices],
                "hot": is_hot[first_indices],
                "records": packed,
            }
        )


def _filter_duplicate_keys(
    record_dtype: np.dtype, across: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    buffer = np.zeros(0, record_dtype)
    hot_keys = NO_KEYS
    flush_threshold = 2 * BUCKET_BYTES
    for batch in batches:
        hot_records = raw_bytes(batch["records"].filter(batch["hot"]))[0].view(
            record_dtype
        )
        hot_keys = np.union1d(hot_keys, hot_records["key"])
        buffer = np.concatenate(
            [buffer.view(np.uint8), raw_bytes(batch["records"])[0]]
        ).view(record_dtype)
        if buffer.nbytes > flush_threshold:
            frequencies, _ = _count_key_frequencies(buffer, across, hot_keys)
            should_flush = frequencies == CROWDED
            yield _rows(buffer, frequencies, should_flush)
            buffer, hot_keys = buffer[~should_flush], np.union1d(
                hot_keys, buffer["key"][should_flush]
            )
            flush_threshold = buffer.nbytes + BUCKET_BYTES
    frequencies, _ = _count_key_frequencies(buffer, across, hot_keys)
    yield _rows(buffer, frequencies, frequencies > 1)


def _rows(
    records: np.ndarray, frequencies: np.ndarray, chosen: np.ndarray
) -> pa.RecordBatch:
    def to_arrow_array(values: np.ndarray) -> pa.Array:
        if values.dtype.name in SPARK_TYPES:
            return pa.array(values)
        offsets = np.arange(len(values) + 1) * values.itemsize
        return from_bytes(values.view(np.uint8), offsets).cast(pa.binary())

    columns = {
        name: to_arrow_array(records[name][chosen]) for name in records.dtype.names
    }
    return pa.record_batch(columns | {"frequency": frequencies[chosen]})
