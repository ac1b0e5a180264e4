"""Run vectorized kernels inside Spark tasks, on slices of bounded size.

A kernel takes one Arrow array per input column and returns one sequence per output column.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.llm.arrays import sizes_to_offsets, mark_run_starts
from tallyline.session import default_settings
from tallyline.storage.scratch import materialize

Kernel = Callable[..., Sequence]

SLICE_BYTES = 2 << 20
ROW_BYTES = 64
GROUPS_PER_CORE = 4
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already sets a batch size.

    Batches are up to 64 MB by default, and several copies are held off-heap. The setting is read
    at execution time, so it must remain set on the session.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, 3 * SLICE_BYTES)


def iter_slices(
    columns: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield row slices of ``columns``, each with about ``slice_bytes`` of the first column."""
    length_fn = (
        pc.list_value_length
        if pa.types.is_nested(columns[0].type)
        else pc.binary_length
    )
    offsets = sizes_to_offsets(
        length_fn(columns[0]).fill_null(0).to_numpy() + ROW_BYTES
    )
    slice_ids = offsets[:-1] * round(offsets[-1] / slice_bytes) // max(offsets[-1], 1)
    for start, end in pairwise(
        [*np.flatnonzero(mark_run_starts(slice_ids)), len(slice_ids)]
    ):
        yield [column.slice(start, end - start) for column in columns]


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
        for values, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def get_unused_column_name(df: DataFrame, *reserved_names: str) -> str:
    """Return a column name that does not collide with ``df.columns`` or ``reserved_names``."""
    name = "_spare"
    used_names = {column.lower() for column in (*df.columns, *reserved_names)}
    while name in used_names:
        name += "_"
    return name


def with_kernel_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    kernel: Kernel,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add a kernel's output columns, replacing existing columns with the same names.

    The kernel must return one row per input row. Only ``inputs`` are serialized to Python.
    """
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in iter_slices(batch.flatten(), slice_bytes):
                yield _to_record_batch(kernel(*columns), arrow_schema).to_struct_array()

    # The kernel is deterministic; the flag stops Spark from re-evaluating it for a later filter.
    udf = F.arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()
    temp_col = get_unused_column_name(df, *arrow_schema.names)
    input_struct = F.struct(
        *[column.alias(f"input_{i}") for i, column in enumerate(inputs)]
    )
    output_cols = {field: F.col(temp_col)[field] for field in arrow_schema.names}
    return (
        df.withColumn(temp_col, udf(input_struct))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def map_slices(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply a kernel to each slice of rows. The kernel may return any number of rows."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for columns in iter_slices(batch.columns):
                yield _to_record_batch(kernel(*columns), arrow_schema)

    return df.mapInArrow(run, schema)


def map_rows(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply a kernel to each row. The kernel may return any number of rows.

    Each input row is a packed block of data, passed as Arrow scalars.
    """
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for values in zip(*batch.columns):
                yield _to_record_batch(kernel(*values), arrow_schema)

    return df.mapInArrow(run, schema)


def map_groups(
    groups: GroupedData, inputs: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Apply a kernel to each group. The kernel may return any number of rows.

    The caller is responsible for bounding group size.
    """
    arrow_schema = _ddl_to_arrow_schema(schema)

    def run(group):
        columns = [group[name].combine_chunks() for name in inputs]
        return pa.Table.from_batches([_to_record_batch(kernel(*columns), arrow_schema)])

    return groups.applyInArrow(run, schema)


def compute_num_groups(spark: SparkSession, total_size: float, group_size: int) -> int:
    """Return the number of groups needed to meet the target size and keep all cores busy."""
    n_cores = spark.sparkContext.defaultParallelism
    return max(math.ceil(total_size / group_size), GROUPS_PER_CORE * n_cores)


def sum_column(df: DataFrame, column: Column) -> int:
    """Return the sum of a column, or 0 if there are no rows."""
    return df.agg(F.sum(column)).first()[0] or 0


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and have Spark delete its upstream shuffle files immediately.

    The files are never read again, but would otherwise remain until a later garbage collection.
    """
    with default_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df)
