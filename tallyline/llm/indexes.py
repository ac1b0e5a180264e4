"""Match rows against a lookup table using broadcast indexes sharded by size."""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.tasks import (
    ROW_BYTES,
    with_kernel_columns,
    get_unused_column_name,
    sum_column,
)
from tallyline.storage.scratch import materialize

SHARD_BYTES = 16 << 20


def build_broadcast_indexes(
    entries: DataFrame, size: Column, build: Callable
) -> list[Broadcast]:
    """Deduplicate ``entries``, shard them by total ``size`` and broadcast one index per shard.

    ``build`` takes a shard's columns, about ``SHARD_BYTES`` in total, and returns built-in or NumPy
    values.
    """
    entries = materialize(entries.distinct())
    n_shards = max(1, math.ceil(sum_column(entries, size + ROW_BYTES) / SHARD_BYTES))
    shard_id = F.pmod(F.xxhash64(*entries.columns), F.lit(n_shards))
    shards = (entries.filter(shard_id == shard).toArrow() for shard in range(n_shards))
    broadcast = entries.sparkSession.sparkContext.broadcast
    return [
        broadcast(build(*[c.combine_chunks() for c in shard.columns]))
        for shard in shards
    ]


def _search_shard(search: Callable, index: Broadcast, *columns):
    return [search(index.value, *columns)]


def with_matches(
    df: DataFrame,
    inputs: Sequence[Column],
    indexes: Sequence[Broadcast],
    search: Callable,
    match_type: str,
) -> tuple[DataFrame, str]:
    """Add an array column with each row's ``search(index, *inputs)`` matches across all indexes.

    Returns the DataFrame and the new column's name. A single index needs one pass and no shuffle.
    Multiple indexes get one pass each, so no task loads two, and their matches are joined back.
    """

    def probe(input_df: DataFrame, index: Broadcast, name: str) -> DataFrame:
        kernel = partial(_search_shard, search, index)
        return with_kernel_columns(
            input_df, inputs, kernel, f"{name} array<{match_type}>"
        )

    name = get_unused_column_name(df)
    if len(indexes) == 1:
        return probe(df, indexes[0], name), name
    key = F.md5(F.to_json(F.array(*inputs))).alias("key")
    shard_matches = [
        probe(df, index, name).select(key, F.explode(name).alias("one"))
        for index in indexes
    ]
    matches = (
        reduce(DataFrame.union, shard_matches)
        .groupBy("key")
        .agg(F.collect_set("one").alias("all"))
    )
    joined = df.select(F.struct("*").alias("row"), key).join(
        materialize(matches), "key", "left"
    )
    return joined.select("row.*", F.coalesce("all", F.array()).alias(name)), name
