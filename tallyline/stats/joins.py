"""Join helpers for skewed keys.

Adaptive query execution splits a skewed partition only when both sides of the join come directly
from a shuffle, and only based on its size in bytes. That does not cover self-joins or joining lines
back to their own aggregate, so those joins salt their hot keys here.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
ROWS_PER_PART = 100_000
MAX_PARTS = 10_000
# Any key outside the top 100,000 has less than 1/100,000 of the rows and is joined without salting.
MAX_HOT_KEYS = 100_000
MAX_BROADCAST_ROWS = 500_000
BYTES_PER_ROW = 128


def size_weighted_count(df: DataFrame) -> int:
    """Return the larger of the row count and total string/binary bytes over ``BYTES_PER_ROW``."""
    varlen_cols = [
        F.col(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    n_rows, *sizes = df.agg(
        F.count("*"), *[F.sum(F.octet_length(c)) for c in varlen_cols]
    ).first()
    return max(n_rows, sum(filter(None, sizes)) // BYTES_PER_ROW)


def broadcast_if_small(
    df: DataFrame, n_rows: int, fallback_hint: str = "merge"
) -> DataFrame:
    """Hint a broadcast join if ``n_rows`` is within the threshold, else apply ``fallback_hint``."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df.hint(fallback_hint)


def broadcast_or_shuffle_hash(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast or shuffle hash join, to avoid sorting a much larger other side."""
    return broadcast_if_small(df, n_rows, "shuffle_hash")


def semi_join_filter(
    batch: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps the rows of a table whose keys are in a materialized batch.

    If the batch is small enough to broadcast, the table is scanned without a shuffle.
    """
    batch_keys = batch.select(*keys)
    batch_keys = broadcast_if_small(batch_keys, size_weighted_count(batch_keys))
    return lambda df: df.join(batch_keys, list(keys), "left_semi").select(*df.columns)


def hot_keys(sizes: DataFrame, key: str, size: str, rows_per_salt: int) -> DataFrame:
    """Return the hot keys and their salt bucket counts, capped so the result can be broadcast."""
    n_salts = F.least(F.ceil(F.col(size) / rows_per_salt), F.lit(MAX_PARTS)).cast("int")
    skewed_keys = sizes.filter(F.col(size) > rows_per_salt).select(
        key, n_salts.alias("_parts")
    )
    return skewed_keys.orderBy(F.desc("_parts"), key).limit(MAX_HOT_KEYS)


def salt_rows(
    rows: DataFrame, hot: DataFrame, key: str, salt_source: Column
) -> DataFrame:
    """Add a salt: the integer ``salt_source`` modulo the key's bucket count from :func:`hot_keys`.

    Null keys never match, so they are spread over the full range of ``salt_source``.
    """
    bucket = F.pmod(salt_source, F.coalesce("_parts", F.lit(1)))
    salt = F.when(F.isnull(key), salt_source).otherwise(bucket)
    return (
        rows.join(F.broadcast(hot), key, "left").withColumn(SALT, salt).drop("_parts")
    )


def replicate_across_salts(rows: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    """Replicate each row across all of its key's salt buckets from :func:`hot_keys`."""
    salts = F.expr("explode(sequence(0, coalesce(_parts, 1) - 1))")
    return (
        rows.join(F.broadcast(hot), key, "left").withColumn(SALT, salts).drop("_parts")
    )


def salted_join(
    lines: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join each line to its row in the materialized ``lookup_df`` with a salted shuffle join.

    Hot keys are identified by the lookup's ``n_lines`` column. The salt is a hash of the row's
    content and, to spread duplicates, its source partition ID. Unlike a random salt, both are
    deterministic across task retries.
    """
    attrs = lookup_df.drop("n_lines")
    skewed_keys = hot_keys(lookup_df, key, "n_lines", ROWS_PER_PART)
    with_partition_id = lines.withColumn("_origin", F.spark_partition_id())
    salted = salt_rows(
        with_partition_id, skewed_keys, key, F.hash(*with_partition_id.columns)
    )
    joined = salted.join(
        replicate_across_salts(attrs, skewed_keys, key), [key, SALT], how
    )
    return joined.select(*lines.columns, *attrs.drop(key).columns)


def lookup_join(
    lines: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Broadcast join ``lookup_df`` if it is small enough, falling back to :func:`salted_join`."""
    attrs = lookup_df.drop("n_lines")
    if size_weighted_count(attrs) > MAX_BROADCAST_ROWS:
        return salted_join(lines, lookup_df, key, how)
    return lines.join(F.broadcast(attrs), key, how).select(
        *lines.columns, *attrs.drop(key).columns
    )
