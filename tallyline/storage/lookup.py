"""A Parquet layout and matching filter for efficient lookups of a small batch in a large table.

Rows are clustered by key in small row groups with Bloom filters. The batch's keys are pushed down
to the scan, which then skips row groups with no matching keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.stats.key_sets import KeySet

ROWS_PER_GROUP = 50_000
MAX_LISTED_KEYS = 1000

KeyFilter = Callable[[DataFrame], DataFrame]


def write_clustered(rows: DataFrame, keys: Sequence[str], path: str) -> None:
    """Write Parquet clustered for lookups by the first key, or unclustered if ``keys`` is empty."""
    if not keys:
        return rows.write.parquet(path)
    options = {
        "parquet.block.row.count.limit": ROWS_PER_GROUP,
        f"parquet.bloom.filter.enabled#{keys[0]}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.fpp#{keys[0]}": 0.1 / MAX_LISTED_KEYS,
    }
    # Rebalancing produces evenly sized files and splits a hot key across several of them.
    clustered = rows.hint("rebalance", keys[0]).sortWithinPartitions(*keys)
    return clustered.write.options(**options).parquet(path)


def build_key_filter(batch: DataFrame, keys: Sequence[str]) -> KeyFilter:
    """Build a filter that keeps the rows of a stored table whose keys are in a materialized batch.

    The first key is pushed down to the scan as an IN list, or as a range if it has too many values.
    """
    key_col = F.col(keys[0])
    values = [
        row[0]
        for row in batch.select(key_col).dropna().distinct().take(MAX_LISTED_KEYS + 1)
    ]
    if len(values) <= MAX_LISTED_KEYS:
        pushdown_predicate = key_col.isin(values)
    else:
        pushdown_predicate = key_col.between(
            *batch.agg(F.min(key_col), F.max(key_col)).first()
        )
    exact_filter = KeySet(batch, keys).keep
    return lambda df: exact_filter(df.filter(pushdown_predicate))
