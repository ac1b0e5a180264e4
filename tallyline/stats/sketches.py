"""Mergeable, bounded-size sketches for approximate distinct counts and quantiles."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numeric import ColumnOrName, double

# 2^14 HyperLogLog buckets take about 8 KB and have a standard error of 0.8%.
DISTINCT_PRECISION = 14
# A KLL sketch of this size takes 400 KB and has a rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384
NUM_MERGE_GROUPS = 1024


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate a column into a HyperLogLog sketch.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), DISTINCT_PRECISION
    )


def distinct_estimate(sketch: ColumnOrName) -> Column:
    """Aggregate :func:`distinct_sketch` results into an estimated distinct non-null count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def quantile_sketch(value: ColumnOrName) -> Column:
    """Aggregate a numeric column into a KLL quantile sketch."""
    return F.kll_sketch_agg_double(double(value), QUANTILE_SKETCH_SIZE)


def quantile_estimates(sketch: ColumnOrName, probabilities: Iterable[float]) -> Column:
    """Aggregate :func:`quantile_sketch` results into approximate quantiles, or null if empty."""
    merged = F.kll_merge_agg_double(sketch, QUANTILE_SKETCH_SIZE)
    ranks = F.expr(f"array({', '.join(f'{q}D' for q in probabilities)})")
    quantiles = F.kll_sketch_get_quantile_double(merged, ranks)
    return F.when(F.kll_sketch_get_n_double(merged) > 0, quantiles)


def build_partial_sketches(df: DataFrame, *sketches: Column) -> DataFrame:
    """Aggregate a table into a bounded number of partial sketches for the caller to merge.

    A global aggregate would send the sketches of every input partition to one task.
    """
    grouped = df.withColumn(
        "_group", F.spark_partition_id() % NUM_MERGE_GROUPS
    ).groupBy("_group")
    return grouped.agg(*sketches).drop("_group")
