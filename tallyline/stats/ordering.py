"""Distributed running totals for groups too large for one task.

A plain window processes a whole group in one task. Here the rows are range-partitioned into
slices of about equal size, each slice is summed independently, and only the slice totals are
combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyline.functions.numeric import ColumnOrName
from tallyline.stats import joins
from tallyline.storage.scratch import materialize

SLICE = "_slice"
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_range_slices(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition ``df`` and add a slice ID that is non-decreasing in ``order``.

    Spark resamples the range boundaries on each execution, so read the result once or
    materialize it.
    """
    return df.repartitionByRange(*order).withColumn(SLICE, F.spark_partition_id())


def slice_large_groups(
    df: DataFrame,
    key: str,
    order: Sequence[ColumnOrName],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`with_range_slices` to groups too large for one task; others get one slice each.

    Only the large groups incur the extra shuffle. Slices are ordered within a group only.
    Pass precomputed row counts per key as ``sizes`` to save a pass over the data.
    """
    sizes = df.groupBy(key).count() if sizes is None else sizes.toDF(key, "count")
    hot_keys = materialize(joins.hot_keys(sizes, key, "count", joins.ROWS_PER_PART))
    unsliced = df.withColumn(SLICE, F.lit(0))
    if hot_keys.isEmpty():
        return unsliced
    sliced = with_range_slices(
        df.join(F.broadcast(hot_keys), key, "left_semi"), [key, *order]
    )
    return unsliced.join(F.broadcast(hot_keys), key, "left_anti").unionByName(sliced)


def running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running sum ``<measure>_so_far`` and ``<measure>_total`` per group.

    ``order`` must be unique within each group.
    """
    sliced = materialize(with_range_slices(df, [*by, *order]))
    slice_window = Window.partitionBy(*by, SLICE)
    if sliced.rdd.getNumPartitions() <= 1:
        # AQE coalesced the rows into a single partition, so no slice offsets are needed.
        window = slice_window.orderBy(*order)
        sums = _window_sums(measures, "so_far", window.rowsBetween(*CUMULATIVE_FRAME))
        sums |= _window_sums(measures, "total", window.rowsBetween(*UNBOUNDED_FRAME))
        return sliced.withColumns(sums).drop(SLICE)

    # Each slice starts with an offset row holding the sum of all preceding slices.
    window = slice_window.orderBy(F.asc_nulls_last("_opening"), *order).rowsBetween(
        *CUMULATIVE_FRAME
    )
    sums = _window_sums(measures, "so_far", window)
    sums |= {
        f"{name}_total": F.first(f"{name}_total").over(window) for name in measures
    }
    return (
        sliced.unionByName(
            _slice_offsets(sliced, measures, by), allowMissingColumns=True
        )
        .withColumns(sums)
        .filter("_opening IS NULL")
        .drop("_opening", SLICE)
    )


def _window_sums(
    measures: Sequence[str], suffix: str, window: WindowSpec
) -> dict[str, Column]:
    return {f"{name}_{suffix}": F.sum(name).over(window) for name in measures}


def _slice_offsets(
    sliced: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return each measure's sum over preceding slices and its group total, per group and slice.

    These windows process at most one row per range partition for each group.
    """
    group_window = Window.partitionBy(*by).orderBy(SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    columns = {name: F.sum(name).over(preceding_window) for name in measures}
    columns |= _window_sums(
        measures, "total", group_window.rowsBetween(*UNBOUNDED_FRAME)
    )
    return (
        sliced.groupBy(*by, SLICE)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumns({**columns, "_opening": F.lit(True)})
    )
