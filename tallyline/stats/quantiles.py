"""Exact quantiles, summary statistics and equal-frequency bins.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. These functions
count each distinct value map-side and rank it with distributed running totals instead.
Input is in long format: a ``value`` column, optional group columns and an optional weight.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numeric import ColumnOrName, to_column, double
from tallyline.functions.reshape import (
    NamedColumns,
    to_named_columns,
    padded,
    stack_columns,
)
from tallyline.stats.ordering import running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def compute_cumulative_counts(
    values: DataFrame,
    by: Sequence[str] = (),
    weight: str | None = None,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Return cumulative counts, with one row per group and distinct non-null ``value``.

    ``n`` is the value's frequency, ``n_so_far`` the inclusive cumulative count, and ``n_total``
    the group's total count. The aggregates below compute quantiles from this table.
    """
    order = ["value", *tie_breakers]
    value_counts = (
        values.filter("value IS NOT NULL")
        .groupBy(*by, *order)
        .agg((F.sum(weight) if weight else F.count("*")).alias("n"))
        .withColumn("sum", F.expr("double(value) * n"))
    )
    return running_totals(value_counts, order, ["n", "sum"], by)


def _value_at_position_sql(position: str, value: str = "value") -> str:
    return f"min(CASE WHEN n_so_far > {position} THEN {value} END)"


def _quantile_position_sql(q: float, n: str = "n_total") -> str:
    """Return SQL for a quantile's zero-based position in ``n`` sorted values, as a decimal."""
    return f"{q}BD * ({n} - 1)"


def lower_quantile(q: float) -> Column:
    """Return an aggregate for the largest value at or below quantile ``q``."""
    return F.expr(_value_at_position_sql(f"floor({_quantile_position_sql(q)})"))


def higher_quantile(q: float) -> Column:
    """Return an aggregate for the smallest value at or above quantile ``q``."""
    return F.expr(_value_at_position_sql(f"ceil({_quantile_position_sql(q)})"))


def quantile(q: float) -> Column:
    """Return an aggregate for quantile ``q``, using linear interpolation."""
    lower = double(lower_quantile(q))
    upper = double(higher_quantile(q))
    return lower + (upper - lower) * F.expr(
        f"double({_quantile_position_sql(q, 'max(n_total)')} % 1)"
    )


def quartiles() -> list[Column]:
    """Return the ``p25``, ``p50`` and ``p75`` aggregates."""
    return [quantile(q).alias(name) for name, q in QUARTILES.items()]


def bin_edges(bins: int, value: str = "value") -> Column:
    """Return an aggregate for the maximum ``value`` of each equal-frequency bin except the last.

    With :func:`bin_number`, ascending rank r of n gets bin ``max(1, ceil(bins * (r-1) / (n-1)))``
    and ties share a bin. ``ntile`` would split ties, and sizes its bins differently.
    """
    edges = [
        _value_at_position_sql(f"({i} * (n_total - 1)) div {bins}", value)
        for i in range(1, bins)
    ]
    return F.expr(f"array({', '.join(edges)})")


def bin_number(value: ColumnOrName, edges: Sequence) -> Column:
    """Return 1 plus the number of bin edges that the value exceeds, or null for a null value."""
    value = to_column(value)
    return reduce(
        add,
        [(value > edge).cast("int") for edge in edges],
        F.when(value.isNotNull(), 1),
    )


def summarize_cumulative_counts(
    cumulative_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, quartiles and max.

    Expects the output of :func:`compute_cumulative_counts`.
    """
    sum_squares = "sum(n * pow(double(value) - sum_total / n_total, 2))"
    stddev = (
        f"sqrt(try_divide(if(min(value) < max(value), {sum_squares}, 0), sum(n) - 1))"
    )
    return cumulative_counts.groupBy(*by).agg(
        F.expr("coalesce(sum(n), 0) AS n"),
        F.expr("max(sum_total / n_total) AS mean"),
        F.expr(f"{stddev} AS std"),
        F.expr("double(min(value)) AS min_value"),
        *quartiles(),
        F.expr("double(max(value)) AS max_value"),
    )


def unpivot_metrics(df: DataFrame, metrics: NamedColumns, *id_cols) -> DataFrame:
    """Unpivot numeric expressions into ``(metric, value)`` rows, retaining ``id_cols``."""
    metric_cols = {
        name: double(value) for name, value in to_named_columns(metrics).items()
    }
    return df.select(*id_cols, stack_columns(metric_cols, "metric", "value"))


def summarize(
    df: DataFrame, metrics: NamedColumns, weight: str | None = None
) -> DataFrame:
    """Return one row of summary statistics per metric, including metrics with no values."""
    values = unpivot_metrics(df, metrics, *([weight] if weight else []))
    cumulative_counts = compute_cumulative_counts(values, ["metric"], weight)
    return summarize_cumulative_counts(
        padded(cumulative_counts, "metric", metrics), ["metric"]
    )


def small_group_summary(value: ColumnOrName) -> list[Column]:
    """Return single-pass aggregates for the same statistics as :func:`summarize`.

    Intended for small groups whose size is bounded by the number of calendar periods.
    """
    value = double(value)
    return [
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        (F.stddev_samp(value) * F.signum(F.max(value) - F.min(value))).alias("std"),
        F.min(value).alias("min_value"),
        *[F.percentile(value, q).alias(name) for name, q in QUARTILES.items()],
        F.max(value).alias("max_value"),
    ]
