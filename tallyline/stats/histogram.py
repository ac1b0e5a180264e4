"""Equal-width histograms and Gaussian kernel density estimates.

The input is read twice, for its range and for the counts, so pass a stored or materialized table.
Decimals and integers are binned with exact arithmetic; a double within floating-point tolerance
of a bin edge is treated as equal to that edge.
"""

import math
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numeric import (
    EPSILON,
    ColumnOrName,
    to_column,
    snap_to_zero,
    double,
    finite_or_null,
)
from tallyline.functions.reshape import create_single_row_df

BINS = 50
NEGLIGIBLE_DENSITY = 1e-15


@dataclass(frozen=True)
class _Axis:
    """Equal-width bins over a column's range. Values are divided by ``unit`` for reporting."""

    low: Decimal | float | int
    high: Decimal | float | int
    bins: int
    unit: int
    n_values: int
    bandwidth: float | None

    @classmethod
    def over(cls, values: DataFrame, bins: int, unit: int) -> "_Axis":
        if bins < 1:
            raise ValueError("A histogram needs at least one bin.")
        n_values, low, high, stddev = values.selectExpr(
            "count(*)", "min(value)", "max(value)", "stddev_samp(value)"
        ).first()
        if n_values == 0:
            return cls(0, 0, 0, unit, 0, None)
        if high - low <= (EPSILON if isinstance(low, float) else 0):
            return cls(low, high, 1, unit, n_values, None)
        scott_bandwidth = stddev / unit * n_values ** (-1 / 5)
        return cls(low, high, bins, unit, n_values, scott_bandwidth)

    def every_bin(self) -> Column:
        """Return a generator expression that emits one row per bin.

        The slice handles zero bins, where ``sequence`` would otherwise count down.
        """
        return F.expr(
            f"explode(slice(sequence(1, {self.bins}), 1, {self.bins})) AS bin"
        )

    def bin_of(self, value: Column) -> Column:
        if self.bins <= 1:
            return F.lit(1)
        offset = value - F.lit(self.low)
        span = F.lit(self.high) - F.lit(self.low)
        if isinstance(self.low, float):
            bin_index = F.floor((offset + EPSILON) * self.bins / span)
        else:
            bin_index = F.call_function("div", offset * self.bins, span)
        return F.least(bin_index + 1, F.lit(self.bins)).cast("int")

    def edges(self) -> tuple[Column, Column]:
        """Return the lower and upper edges of the row's ``bin``."""
        low = Fraction(self.low) / self.unit
        high = Fraction(self.high) / self.unit
        width = (high - low) / max(self.bins, 1)
        edges_sql = ", ".join(
            f"{float(low + width * i)!r}D" for i in range(self.bins + 1)
        )
        return (
            F.expr(f"element_at(array({edges_sql}), bin)").alias("bin_start"),
            F.expr(f"element_at(array({edges_sql}), bin + 1)").alias("bin_end"),
        )


def _finite_values(df: DataFrame, value: ColumnOrName) -> DataFrame:
    return df.select(to_column(value).alias("value")).filter(
        finite_or_null("value").isNotNull()
    )


def histogram(
    df: DataFrame, value: ColumnOrName, count_col: str, bins: int = BINS
) -> DataFrame:
    """Count the finite values per bin, including empty bins.

    Bins are half-open, ``[start, end)``, except the last, which includes its upper edge. Constant
    input produces one bin, and input with no finite values produces no rows.
    """
    values = _finite_values(df, value)
    axis = _Axis.over(values, bins, unit=1)
    return (
        values.select(axis.bin_of(F.col("value")).alias("bin"), "value")
        .unionByName(
            create_single_row_df(df.sparkSession, axis.every_bin()),
            allowMissingColumns=True,
        )
        .groupBy("bin")
        .agg(F.count("value").alias(count_col))
        .select("bin", *axis.edges(), count_col)
    )


def histogram_with_density(
    df: DataFrame, value: ColumnOrName, count_col: str, bins: int = BINS, unit: int = 1
) -> DataFrame:
    """Compute a :func:`histogram` with the kernel density at each bin's centre.

    The density is null for constant input. The result describes ``value / unit``, which lets a
    quotient be binned without rounding it. The kernel is evaluated once per distinct value and
    bin centre, then weighted by the value's frequency.
    """
    values = _finite_values(df, value)
    axis = _Axis.over(values, bins, unit)
    start, end = axis.edges()
    bandwidth = F.lit(axis.bandwidth).cast("double")
    distance = (F.col("point") - (start + end) / 2) / bandwidth
    kernel_sum = F.sum(F.col("n") * F.exp(distance * distance * -0.5))
    density = kernel_sum / (bandwidth * (axis.n_values * math.sqrt(2 * math.pi)))
    return (
        values.groupBy("value")
        .agg(F.count("*").alias("n"))
        .select(
            "n",
            axis.bin_of(F.col("value")).alias("home"),
            (double("value") / unit).alias("point"),
        )
        .select("*", axis.every_bin())
        .groupBy("bin")
        .agg(
            F.expr("sum(if(home = bin, n, 0))").alias(count_col),
            density.alias("density"),
        )
        .select(
            "bin",
            start,
            end,
            count_col,
            snap_to_zero("density", NEGLIGIBLE_DENSITY).alias("density"),
        )
    )
