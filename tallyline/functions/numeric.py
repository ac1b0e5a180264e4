"""Arithmetic helpers that implement the library's numeric conventions.

Monetary amounts are summed as decimals and cast to double only in results. Sums ignore nulls and
default to 0. Division by zero returns null, never an error or infinity.
"""

import sys
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Differences below this tolerance are treated as floating-point error.
EPSILON = 1e-9
ROUNDING_DECIMALS = 9


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def double(value: ColumnOrName) -> Column:
    return to_column(value).cast("double")


def as_written(threshold: float) -> Fraction:
    """Convert a threshold to an exact decimal fraction: 0.01 is 1/100, not the nearest double."""
    return Fraction(str(threshold))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) <= sys.float_info.max, to_column(value))


def snap_to_zero(value: ColumnOrName, tolerance: float = EPSILON) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with exactly 0."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(to_column(value))


def comparable(value: ColumnOrName) -> Column:
    """Round the value so that floating-point error does not affect ranks or threshold checks."""
    # Spark's round() converts each double to a decimal, which is many times slower.
    scale = 10.0**ROUNDING_DECIMALS
    return F.rint(to_column(value) * scale) / scale


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.try_divide(double(numerator), double(denominator))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    return ratio(part, total) * 100


def growth(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the relative change. Subtracting first keeps small monetary differences exact."""
    return ratio(to_column(value) - to_column(previous), previous)


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents in a double, for exact addition and multiplication."""
    return double(to_column(amount) * 100)


def money_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean amount, rounding only once so that equal means are identical doubles."""
    return F.try_divide(cents(total), to_column(count) * 100.0)


def money_sum(amount: ColumnOrName = "placed_gmv") -> Column:
    """Sum monetary amounts as exact decimals."""
    return F.coalesce(F.sum(amount), F.lit(0))


def unit_sum(quantity: ColumnOrName = "quantity") -> Column:
    """Sum unit quantities.

    Whole quantities sum exactly as doubles. Fractional totals are rounded so that 0.1 + 0.2 - 0.3
    is 0 regardless of aggregation order.
    """
    total = F.coalesce(F.sum(quantity), F.lit(0.0))
    return F.when(total == F.rint(total), total).otherwise(comparable(total))


def unit_price() -> Column:
    """Return a line's unit price, or null if the amount is null or the quantity is null or 0."""
    return ratio("placed_gmv", "quantity")
