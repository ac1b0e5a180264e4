"""Data profiling queries for the order lines."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import orders, profiling
from tallyline.sources.order_lines import read_order_lines
from tallyline.stats.histogram import BINS


def preview_lines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the ``n`` earliest order lines as a preview.

    Rows are sorted by date and then by every other column, so the result is deterministic
    regardless of file layout.
    """
    return profiling.preview(read_order_lines(spark, data_dir), n)


def line_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for order lines, with exact quartiles.

    Covers line quantity, GMV and unit price, plus order GMV and distinct SKU count. Order-level
    metrics are counted once per line.
    """
    lines = read_order_lines(spark, data_dir)
    return profiling.line_value_summary(lines, orders.order_totals(lines))


def order_date_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the range and distribution of order dates.

    Use this to spot outlier years, which would extend the range of every monthly series.
    """
    return profiling.date_summary(read_order_lines(spark, data_dir))


def gmv_histogram(spark: SparkSession, data_dir: str, bins: int = BINS) -> DataFrame:
    """Compute a histogram of line GMV, including returns and free items.

    Bins have equal width, and empty bins are kept for plotting.
    """
    return profiling.gmv_histogram(read_order_lines(spark, data_dir), bins)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate column profile in one scan, for when an exact one is too expensive.

    Null counts are exact. Distinct counts are typically within 1%, and quartiles within 0.1% of
    their true rank.
    """
    return profiling.approx_column_profile(read_order_lines(spark, data_dir))
