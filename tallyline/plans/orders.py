"""Queries and jobs for order-level metrics and order size analysis."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import baskets, orders
from tallyline.session import sized_tasks
from tallyline.sources.order_lines import read_order_lines
from tallyline.stats.histogram import BINS
from tallyline.storage.scratch import materialize
from tallyline.storage.store import TableStore


def _load_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_totals(read_order_lines(spark, data_dir))


def order_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with calendar, order-level and price features.

    Keeps every line and adds its week, month, weekday and unit price, plus its order's GMV and
    distinct SKU count.
    """
    lines = read_order_lines(spark, data_dir)
    return orders.line_features(lines, orders.order_totals(lines))


def multi_item_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of orders with more than one distinct SKU.

    Only these lines show which SKUs are bought together.
    """
    return orders.multi_item_lines(read_order_lines(spark, data_dir))


def order_totals_and_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines to one row per order, with its size, GMV and basket.

    The basket lists SKUs with a positive net quantity, so fully returned SKUs are excluded.
    """
    lines = read_order_lines(spark, data_dir)
    with sized_tasks(lines):
        return materialize(baskets.build_totals_and_baskets(lines))


def order_size_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group orders by unit count and compute the mean GMV for each size.

    This shows the marginal value of an extra item, e.g. for setting a free-shipping threshold.
    """
    with TableStore(spark, output_dir).commit() as commit:
        totals = commit.replace(
            "order_totals", _load_order_totals(spark, data_dir).drop("unique_skus")
        )
        written = commit.replace_all(
            {
                "order_size_analysis": lambda: orders.size_distribution(totals),
                "order_size_summary": lambda: orders.size_summary(totals),
            }
        )
    return written["order_size_analysis"]


def order_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics for units per order, including correlation with GMV."""
    sizes = materialize(
        _load_order_totals(spark, data_dir).select("items_per_order", "total_gmv")
    )
    return orders.size_summary(sizes)


def order_size_density(
    spark: SparkSession, data_dir: str, bins: int = BINS
) -> DataFrame:
    """Compute a histogram of units per order.

    Each bin includes a count and a smoothed density for plotting.
    """
    sizes = materialize(_load_order_totals(spark, data_dir).select("items_per_order"))
    return orders.size_density(sizes, bins)


def sku_diversity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders by distinct SKU count.

    Counts both orders and lines, since a few orders with many SKUs can dominate picking workload.
    """
    return orders.sku_diversity(_load_order_totals(spark, data_dir))


def single_vs_multi_unit_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare multi-unit orders with all other orders by order count and mean GMV.

    An order with two units of the same SKU is multi-unit, but not multi-item.
    """
    return orders.single_vs_multi_unit(_load_order_totals(spark, data_dir))


def order_seasonal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean units and GMV per order for each calendar month.

    All years are pooled to show seasonality in order size.
    """
    return orders.seasonal_patterns(read_order_lines(spark, data_dir))
