"""Queries and jobs for sales trends and regional performance."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import drilldown, growth_bridge, skus, trends, warehouses
from tallyline.session import sized_tasks
from tallyline.sources.order_lines import read_order_lines
from tallyline.storage.scratch import materialize
from tallyline.storage.store import publish


def _load_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_totals(read_order_lines(spark, data_dir))


def _load_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.order_days(read_order_lines(spark, data_dir))


def sales_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for daily, weekly and monthly GMV.

    Periods with no order lines are excluded rather than counted as 0.
    """
    return trends.period_summary(_load_daily_totals(spark, data_dir))


def peak_sales_periods(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` days, weeks and months by GMV.

    These are the peak loads for inventory and staffing planning.
    """
    return trends.peak_periods(_load_daily_totals(spark, data_dir), n)


def sales_seasonality_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly GMV across years to distinguish seasonality from growth.

    ``mom_growth`` is relative to the previous month with sales in the same year.
    """
    return trends.seasonality_grid(_load_daily_totals(spark, data_dir))


def sales_seasonality_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot GMV for a heat map, with one row per calendar month and one column per year."""
    return trends.seasonality_matrix(materialize(_load_daily_totals(spark, data_dir)))


def promotion_opportunities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag calendar months and weekdays with below-average GMV.

    These periods have the most spare capacity for promotions. GMV is aggregated across all years.
    """
    opportunities = trends.promotion_opportunities(_load_daily_totals(spark, data_dir))
    return publish("promotion_opportunities", opportunities, output_dir)


def daily_aov(
    spark: SparkSession, data_dir: str, moving_rows: int = trends.MOVING_WINDOW_ROWS
) -> DataFrame:
    """Compute the daily average order value (AOV).

    Returns per-order and line-weighted AOV, each with a moving average. Line weighting favours
    orders with more lines.
    """
    return trends.daily_aov(_load_order_days(spark, data_dir), moving_rows)


def calendar_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AOV by calendar month and by year.

    Returns both per-order and line-weighted AOV.
    """
    return trends.calendar_aov(_load_order_days(spark, data_dir))


def aov_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily AOV and GMV.

    A value near 0 suggests that order count, rather than order value, drives daily sales.
    """
    return trends.aov_sales_correlation(_load_order_days(spark, data_dir))


def warehouse_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare regional performance by warehouse GMV.

    A warehouse is ``high`` if its GMV is above the mean across warehouses and ``low`` if below.
    """
    performance = warehouses.performance(read_order_lines(spark, data_dir))
    return publish("warehouse_performance", performance, output_dir)


def gmv_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's year-over-year change in GMV.

    For SKUs sold in both months, the change is split into price, mix and volume effects. The rest
    is attributed to gained SKUs, lost SKUs and SKUs with no net sales in either month.
    """
    return growth_bridge.year_on_year_bridge(
        skus.sku_months(read_order_lines(spark, data_dir))
    )


def sales_drilldown_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish sales by month, warehouse, customer segment and ABC class, with all subtotals.

    Every subtotal has exact distinct order and customer counts, which are non-additive and cannot
    be summed in a BI tool. Rolled-up dimensions appear as ``(all)`` and nulls as ``(none)``.
    """
    lines = read_order_lines(spark, data_dir)
    with sized_tasks(lines):
        return publish("sales_drilldown_cube", drilldown.sales_cube(lines), output_dir)
