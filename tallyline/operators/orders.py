"""Order-level metrics: size, value and comparisons of single-item and multi-item orders.

An order's *size* is its total units. It is *multi-unit* if it has more than one unit, and
*multi-item* if it has more than one distinct SKU. Lines with a null order id belong to no order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.calendar import month_label, week_label
from tallyline.functions.numeric import (
    double,
    money_mean,
    money_sum,
    percent,
    ratio,
    unit_price,
    unit_sum,
)
from tallyline.functions.reshape import padded
from tallyline.stats.correlation import pearson
from tallyline.stats.histogram import BINS, histogram_with_density
from tallyline.stats.joins import lookup_join
from tallyline.stats.quantiles import (
    summarize_cumulative_counts,
    compute_cumulative_counts,
)
from tallyline.storage.scratch import materialize


def order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per order. Spark's column pruning skips unused aggregates."""
    return (
        lines.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("n_lines"),
            unit_sum().alias("items_per_order"),
            money_sum().alias("total_gmv"),
            F.count_distinct("sku_id").alias("unique_skus"),
        )
    )


def order_types(lines: DataFrame) -> DataFrame:
    """Return each order's multi-item flag, GMV and the sum and count of its unit prices.

    Comparing the min and max SKU avoids the extra shuffle of a distinct count. Lines with a null
    order id are grouped into one additional row, which is never multi-item.
    """
    is_multi_item = F.expr(
        "order_id IS NOT NULL AND coalesce(min(sku_id) < max(sku_id), false)"
    )
    return lines.groupBy("order_id").agg(
        is_multi_item.alias("is_multi_item"),
        F.count("*").alias("n_lines"),
        money_sum().alias("gmv"),
        F.sum(unit_price()).alias("price_sum"),
        F.count(unit_price()).alias("n_priced"),
    )


def with_calendar_fields(lines: DataFrame) -> DataFrame:
    """Add week and month labels, year, month and weekday (Monday is 0)."""
    return lines.withColumns(
        {
            "week_label": week_label("order_date"),
            "month_label": month_label("order_date"),
            "year": F.year("order_date"),
            "month": F.month("order_date"),
            "weekday": F.weekday("order_date"),
        }
    )


def line_features(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Enrich each line with calendar fields, its order's totals and its unit price."""
    order_lookup = materialize(
        orders.select(
            "order_id", "n_lines", double("total_gmv").alias("order_gmv"), "unique_skus"
        )
    )
    enriched = with_calendar_fields(lookup_join(lines, order_lookup, "order_id"))
    return enriched.select(
        *[
            name
            for name in enriched.columns
            if name not in ("order_gmv", "unique_skus")
        ],
        "order_gmv",
        "unique_skus",
        F.expr("coalesce(unique_skus > 1, false) AS is_multi_item"),
        unit_price().alias("unit_price"),
    )


def multi_item_lines(lines: DataFrame) -> DataFrame:
    """Return all lines that belong to multi-item orders."""
    multi_item_orders = (
        order_types(lines).filter("is_multi_item").select("order_id", "n_lines")
    )
    return lookup_join(lines, materialize(multi_item_orders), "order_id", "inner")


def _count_and_mean_gmv() -> list[Column]:
    return [
        F.count("*").alias("n_orders"),
        money_mean(F.sum("total_gmv"), F.count("*")).alias("mean_gmv"),
    ]


def size_distribution(orders: DataFrame) -> DataFrame:
    """Return the order count, percentage of all orders and mean GMV for each order size."""
    size_stats = materialize(
        orders.groupBy("items_per_order").agg(*_count_and_mean_gmv())
    )
    order_pct = percent("n_orders", size_stats.agg(F.sum("n_orders")).scalar())
    return size_stats.select(
        "items_per_order", "n_orders", order_pct.alias("order_pct"), "mean_gmv"
    )


def size_summary(orders: DataFrame) -> DataFrame:
    """Summarize order sizes and their correlation with GMV in one row. Scans ``orders`` twice."""
    sizes = orders.selectExpr("items_per_order AS value", "double(total_gmv) AS gmv")
    size_gmv_r = sizes.agg(pearson("value", "gmv")).scalar()
    return summarize_cumulative_counts(compute_cumulative_counts(sizes)).withColumn(
        "size_gmv_r", size_gmv_r
    )


def size_density(orders: DataFrame, bins: int = BINS) -> DataFrame:
    """Compute the histogram and density of order sizes."""
    return histogram_with_density(orders, "items_per_order", "n_orders", bins)


def sku_diversity(orders: DataFrame) -> DataFrame:
    """Count lines and orders by the number of distinct SKUs in the order."""
    return orders.groupBy("unique_skus").agg(
        F.sum("n_lines").alias("n_lines"), F.count("*").alias("n_orders")
    )


def single_vs_multi_unit(orders: DataFrame) -> DataFrame:
    """Compare order count and mean GMV between multi-unit orders and all other orders."""
    is_multi_unit = F.expr("items_per_order > 1").alias("is_multi_unit")
    return orders.groupBy(is_multi_unit).agg(*_count_and_mean_gmv())


def single_vs_multi_item(classified_orders: DataFrame) -> DataFrame:
    """Aggregate :func:`order_types` into two rows, one per value of ``is_multi_item``.

    Each row has the order count, GMV, their percentages of the total and the mean unit price.
    """
    totals = (
        padded(classified_orders, "is_multi_item", [False, True])
        .groupBy("is_multi_item")
        .agg(
            F.count("order_id").alias("n_orders"),
            money_sum(F.expr("if(order_id IS NULL, NULL, gmv)")).alias("gmv"),
            ratio(F.sum("price_sum"), F.sum("n_priced")).alias("mean_unit_price"),
        )
    )
    # An unpartitioned window is safe here: there are only two rows.
    global_window = Window.partitionBy()
    return totals.select(
        "is_multi_item",
        "n_orders",
        percent("n_orders", F.sum("n_orders").over(global_window)).alias("order_pct"),
        double("gmv").alias("gmv"),
        percent("gmv", F.sum("gmv").over(global_window)).alias("gmv_pct"),
        "mean_unit_price",
    )


def seasonal_patterns(lines: DataFrame) -> DataFrame:
    """Compute mean units and GMV per order by month of year.

    An order with lines in several months is counted in each of them.
    """
    n_orders = F.count_distinct("order_id")
    return (
        lines.filter("order_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy(F.month("order_date").alias("month"))
        .agg(
            n_orders.alias("n_orders"),
            ratio(unit_sum(), n_orders).alias("mean_quantity"),
            money_mean(money_sum(), n_orders).alias("mean_gmv"),
        )
    )
