"""DuckDB reference SQL for the order queries."""

from tallyline.plans.shared_sql import (
    GMV,
    ITEMS,
    LINES,
    MONTH,
    ORDERS,
    UNIT_PRICE,
    UNITS,
    WEEK,
    histogram,
    pearson,
    summary_stats,
)

ORDER_LINE_FEATURES = f"""
WITH {LINES}, {ORDERS}
SELECT lines.*, {WEEK} AS week_label, {MONTH} AS month_label, year(order_date)::INT AS year,
       month(order_date)::INT AS month, isodow(order_date)::INT - 1 AS weekday,
       total_gmv::DOUBLE AS order_gmv, unique_skus,
       coalesce(unique_skus > 1, false) AS is_multi_item, {UNIT_PRICE} AS unit_price
FROM lines LEFT JOIN order_totals USING (order_id)"""

MULTI_ITEM_ORDER_LINES = f"""
WITH {LINES}, {ORDERS}
FROM lines WHERE order_id IN (SELECT order_id FROM order_totals WHERE unique_skus > 1)"""

ORDER_TOTALS_AND_BASKETS = f"""
WITH {LINES}, {ORDERS}, {ITEMS},
baskets AS (
    SELECT order_id, string_agg(sku_id, ',' ORDER BY sku_id) AS held
    FROM items WHERE units > 0 GROUP BY 1)
SELECT order_id, n_lines, items_per_order, total_gmv::DOUBLE AS total_gmv, unique_skus,
       coalesce(held, '') AS basket
FROM order_totals LEFT JOIN baskets USING (order_id)"""

ORDER_SIZE_ANALYSIS = f"""
WITH {LINES}, {ORDERS}
SELECT items_per_order, count(*) AS n_orders, 100 * count(*) / sum(count(*)) OVER () AS order_pct,
       avg(total_gmv) AS mean_gmv
FROM order_totals GROUP BY 1"""

ORDER_SIZE_SUMMARY = f"""
WITH {LINES}, {ORDERS}
SELECT {summary_stats("items_per_order")}, {pearson("items_per_order", "total_gmv")} AS size_gmv_r
FROM order_totals"""

ORDER_SIZE_DENSITY = histogram(
    f"WITH {LINES}, {ORDERS} SELECT items_per_order::DECIMAL(28, 9) AS v FROM order_totals",
    "n_orders",
    exact=True,
)

SKU_DIVERSITY_DISTRIBUTION = f"""
WITH {LINES}, {ORDERS}
SELECT unique_skus, sum(n_lines)::BIGINT AS n_lines, count(*) AS n_orders
FROM order_totals GROUP BY 1"""

SINGLE_VS_MULTI_UNIT_ORDERS = f"""
WITH {LINES}, {ORDERS}
SELECT items_per_order > 1 AS is_multi_unit, count(*) AS n_orders, avg(total_gmv) AS mean_gmv
FROM order_totals GROUP BY 1"""

ORDER_SEASONAL_PATTERNS = f"""
WITH {LINES},
parts AS (
    SELECT order_id, month(order_date)::INT AS month, {UNITS} AS units, {GMV} AS gmv
    FROM lines WHERE order_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
SELECT month, count(*) AS n_orders, avg(units) AS mean_quantity, avg(gmv) AS mean_gmv
FROM parts GROUP BY 1"""
