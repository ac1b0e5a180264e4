"""DuckDB reference SQL for the streaming jobs' output after consuming the entire feed."""

from tallyline.plans.baskets_sql import PAIRS
from tallyline.plans.shared_sql import (
    CUSTOMERS,
    GMV,
    LINES,
    LINES_WITH_FEED,
    MESSAGES,
    UNIT_PRICE,
    OUTLIER_SIDE,
)

STREAM_LAND_ORDER_LINES = f"""
WITH {MESSAGES}
SELECT * EXCLUDE (sent_at), (sent_at::DATE - order_date)::INT AS days_late FROM messages"""

STREAM_DAILY_WAREHOUSE_SALES = f"""
WITH {MESSAGES}
SELECT order_date, warehouse_name, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
       {GMV}::DOUBLE AS gmv, gmv / nullif(n_orders, 0) AS aov
FROM messages WHERE order_date IS NOT NULL AND warehouse_name IS NOT NULL GROUP BY 1, 2"""

STREAM_CUSTOMER_METRICS = f"""
WITH {LINES_WITH_FEED}, {CUSTOMERS}
SELECT user_id, first_date, last_date, frequency, monetary::DOUBLE AS monetary, recency,
       spend_days::DOUBLE / 365 AS clv, coalesce(recency > 90, false) AS is_churned
FROM customers"""

STREAM_SKU_PAIR_COUNTS = f"""
WITH {MESSAGES}, lines AS (FROM messages), {PAIRS} SELECT sku_a, sku_b, n_orders FROM pairs"""

STREAM_PRICE_OUTLIERS = f"""
WITH {LINES}, {MESSAGES},
history AS (
    SELECT sku_id, quantile_cont({UNIT_PRICE}, 0.25) AS p25, quantile_cont({UNIT_PRICE}, 0.75) AS p75
    FROM lines GROUP BY 1)
SELECT message_id, order_id, sku_id, {UNIT_PRICE} AS unit_price, p25, p75, {OUTLIER_SIDE} AS side
FROM messages JOIN history USING (sku_id) WHERE side IS NOT NULL"""
