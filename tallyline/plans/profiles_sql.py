"""DuckDB reference SQL for the profiling queries."""

from tallyline.plans.shared_sql import (
    LINES,
    ORDERS,
    UNIT_PRICE,
    histogram,
    summary_stats,
)

PREVIEW_LINES = f"""
WITH {LINES}
SELECT row_number() OVER (ORDER BY order_date, order_id, sku_id, quantity, placed_gmv, user_id,
                                   warehouse_name)::INT AS row_no, *
FROM lines QUALIFY row_no <= 5"""

LINE_VALUE_SUMMARY = f"""
WITH {LINES}, {ORDERS}, joined AS (SELECT * FROM lines LEFT JOIN order_totals USING (order_id))
SELECT 'quantity' AS metric, {summary_stats("quantity")} FROM joined
UNION ALL SELECT 'placed_gmv', {summary_stats("placed_gmv")} FROM joined
UNION ALL SELECT 'unit_price', {summary_stats(UNIT_PRICE)} FROM joined
UNION ALL SELECT 'order_gmv', {summary_stats("total_gmv")} FROM joined
UNION ALL SELECT 'unique_skus', {summary_stats("unique_skus")} FROM joined"""

ORDER_DATE_SUMMARY = f"""
WITH {LINES}
SELECT n, DATE '1970-01-01' + floor(COLUMNS(* EXCLUDE (n, std)))::INT
FROM (SELECT {summary_stats("order_date - DATE '1970-01-01'")} FROM lines)"""

GMV_HISTOGRAM = histogram(
    "SELECT placed_gmv::DECIMAL(28, 2) AS v FROM order_lines",
    "n_lines",
    exact=True,
    density=False,
)
