"""DuckDB reference SQL for the trend and region queries."""

from tallyline.plans.customers_sql import RFM_SEGMENTATION
from tallyline.plans.shared_sql import (
    GMV,
    LINES,
    MONTH,
    ORDERS,
    PERIODS,
    UNITS,
    pearson,
    summary_stats,
)
from tallyline.plans.skus_sql import SKUS, classify_abc

SALES_PERIOD_SUMMARY = f"""
WITH {LINES}, {PERIODS}
SELECT grain, {summary_stats("gmv")}
FROM (VALUES ('day'), ('week'), ('month')) AS grains(grain) LEFT JOIN periods USING (grain)
GROUP BY grain"""

PEAK_SALES_PERIODS = f"""
WITH {LINES}, {PERIODS}
SELECT grain, row_number() OVER (PARTITION BY grain ORDER BY gmv DESC, period)::INT AS rank,
       period, gmv::DOUBLE AS gmv
FROM periods WHERE grain <> 'year' QUALIFY rank <= 10"""

SALES_SEASONALITY_GRID = f"""
WITH {LINES},
cells AS (
    SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, {GMV}::DOUBLE AS gmv
    FROM lines WHERE order_date IS NOT NULL GROUP BY ALL),
grown AS (
    SELECT *, gmv / nullif(lag(gmv) OVER (PARTITION BY year ORDER BY month), 0) - 1 AS mom_growth
    FROM cells)
SELECT year, month, gmv, mom_growth
FROM (SELECT DISTINCT year FROM cells) JOIN (SELECT DISTINCT month FROM cells) ON true
LEFT JOIN grown USING (year, month)"""

PROMOTION_OPPORTUNITIES = f"""
WITH {LINES},
slots AS (
    SELECT 'month' AS dimension, month(order_date)::INT AS slot, {GMV} AS total
    FROM lines GROUP BY 2
    UNION ALL SELECT 'weekday', isodow(order_date)::INT - 1, {GMV} FROM lines GROUP BY 2)
SELECT dimension, slot, total::DOUBLE AS gmv,
       total * count(*) OVER alike < sum(total) OVER alike AS is_opportunity
FROM slots WHERE slot IS NOT NULL WINDOW alike AS (PARTITION BY dimension)"""

_DATED_LINES = f"""{LINES}, {ORDERS},
dated AS (FROM lines LEFT JOIN order_totals USING (order_id) WHERE order_date IS NOT NULL)"""
_AOV_AGGREGATES = """
    avg(total_gmv) AS aov_by_line,
    coalesce(sum(placed_gmv) FILTER (order_id IS NOT NULL), 0)::DOUBLE
        / nullif(count(DISTINCT order_id), 0) AS aov_by_order"""

DAILY_AOV = f"""
WITH {_DATED_LINES}, days AS (SELECT order_date, {_AOV_AGGREGATES} FROM dated GROUP BY 1)
SELECT *,
    CASE WHEN count(aov_by_line) OVER seven = 7 THEN avg(aov_by_line) OVER seven END moving_by_line,
    CASE WHEN count(aov_by_order) OVER seven = 7 THEN avg(aov_by_order) OVER seven END
        AS moving_by_order
FROM days WINDOW seven AS (ORDER BY order_date ROWS 6 PRECEDING)"""

CALENDAR_AOV = f"""
WITH {_DATED_LINES}
SELECT 'month_of_year' AS grain, month(order_date)::INT AS slot, {_AOV_AGGREGATES}
FROM dated GROUP BY 2
UNION ALL SELECT 'year', year(order_date)::INT, {_AOV_AGGREGATES} FROM dated GROUP BY 2"""

AOV_SALES_CORRELATION = f"""
WITH {_DATED_LINES}, days AS (SELECT avg(total_gmv) AS aov, {GMV} AS sales FROM dated GROUP BY order_date)
SELECT count(aov) AS n_days, {pearson("aov", "sales")} AS r FROM days"""

WAREHOUSE_PERFORMANCE = f"""
WITH totals AS (
    SELECT warehouse_name, count(*) AS n_lines, {GMV} AS total
    FROM order_lines WHERE warehouse_name IS NOT NULL GROUP BY 1)
SELECT warehouse_name, n_lines, total::DOUBLE AS gmv,
       CASE sign(total * count(*) OVER () - sum(total) OVER ())
           WHEN 1 THEN 'high' WHEN -1 THEN 'low' END AS performance
FROM totals"""

GMV_GROWTH_BRIDGE = f"""
WITH {LINES},
cells AS (
    SELECT sku_id, date_trunc('month', order_date) AS start, {UNITS} AS q, {GMV} AS g
    FROM lines WHERE sku_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
earlier AS (SELECT * REPLACE (start + INTERVAL 1 YEAR AS start) FROM cells),
compared AS (
    SELECT start, coalesce(earlier.q, 0) AS q0, coalesce(earlier.g, 0) AS g0,
           coalesce(cells.q, 0) AS q1, coalesce(cells.g, 0) AS g1, q0 > 0 AND q1 > 0 AS kept
    FROM cells FULL JOIN earlier USING (sku_id, start)
    WHERE start IN (SELECT start FROM cells INTERSECT SELECT start FROM earlier)),
months AS (
    SELECT strftime(start, '%Y-%m') AS month, sum(g0)::DOUBLE AS previous_gmv,
           sum(g1)::DOUBLE AS gmv, sum(q1 * g0 / q0) FILTER (kept) AS at_old_prices,
           sum(g0) FILTER (kept) / sum(q0) FILTER (kept) AS old_price,
           sum(g1) FILTER (kept) - at_old_prices AS price_effect,
           at_old_prices - sum(q1) FILTER (kept) * old_price AS mix_effect,
           sum(q1 - q0) FILTER (kept) * old_price AS volume_effect,
           sum(g1 - g0) FILTER (q1 > 0 AND NOT kept) AS gained_effect,
           sum(g1 - g0) FILTER (q0 > 0 AND NOT kept) AS lost_effect,
           sum(g1 - g0) FILTER (q0 <= 0 AND q1 <= 0) AS other_effect
    FROM compared GROUP BY start)
SELECT month, previous_gmv, gmv,
       CASE WHEN abs(COLUMNS('_effect')) >= 1e-6 THEN COLUMNS('_effect')::DOUBLE ELSE 0 END
FROM months"""

_DIMENSIONS = ("month", "warehouse_name", "segment", "abc_class")

SALES_DRILLDOWN_CUBE = f"""
WITH {LINES}, {SKUS},
facts AS (
    SELECT coalesce({MONTH}, '(none)') AS month,
           coalesce(COLUMNS(['warehouse_name', 'segment', 'abc_class']), '(none)'),
           order_id, user_id, quantity, placed_gmv
    FROM lines LEFT JOIN ({RFM_SEGMENTATION}) USING (user_id)
    LEFT JOIN ({classify_abc("skus")}) USING (sku_id)),
cells AS (
    SELECT {", ".join(_DIMENSIONS)}, count(*) AS n_lines, {UNITS} AS quantity, {GMV}::DOUBLE AS gmv,
           count(DISTINCT order_id) AS n_orders, count(DISTINCT user_id) AS n_customers
    FROM facts GROUP BY CUBE ({", ".join(_DIMENSIONS)}) HAVING n_lines > 0)
SELECT coalesce(nullif(concat_ws(
           ',', {", ".join(f"if({name} IS NULL, NULL, '{name}')" for name in _DIMENSIONS)}
       ), ''), 'total') AS grouped_by,
       {", ".join(f"coalesce({name}, '(all)') AS {name}" for name in _DIMENSIONS)},
       n_lines, quantity, gmv, n_orders, n_customers, gmv / nullif(n_orders, 0) AS aov
FROM cells"""
