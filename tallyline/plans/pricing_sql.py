"""DuckDB reference SQL for the pricing queries."""

from tallyline.plans.shared_sql import (
    LINES,
    ORDERS,
    UNIT_PRICE,
    OUTLIER_SIDE,
    histogram,
    top_rank,
    zero_if_negligible,
)
from tallyline.plans.skus_sql import SKUS

PRICE_SENSITIVITY_ANALYSIS = f"""
WITH {LINES}, {SKUS},
sales AS (
    SELECT sku_id, quantity::DECIMAL(20, 6) AS q, placed_gmv AS g, {UNIT_PRICE} AS p,
           lag(q) OVER history AS q0, lag(g) OVER history AS g0, lag(p) OVER history AS p0
    FROM lines WHERE {UNIT_PRICE} IS NOT NULL
    WINDOW history AS (PARTITION BY sku_id ORDER BY order_date, order_id, quantity, placed_gmv)),
steps AS (
    SELECT sku_id, (q::DOUBLE / q0::DOUBLE - 1) / (p / p0 - 1) AS step
    FROM sales WHERE g0 <> 0 AND g * q0 <> g0 * q),
means AS (
    SELECT sku_id, {zero_if_negligible("mean_price")} AS mean_unit_price, units AS total_quantity,
           count(step) AS n_steps, {zero_if_negligible("avg(step)")} AS elasticity
    FROM skus LEFT JOIN steps USING (sku_id) GROUP BY 1, 2, 3)
SELECT *, CASE WHEN round(elasticity, 9) < -1 THEN 'Highly elastic - consider lowering price'
               WHEN round(elasticity, 9) < 0 THEN 'Inelastic - potential for price increase'
               ELSE 'Positive elasticity - investigate further' END AS label
FROM means"""

ELASTICITY_DISTRIBUTION = histogram(
    f"SELECT elasticity AS v FROM ({PRICE_SENSITIVITY_ANALYSIS})", "n_skus", exact=False
)

TOP_SKU_PRICE_POINTS = f"""
WITH {LINES}, {SKUS}
SELECT sku_id, {UNIT_PRICE} AS unit_price, quantity
FROM lines WHERE sku_id IN (SELECT sku_id FROM skus ORDER BY units DESC, sku_id LIMIT 5)"""

SKU_DEMAND_CURVES = f"""
WITH {LINES},
fits AS (
    SELECT sku_id, count(*) AS n_lines, max({UNIT_PRICE}) - min({UNIT_PRICE}) > 1e-6 AS varies,
           CASE WHEN varies THEN regr_slope(ln(quantity), ln({UNIT_PRICE})) END AS slope,
           avg(ln(quantity)) - slope * avg(ln({UNIT_PRICE})) AS height,
           CASE WHEN varies AND min(quantity) < max(quantity)
                THEN pow(corr(ln(quantity), ln({UNIT_PRICE})), 2) END AS explained
    FROM lines WHERE sku_id IS NOT NULL AND quantity > 0 AND placed_gmv > 0 GROUP BY 1)
SELECT sku_id, n_lines, {zero_if_negligible("slope")} AS elasticity, {zero_if_negligible("height")} AS intercept,
       {zero_if_negligible("explained")} AS r2
FROM fits"""

SKU_PRICE_VARIABILITY = f"""
WITH {LINES},
prices AS (
    SELECT sku_id, count(p) AS n_priced, {zero_if_negligible("avg(p)")} AS mean_price, min(p) AS min_price,
           max(p) AS max_price, {zero_if_negligible("stddev_samp(p)")} AS std_price,
           std_price / nullif(mean_price, 0) AS cv
    FROM (SELECT sku_id, {UNIT_PRICE} AS p FROM lines WHERE sku_id IS NOT NULL) GROUP BY 1)
SELECT *, {top_rank("cv", "sku_id")} FROM prices"""

UNIT_PRICE_DISTRIBUTION = histogram(
    f"WITH {LINES} SELECT {UNIT_PRICE} AS v FROM lines", "n_lines", exact=False
)

UNIT_PRICE_BOX_STATS = f"""
WITH {LINES}, {ORDERS},
prices AS (
    SELECT coalesce(unique_skus > 1, false) AS is_multi_item, {UNIT_PRICE} AS unit_price
    FROM lines LEFT JOIN order_totals USING (order_id) WHERE unit_price IS NOT NULL),
boxes AS (
    SELECT is_multi_item, count(*) AS n_lines, quantile_cont(unit_price, 0.25) AS p25,
           quantile_cont(unit_price, 0.5) AS p50, quantile_cont(unit_price, 0.75) AS p75
    FROM prices GROUP BY 1)
SELECT boxes.*, min(unit_price) FILTER ({OUTLIER_SIDE} IS NULL) AS whisker_low,
       max(unit_price) FILTER ({OUTLIER_SIDE} IS NULL) AS whisker_high, count({OUTLIER_SIDE}) AS n_outliers
FROM boxes JOIN prices USING (is_multi_item) GROUP BY ALL"""
