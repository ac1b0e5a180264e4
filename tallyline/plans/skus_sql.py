"""DuckDB reference SQL for the SKU queries."""

from tallyline.plans.shared_sql import (
    GMV,
    LINES,
    UNIT_PRICE,
    UNITS,
    top_rank,
    zero_if_negligible,
)

SKUS = f"""skus AS (
    SELECT sku_id, {UNITS} AS units, {GMV} AS gmv, avg({UNIT_PRICE}) AS mean_price
    FROM lines WHERE sku_id IS NOT NULL GROUP BY 1)"""


def classify_abc(source: str, partition: str = "") -> str:
    return f"""
    SELECT *, CASE WHEN total > 0 THEN so_far::DOUBLE / total::DOUBLE END AS cumulative_share,
           CASE WHEN total <= 0 THEN NULL WHEN so_far * 100 <= total * 80 THEN 'A'
                WHEN so_far * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM (SELECT *, row_number() OVER ranking AS gmv_rank, sum(gmv) OVER ranking AS so_far,
                 sum(gmv) OVER ({partition}) AS total
          FROM {source} WINDOW ranking AS ({partition} ORDER BY gmv DESC, sku_id))"""


SKU_RANKINGS = f"""
WITH {LINES}, {SKUS},
entries AS (
    SELECT 'quantity' AS metric, sku_id, units AS metric_value FROM skus
    UNION ALL SELECT 'placed_gmv', sku_id, gmv::DOUBLE FROM skus
    UNION ALL SELECT 'unit_price', sku_id, mean_price FROM skus WHERE mean_price IS NOT NULL)
SELECT metric,
       row_number() OVER (PARTITION BY metric ORDER BY round(metric_value, 6) DESC, sku_id)::INT
           AS rank,
       sku_id, metric_value
FROM entries"""

TOP_SKUS = f"{SKU_RANKINGS} QUALIFY rank <= 10"

ABC_SUMMARY = f"""
WITH {LINES}, {SKUS}
SELECT abc_class, count(sku_id) AS n_skus,
       100 * count(sku_id) / nullif((SELECT count(*) FROM skus), 0) AS sku_pct
FROM (VALUES ('A'), ('B'), ('C')) AS classes(abc_class)
LEFT JOIN ({classify_abc("skus")}) USING (abc_class) GROUP BY 1"""

WAREHOUSE_ABC_CLASSES = f"""
WITH {LINES}, {SKUS},
cells AS (
    SELECT warehouse_name, sku_id, {GMV} AS gmv FROM lines
    WHERE warehouse_name IS NOT NULL AND sku_id IS NOT NULL GROUP BY ALL)
SELECT warehouse_name, sku_id, here.gmv::DOUBLE AS gmv, here.cumulative_share,
       here.abc_class AS local_class, overall.abc_class AS overall_class
FROM ({classify_abc("cells", "PARTITION BY warehouse_name")}) AS here
JOIN ({classify_abc("skus")}) AS overall USING (sku_id)"""

SKU_YEARLY_GROWTH = f"""
WITH {LINES},
cells AS (
    SELECT sku_id, year(order_date) AS year, {GMV}::DOUBLE AS gmv FROM lines
    WHERE sku_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
filled AS (
    SELECT sku_id, year, last_value(gmv IGNORE NULLS) OVER (PARTITION BY sku_id ORDER BY year) AS v
    FROM (SELECT DISTINCT sku_id FROM cells) JOIN (SELECT DISTINCT year FROM cells) ON true
    LEFT JOIN cells USING (sku_id, year)),
changes AS (
    SELECT sku_id, v / nullif(lag(v) OVER (PARTITION BY sku_id ORDER BY year), 0) - 1 AS change
    FROM filled),
means AS (
    SELECT sku_id, count(change)::INT AS n_changes, {zero_if_negligible("avg(change)")} AS mean_growth
    FROM changes GROUP BY 1)
SELECT *, {top_rank("mean_growth", "sku_id")} FROM means"""

SKU_SEASONAL_DECOMPOSITION = f"""
WITH {LINES},
cells AS (
    SELECT sku_id, date_trunc('month', order_date) AS opening, {UNITS} AS units FROM lines
    WHERE sku_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
months AS (
    SELECT unnest(generate_series(min(opening), max(opening), INTERVAL 1 MONTH)) AS opening
    FROM cells),
series AS (
    SELECT sku_id, opening, month(opening) AS slot, coalesce(units, 0) AS quantity
    FROM (SELECT DISTINCT sku_id FROM cells) JOIN months ON true
    LEFT JOIN cells USING (sku_id, opening)),
trended AS (
    SELECT *, CASE WHEN (SELECT count(*) FROM months) >= 24
                        AND count(*) OVER early + count(*) OVER late = 24
                   THEN (sum(quantity) OVER early + sum(quantity) OVER late) / 24 END AS level
    FROM series
    WINDOW early AS (PARTITION BY sku_id ORDER BY opening ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING),
           late AS (PARTITION BY sku_id ORDER BY opening ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)),
swings AS (SELECT sku_id, slot, avg(quantity - level) AS swing FROM trended GROUP BY ALL),
parts AS (SELECT *, swing - avg(swing) OVER (PARTITION BY sku_id) AS part FROM swings)
SELECT sku_id, strftime(opening, '%Y-%m') AS month, quantity, {zero_if_negligible("level")} AS trend,
       {zero_if_negligible("part")} AS seasonal, {zero_if_negligible("quantity - level - part")} AS residual
FROM trended JOIN parts USING (sku_id, slot)"""

SKU_SEASONALITY_SCORES = f"""
SELECT *, {top_rank("score", "sku_id")}
FROM (SELECT sku_id, avg(abs(seasonal)) AS score FROM ({SKU_SEASONAL_DECOMPOSITION}) GROUP BY 1)"""
