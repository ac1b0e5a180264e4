"""DuckDB reference SQL for the market basket and correlation queries."""

from tallyline.plans.shared_sql import (
    ITEMS,
    LINES,
    UNITS,
    pearson,
    top_rank,
    zero_if_negligible,
)
from tallyline.plans.skus_sql import SKUS

_N_ORDERS = "(SELECT count(DISTINCT order_id) FROM items)"


def _frequent_itemsets_ctes(support_percent: int) -> str:
    return f"""RECURSIVE {LINES}, {ITEMS},
    held AS (
        SELECT order_id, sku_id FROM items WHERE units > 0
        QUALIFY 100 * count(*) OVER (PARTITION BY sku_id) >= {support_percent} * {_N_ORDERS}),
    occurrences(order_id, skus) AS (
        SELECT order_id, [sku_id] FROM held
        UNION ALL
        SELECT held.order_id, list_append(skus, sku_id)
        FROM occurrences JOIN held ON held.order_id = occurrences.order_id AND sku_id > skus[-1]
        QUALIFY 100 * count(*) OVER (PARTITION BY skus, sku_id) >= {support_percent} * {_N_ORDERS}),
    itemsets AS (
        SELECT skus, count(*) AS n, count(*) / {_N_ORDERS} AS support FROM occurrences GROUP BY 1)"""


_RULES = f"""rules AS (
    SELECT array_to_string(a.skus, ',') AS antecedent, array_to_string(c.skus, ',') AS consequent,
           a.support AS antecedent_support, c.support AS consequent_support, whole.support,
           whole.n / a.n AS confidence, confidence / c.support AS lift
    FROM itemsets AS whole JOIN itemsets AS a ON list_has_all(whole.skus, a.skus)
    JOIN itemsets AS c ON c.skus = list_filter(whole.skus, lambda s: NOT list_contains(a.skus, s))
    WHERE whole.n * {_N_ORDERS} >= a.n * c.n)"""

FREQUENT_ITEMSETS = f"""
WITH {_frequent_itemsets_ctes(1)}
SELECT array_to_string(skus, ',') AS itemset, len(skus)::INT AS n_skus, n AS n_orders, support
FROM itemsets"""


def ranked_rules(support_percent: int) -> str:
    return f"""
    WITH {_frequent_itemsets_ctes(support_percent)}, {_RULES}
    SELECT *, {zero_if_negligible("support - antecedent_support * consequent_support")} AS leverage,
           (1 - consequent_support) / nullif(1 - confidence, 0) AS conviction,
           {top_rank("lift", "antecedent, consequent")}
    FROM rules"""


MARKET_BASKET_ANALYSIS = ranked_rules(1)

FILTERED_ASSOCIATION_RULES = f"""
WITH {_frequent_itemsets_ctes(2)}, {_RULES}
SELECT antecedent, consequent, support, confidence, lift FROM rules WHERE confidence >= 0.5"""

CROSS_SELL_SUGGESTIONS = f"""
WITH {_frequent_itemsets_ctes(1)}, {_RULES},
offers AS (
    SELECT order_id, consequent AS sku_id, max(lift) AS lift
    FROM occurrences JOIN rules ON antecedent = array_to_string(skus, ',')
    WHERE consequent IN (SELECT sku_id FROM held) GROUP BY ALL)
SELECT order_id,
       row_number() OVER (PARTITION BY order_id ORDER BY round(lift, 9) DESC, sku_id)::INT AS rank,
       sku_id, lift
FROM offers ANTI JOIN held USING (order_id, sku_id) QUALIFY rank <= 3"""

COMMON_SKU_COMBINATIONS = """
WITH combinations AS (
    SELECT string_agg(sku_id, ',' ORDER BY sku_id) AS combination FROM order_lines
    WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(DISTINCT sku_id) > 1)
SELECT row_number() OVER (ORDER BY count(*) DESC, combination)::INT AS rank, combination,
       count(*) AS n_orders
FROM combinations GROUP BY combination QUALIFY rank <= 10"""

PAIRS = f"""{ITEMS},
pairs AS (
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS n_orders,
           sum(a.units * b.units) AS products
    FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
    GROUP BY 1, 2)"""

TOP_SKU_PAIRS = f"""
WITH {LINES}, {PAIRS}
SELECT row_number() OVER (ORDER BY n_orders DESC, sku_a, sku_b)::INT AS rank, sku_a, sku_b, n_orders
FROM pairs QUALIFY rank <= 10"""

APPROX_FREQUENT_SKU_PAIRS = f"""
WITH {LINES}, {PAIRS}
SELECT sku_a, sku_b, n_orders AS approx_orders, {_N_ORDERS} AS total_orders
FROM pairs WHERE 500 * n_orders >= {_N_ORDERS}"""

_MATRIX = f"""{LINES}, {PAIRS},
moments AS (
    SELECT sku_id, sum(units) / {_N_ORDERS} AS mean,
           CASE WHEN min(units) < max(units) OR (count(*) < {_N_ORDERS} AND max(units) <> 0)
                THEN sqrt(sum(units * units) / {_N_ORDERS} - pow(sum(units) / {_N_ORDERS}, 2)) END AS deviation
    FROM items GROUP BY 1),
matrix AS (
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, n_orders AS shared_orders,
           (coalesce(products, 0) / {_N_ORDERS} - a.mean * b.mean) / (a.deviation * b.deviation) AS r
    FROM moments AS a JOIN moments AS b ON a.sku_id < b.sku_id
    LEFT JOIN pairs ON pairs.sku_a = a.sku_id AND pairs.sku_b = b.sku_id)"""

SKU_ORDER_CORRELATION = f"""
WITH {_MATRIX}
SELECT sku_a, sku_b, shared_orders, {zero_if_negligible("r")} AS r FROM matrix WHERE shared_orders > 0"""

TOP_CORRELATED_SKU_PAIRS = f"""
WITH {_MATRIX},
best AS (
    FROM (SELECT sku_a, sku_b, r FROM matrix UNION ALL SELECT sku_b, sku_a, r FROM matrix)
    WHERE round(r, 9) < 1 ORDER BY round(r, 9) DESC, sku_a, sku_b LIMIT 30)
SELECT row_number() OVER (ORDER BY round(r, 9) DESC, sku_a, sku_b)::INT AS rank, * FROM best"""

TOP_SKU_ORDER_CORRELATION = f"""
WITH {LINES}, {ITEMS}, {SKUS},
leaders AS (FROM (FROM skus ORDER BY gmv DESC, sku_id LIMIT 50) SEMI JOIN items USING (sku_id)),
series AS (
    SELECT sku_id, order_id, coalesce(items.units, 0) AS v
    FROM leaders JOIN (SELECT DISTINCT order_id FROM items) ON true
    LEFT JOIN items USING (sku_id, order_id))
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, {zero_if_negligible(pearson("a.v", "b.v"))} AS r
FROM series AS a JOIN series AS b USING (order_id) GROUP BY 1, 2"""

SKU_AFFINITY_GROUPS = f"""
WITH RECURSIVE {_MATRIX},
strong AS (SELECT sku_a, sku_b FROM matrix WHERE shared_orders >= 2 AND round(r, 9) >= 0.2),
links AS (SELECT * FROM (FROM strong UNION ALL SELECT sku_b, sku_a FROM strong)),
reach(sku_id, other) AS (
    SELECT sku_a, sku_a FROM links
    UNION SELECT sku_id, sku_b FROM reach JOIN links ON sku_a = other)
SELECT sku_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE sku_a = sku_id) AS n_links
FROM reach GROUP BY sku_id"""


def daily_correlation(n_skus: int) -> str:
    return f"""
    WITH {LINES}, {SKUS},
    leaders AS (SELECT sku_id FROM skus ORDER BY gmv DESC, sku_id LIMIT {n_skus}),
    sold AS (
        SELECT order_date, sku_id, {UNITS} AS units FROM lines SEMI JOIN leaders USING (sku_id)
        WHERE order_date IS NOT NULL GROUP BY ALL),
    series AS (
        SELECT sku_id, order_date, coalesce(units, 0) AS v
        FROM leaders LEFT JOIN (SELECT DISTINCT order_date FROM sold) ON true
        LEFT JOIN sold USING (sku_id, order_date))
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, {zero_if_negligible(pearson("a.v", "b.v"))} AS r
    FROM series AS a JOIN series AS b ON a.order_date IS NOT DISTINCT FROM b.order_date
    GROUP BY 1, 2"""


TOP_SKU_DAILY_CORRELATION = daily_correlation(10)
