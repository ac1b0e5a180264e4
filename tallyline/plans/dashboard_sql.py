"""DuckDB reference SQL for the dashboard pages' main tables."""

from tallyline.plans.baskets_sql import (
    TOP_CORRELATED_SKU_PAIRS,
    daily_correlation,
    ranked_rules,
)
from tallyline.plans.pricing_sql import SKU_PRICE_VARIABILITY
from tallyline.plans.shared_sql import (
    CUSTOMERS,
    GMV,
    LINES,
    MONTH,
    ORDERS,
    PERIODS,
    UNIT_PRICE,
    UNITS,
    equal_count_bin,
)
from tallyline.plans.skus_sql import (
    SKU_RANKINGS,
    SKU_SEASONALITY_SCORES,
    SKU_YEARLY_GROWTH,
    SKUS,
    classify_abc,
)
from tallyline.sources.order_lines import RAW_LINE_TYPES

DATA_OVERVIEW_PAGE = f"WITH {LINES}, kinds AS (SELECT DISTINCT * FROM lines) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{dtype}' AS data_type, count(*) - count({name}) AS n_nulls,
               count(DISTINCT {name}) AS n_distinct, count(*) AS n_rows,
               count(*) - (SELECT count(*) FROM kinds) AS duplicate_rows
        FROM lines"""
    for name, dtype in {**RAW_LINE_TYPES, "order_date": "date"}.items()
)

CUSTOMER_BEHAVIOR_PAGE = f"""
WITH {LINES}, {CUSTOMERS}
SELECT user_id, recency, frequency, monetary::DOUBLE AS monetary, n_orders,
       n_orders > 1 AS is_repeat, coalesce(recency > 90, false) AS is_churned
FROM customers"""

SALES_TRENDS_PAGE = f"""
WITH {LINES}, {PERIODS},
steps AS (
    SELECT grain, period, gmv::DOUBLE AS gmv,
           CASE WHEN grain = 'day' AND row_number() OVER series >= 7
                THEN avg(gmv) OVER (series ROWS 6 PRECEDING) END AS moving_avg,
           CASE WHEN grain = 'year'
                THEN gmv::DOUBLE / nullif(lag(gmv) OVER series, 0)::DOUBLE - 1 END AS growth
    FROM periods WINDOW series AS (PARTITION BY grain ORDER BY period))
SELECT *, CASE WHEN growth IS NOT NULL
               THEN product(1 + growth) OVER (PARTITION BY grain ORDER BY period) - 1
          END AS cumulative_growth
FROM steps"""

SKU_PERFORMANCE_PAGE = f"""
WITH {LINES}, {SKUS}
SELECT sku_id, units AS quantity, gmv::DOUBLE AS gmv, gmv_rank, cumulative_share, abc_class
FROM ({classify_abc("skus")})"""

TIME_BASED_PAGE = f"""
WITH {LINES}, {SKUS},
leaders AS (SELECT sku_id FROM skus ORDER BY units DESC, sku_id LIMIT 5),
months AS (
    SELECT {MONTH} AS month, {GMV}::DOUBLE AS month_gmv, avg(placed_gmv) AS month_mean_line_gmv
    FROM lines WHERE order_date IS NOT NULL GROUP BY 1),
sold AS (SELECT {MONTH} AS month, sku_id, {UNITS} AS sku_quantity FROM lines GROUP BY 1, 2)
SELECT month, sku_id, sku_quantity, month_gmv, month_mean_line_gmv
FROM months JOIN leaders ON true LEFT JOIN sold USING (month, sku_id)"""

SKU_ANALYSIS_PAGE = f"""
FROM (
    SELECT 'correlation' AS board, rank, sku_a AS sku_id, sku_b AS other_sku_id, r AS score
    FROM ({TOP_CORRELATED_SKU_PAIRS})
    UNION ALL SELECT 'growth', top_rank, sku_id, NULL, mean_growth FROM ({SKU_YEARLY_GROWTH})
    UNION ALL SELECT 'seasonality', top_rank, sku_id, NULL, score FROM ({SKU_SEASONALITY_SCORES})
    UNION ALL SELECT 'price_variability', top_rank, sku_id, NULL, cv FROM ({SKU_PRICE_VARIABILITY}))
WHERE rank <= 10"""

_TIER = equal_count_bin(3, "rank() OVER (ORDER BY monetary)", "count(*) OVER ()")
CUSTOMER_SEGMENT_PAGE = f"""
WITH {LINES}, {CUSTOMERS},
tiers AS (
    SELECT user_id, ['Low Value', 'Medium Value', 'High Value'][{_TIER}] AS tier FROM customers),
cells AS (
    SELECT tier, sku_id, {GMV} AS total FROM lines JOIN tiers USING (user_id)
    WHERE sku_id IS NOT NULL GROUP BY ALL),
shares AS (
    SELECT tier, sku_id, total::DOUBLE AS gmv,
           gmv / nullif(sum(total) OVER (PARTITION BY tier), 0)::DOUBLE AS share
    FROM cells)
SELECT *, CASE WHEN share IS NOT NULL AND row_number() OVER best <= 5
               THEN row_number() OVER best END::INT AS top_rank
FROM shares WINDOW best AS (PARTITION BY tier ORDER BY share DESC, sku_id)"""

MULTI_ITEM_ORDERS_PAGE = f"""
WITH {LINES}, {ORDERS},
flagged AS (
    SELECT *, coalesce(unique_skus > 1, false) AS is_multi_item
    FROM lines LEFT JOIN order_totals USING (order_id)),
kinds AS (
    SELECT is_multi_item, count(DISTINCT order_id) AS n_orders, avg({UNIT_PRICE}) AS mean_unit_price,
           coalesce(sum(placed_gmv) FILTER (order_id IS NOT NULL), 0) AS total
    FROM (VALUES (false), (true)) AS flags(is_multi_item) LEFT JOIN flagged USING (is_multi_item)
    GROUP BY 1)
SELECT is_multi_item, n_orders, 100 * n_orders / nullif(sum(n_orders) OVER (), 0) AS order_pct,
       total::DOUBLE AS gmv, 100 * gmv / nullif(sum(total) OVER (), 0)::DOUBLE AS gmv_pct,
       mean_unit_price
FROM kinds"""

_PAGES = {
    "data_overview_page": DATA_OVERVIEW_PAGE,
    "customer_behavior_page": CUSTOMER_BEHAVIOR_PAGE,
    "sales_trends_page": SALES_TRENDS_PAGE,
    "sku_performance_page": SKU_PERFORMANCE_PAGE,
    "time_based_page": TIME_BASED_PAGE,
    "sku_analysis_page": SKU_ANALYSIS_PAGE,
    "customer_segment_page": CUSTOMER_SEGMENT_PAGE,
    "multi_item_orders_page": MULTI_ITEM_ORDERS_PAGE,
}
DASHBOARD_REFRESH = " UNION ALL ".join(f"""SELECT '{page}' AS page, count(*) AS n_rows,
               (SELECT count(*) FROM order_lines) AS source_lines
        FROM ({query})""" for page, query in _PAGES.items())

_CUSTOM_FILTER = "confidence >= 0.3 AND round(lift, 12) >= 2.5"


def _panels(
    setting: str, sku_filter: str, n_skus: int, support_pct: int, rule_filter: str
) -> str:
    rule_columns = "antecedent, consequent, lift, support, confidence"
    return f"""
    SELECT '{setting}' AS setting, * FROM (
        WITH found AS MATERIALIZED ({ranked_rules(support_pct)})
        SELECT 'top_skus' AS panel, sku_id AS item_a, metric AS item_b, metric_value AS score,
               NULL AS support, NULL AS confidence, rank FROM ({SKU_RANKINGS}) WHERE {sku_filter}
        UNION ALL
        SELECT 'daily_correlation', *, NULL, NULL, NULL FROM ({daily_correlation(n_skus)})
        UNION ALL SELECT 'all_rules', {rule_columns}, NULL FROM found
        UNION ALL SELECT 'filtered_rules', {rule_columns}, NULL FROM found WHERE {rule_filter}
        UNION ALL SELECT 'top_rules', {rule_columns}, top_rank FROM found WHERE top_rank <= 5)"""


SKU_PERFORMANCE_PANELS = f"""
{_panels("default", "metric = 'quantity' AND rank <= 10", 10, 2, "confidence >= 0.5")}
UNION ALL
{_panels("custom", "metric = 'placed_gmv' AND rank <= 20", 15, 1, _CUSTOM_FILTER)}"""
