"""DuckDB reference SQL for the summary metrics of the two reports."""

from tallyline.plans.baskets_sql import MARKET_BASKET_ANALYSIS
from tallyline.plans.customers_sql import COHORT_ANALYSIS, RFM_SEGMENTATION
from tallyline.plans.dashboard_sql import SKU_PERFORMANCE_PAGE
from tallyline.plans.lifetime_value_sql import CLV_FACTOR_FIT, LIFETIME_VALUE_ANALYSIS
from tallyline.plans.loading_sql import LOAD_ORDER_EXPORTS
from tallyline.plans.pricing_sql import PRICE_SENSITIVITY_ANALYSIS
from tallyline.plans.shared_sql import CUSTOMERS, GMV, ORDERS, PERIODS
from tallyline.plans.skus_sql import SKUS
from tallyline.plans.trends_sql import PROMOTION_OPPORTUNITIES, WAREHOUSE_PERFORMANCE

SALES_REPORT_BATCH = f"""
WITH lines AS (SELECT * EXCLUDE (file_name) FROM ({LOAD_ORDER_EXPORTS})),
{CUSTOMERS}, {ORDERS}, {SKUS}, {PERIODS}
SELECT (SELECT count(*) FROM lines) AS n_lines,
       (SELECT count(*) FROM lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lines))
           AS duplicate_rows,
       (SELECT count(*) FROM customers) AS n_customers,
       (SELECT count(*) FROM order_totals) AS n_orders,
       (SELECT count(*) FROM skus) AS n_skus,
       (SELECT {GMV}::DOUBLE FROM lines) AS total_gmv,
       (SELECT 100 * avg((n_orders > 1)::INT) FROM customers) AS retention_pct,
       (SELECT 100 * avg(coalesce(recency > 90, false)::INT) FROM customers) AS churn_pct,
       (SELECT period FROM periods WHERE grain = 'month' ORDER BY gmv DESC, period LIMIT 1)
           AS peak_month,
       (SELECT sku_id FROM skus ORDER BY gmv DESC, sku_id LIMIT 1) AS top_sku,
       (SELECT 100 * avg((unique_skus > 1)::INT) FROM order_totals) AS multi_item_pct"""

SALES_STUDY_FULL = f"""
WITH segmented AS ({RFM_SEGMENTATION}), cohorts AS ({COHORT_ANALYSIS})
SELECT (SELECT count(*) FROM segmented) AS n_customers,
       (SELECT count(*) FROM segmented WHERE segment = 'Champion') AS n_champions,
       (SELECT count(*) FROM ({SKU_PERFORMANCE_PAGE}) WHERE abc_class = 'A') AS n_class_a_skus,
       (SELECT count(*) FROM ({MARKET_BASKET_ANALYSIS})) AS n_rules,
       (SELECT count(DISTINCT cohort) FROM cohorts) AS n_cohorts,
       (SELECT avg(retention) FROM cohorts WHERE period = 1) AS month1_retention,
       (SELECT count(*) FROM ({WAREHOUSE_PERFORMANCE}) WHERE performance = 'high')
           AS n_high_warehouses,
       (SELECT count(*) FROM ({PROMOTION_OPPORTUNITIES}) WHERE is_opportunity) AS n_promotion_slots,
       (SELECT avg(clv) FROM ({LIFETIME_VALUE_ANALYSIS})) AS mean_clv,
       (SELECT factor FROM ({CLV_FACTOR_FIT}) WHERE is_top) AS top_clv_factor,
       (SELECT count(*) FROM ({PRICE_SENSITIVITY_ANALYSIS}) WHERE label LIKE 'Highly elastic%')
           AS n_elastic_skus"""
