"""DuckDB reference SQL for the customer lifetime value (CLV) queries."""

from tallyline.plans.shared_sql import (
    CUSTOMERS,
    GMV,
    LINES,
    histogram,
    pearson,
    summary_stats,
)

_FACTORS = ("total_revenue", "aov", "purchase_frequency", "customer_lifespan")
_METRICS = (*_FACTORS, "clv")

LIFETIME_VALUE_ANALYSIS = f"""
WITH {LINES}, {CUSTOMERS}, exact AS (SELECT *, (spend_days * 100)::DOUBLE AS whole FROM customers)
SELECT user_id, monetary::DOUBLE AS total_revenue, aov, n_lines AS purchase_frequency,
       (last_date - first_date)::INT AS customer_lifespan, spend_days::DOUBLE / 365 AS clv,
       CASE WHEN whole > (SELECT quantile_cont(whole, 0.75) FROM exact) THEN 'high'
            WHEN whole < (SELECT quantile_cont(whole, 0.25) FROM exact) THEN 'low'
       END AS value_segment
FROM exact"""

_CLV_CTE = f"valued AS ({LIFETIME_VALUE_ANALYSIS})"

CLV_CORRELATION = f"WITH {_CLV_CTE} " + " UNION ALL ".join(
    f"SELECT '{a}' AS metric_a, '{b}' AS metric_b, {pearson(a, b)} AS r FROM valued"
    for a in _METRICS
    for b in _METRICS
)

_FITS = " UNION ALL ".join(
    f"""SELECT {position} AS position, '{x}' AS factor, count(*) AS n_customers,
               CASE WHEN min({x}) = max({x}) THEN 0 ELSE regr_slope(clv, {x}) END AS slope,
               avg(clv) - slope * avg({x}) AS intercept,
               CASE WHEN min({x}) = max({x}) THEN 0 WHEN min(clv) = max(clv) THEN 1
                    ELSE pow(corr(clv, {x}), 2) END AS r2
        FROM valued WHERE {x} IS NOT NULL AND clv IS NOT NULL"""
    for position, x in enumerate(_FACTORS)
)
CLV_FACTOR_FIT = f"""
WITH {_CLV_CTE}
SELECT * EXCLUDE (position),
       r2 IS NOT NULL AND row_number() OVER (ORDER BY round(r2, 9) DESC, position) = 1 AS is_top
FROM ({_FITS})"""

CLV_SEGMENT_SUMMARY = f"WITH {_CLV_CTE} " + " UNION ALL ".join(
    f"""SELECT value_segment, '{metric}' AS metric, {summary_stats(metric)}
        FROM valued WHERE value_segment IS NOT NULL GROUP BY value_segment"""
    for metric in _METRICS
)

CUSTOMER_VALUE_DISTRIBUTIONS = f"""
WITH {LINES}, {CUSTOMERS}
SELECT 'monetary' AS metric, *
FROM ({histogram("SELECT monetary AS v FROM customers", "n_customers", exact=True)})
UNION ALL
SELECT 'clv', *
FROM ({histogram("SELECT spend_days AS v FROM customers", "n_customers", exact=True, unit=365)})"""

WIN_BACK_CUSTOMERS = f"""
WITH {_CLV_CTE}, {LINES}, {CUSTOMERS},
favourites AS (
    SELECT user_id, sku_id, {GMV} AS gmv FROM lines WHERE sku_id IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY gmv DESC, sku_id) = 1)
SELECT user_id, recency, clv, sku_id AS top_sku, gmv::DOUBLE AS top_sku_gmv
FROM valued JOIN customers USING (user_id) LEFT JOIN favourites USING (user_id)
WHERE value_segment = 'high' AND recency > 90"""
