"""DuckDB reference SQL for the customer, RFM and cohort queries."""

from tallyline.plans.shared_sql import (
    CUSTOMERS,
    GMV,
    LINES,
    LINES_WITH_FEED,
    UNIT_PRICE,
    equal_count_bin,
    histogram,
    pearson,
    summary_stats,
    typed_select,
    zero_if_negligible,
)

CUSTOMER_METRIC_SUMMARY = f"""
WITH {LINES}, {CUSTOMERS}
SELECT 'frequency' AS metric, {summary_stats("frequency")} FROM customers
UNION ALL SELECT 'orders', {summary_stats("n_orders")} FROM customers
UNION ALL SELECT 'gmv', {summary_stats("monetary")} FROM customers"""

PURCHASE_FREQUENCY_HISTOGRAM = histogram(
    f"WITH {LINES}, {CUSTOMERS} SELECT frequency AS v FROM customers",
    "n_customers",
    exact=True,
    density=False,
)

TOP_CUSTOMERS = f"""
WITH {LINES}, {CUSTOMERS}
SELECT 'frequency' AS ranking, row_number() OVER (ORDER BY frequency DESC, user_id)::INT AS rank,
       user_id, frequency, monetary::DOUBLE AS gmv
FROM customers QUALIFY rank <= 10
UNION ALL
SELECT 'gmv', row_number() OVER (ORDER BY monetary DESC, user_id)::INT AS rank,
       user_id, frequency, monetary::DOUBLE
FROM customers QUALIFY rank <= 20"""

CUSTOMER_ENRICHED_LINES = f"""
WITH {LINES}, {CUSTOMERS}
SELECT lines.*, {UNIT_PRICE} AS unit_price, recency, frequency, monetary::DOUBLE AS monetary,
       strftime(first_date, '%Y-%m') AS cohort,
       date_diff('month', first_date, order_date)::INT AS period
FROM lines JOIN customers USING (user_id)"""

RETENTION_CHURN_RATES = f"""
WITH {LINES}, {CUSTOMERS}
SELECT count(*) AS n_customers, count(*) FILTER (n_orders > 1) AS n_repeat,
       count(*) FILTER (recency > 90) AS n_churned, count(*) FILTER (frequency >= 100) AS n_heavy,
       100 * n_repeat / nullif(n_customers, 0) AS retention_pct,
       100 * n_churned / nullif(n_customers, 0) AS churn_pct,
       100 - churn_pct AS not_churned_pct,
       100 * retention_pct / nullif(retention_pct + churn_pct, 0) AS retention_split_pct,
       100 * churn_pct / nullif(retention_pct + churn_pct, 0) AS churn_split_pct
FROM customers"""

CHURNED_CUSTOMERS = f"""
WITH {LINES}, {CUSTOMERS}
SELECT user_id, last_date, recency, frequency, monetary::DOUBLE AS monetary
FROM customers WHERE recency > 90"""

MONTHLY_CHURN_HISTORY = f"""
WITH {LINES},
visits AS (
    SELECT DISTINCT user_id, order_date FROM lines
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
months AS (
    SELECT opening::DATE AS opening, least(last_day(opening), latest) AS closing
    FROM (SELECT max(order_date) AS latest,
                 unnest(generate_series(date_trunc('month', min(order_date)), max(order_date),
                                        INTERVAL 1 MONTH)) AS opening FROM visits)),
states AS (
    SELECT opening, user_id, min(order_date) >= opening AS is_new,
           closing - max(order_date) > 90 AS is_churned,
           max(order_date) >= opening
               AND opening - 1 - max(order_date) FILTER (order_date < opening) > 90 AS is_back
    FROM months JOIN visits ON order_date <= closing GROUP BY opening, closing, user_id)
SELECT strftime(opening, '%Y-%m') AS month, count(*) AS n_customers,
       count(*) FILTER (is_new) AS n_new, count(*) FILTER (is_churned) AS n_churned,
       100 * n_churned / n_customers AS churn_pct, count(*) FILTER (is_back) AS n_reactivated
FROM states GROUP BY opening"""


def _segment(r_score: str) -> str:
    return f"""CASE WHEN {r_score} <= 2 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'Champion'
                    WHEN frequency_score >= 4 AND monetary_score >= 4 THEN 'Loyal Customer'
                    WHEN {r_score} <= 2 AND frequency_score >= 3 THEN 'Potential Loyalist'
                    WHEN {r_score} <= 2 THEN 'New Customer'
                    WHEN {r_score} >= 3 AND frequency_score >= 2 THEN 'At Risk' ELSE 'Lost' END"""


_RECENCY_BIN = equal_count_bin(
    5, "rank() OVER (ORDER BY recency)", "count(recency) OVER ()"
)
_FREQUENCY_BIN = equal_count_bin(
    5, "rank() OVER (ORDER BY frequency, user_id)", "count(*) OVER ()"
)
_MONETARY_BIN = equal_count_bin(
    5, "rank() OVER (ORDER BY customers.monetary)", "count(*) OVER ()"
)
_SEGMENTED = f"""{CUSTOMERS},
scored AS (
    SELECT user_id, recency, frequency, monetary::DOUBLE AS monetary,
           CASE WHEN recency IS NOT NULL THEN 6 - {_RECENCY_BIN} END AS recency_score,
           {_FREQUENCY_BIN} AS frequency_score, {_MONETARY_BIN} AS monetary_score
    FROM customers)
SELECT *, recency_score::VARCHAR || frequency_score || monetary_score AS rfm_score,
       {_segment("recency_score")} AS segment,
       {_segment("6 - recency_score")} AS segment_recent_best
FROM scored"""

RFM_SEGMENTATION = f"WITH {LINES}, {_SEGMENTED}"

RFM_SEGMENT_COUNTS = f"""
WITH segmented AS ({RFM_SEGMENTATION})
SELECT 'as_coded' AS recency_rule, segment, count(*) AS n_customers FROM segmented GROUP BY 2
UNION ALL SELECT 'recent_is_best', segment_recent_best, count(*) FROM segmented GROUP BY 2"""

RFM_SEGMENT_MIGRATION = f"""
WITH all_lines AS ({typed_select("order_lines")}),
earlier AS (
    WITH lines AS (
        SELECT * FROM all_lines WHERE order_date <= (SELECT max(order_date) FROM all_lines) - 365),
    {_SEGMENTED}),
moves AS (
    SELECT coalesce(earlier.segment, 'Not Yet Customer') AS from_segment,
           present.segment AS to_segment, count(*) AS n_customers
    FROM ({RFM_SEGMENTATION}) AS present LEFT JOIN earlier USING (user_id) GROUP BY ALL)
SELECT *, n_customers / sum(n_customers) OVER (PARTITION BY from_segment) AS share FROM moves"""


def _z_score(metric: str) -> str:
    value = f"{metric}::DOUBLE"
    z = f"({value} - avg({value}) OVER ()) / stddev_pop({value}) OVER ()"
    return f"""CASE WHEN min({metric}) OVER () = max({metric}) OVER () THEN 0 * {value}
                    ELSE {zero_if_negligible(z)} END AS {metric}_z"""


RFM_STANDARDIZED = f"""
WITH {LINES}, {CUSTOMERS}
SELECT user_id, {_z_score("recency")}, {_z_score("frequency")}, {_z_score("monetary")}
FROM customers"""

_METRICS = ("recency", "frequency", "monetary")
RFM_CORRELATION = (
    f"WITH {LINES}, {CUSTOMERS}, observed AS (FROM lines JOIN customers USING (user_id)) "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS metric_a, '{b}' AS metric_b, {pearson(a, b)} AS r FROM observed"
        for a in _METRICS
        for b in _METRICS
    )
)

_COHORT_CELLS = f"""{CUSTOMERS},
cells AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort,
           date_diff('month', first_date, order_date)::INT AS period,
           count(DISTINCT user_id) AS active_customers, {GMV}::DOUBLE AS gmv,
           coalesce(sum(quantity::DECIMAL(20, 6) * placed_gmv), 0)::DOUBLE AS weighted_gmv
    FROM lines JOIN customers USING (user_id) WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT cohort, period, active_customers,
       active_customers / first(active_customers) OVER (PARTITION BY cohort ORDER BY period)
           AS retention,
       weighted_gmv, weighted_gmv / active_customers AS weighted_gmv_per_customer,
       gmv, gmv / active_customers AS gmv_per_customer
FROM cells"""

COHORT_ANALYSIS = f"WITH {LINES}, {_COHORT_CELLS}"

COHORT_PERIOD_SUMMARY = f"""
SELECT period, {summary_stats("active_customers")}, avg(retention) AS mean_retention,
       avg(weighted_gmv_per_customer) AS mean_weighted_gmv_per_customer
FROM ({COHORT_ANALYSIS}) GROUP BY period"""

REFRESH_COHORTS_INCREMENTALLY = f"""
SELECT cohort, period, active_customers, retention, gmv
FROM (WITH {LINES_WITH_FEED}, {_COHORT_CELLS})"""

REPURCHASE_SURVIVAL = f"""
WITH {LINES},
days AS (
    SELECT DISTINCT user_id, order_date FROM lines
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0),
waits AS (
    SELECT CASE WHEN lag(order_date) OVER own IS NULL THEN 'first' ELSE 'repeat' END AS wait_kind,
           lead(order_date) OVER own AS next_date,
           (coalesce(next_date, (SELECT max(order_date) FROM lines)) - order_date)::INT AS wait_days
    FROM days WINDOW own AS (PARTITION BY user_id ORDER BY order_date)),
lengths AS (
    SELECT wait_kind, wait_days,
           sum(count(*)) OVER (PARTITION BY wait_kind ORDER BY wait_days DESC)::BIGINT AS n_waiting,
           count(next_date) AS n_repurchased, count(*) - count(next_date) AS n_censored
    FROM waits GROUP BY 1, 2)
SELECT *, product(1 - n_repurchased / n_waiting)
          OVER (PARTITION BY wait_kind ORDER BY wait_days) AS survival
FROM lengths"""
