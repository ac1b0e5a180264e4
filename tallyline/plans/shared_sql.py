"""SQL fragments shared by the DuckDB reference queries.

The CTE constants read from views named after the input tables. The reference queries define the
expected results and are written for clarity, not scalability.
"""


def strict_date(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'
                    THEN try_cast({expr} AS DATE) END"""


def typed_select(source: str) -> str:
    return f"""SELECT * REPLACE ({strict_date("order_date")} AS order_date,
                                 CASE WHEN isfinite(quantity) THEN quantity END AS quantity)
               FROM {source}"""


def summary_stats(value: str) -> str:
    value = f"({value})::DOUBLE"
    return f"""count({value}) AS n, avg({value}) AS mean, stddev_samp({value}) AS std,
               min({value}) AS min_value, quantile_cont({value}, 0.25) AS p25,
               quantile_cont({value}, 0.5) AS p50, quantile_cont({value}, 0.75) AS p75,
               max({value}) AS max_value"""


def pearson(x: str, y: str) -> str:
    non_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"""CASE WHEN min({x}) {non_null} < max({x}) {non_null} AND min({y}) {non_null} < max({y}) {non_null}
                    THEN corr({x}, {y}) END"""


def zero_if_negligible(value: str) -> str:
    return f"CASE WHEN abs({value}) < 1e-9 THEN 0 ELSE {value} END"


def top_rank(score: str, tiebreakers: str) -> str:
    rank = (
        f"row_number() OVER (ORDER BY round({score}, 9) DESC NULLS LAST, {tiebreakers})"
    )
    return f"CASE WHEN {score} IS NOT NULL AND {rank} <= 10 THEN {rank} END::INT AS top_rank"


def equal_count_bin(bins: int, rank: str, n: str) -> str:
    return f"greatest(1, ceil({bins} * ({rank} - 1) / greatest({n} - 1, 1)))::INT"


def histogram(
    query: str, count_alias: str, exact: bool, density: bool = True, unit: int = 1
) -> str:
    """Build SQL for a 50-bin histogram of column ``v`` in ``query``, reported as ``v / unit``."""
    tolerance = "0" if exact else "1e-9"
    return f"""
    WITH vals AS (SELECT v FROM ({query}) WHERE v IS NOT NULL),
    axis AS (
        SELECT min(v) AS lo, max(v) AS hi, count(*) AS n,
               CASE WHEN hi - lo > {tolerance} THEN 50 ELSE 1 END AS bins,
               CASE WHEN bins > 1 THEN stddev_samp(v) / {unit} * pow(n, -0.2) END AS h
        FROM vals),
    bins AS (
        SELECT *, (lo * bins + (hi - lo) * (bin - 1)) / bins / {unit} AS bin_start,
                  (lo * bins + (hi - lo) * bin) / bins / {unit} AS bin_end
        FROM axis, range(1, 51) AS numbers(bin) WHERE bin <= bins),
    filled AS (
        SELECT bin::INT AS bin, bin_start, bin_end,
               count(*) FILTER ((v - lo + {tolerance}) * bins >= (hi - lo) * (bin - 1)
                   AND ((v - lo + {tolerance}) * bins < (hi - lo) * bin OR bin = bins)) AS {count_alias},
               avg(exp(-pow((v / {unit} - (bin_start + bin_end) / 2) / h, 2) / 2)
                   / h / sqrt(2 * pi())) AS kernel
        FROM bins, vals GROUP BY 1, 2, 3)
    SELECT * EXCLUDE (kernel)
           {", CASE WHEN kernel < 1e-15 THEN 0 ELSE kernel END AS density" if density else ""}
    FROM filled"""


UNIT_PRICE = "placed_gmv::DOUBLE / nullif(quantity, 0)"
GMV = "coalesce(sum(placed_gmv), 0)"
UNITS = "coalesce(sum(quantity::DECIMAL(28, 9)), 0)::DOUBLE"
MONTH = "strftime(order_date, '%Y-%m')"
WEEK = """strftime(date_trunc('week', order_date), '%Y-%m-%d') || '/'
          || strftime(date_trunc('week', order_date) + INTERVAL 6 DAY, '%Y-%m-%d')"""
OUTLIER_SIDE = """CASE WHEN p25 - 1.5 * (p75 - p25) - unit_price > 1e-6 THEN 'low'
               WHEN unit_price - (p75 + 1.5 * (p75 - p25)) > 1e-6 THEN 'high' END"""

LINES = f"lines AS ({typed_select('order_lines')})"
MESSAGES = f"messages AS ({typed_select('(SELECT DISTINCT * FROM order_line_feed)')})"
LINES_WITH_FEED = f"""{MESSAGES},
lines AS ({typed_select("order_lines")} UNION ALL SELECT * EXCLUDE (message_id, sent_at) FROM messages)"""

CUSTOMERS = f"""customers AS (
    SELECT user_id, count(*) AS n_lines, count(order_id) AS frequency,
           count(DISTINCT order_id) AS n_orders, {GMV} AS monetary, avg(placed_gmv) AS aov,
           min(order_date) AS first_date, max(order_date) AS last_date,
           ((SELECT max(order_date) FROM lines) - max(order_date))::INT AS recency,
           {GMV} * (max(order_date) - min(order_date)) AS spend_days
    FROM lines WHERE user_id IS NOT NULL GROUP BY user_id)"""

ORDERS = f"""order_totals AS (
    SELECT order_id, count(*) AS n_lines, {UNITS} AS items_per_order, {GMV} AS total_gmv,
           count(DISTINCT sku_id) AS unique_skus
    FROM lines WHERE order_id IS NOT NULL GROUP BY order_id)"""

ITEMS = f"""items AS (
    SELECT order_id, sku_id, {UNITS} AS units
    FROM lines WHERE order_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY ALL)"""

PERIODS = f"""periods AS (
    SELECT grain, {GMV} AS gmv,
           CASE grain WHEN 'day' THEN strftime(order_date, '%Y-%m-%d') WHEN 'week' THEN {WEEK}
                      WHEN 'month' THEN {MONTH} ELSE strftime(order_date, '%Y') END AS period
    FROM lines, (VALUES ('day'), ('week'), ('month'), ('year')) AS grains(grain)
    WHERE order_date IS NOT NULL GROUP BY ALL)"""
