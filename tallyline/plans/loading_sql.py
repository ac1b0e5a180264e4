"""DuckDB reference SQL for the loading jobs."""

from tallyline.plans.shared_sql import GMV, MONTH, UNITS, strict_date, typed_select
from tallyline.sources.order_lines import LINE_COLUMNS

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_COLUMN_PROJECTION = ", ".join(
    f"cells[list_position(header, '{name}')] AS {name}" for name in LINE_COLUMNS
)
_NUMBER_PATTERN = r"-?[0-9]{1,15}(\.[0-9]{1,2})?"

LOAD_ORDER_EXPORTS = rf"""
WITH files AS (
    SELECT file_name, list_filter(
        regexp_split_to_array(regexp_replace(csv_text, '^' || chr(65279), ''), '\r?\n'),
        lambda line: line <> '') AS texts
    FROM order_exports),
numbered AS (
    SELECT file_name, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no FROM files),
records AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM numbered WHERE regexp_full_match(line || ',', '(?:(?:{_FIELD_PATTERN}),)+')),
aligned AS (
    SELECT file_name, head.fields AS header, list_transform(body.fields,
        lambda f: CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN f END) AS cells
    FROM records AS head JOIN records AS body USING (file_name)
    WHERE head.line_no = 1 AND body.line_no > 1 AND len(body.fields) <= len(head.fields))
SELECT * REPLACE ({strict_date("order_date")} AS order_date,
                  try_cast(quantity AS DOUBLE) AS quantity,
                  try_cast(placed_gmv AS DECIMAL(18, 2)) AS placed_gmv)
FROM (SELECT file_name, {_COLUMN_PROJECTION} FROM aligned)
WHERE regexp_full_match(coalesce(quantity, '0'), '{_NUMBER_PATTERN}')
  AND regexp_full_match(coalesce(placed_gmv, '0'), '{_NUMBER_PATTERN}')"""

STRICT_DATE_CHECK = f"""
SELECT order_date AS bad_value, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders
FROM order_lines WHERE order_date <> '' AND {strict_date("order_date")} IS NULL GROUP BY 1"""

ORDER_LINES_FROM_STAR_SCHEMA = """
SELECT l_orderkey AS order_id, o_custkey AS user_id, o_orderdate::DATE AS order_date,
       l_partkey AS sku_id, n_name AS warehouse_name,
       CASE WHEN isfinite(l_quantity) THEN l_quantity END AS quantity,
       try_cast(l_extendedprice::VARCHAR AS DECIMAL(18, 2)) AS placed_gmv
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN supplier ON l_suppkey = s_suppkey LEFT JOIN nation ON s_nationkey = n_nationkey"""

_LATEST_CORRECTIONS = """newest AS (
    SELECT * FROM order_corrections
    WHERE order_id IS NOT NULL AND sku_id IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY order_id, sku_id ORDER BY issued_at DESC, correction_id DESC) = 1)"""

MERGE_ORDER_CORRECTIONS = f"""
WITH {_LATEST_CORRECTIONS}
SELECT *, NULL::BIGINT AS correction_id FROM order_lines ANTI JOIN newest USING (order_id, sku_id)
UNION ALL
SELECT {", ".join(LINE_COLUMNS)}, correction_id FROM newest WHERE change_kind = 'upsert'"""


def _sku_months_sql(source: str) -> str:
    return f"""SELECT sku_id, {MONTH} AS month, {UNITS} AS units, {GMV} AS gmv
               FROM ({typed_select(source)})
               WHERE sku_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""


RESTATE_SKU_MONTHLY_SALES = f"""
WITH was AS ({_sku_months_sql("order_lines")}), becomes AS ({_sku_months_sql(f"({MERGE_ORDER_CORRECTIONS})")})
SELECT sku_id, month,
       CASE WHEN was.gmv IS NULL THEN 'inserted' WHEN becomes.gmv IS NULL THEN 'deleted'
            ELSE 'updated' END AS restatement,
       was.units AS old_quantity, was.gmv::DOUBLE AS old_gmv,
       becomes.units AS new_quantity, becomes.gmv::DOUBLE AS new_gmv
FROM was FULL JOIN becomes USING (sku_id, month)
WHERE was.units IS DISTINCT FROM becomes.units OR was.gmv IS DISTINCT FROM becomes.gmv"""

_RECONCILED_COLUMNS = (
    "order_id, sku_id, order_date::VARCHAR AS order_date, quantity, placed_gmv"
)


def _gmv_where(condition: str) -> str:
    return f"coalesce(sum(placed_gmv) FILTER ({condition}), 0)::DOUBLE"


CONSOLIDATE_ORDER_SOURCES = f"""
WITH {_LATEST_CORRECTIONS},
order_exports AS (SELECT min(file_name) AS file_name, csv_text FROM main.order_exports GROUP BY 2),
pool AS (
    SELECT 'history' AS source, {_RECONCILED_COLUMNS} FROM order_lines
    UNION ALL SELECT 'export', {_RECONCILED_COLUMNS} FROM ({LOAD_ORDER_EXPORTS})
    UNION ALL SELECT 'feed', {_RECONCILED_COLUMNS} FROM (SELECT DISTINCT * FROM order_line_feed)),
moves AS (
    SELECT pool.*, correction_id IS NOT NULL AS removed
    FROM pool LEFT JOIN newest USING (order_id, sku_id)
    UNION ALL SELECT 'added', {_RECONCILED_COLUMNS}, false FROM newest WHERE change_kind = 'upsert')
SELECT coalesce({MONTH}, 'undated') AS month, count(*) FILTER (source <> 'added') AS pooled_lines,
       {_gmv_where("source = 'history'")} AS history_gmv, {_gmv_where("source = 'export'")} AS export_gmv,
       {_gmv_where("source = 'feed'")} AS feed_gmv,
       count(*) FILTER (removed) AS removed_lines, {_gmv_where("removed")} AS removed_gmv,
       count(*) FILTER (source = 'added') AS added_lines,
       {_gmv_where("source = 'added'")} AS added_gmv,
       count(*) FILTER (NOT removed) AS current_lines, {_gmv_where("NOT removed")} AS current_gmv
FROM ({typed_select("moves")}) GROUP BY 1"""
