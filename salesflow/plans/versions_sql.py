"""DuckDB statements of what the table jobs return that keep versions of lines, silver and gold."""

from salesflow.operators.clean_sql import CLEAN_LINES_CTE, MONEY_SUM, filled_field, typed_field
from salesflow.schema import SALES_COLUMNS

_GREATEST = ", ".join(f"{c} DESC NULLS LAST" for c in ["src_file", *SALES_COLUMNS])
_KEYED = f"""
keyed AS (SELECT *, {typed_field("ORDERNUMBER")} AS o, {typed_field("ORDERLINENUMBER")} AS l FROM order_lines_raw),
valid AS (SELECT * FROM keyed WHERE o IS NOT NULL AND l IS NOT NULL)
"""

LATEST_LINES_SQL = f"""
WITH {_KEYED}, latest AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY o, l ORDER BY landed_at DESC, {_GREATEST}) = 1)
SELECT {", ".join(f"{filled_field(c)} AS {c}" for c in SALES_COLUMNS)}, src_file, landed_at FROM latest
"""

ORDER_STATUS_HISTORY_SQL = f"""
WITH {_KEYED}, landed AS (
  SELECT o, l, landed_at, STATUS FROM valid QUALIFY row_number() OVER (PARTITION BY o, l, landed_at ORDER BY {_GREATEST}) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR STATUS IS DISTINCT FROM lag(STATUS) OVER w AS starts
  FROM landed WINDOW w AS (PARTITION BY o, l ORDER BY landed_at))
SELECT o AS ORDERNUMBER, l AS ORDERLINENUMBER, STATUS, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY o, l ORDER BY landed_at) AS valid_to
FROM marked WHERE starts
"""

GOLD_RESTATEMENTS_SQL = CLEAN_LINES_CTE + f"""
, groups AS (SELECT PRODUCTLINE, CAST(year(ORDERDATE) AS INTEGER) AS year, CAST(month(ORDERDATE) AS INTEGER) AS month, * EXCLUDE (PRODUCTLINE) FROM lines),
old AS (SELECT PRODUCTLINE, year, month, {MONEY_SUM} AS s, CAST(sum(QUANTITYORDERED) AS BIGINT) AS q
        FROM groups WHERE landed_at <= TIMESTAMP '2024-12-31 00:00:00' GROUP BY ALL),
new AS (SELECT PRODUCTLINE, year, month, {MONEY_SUM} AS s, CAST(sum(QUANTITYORDERED) AS BIGINT) AS q FROM groups GROUP BY ALL)
SELECT n.PRODUCTLINE, n.year, n.month, CASE WHEN o.q IS NULL THEN 'new' ELSE 'restated' END AS kind,
       o.s AS old_sales, n.s AS new_sales, round(n.s - o.s, 2) AS sales_change, o.q AS old_quantity, n.q AS new_quantity
FROM new n LEFT JOIN old o ON n.PRODUCTLINE IS NOT DISTINCT FROM o.PRODUCTLINE AND n.year IS NOT DISTINCT FROM o.year AND n.month IS NOT DISTINCT FROM o.month
WHERE o.s IS DISTINCT FROM n.s OR o.q IS DISTINCT FROM n.q
"""

SILVER_RETENTION_SQL = CLEAN_LINES_CTE + """
, p AS (SELECT PRODUCTLINE, strftime(ORDERDATE, '%Y-%m') AS order_ym, count(*) AS n FROM lines GROUP BY 1, 2)
SELECT PRODUCTLINE, order_ym, coalesce(order_ym < '2022-06', false) AS expired, n AS n_before,
       CASE WHEN order_ym < '2022-06' THEN 0 ELSE n END AS n_after
FROM p
"""

SILVER_VERSIONS_SQL = CLEAN_LINES_CTE + f"""
, v AS (SELECT unnest([1, 2, 3]) AS version)
SELECT version, PRODUCTLINE, version = 2 AS is_current, count(*) AS n_rows, {MONEY_SUM} AS total_sales
FROM v, lines
WHERE version = 2 OR (landed_at <= TIMESTAMP '2024-12-31 00:00:00') = (version = 1)
GROUP BY 1, 2, 3
"""
