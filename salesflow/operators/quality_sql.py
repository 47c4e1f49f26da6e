"""DuckDB statements of what the data-quality checks return, used to check the Spark jobs."""

from salesflow.operators.clean_sql import (
    CLEAN_LINES_CTE,
    MONEY_SUM,
    TYPED_LINES_CTE,
    typed_field,
)
from salesflow.schema import DATE_COLUMN, NUMERIC_COLUMNS, SALES_COLUMNS

_TYPED = NUMERIC_COLUMNS + [DATE_COLUMN]


def _invalid(c: str) -> str:
    if c in _TYPED:
        return f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({typed_field(c)}) IS NULL)"
    return "0"


DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, CAST({_invalid(c)} AS BIGINT) AS n_invalid "
    f"FROM order_lines_raw"
    for c in SALES_COLUMNS
)

_REQUIRED = ["ORDERNUMBER", "ORDERLINENUMBER", "QUANTITYORDERED", "PRICEEACH", "SALES", "ORDERDATE"]
_REASONS = (
    "list_filter(["
    + ", ".join(f"CASE WHEN ({typed_field(c)}) IS NULL THEN '{c}' END" for c in _REQUIRED)
    + ", CASE WHEN PRODUCTLINE IS NULL THEN 'PRODUCTLINE' END], lambda x: x IS NOT NULL)"
)

QUARANTINE_BAD_ROWS_SQL = (
    "SELECT * FROM (SELECT "
    + ", ".join(SALES_COLUMNS)
    + f", src_file, {_REASONS} AS reasons FROM order_lines_raw) WHERE len(reasons) > 0"
)

_ALL = ", ".join(SALES_COLUMNS)

DUPLICATE_LINES_BY_FILE_SQL = f"""
WITH per_file AS (SELECT {_ALL}, src_file, count(*) AS copies FROM order_lines_raw GROUP BY ALL),
spread AS (SELECT {_ALL}, count(*) AS n_files FROM per_file GROUP BY ALL),
j AS (SELECT p.src_file, p.copies, s.n_files FROM per_file p JOIN spread s ON
      {" AND ".join(f"p.{c} IS NOT DISTINCT FROM s.{c}" for c in SALES_COLUMNS)})
SELECT src_file, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_extra,
       CAST(count(*) FILTER (WHERE n_files > 1) AS BIGINT) AS n_shared
FROM j GROUP BY 1
"""

LATE_ARRIVALS_REPORT_SQL = f"""
WITH t AS (SELECT CAST(date_trunc('month', CAST(landed_at AS DATE)) AS DATE) AS landed_month,
                  {typed_field('ORDERDATE')} AS d, CAST(landed_at AS DATE) AS ld
           FROM order_lines_raw),
u AS (SELECT landed_month, d, CAST(ld - d AS INTEGER) AS lag FROM t)
SELECT landed_month, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(d) AS BIGINT) AS n_dated,
       CAST(count(*) FILTER (WHERE lag > 14) AS BIGINT) AS n_late, CAST(max(lag) AS INTEGER) AS max_lag,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS n_future
FROM u GROUP BY 1
"""

LANDING_FILE_AUDIT_SQL = """
WITH loaded AS (SELECT src_file, count(*) AS n, min(landed_at) AS lo, max(landed_at) AS hi
                FROM order_lines_raw GROUP BY 1)
SELECT coalesce(f.file_name, l.src_file) AS file_name, f.size_bytes, f.modified_at,
       CAST(coalesce(l.n, 0) AS BIGINT) AS n_lines,
       CASE WHEN coalesce(f.file_name, l.src_file) LIKE '%.part' THEN 'partial'
            WHEN coalesce(l.n, 0) = 0 THEN 'empty'
            WHEN f.file_name IS NULL THEN 'unlisted' ELSE 'loaded' END AS status,
       CASE WHEN f.file_name IS NOT NULL AND coalesce(l.n, 0) > 0
            THEN l.lo = f.modified_at AND l.hi = f.modified_at END AS time_match
FROM landed_files f FULL OUTER JOIN loaded l ON f.file_name = l.src_file
"""

FILE_INGEST_SUMMARY_SQL = CLEAN_LINES_CTE + f"""
, flags AS (SELECT src_file, len({_REASONS}) > 0 AS failed FROM order_lines_raw),
f AS (SELECT src_file, CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS n_failed FROM flags GROUP BY 1)
SELECT l.src_file, CAST(count(*) AS BIGINT) AS n_rows, any_value(f.n_failed) AS n_failed,
       min(ORDERDATE) AS first_order, max(ORDERDATE) AS last_order, max(landed_at) AS landed_at,
       {MONEY_SUM} AS total_sales
FROM lines l JOIN f ON l.src_file = f.src_file GROUP BY 1
"""

CALENDAR_ID_MISMATCHES_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT CAST(year(ORDERDATE) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE YEAR_ID IS NULL OR YEAR_ID <> year(ORDERDATE)) AS BIGINT) AS n_year,
       CAST(count(*) FILTER (WHERE QTR_ID IS NULL OR QTR_ID <> quarter(ORDERDATE)) AS BIGINT) AS n_quarter,
       CAST(count(*) FILTER (WHERE MONTH_ID IS NULL OR MONTH_ID <> month(ORDERDATE)) AS BIGINT) AS n_month
FROM typed_lines WHERE ORDERDATE IS NOT NULL GROUP BY 1
"""

DAILY_QUALITY_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT CAST(landed_at AS DATE) AS landed_day, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE ORDERDATE IS NULL) AS BIGINT) AS n_bad_date,
       CAST(count(*) FILTER (WHERE SALES IS NULL) AS BIGINT) AS n_bad_sales,
       CAST(count(*) FILTER (WHERE QUANTITYORDERED IS NULL) AS BIGINT) AS n_bad_quantity,
       CAST(count(*) FILTER (WHERE PRICEEACH IS NULL) AS BIGINT) AS n_bad_price,
       CAST(count(*) FILTER (WHERE PRODUCTLINE IS NULL) AS BIGINT) AS n_null_productline
FROM typed_lines GROUP BY 1
"""

IMPLAUSIBLE_AMOUNTS_SQL = f"""
WITH {TYPED_LINES_CTE.replace("typed_lines AS (SELECT", "typed_lines AS (SELECT ORDERNUMBER AS raw_order, ORDERLINENUMBER AS raw_line,")},
e AS (SELECT *, QUANTITYORDERED * CAST(PRICEEACH AS DECIMAL(18, 6)) AS expected, CAST(SALES AS DECIMAL(24, 6)) AS amount FROM typed_lines)
SELECT src_file, raw_order AS ORDERNUMBER, raw_line AS ORDERLINENUMBER, SALES AS sales,
       CAST(expected AS DOUBLE) AS expected, SALES / CAST(expected AS DOUBLE) AS ratio
FROM e WHERE expected <> 0 AND (abs(amount) > 10 * abs(expected) OR 10 * abs(amount) < abs(expected))
"""
