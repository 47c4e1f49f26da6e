"""DuckDB statements of what the rollups return, used to check the Spark jobs."""

from salesflow.operators.clean_sql import CLEAN_LINES_CTE, EXACT_SUM, MONEY_SUM

DISTINCT_PRODUCT_LINES_SQL = "SELECT DISTINCT PRODUCTLINE FROM order_lines_raw"

SEASONAL_SALES_SQL = CLEAN_LINES_CTE + f"""
SELECT PRODUCTLINE, CAST(month(ORDERDATE) AS INTEGER) AS order_month, CAST({EXACT_SUM} AS DOUBLE) AS total_sales
FROM lines GROUP BY 1, 2
"""

WORD_COUNT_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY 1
"""

PRODUCT_MONTHLY_FEATURES_SQL = CLEAN_LINES_CTE + f"""
SELECT PRODUCTCODE, CAST(year(ORDERDATE) AS INTEGER) AS year, CAST(month(ORDERDATE) AS INTEGER) AS month,
       {MONEY_SUM} AS monthly_sales, CAST(sum(QUANTITYORDERED) AS BIGINT) AS monthly_quantity
FROM lines WHERE ORDERDATE IS NOT NULL AND PRODUCTCODE IS NOT NULL GROUP BY 1, 2, 3
"""

MONTHLY_GOLD_SQL = CLEAN_LINES_CTE + f"""
SELECT PRODUCTLINE, CAST(year(ORDERDATE) AS INTEGER) AS year, CAST(month(ORDERDATE) AS INTEGER) AS month,
       {MONEY_SUM} AS total_sales, CAST(sum(QUANTITYORDERED) AS BIGINT) AS total_quantity
FROM lines GROUP BY 1, 2, 3
"""

MONTHLY_FEATURES_SQL = CLEAN_LINES_CTE + f"""
SELECT PRODUCTLINE, CAST(year(ORDERDATE) AS INTEGER) AS year, CAST(month(ORDERDATE) AS INTEGER) AS month,
       {MONEY_SUM} AS monthly_sales, CAST(sum(QUANTITYORDERED) AS BIGINT) AS monthly_quantity
FROM lines GROUP BY 1, 2, 3
"""
