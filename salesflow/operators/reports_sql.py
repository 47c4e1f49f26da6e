"""DuckDB statements of what each report returns, used to check the Spark reports.

Each constant reads the view ``order_lines_raw`` and is named for the report
it states.
"""

from salesflow.operators.clean_sql import CLEAN_LINES_CTE, EXACT_SUM, MONEY_SUM

MONTHLY_SALES_TREND_SQL = CLEAN_LINES_CTE + f"""
, m AS (
  SELECT PRODUCTLINE, CAST(date_trunc('month', ORDERDATE) AS DATE) AS month_start,
         round({EXACT_SUM}, 2) AS sales
  FROM lines WHERE ORDERDATE IS NOT NULL GROUP BY 1, 2)
SELECT a.PRODUCTLINE, a.month_start, CAST(a.sales AS DOUBLE) AS sales,
       CAST(a.sales - b.sales AS DOUBLE) AS change
FROM m a LEFT JOIN m b
  ON a.PRODUCTLINE IS NOT DISTINCT FROM b.PRODUCTLINE
 AND b.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)
"""

TOP_PRODUCT_LINES_SQL = CLEAN_LINES_CTE + f"""
, p AS (SELECT PRODUCTLINE, {EXACT_SUM} AS s FROM lines WHERE PRODUCTLINE IS NOT NULL GROUP BY 1),
t AS (SELECT sum(s) AS total FROM p)
SELECT PRODUCTLINE, CAST(round(s, 2) AS DOUBLE) AS sales,
       CASE WHEN total <> 0 THEN CAST(s AS DOUBLE) / CAST(total AS DOUBLE) END AS share,
       CAST(rank AS INTEGER) AS rank
FROM (SELECT p.*, t.total, row_number() OVER (ORDER BY s DESC, PRODUCTLINE ASC) AS rank FROM p, t)
WHERE rank <= 5
"""

SALES_BY_TERRITORY_SQL = CLEAN_LINES_CTE + f"""
SELECT TERRITORY, CAST(year(ORDERDATE) AS INTEGER) AS year, {MONEY_SUM} AS sales,
       CAST(sum(QUANTITYORDERED) AS BIGINT) AS quantity, CAST(count(DISTINCT ORDERNUMBER) AS BIGINT) AS n_orders
FROM lines GROUP BY 1, 2
"""

SALES_BY_COUNTRY_MONTH_SQL = CLEAN_LINES_CTE + f"""
SELECT COUNTRY, CAST(date_trunc('month', ORDERDATE) AS DATE) AS month_start, {MONEY_SUM} AS sales,
       CAST(count(DISTINCT CUSTOMERNAME) AS BIGINT) AS n_customers
FROM lines WHERE ORDERDATE IS NOT NULL GROUP BY 1, 2
"""

DEAL_SIZE_MIX_SQL = CLEAN_LINES_CTE + f"""
SELECT DEALSIZE, CAST(date_trunc('month', ORDERDATE) AS DATE) AS month_start,
       CAST(count(*) AS BIGINT) AS n_lines, {MONEY_SUM} AS sales
FROM lines WHERE ORDERDATE IS NOT NULL GROUP BY 1, 2
"""

STATUS_BREAKDOWN_SQL = CLEAN_LINES_CTE + f"""
SELECT STATUS, CAST(year(ORDERDATE) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT ORDERNUMBER) AS BIGINT) AS n_orders, {MONEY_SUM} AS sales
FROM lines GROUP BY 1, 2
"""

TOP_CUSTOMERS_SQL = CLEAN_LINES_CTE + f"""
, c AS (SELECT CUSTOMERNAME, {EXACT_SUM} AS s, count(DISTINCT ORDERNUMBER) AS n_orders
        FROM lines WHERE CUSTOMERNAME IS NOT NULL GROUP BY 1)
SELECT CUSTOMERNAME, CAST(round(s, 2) AS DOUBLE) AS sales, CAST(n_orders AS BIGINT) AS n_orders,
       CAST(rank AS INTEGER) AS rank
FROM (SELECT c.*, row_number() OVER (ORDER BY s DESC, CUSTOMERNAME ASC) AS rank FROM c)
WHERE rank <= 10
"""

TOP_PRODUCTS_PER_LINE_SQL = CLEAN_LINES_CTE + f"""
, p AS (SELECT PRODUCTLINE, PRODUCTCODE, {EXACT_SUM} AS s, sum(QUANTITYORDERED) AS quantity
        FROM lines WHERE PRODUCTLINE IS NOT NULL AND PRODUCTCODE IS NOT NULL GROUP BY 1, 2)
SELECT PRODUCTLINE, PRODUCTCODE, CAST(round(s, 2) AS DOUBLE) AS sales, CAST(quantity AS BIGINT) AS quantity,
       CAST(rank AS INTEGER) AS rank
FROM (SELECT p.*, row_number() OVER (PARTITION BY PRODUCTLINE ORDER BY s DESC, PRODUCTCODE ASC) AS rank FROM p)
WHERE rank <= 5
"""

YOY_GROWTH_BY_LINE_SQL = CLEAN_LINES_CTE + f"""
, m AS (SELECT PRODUCTLINE, CAST(year(ORDERDATE) AS INTEGER) AS year, CAST(month(ORDERDATE) AS INTEGER) AS month,
               {MONEY_SUM} AS sales
        FROM lines WHERE ORDERDATE IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.PRODUCTLINE, a.year, a.month, a.sales, b.sales AS prev_sales,
       CASE WHEN b.sales <> 0 THEN a.sales / b.sales - 1 END AS growth
FROM m a LEFT JOIN m b
  ON a.PRODUCTLINE IS NOT DISTINCT FROM b.PRODUCTLINE AND b.year = a.year - 1 AND b.month = a.month
"""

QUARTERLY_SALES_SQL = CLEAN_LINES_CTE + f"""
SELECT PRODUCTLINE, CAST(year(ORDERDATE) AS INTEGER) AS year, CAST(quarter(ORDERDATE) AS INTEGER) AS quarter,
       {MONEY_SUM} AS sales, CAST(sum(QUANTITYORDERED) AS BIGINT) AS quantity
FROM lines GROUP BY 1, 2, 3
"""

YTD_CUMULATIVE_SALES_SQL = CLEAN_LINES_CTE + f"""
, m AS (SELECT PRODUCTLINE, CAST(year(ORDERDATE) AS INTEGER) AS year, CAST(month(ORDERDATE) AS INTEGER) AS month,
               {EXACT_SUM} AS s
        FROM lines WHERE ORDERDATE IS NOT NULL GROUP BY 1, 2, 3)
SELECT PRODUCTLINE, year, month, CAST(round(s, 2) AS DOUBLE) AS sales,
       CAST(round(sum(s) OVER (PARTITION BY PRODUCTLINE, year ORDER BY month
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS ytd_sales
FROM m
"""

ROLLING_THREE_MONTH_SALES_SQL = CLEAN_LINES_CTE + f"""
, m AS (SELECT PRODUCTLINE, CAST(date_trunc('month', ORDERDATE) AS DATE) AS month_start, {EXACT_SUM} AS s
        FROM lines WHERE ORDERDATE IS NOT NULL GROUP BY 1, 2)
SELECT a.PRODUCTLINE, a.month_start, CAST(round(a.s, 2) AS DOUBLE) AS sales,
       CAST(round(sum(b.s), 2) AS DOUBLE) AS rolling_sales,
       CAST(round(CAST(sum(b.s) AS DECIMAL(38,6)) / 3, 2) AS DOUBLE) AS rolling_avg
FROM m a JOIN m b
  ON a.PRODUCTLINE IS NOT DISTINCT FROM b.PRODUCTLINE
 AND b.month_start BETWEEN CAST(a.month_start - INTERVAL 2 MONTH AS DATE) AND a.month_start
GROUP BY a.PRODUCTLINE, a.month_start, a.s
"""

PRICE_DISCOUNT_BY_LINE_SQL = CLEAN_LINES_CTE + """
SELECT PRODUCTLINE, CAST(year(ORDERDATE) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_lines,
       avg(PRICEEACH / MSRP) AS avg_ratio, CAST(count(*) FILTER (WHERE PRICEEACH < MSRP) AS BIGINT) AS below_list
FROM lines WHERE PRICEEACH > 0 AND MSRP > 0 GROUP BY 1, 2
"""

ORDER_TOTALS_SQL = CLEAN_LINES_CTE + f"""
SELECT ORDERNUMBER, CAST(count(*) AS BIGINT) AS n_lines, {MONEY_SUM} AS total_sales,
       CAST(sum(QUANTITYORDERED) AS BIGINT) AS total_quantity, min(ORDERDATE) AS order_date,
       CAST(count(DISTINCT STATUS) AS BIGINT) AS n_statuses
FROM lines GROUP BY 1
"""

CUSTOMER_ORDER_SUMMARY_SQL = CLEAN_LINES_CTE + f"""
SELECT CUSTOMERNAME, CAST(count(DISTINCT ORDERNUMBER) AS BIGINT) AS n_orders, CAST(count(*) AS BIGINT) AS n_lines,
       {MONEY_SUM} AS total_sales, CAST({EXACT_SUM} AS DOUBLE) / count(DISTINCT ORDERNUMBER) AS avg_order,
       min(ORDERDATE) AS first_order, max(ORDERDATE) AS last_order
FROM lines WHERE CUSTOMERNAME IS NOT NULL GROUP BY 1
"""

SALES_CUBE_SQL = CLEAN_LINES_CTE + f"""
SELECT TERRITORY, PRODUCTLINE, year, CAST(GROUPING(TERRITORY, PRODUCTLINE, year) AS INTEGER) AS level,
       {MONEY_SUM} AS sales, CAST(count(*) AS BIGINT) AS n_lines
FROM (SELECT *, CAST(year(ORDERDATE) AS INTEGER) AS year FROM lines)
GROUP BY CUBE (TERRITORY, PRODUCTLINE, year)
"""

PARETO_PRODUCTS_SQL = CLEAN_LINES_CTE + f"""
, p AS (SELECT PRODUCTCODE, {EXACT_SUM} AS s FROM lines WHERE PRODUCTCODE IS NOT NULL GROUP BY 1),
t AS (SELECT sum(s) AS total FROM p),
r AS (SELECT p.*, t.total,
             row_number() OVER (ORDER BY s DESC, PRODUCTCODE ASC) AS rank,
             sum(s) OVER (ORDER BY s DESC, PRODUCTCODE ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM p, t)
SELECT PRODUCTCODE, CAST(s AS DOUBLE) AS sales, CAST(rank AS INTEGER) AS rank,
       CASE WHEN total <> 0 THEN CAST(s AS DOUBLE) / CAST(total AS DOUBLE) END AS share,
       CASE WHEN total <> 0 THEN CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) END AS cum_share,
       CASE WHEN total = 0 THEN 'C'
            WHEN CAST(cum - s AS DOUBLE) / CAST(total AS DOUBLE) < 0.80 THEN 'A'
            WHEN CAST(cum - s AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS class
FROM r
"""

SEASONAL_INDEX_BY_LINE_SQL = CLEAN_LINES_CTE + f"""
, l AS (SELECT PRODUCTLINE, {EXACT_SUM} AS total FROM lines
        WHERE ORDERDATE IS NOT NULL AND PRODUCTLINE IS NOT NULL GROUP BY 1),
m AS (SELECT PRODUCTLINE, month(ORDERDATE) AS month, {EXACT_SUM} AS s FROM lines
      WHERE ORDERDATE IS NOT NULL AND PRODUCTLINE IS NOT NULL GROUP BY 1, 2)
SELECT l.PRODUCTLINE, CAST(g.month AS INTEGER) AS month, CAST(coalesce(m.s, 0) AS DOUBLE) AS sales,
       CASE WHEN l.total <> 0 THEN 12 * CAST(coalesce(m.s, 0) AS DOUBLE) / CAST(l.total AS DOUBLE) END AS index
FROM l CROSS JOIN (SELECT range AS month FROM range(1, 13)) g
LEFT JOIN m ON m.PRODUCTLINE = l.PRODUCTLINE AND m.month = g.month
"""

LINE_SHARE_BY_MONTH_SQL = CLEAN_LINES_CTE + f"""
, m AS (SELECT CAST(date_trunc('month', ORDERDATE) AS DATE) AS month_start, PRODUCTLINE, {EXACT_SUM} AS s
        FROM lines WHERE ORDERDATE IS NOT NULL GROUP BY 1, 2)
SELECT month_start, PRODUCTLINE, CAST(round(s, 2) AS DOUBLE) AS sales,
       CASE WHEN sum(s) OVER (PARTITION BY month_start) <> 0
            THEN CAST(s AS DOUBLE) / CAST(sum(s) OVER (PARTITION BY month_start) AS DOUBLE) END AS share
FROM m
"""

ACTIVE_PRODUCTS_BY_MONTH_SQL = CLEAN_LINES_CTE + """
, pm AS (SELECT DISTINCT PRODUCTLINE, PRODUCTCODE, CAST(date_trunc('month', ORDERDATE) AS DATE) AS month_start
         FROM lines WHERE ORDERDATE IS NOT NULL AND PRODUCTCODE IS NOT NULL),
f AS (SELECT *, min(month_start) OVER (PARTITION BY PRODUCTLINE, PRODUCTCODE) AS first_month FROM pm)
SELECT PRODUCTLINE, month_start, CAST(count(*) AS BIGINT) AS n_products,
       CAST(count(*) FILTER (WHERE month_start = first_month) AS BIGINT) AS n_new
FROM f GROUP BY 1, 2
"""

CUSTOMER_RFM_SCORES_SQL = f"""
SELECT CUSTOMERNAME, last_order, n_orders, total_sales,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM ({CUSTOMER_ORDER_SUMMARY_SQL}) WHERE last_order IS NOT NULL
"""
