"""DuckDB statement of which products are ordered together, used to check the Spark operator."""

from salesflow.operators.clean_sql import TYPED_LINES_CTE

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {TYPED_LINES_CTE},
i AS (SELECT DISTINCT ORDERNUMBER AS o, PRODUCTCODE AS p FROM typed_lines WHERE ORDERNUMBER IS NOT NULL AND PRODUCTCODE IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM i GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS n_together, any_value(na.n) AS n_a, any_value(nb.n) AS n_b,
       count(*) * (SELECT count(DISTINCT o) FROM i) / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM i a JOIN i b ON a.o = b.o AND a.p < b.p JOIN n na ON na.p = a.p JOIN n nb ON nb.p = b.p
GROUP BY 1, 2
"""
