"""Dashboard reports against their DuckDB statements, on the sf0.01 and odd tables."""

import pytest

from salesflow.operators import reports as R
from salesflow.operators import reports_sql as S
from salesflow.operators.clean import clean_lines
from tests.oracle import assert_same_rows

CASES = [
    ("monthly_sales_trend", S.MONTHLY_SALES_TREND_SQL),
    ("top_product_lines", S.TOP_PRODUCT_LINES_SQL),
    ("sales_by_territory", S.SALES_BY_TERRITORY_SQL),
    ("sales_by_country_month", S.SALES_BY_COUNTRY_MONTH_SQL),
    ("deal_size_mix", S.DEAL_SIZE_MIX_SQL),
    ("status_breakdown", S.STATUS_BREAKDOWN_SQL),
    ("top_customers", S.TOP_CUSTOMERS_SQL),
    ("top_products_per_line", S.TOP_PRODUCTS_PER_LINE_SQL),
    ("yoy_growth_by_line", S.YOY_GROWTH_BY_LINE_SQL),
    ("quarterly_sales", S.QUARTERLY_SALES_SQL),
    ("ytd_cumulative_sales", S.YTD_CUMULATIVE_SALES_SQL),
    ("rolling_three_month_sales", S.ROLLING_THREE_MONTH_SALES_SQL),
    ("price_discount_by_line", S.PRICE_DISCOUNT_BY_LINE_SQL),
    ("order_totals", S.ORDER_TOTALS_SQL),
    ("customer_order_summary", S.CUSTOMER_ORDER_SUMMARY_SQL),
    ("sales_cube", S.SALES_CUBE_SQL),
    ("pareto_products", S.PARETO_PRODUCTS_SQL),
    ("seasonal_index_by_line", S.SEASONAL_INDEX_BY_LINE_SQL),
    ("line_share_by_month", S.LINE_SHARE_BY_MONTH_SQL),
    ("active_products_by_month", S.ACTIVE_PRODUCTS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_report_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    lines = clean_lines(spark.read.parquet(f"{data_dir}/order_lines_raw.parquet"))
    assert_same_rows(getattr(R, name)(lines), sql, data_dir)
