"""Physical plans: column pruning at the scan and no Python outside the trend-seasonal fit."""

import pytest

from salesflow.operators import forecast as FC
from salesflow.operators import reports as R
from salesflow.operators import series as SE
from salesflow.operators import trend as TR
from salesflow.operators.clean import clean_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["monthly_sales_trend", "sales_cube", "top_products_per_line", "customer_order_summary"])
def test_reports_prune_columns_and_stay_on_the_jvm(spark, sf001, name):
    lines = clean_lines(spark.read.parquet(f"{sf001}/order_lines_raw.parquet"))
    plan = _plan(getattr(R, name)(lines))
    assert "ADDRESSLINE1" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_smoothing_fit_has_no_python(spark, sf001):
    series = SE.monthly_series(spark.read.parquet(f"{sf001}/train_features.parquet"))
    plan = _plan(FC.forecast_vs_actual(series))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_trend_fit_is_one_python_step(spark, sf001):
    series = SE.monthly_series(spark.read.parquet(f"{sf001}/train_features.parquet"))
    plan = _plan(TR.fit_trend_seasonal(series))
    assert plan.count("MapInArrow") == 1 and "InPandas" not in plan and "ArrowEval" not in plan
