"""Intervals, baskets, amounts and customer scores against plain versions; all rows are made up."""

import itertools
import math
import os
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

import salesflow.runs as runs
from salesflow.operators.baskets import products_bought_together
from salesflow.operators.baskets_sql import PRODUCTS_BOUGHT_TOGETHER_SQL
from salesflow.operators.forecast import forecast_smoothing, train_smoothing_models
from salesflow.operators.intervals import forecast_intervals, interval_coverage
from salesflow.operators.quality_sql import IMPLAUSIBLE_AMOUNTS_SQL
from salesflow.operators.reports_sql import CUSTOMER_RFM_SCORES_SQL
from salesflow.operators.series import monthly_series
from salesflow.plans.versions_sql import GOLD_RESTATEMENTS_SQL, LATEST_LINES_SQL, ORDER_STATUS_HISTORY_SQL
from tests.oracle import assert_same_rows

STATEMENTS = {
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "implausible_amounts": IMPLAUSIBLE_AMOUNTS_SQL,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES_SQL,
    "silver_upsert_latest": LATEST_LINES_SQL,
    "order_status_history": ORDER_STATUS_HISTORY_SQL,
    "gold_restatements": GOLD_RESTATEMENTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_reports_match_sql(spark, sf0001, folder, name):
    data = os.path.join(os.path.dirname(sf0001), folder)
    assert_same_rows(getattr(runs, name)(spark, data), STATEMENTS[name], data, rel=1e-7, abs_tol=1e-6)


@pytest.mark.parametrize("part", [500, 3])
def test_large_orders_are_paired_in_parts(spark, part):
    orders = {1: "abcdefghijk", 2: "ab", 3: "k", 4: "kca"}
    rows = [(str(o), p) for o, products in orders.items() for p in products + products[:1]] + [("x", "a"), ("2", None)]
    found = products_bought_together(spark.createDataFrame(rows, "ORDERNUMBER string, PRODUCTCODE string"), part).collect()
    together = Counter(pair for products in orders.values() for pair in itertools.combinations(sorted(products), 2))
    alone = Counter(p for products in orders.values() for p in products)
    assert {(r.product_a, r.product_b): (r.n_together, r.n_a, r.n_b) for r in found} == {(a, b): (n, alone[a], alone[b]) for (a, b), n in together.items()}
    assert len(found) == len(together) and all(math.isclose(r.lift, r.n_together * 4 / (r.n_a * r.n_b)) for r in found)


def _features(spark):
    wave = lambda m: 100 + 3 * m + 20 * math.sin(m) + 9 * math.cos(m * m)
    rows = [(key, 2020 + m // 12, m % 12 + 1, wave(m) * (1 + k), 1) for k, (key, n) in enumerate([("long", 60), ("short", 9), ("two", 2), ("one", 1), ("zero", 30)]) for m in range(n)]
    return spark.createDataFrame([r if r[0] != "zero" else (*r[:3], 0.0, 1) for r in rows], "PRODUCTLINE string, year int, month int, monthly_sales double, monthly_quantity long")


def test_intervals_follow_the_error_variance(spark):
    series = monthly_series(_features(spark)).checkpoint()
    models = {r.key: r for r in train_smoothing_models(series).collect()}
    forecasts = {(r.key, r.ds): r.yhat for r in forecast_smoothing(train_smoothing_models(series)).collect()}
    months = Counter(r.key for r in series.collect())
    rows = forecast_intervals(series).collect()
    assert len(rows) == len(forecasts) == 48
    for r in rows:
        m = models[r.key]
        carried = sum((m.alpha * (1 + m.beta * j)) ** 2 for j in range(1, r.h))
        half = 1.2815515655 * math.sqrt(m.sse / months[r.key] * (1 + carried))
        assert math.isclose(r.smoothing_yhat, forecasts[r.key, r.ds]) and math.isclose(r.smoothing_upper - r.smoothing_yhat, half, abs_tol=1e-9)
        assert math.isclose(r.smoothing_yhat - r.smoothing_lower, half, abs_tol=1e-9)
        assert -math.inf < r.trend_lower <= r.trend_yhat <= r.trend_upper < math.inf


def test_coverage_counts_held_out_months(spark):
    features = _features(spark)
    series = monthly_series(features).checkpoint()
    found = {r.key: r for r in interval_coverage(series).collect()}
    assert set(found) == {"long", "zero"} and found["zero"][1:] == (12, 1.0, 1.0)
    # Fitted on the months before alone, so the same as forecasts of a series that ends there.
    before = series.filter((F.col("key") == "long") & (F.col("ds") < F.lit(date(2024, 1, 1))))
    actual = {r.ds: r.y for r in series.filter("key = 'long'").collect()}
    bounds = forecast_intervals(before).collect()
    for family in ("smoothing", "trend"):
        inside = sum(r[f"{family}_lower"] - 0.005 <= actual[r.ds] <= r[f"{family}_upper"] + 0.005 for r in bounds)
        assert math.isclose(found["long"][f"{family}_coverage"], inside / 12)
