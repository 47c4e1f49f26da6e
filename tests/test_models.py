"""Series, smoothing and trend-seasonal models on series with known answers."""

import random

import pytest
from pyspark.sql import functions as F

from salesflow.operators import forecast as FC
from salesflow.operators import series as SE
from salesflow.operators import trend as TR

S = [-6, -5, -4, -3, -2, -1, 1, 2, 3, 4, 5, 6]


def _rows():
    rows = []

    def add(key, vals, skip=()):
        for t, v in enumerate(vals, start=1):
            if t in skip:
                continue
            rows.append((key, 2020 + (t - 1) // 12, (t - 1) % 12 + 1, float(v), 1))

    add("seasonal", [100 + 2 * t + S[(t - 1) % 12] for t in range(1, 37)])
    add("line_24", [10 + 3 * t for t in range(1, 25)])
    add("line_23", [10 + 3 * t for t in range(1, 24)])
    add("zeros", [0] * 30)
    add("gapped", [100 + 2 * t + S[(t - 1) % 12] for t in range(1, 37)], skip=(5, 17))
    add("kink", [100 + t + 4 * max(0, t - 24) for t in range(1, 49)])
    add("single", [5])
    rows.append(("seasonal", 2020, 1, 96.0, 1))  # an exact repeat counts once
    rows.append((None, 2020, 1, 1.0, 1))  # no key: left out
    rows.append(("seasonal", None, None, 3.0, 1))  # no date: left out
    return rows


SCHEMA = "PRODUCTLINE string, year int, month int, monthly_sales double, monthly_quantity bigint"


@pytest.fixture(scope="module")
def series(spark):
    return SE.monthly_series(spark.createDataFrame(_rows(), SCHEMA))


def test_gap_filling(spark, series):
    counts = {r.key: (r.n, r.obs) for r in series.groupBy("key").agg(F.count("*").alias("n"), F.count_if("observed").alias("obs")).collect()}
    assert counts["gapped"] == (36, 34)
    assert counts["single"] == (1, 1)
    assert None not in counts
    skip = SE.monthly_series(spark.createDataFrame(_rows(), SCHEMA), gaps="skip")
    assert skip.filter(F.col("key") == "gapped").count() == 34
    assert series.filter((F.col("key") == "seasonal") & (F.col("ds") == F.lit("2020-01-01").cast("date"))).first().y == 96.0


def test_smoothing_forecasts(series):
    models = FC.train_smoothing_models(series)
    by_key = {r.key: r for r in models.collect()}
    assert by_key["line_24"].model == "holt_winters"
    assert by_key["line_23"].model == "holt_linear"
    assert by_key["single"].status == "too_short" and by_key["single"].alpha is None
    fc = {(r.key, r.h): r.yhat for r in FC.forecast_smoothing(models, 3).collect()}
    for key, want in {"seasonal": [168, 171, 174], "line_24": [85, 88, 91], "line_23": [82, 85, 88], "zeros": [0, 0, 0]}.items():
        assert [round(fc[(key, h)], 9) for h in (1, 2, 3)] == want, key
    assert not any(k == "single" for k, _ in fc)


def test_fit_ignores_row_order(spark):
    rows = _rows()
    random.Random(7).shuffle(rows)
    a = FC.train_smoothing_models(SE.monthly_series(spark.createDataFrame(rows, SCHEMA).repartition(5)))
    b = FC.train_smoothing_models(SE.monthly_series(spark.createDataFrame(_rows(), SCHEMA)))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_trend_model(series):
    models = {r.key: r for r in TR.fit_trend_seasonal(series).collect()}
    assert models["single"].status == "too_short"
    assert models["zeros"].status == "ok" and models["zeros"].sse == 0.0
    kink = models["kink"]
    final_slope = kink.slope + sum(d for c, d in zip(kink.changepoints, kink.deltas))
    assert abs(final_slope - 5.0) < 0.5
    fc = {(r.key, r.h): r.yhat for r in TR.forecast_trend_seasonal(TR.fit_trend_seasonal(series), 2).collect()}
    assert abs(fc[("line_23", 1)] - 82) < 0.5


def test_holdout_and_backtest(series):
    fva = FC.forecast_vs_actual(series)
    n = {r.key: r["count"] for r in fva.groupBy("key").count().collect()}
    assert n["seasonal"] == 12 and "single" not in n
    line = fva.filter(F.col("key") == "line_24").collect()
    assert all(abs(r.error) < 1e-9 for r in line)
    bt = FC.forecast_backtest(series).filter(F.col("key") == "kink").collect()
    assert sorted(str(r.origin) for r in bt) == ["2020-12-01", "2021-12-01", "2022-12-01"]
    assert all(r.n == 12 for r in bt)


def test_trend_holdout_accuracy(series):
    acc = {r.key: r for r in FC.forecast_accuracy_summary(FC.trend_seasonal_holdout(series)).collect()}
    assert "single" not in acc
    assert acc["line_23"].n == 12 and acc["line_23"].mae < 1.0
    assert acc["zeros"].mae == 0.0 and acc["zeros"].mape is None
    assert all(r.model == "trend_seasonal" for r in acc.values())
