"""Training, forecasting and evaluation built on the per-series fits.

Series are collected into one row each (``collect_series``); fitting,
hold-out splits, backtest origins and forecasts are then projections of
that row, so evaluation needs no join between forecasts and actuals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.series import collect_series
from salesflow.operators.smoothing import MODEL_COLUMNS, fit_smoothing, smoothing_forecast_value
from salesflow.operators.trend import fit_trend_seasonal, trend_value
from salesflow.functions.calendar import months_apart

HOLDOUT_MONTHS = 12
BACKTEST_OFFSETS = (36, 24, 12)


def _count_true(flags) -> F.Column:
    return F.aggregate(flags, F.lit(0).cast("bigint"), lambda a, o: a + F.when(o, 1).otherwise(0))


def train_smoothing_models(series: DataFrame) -> DataFrame:
    """One smoothing model row per key of a gap-filled series."""
    fitted = fit_smoothing(collect_series(series))
    return fitted.select(*MODEL_COLUMNS)


def forecast_smoothing(models: DataFrame, horizon: int = 12) -> DataFrame:
    """``key, model, ds, h, yhat`` for h = 1..horizon after each ok model's last month."""
    ok = models.filter(F.col("status") == "ok")
    steps = ok.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.select(
        "key",
        "model",
        F.add_months("last_ds", F.col("h")).alias("ds"),
        F.col("h").cast("int"),
        smoothing_forecast_value(F.col("level"), F.col("trend"), F.col("season"), F.col("h"), F.col("model")).alias("yhat"),
    )


def holdout_rows(series: DataFrame, holdout: int = HOLDOUT_MONTHS) -> DataFrame:
    """Collected series with the last ``holdout`` months (all but the first if shorter) split off."""
    c = collect_series(series)
    hold = F.least(F.lit(holdout), F.col("n") - 1)
    c = c.withColumn("hold", hold).withColumn("n_train", F.col("n") - F.col("hold"))
    return c.select(
        "key",
        "first_ds",
        "hold",
        "n_train",
        F.slice("ys", 1, F.col("n_train")).alias("train_ys"),
        F.slice("obs", 1, F.col("n_train")).alias("train_obs"),
        _count_true(F.slice("obs", 1, F.col("n_train"))).alias("train_n_obs"),
        F.slice("ys", F.col("n_train") + 1, F.col("hold")).alias("test_ys"),
        F.add_months("first_ds", F.col("n_train") - 1).alias("train_last_ds"),
    )


def forecast_vs_actual(series: DataFrame, holdout: int = HOLDOUT_MONTHS) -> DataFrame:
    """Forecasts of each key's held-out months from the months before them, beside the actuals."""
    rows = holdout_rows(series, holdout)
    fitted = fit_smoothing(rows, ys="train_ys", n_obs="train_n_obs").filter(F.col("status") == "ok")
    steps = fitted.withColumn("h", F.explode(F.sequence(F.lit(1), F.col("hold"))))
    yhat = smoothing_forecast_value(F.col("level"), F.col("trend"), F.col("season"), F.col("h"), F.col("model"))
    y = F.element_at("test_ys", F.col("h"))
    return steps.select(
        "key",
        "model",
        F.add_months("train_last_ds", F.col("h")).alias("ds"),
        y.alias("y"),
        yhat.alias("yhat"),
        (yhat - y).alias("error"),
    )


def forecast_accuracy_summary(fva: DataFrame) -> DataFrame:
    """MAE, RMSE and MAPE (over non-zero actuals, in percent) per key and model family."""
    err = F.col("error")
    return fva.groupBy("key", "model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.avg(F.when(F.col("y") != 0, F.abs(err) / F.abs(F.col("y")))) * 100).alias("mape"),
    )


def forecast_backtest(series: DataFrame, offsets=BACKTEST_OFFSETS, horizon: int = 12) -> DataFrame:
    """Accuracy of 12-month smoothing forecasts from origins 36, 24 and 12 months before each key's end."""
    c = collect_series(series)
    origins = c.withColumn("_off", F.explode(F.array(*[F.lit(o) for o in offsets])))
    origins = origins.withColumn("n_train", F.col("n") - F.col("_off")).filter(F.col("n_train") >= 1)
    rows = origins.select(
        "key",
        "n",
        "n_train",
        "ys",
        F.add_months("first_ds", F.col("n_train") - 1).alias("origin"),
        F.slice("ys", 1, F.col("n_train")).alias("train_ys"),
        _count_true(F.slice("obs", 1, F.col("n_train"))).alias("train_n_obs"),
    )
    fitted = fit_smoothing(rows, ys="train_ys", n_obs="train_n_obs").filter(F.col("status") == "ok")
    m = F.least(F.lit(horizon), F.col("n") - F.col("n_train"))
    errors = F.transform(
        F.sequence(F.lit(1), m),
        lambda h: smoothing_forecast_value(F.col("level"), F.col("trend"), F.col("season"), h, F.col("model"))
        - F.element_at("ys", F.col("n_train") + h),
    )
    scored = fitted.withColumn("_m", m).filter(F.col("_m") >= 1).withColumn("_err", errors)
    total_abs = F.aggregate("_err", F.lit(0.0), lambda a, e: a + F.abs(e))
    total = F.aggregate("_err", F.lit(0.0), lambda a, e: a + e)
    return scored.select(
        "key",
        "origin",
        "model",
        F.col("_m").cast("bigint").alias("n"),
        F.try_divide(total_abs, F.col("_m")).alias("mae"),
        F.try_divide(total, F.col("_m")).alias("bias"),
    )


def trend_seasonal_holdout(series: DataFrame, holdout: int = HOLDOUT_MONTHS) -> DataFrame:
    """Hold-out forecasts of the trend-seasonal family, shaped like ``forecast_vs_actual``."""
    n = F.count(F.lit(1)).over(Window.partitionBy("key"))
    pos = F.row_number().over(Window.partitionBy("key").orderBy("ds"))
    indexed = series.withColumn("_n", n).withColumn("_pos", pos)
    hold = F.least(F.lit(holdout), F.col("_n") - 1)
    indexed = indexed.withColumn("_train", F.col("_pos") <= F.col("_n") - hold)
    train = indexed.filter("_train").select("key", "ds", "y", "observed")
    test = indexed.filter(~F.col("_train")).select("key", "ds", "y")
    models = fit_trend_seasonal(train).filter(F.col("status") == "ok")
    joined = test.join(models, "key")
    t = months_apart(F.col("ds"), F.col("first_ds"))
    yhat = trend_value(t, F.col("intercept"), F.col("slope"), F.col("changepoints"), F.col("deltas"), F.col("fourier"))
    return joined.select("key", "model", "ds", "y", yhat.alias("yhat"), (yhat - F.col("y")).alias("error"))


def best_model_by_holdout(series: DataFrame, holdout: int = HOLDOUT_MONTHS) -> DataFrame:
    """Per key, the family with the lower hold-out MAE; smoothing wins ties.

    Columns: ``key, n_holdout, smoothing_model, smoothing_mae, trend_mae,
    best_model``.  A family that cannot be fitted on the training months has
    a NULL error and loses.
    """
    smooth = forecast_accuracy_summary(forecast_vs_actual(series, holdout)).select(
        "key", F.col("n").alias("_n_s"), F.col("model").alias("smoothing_model"), F.col("mae").alias("smoothing_mae")
    )
    trend = forecast_accuracy_summary(trend_seasonal_holdout(series, holdout)).select(
        "key", F.col("n").alias("_n_t"), F.col("mae").alias("trend_mae")
    )
    both = smooth.join(trend, "key", "full_outer")
    s, t = F.col("smoothing_mae"), F.col("trend_mae")
    best = (
        F.when(s.isNotNull() & (t.isNull() | (s <= t)), F.col("smoothing_model"))
        .when(t.isNotNull(), F.lit("trend_seasonal"))
    )
    return both.select(
        "key",
        F.coalesce("_n_s", "_n_t").alias("n_holdout"),
        "smoothing_model",
        "smoothing_mae",
        "trend_mae",
        best.alias("best_model"),
    )
