"""Forecasts with lower and upper bounds that hold 80% of future values, and how often they did.

Smoothing bounds carry the one-step error variance forward through the smoothing weights.
Trend bounds add the variances of the noise, of the parameters fitted to it, and of further
trend changes. The latter are taken to come as often, and to be as large, as those found in the series so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.calendar import months_apart
from salesflow.operators.forecast import HOLDOUT_MONTHS, holdout_rows
from salesflow.operators.series import collect_series
from salesflow.operators.smoothing import fit_smoothing, smoothing_forecast_value
from salesflow.operators.trend import fit_trend_seasonal, trend_value

#: Standard deviations on either side of the mean that hold 80% of a normal distribution.
HALF_WIDTH = 1.2815515655
#: Actual values this far outside a bound still count as inside, so that exact forecasts do.
SLACK = 0.005


def smoothing_spread(h: Column, months: Column) -> Column:
    """Half the width of the interval ``h`` months ahead of a smoothing model fitted on ``months`` values."""
    m = (h - 1).cast("double")
    # Sum of (1 + beta * j) squared over j = 1..h-1.
    weights = m + F.col("beta") * m * (m + 1) + F.col("beta") * F.col("beta") * m * (m + 1) * (2 * m + 1) / 6
    return HALF_WIDTH * F.sqrt(F.col("sse") / months * (1 + F.col("alpha") * F.col("alpha") * weights))


def trend_spread(h: Column) -> Column:
    """Half the width of the interval ``h`` months ahead of a trend-seasonal model."""
    months = (months_apart(F.col("last_ds"), F.col("first_ds")) + 1).cast("double")
    changes = F.filter("deltas", lambda d: d != 0)
    season = F.when(F.exists("fourier", lambda f: f != 0), F.size("fourier")).otherwise(0)
    terms = 2 + F.size(changes) + season
    noise = F.col("sse") / F.greatest(months - terms, F.lit(1.0))
    # What the fitted terms owe to the noise: their share of the months, and the slope's error carried on from the middle.
    unsure = terms / months + 12 * F.pow(months / 2 + h, F.lit(2.0)) / F.pow(months, F.lit(3.0))
    squares = F.aggregate("deltas", F.lit(0.0), lambda total, d: total + d * d)
    steps = h * (h + 1) * (2 * h + 1) / 6  # a change k months before the target moves it by k times the change
    return HALF_WIDTH * F.sqrt(noise * (1 + unsure) + squares / months * steps)


def _bounds(family: str, yhat: Column, spread: Column) -> list[Column]:
    return [yhat.alias(f"{family}_yhat"), (yhat - spread).alias(f"{family}_lower"), (yhat + spread).alias(f"{family}_upper")]


def _trend_steps(series: DataFrame, horizon: Column) -> DataFrame:
    models = fit_trend_seasonal(series).filter("status = 'ok'")
    steps = models.withColumn("h", F.explode(F.sequence(F.lit(1), horizon))).withColumn("ds", F.add_months("last_ds", F.col("h")))
    t = months_apart(F.col("ds"), F.col("first_ds"))
    yhat = trend_value(t, *[F.col(c) for c in ("intercept", "slope", "changepoints", "deltas", "fourier")])
    return steps.select("key", "ds", *_bounds("trend", yhat, trend_spread(F.col("h"))))


def _smoothing_value(h: Column) -> Column:
    return smoothing_forecast_value(F.col("level"), F.col("trend"), F.col("season"), h, F.col("model"))


def forecast_intervals(series: DataFrame, horizon: int = 12) -> DataFrame:
    """Both families' forecasts and bounds for the ``horizon`` months after each series' last one.

    Series with fewer than two observed months have none.
    """
    fitted = fit_smoothing(collect_series(series)).filter("status = 'ok'")
    steps = fitted.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    h = F.col("h")
    smoothing = steps.select("key", F.add_months("last_ds", h).alias("ds"), "h", *_bounds("smoothing", _smoothing_value(h), smoothing_spread(h, F.col("n"))))
    return smoothing.join(_trend_steps(series, F.lit(horizon)), ["key", "ds"])


def interval_coverage(series: DataFrame, holdout: int = HOLDOUT_MONTHS) -> DataFrame:
    """Per key, the share of held-out months whose actual value lies inside each family's interval.

    Both families are fitted on the months before alone; series too short for that give no row.
    """
    rows = holdout_rows(series, holdout)
    fitted = fit_smoothing(rows, ys="train_ys", n_obs="train_n_obs").filter("status = 'ok'")
    steps = fitted.withColumn("h", F.explode(F.sequence(F.lit(1), F.col("hold"))))
    h = F.col("h")
    smoothing = steps.select("key", F.add_months("train_last_ds", h).alias("ds"), F.element_at("test_ys", h).alias("y"), *_bounds("smoothing", _smoothing_value(h), smoothing_spread(h, F.col("n_train"))))
    points = F.transform("train_ys", lambda y, i: F.struct(F.add_months("first_ds", i).alias("ds"), y.alias("y"), F.element_at("train_obs", i + 1).alias("observed")))
    trend = _trend_steps(rows.select("key", F.inline(points)), F.lit(holdout))
    inside = lambda family: F.avg((F.col("y").between(F.col(f"{family}_lower") - SLACK, F.col(f"{family}_upper") + SLACK)).cast("double")).alias(f"{family}_coverage")
    return smoothing.join(trend, ["key", "ds"]).groupBy("key").agg(F.count(F.lit(1)).alias("n"), inside("smoothing"), inside("trend"))
