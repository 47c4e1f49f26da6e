"""Piecewise-linear trend plus yearly seasonality per series.

Model, with ``t`` in months since the series' first month::

    y(t) = intercept + slope * t + sum_j delta_j * max(0, t - c_j)
           + sum_k (a_k cos(2 pi k t / 12) + b_k sin(2 pi k t / 12))

Estimation follows the defaults of the Prophet procedure (Taylor and
Letham, *Forecasting at Scale*, 2018): ``y`` is scaled by its largest
absolute value and ``t`` to [0, 1]; up to 25 changepoints are spread over
the first 80% of the history with a Laplace(0, 0.05) prior on their
``delta``; seasonal terms get a Normal(0, 10) prior and are used only with
two years of data.  Monthly data identify 11 Fourier terms (cosine and sine
of orders 1-5 and the cosine of order 6).  The posterior mode is found by
iteratively reweighted ridge regression: each sweep replaces the Laplace
prior by its local quadratic approximation at the previous estimate and
solves one small linear system, re-estimating the noise variance between
sweeps (with a floor, and a cap on sweeps); changepoint effects that
collapse to zero are set to 0.  Parameters are stored in original units, so
forecasting is plain column arithmetic.

The fit is an iterative solver over one series, which Spark's built-in
functions cannot express, so it runs in ``mapInArrow``: series are
shuffled by key, and each task solves series of the same length together with NumPy.
A series holds one value per month, so none grows with the number of order lines.

``trend_month_effects_fit`` is the closed-form core of the same model
without changepoints and priors (a line plus one effect per calendar
month), written with DataFrame aggregations.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.calendar import months_apart

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR_SCALE = 0.05
SEASONALITY_PRIOR_SCALE = 10.0
TREND_PRIOR_SCALE = 5.0
SEASONAL_MIN_MONTHS = 24
N_FOURIER = 11
MAX_SWEEPS = 200
TOLERANCE = 1e-9
VARIANCE_FLOOR = 1e-8
L1_EPSILON = 1e-9
L1_ZERO = 1e-7

#: Series solved together at most; their matrices take about 12 MB.
STACKED = 1000

FIT_SCHEMA = (
    "key string, n_obs bigint, first_ds date, last_ds date, sse double, "
    "intercept double, slope double, changepoints array<double>, deltas array<double>, fourier array<double>, converged boolean"
)


def fourier_features(t: np.ndarray) -> np.ndarray:
    """Columns cos1, sin1, ..., cos5, sin5, cos6 of month index t (period 12)."""
    cols = []
    for k in range(1, 7):
        w = 2.0 * math.pi * k * t / 12.0
        cols.append(np.cos(w))
        if k < 6:
            cols.append(np.sin(w))
    return np.column_stack(cols)


def changepoint_months(n: int) -> np.ndarray:
    """Changepoint positions (month indices) spread over the first 80% of a series of n months."""
    hist = int(math.floor(n * CHANGEPOINT_RANGE))
    count = min(N_CHANGEPOINTS, hist - 1)
    if count <= 0:
        return np.zeros(0)
    idx = np.linspace(0, hist - 1, count + 1).round().astype(int)[1:]
    return idx.astype(float)


def fit_trend_arrays(t: np.ndarray, ys: np.ndarray) -> dict[str, np.ndarray]:
    """Posterior modes of the trend-seasonal model for series with the same months ``t`` (from 0), one per row of ``ys``.

    All series are solved together: each sweep is one stack of small linear systems, in
    which only series that still change take part.
    """
    count, n = ys.shape
    scale = np.max(np.abs(ys), axis=1)
    scale[scale == 0.0] = 1.0
    span = float(t[-1] - t[0]) or 1.0
    ts, y = t / span, ys / scale[:, None]
    cps = changepoint_months(n)
    hinges = np.maximum(0.0, ts[:, None] - cps[None, :] / span)
    seasonal = n >= SEASONAL_MIN_MONTHS
    X = np.column_stack([np.ones(n), ts, hinges] + ([fourier_features(t)] if seasonal else []))
    gram, xty = X.T @ X, y @ X
    is_cp = np.zeros(X.shape[1], bool)
    is_cp[2 : 2 + len(cps)] = True
    prior_var = np.full(X.shape[1], SEASONALITY_PRIOR_SCALE**2)
    prior_var[:2] = TREND_PRIOR_SCALE**2

    def solve(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        systems = gram[None] + weights[:, :, None] * np.eye(len(gram))[None]
        return np.linalg.solve(systems, xty[rows][:, :, None])[:, :, 0]

    sigma2 = np.maximum(y.var(axis=1), VARIANCE_FLOOR)
    rows = np.arange(count)
    beta = solve(sigma2[:, None] / prior_var, rows)
    for _ in range(MAX_SWEEPS):
        # Local quadratic approximation of the Laplace prior: |d| ~ d^2 / |d_old|,
        # so each step is a ridge solve with weights from the previous estimate.
        ridge = np.where(is_cp, CHANGEPOINT_PRIOR_SCALE * np.maximum(np.abs(beta[rows]), L1_EPSILON), prior_var)
        new = solve(sigma2[rows, None] / ridge, rows)
        sigma2[rows] = np.maximum(((y[rows] - new @ X.T) ** 2).mean(axis=1), VARIANCE_FLOOR)
        moved = np.max(np.abs(new - beta[rows]), axis=1) >= TOLERANCE
        beta[rows] = new
        rows = rows[moved]
        if not len(rows):
            break
    beta = np.where(is_cp & (np.abs(beta) < L1_ZERO), 0.0, beta)
    converged = np.ones(count, bool)
    converged[rows] = False
    fitted = (beta @ X.T) * scale[:, None]
    return {
        "intercept": beta[:, 0] * scale,
        "slope": beta[:, 1] * scale / span,
        "changepoints": np.tile(cps, (count, 1)),
        "deltas": beta[:, 2 : 2 + len(cps)] * scale[:, None] / span,
        "fourier": beta[:, 2 + len(cps) :] * scale[:, None] if seasonal else np.zeros((count, N_FOURIER)),
        "sse": ((ys - fitted) ** 2).sum(axis=1),
        "converged": converged,
    }


FITTED = ["sse", "intercept", "slope", "changepoints", "deltas", "fourier", "converged"]


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        months, values = batch["t"].to_pylist(), batch["y"].to_pylist()
        fits: list[tuple] = [(None,) * len(FITTED)] * len(months)
        alike: dict[tuple, list[int]] = {}
        for k, (t, enough) in enumerate(zip(months, batch["enough"].to_pylist(), strict=True)):
            if enough:
                alike.setdefault(tuple(t), []).append(k)
        for t, members in alike.items():
            for start in range(0, len(members), STACKED):
                part = members[start : start + STACKED]
                fit = fit_trend_arrays(np.array(t, float), np.array([values[k] for k in part], float))
                for k, row in zip(part, zip(*(fit[name].tolist() for name in FITTED), strict=True), strict=True):
                    fits[k] = row
        types = [pa.float64()] * 3 + [pa.list_(pa.float64())] * 3 + [pa.bool_()]
        arrays = [pa.array(column, kind) for column, kind in zip(zip(*fits, strict=True), types, strict=True)] if fits else [pa.array([], kind) for kind in types]
        kept = ["key", "n_obs", "first_ds", "last_ds"]
        yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, *arrays], [*kept, *FITTED])


def _ship_by_value() -> None:
    """Send this module's code with the task, so executors need no installed package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_trend_seasonal(series: DataFrame) -> DataFrame:
    """One trend-seasonal model row per key of a monthly series.

    ``converged`` is false if the parameters still changed in the last sweep; they are usable then, but not the mode.
    """
    _ship_by_value()
    points = F.array_sort(F.collect_list(F.struct("ds", "y")))
    # Fitting is compute-bound on tiny inputs, so spread the series over the
    # configured number of tasks instead of letting adaptive execution merge
    # them into one; the grouping then needs no further shuffle.
    parts = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = series.select("key", "ds", "y", "observed").repartition(parts, "key").groupBy("key")
    rows = rows.agg(F.count_if("observed").alias("n_obs"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"), points.alias("points"))
    months = F.transform("points", lambda p: months_apart(p["ds"], F.col("first_ds")))
    fitted = rows.select("key", "n_obs", "first_ds", "last_ds", (F.col("n_obs") >= 2).alias("enough"), months.alias("t"), F.col("points.y").alias("y")).mapInArrow(_fit_batches, FIT_SCHEMA)
    status = F.when(F.col("n_obs") >= 2, "ok").otherwise("too_short")
    return fitted.select("key", F.lit("trend_seasonal").alias("model"), status.alias("status"), "n_obs", "first_ds", "last_ds", *FITTED)


def trend_value(models_t: Column, intercept: Column, slope: Column, changepoints: Column, deltas: Column, fourier: Column) -> Column:
    """Model value at month index ``models_t`` (months since first_ds), in original units."""
    t = models_t.cast("double")
    hinge = F.aggregate(
        F.zip_with(changepoints, deltas, lambda c, d: d * F.greatest(t - c, F.lit(0.0))),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    season = F.aggregate(
        F.transform(
            fourier,
            lambda f, i: f
            * F.when(
                i % 2 == 0, F.cos(2 * math.pi * (F.floor(i / 2) + 1) * t / 12)
            ).otherwise(F.sin(2 * math.pi * (F.floor(i / 2) + 1) * t / 12)),
        ),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return intercept + slope * t + hinge + season


def forecast_trend_seasonal(models: DataFrame, horizon: int = 12) -> DataFrame:
    """``key, model, ds, h, yhat`` for the ``horizon`` months after each ok model's last month."""
    ok = models.filter(F.col("status") == "ok")
    steps = ok.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    ds = F.add_months("last_ds", F.col("h"))
    t = months_apart(ds, F.col("first_ds"))
    return steps.select(
        "key",
        "model",
        ds.alias("ds"),
        F.col("h").cast("int"),
        trend_value(t, F.col("intercept"), F.col("slope"), F.col("changepoints"), F.col("deltas"), F.col("fourier")).alias("yhat"),
    )


def trend_month_effects_fit(series: DataFrame) -> DataFrame:
    """Per key: ``slope`` of y on t after removing month-of-year means, and the 12 month effects.

    ``slope = sum(dt*dy) / sum(dt*dt)`` with t and y demeaned within (key,
    month of year); ``effects[j]`` is the mean of ``y - slope*t`` over the
    key's months j.  Keys with fewer than 2 observed months are left out.
    """
    first = F.min("ds").over(Window.partitionBy("key"))
    with_t = series.withColumn("t", (months_apart(F.col("ds"), first) + 1).cast("double")).withColumn(
        "moy", F.month("ds")
    )
    per_month = with_t.groupBy("key", "moy").agg(
        F.avg("t").alias("tm"),
        F.avg("y").alias("ym"),
        F.collect_list(F.struct("t", "y")).alias("_pts"),
        F.count_if("observed").alias("_obs"),
    )
    tm, ym = F.col("tm"), F.col("ym")
    sums = per_month.select(
        "key",
        "moy",
        "tm",
        "ym",
        "_obs",
        F.aggregate("_pts", F.lit(0.0), lambda a, p: a + (p["t"] - tm) * (p["y"] - ym)).alias("_sxy"),
        F.aggregate("_pts", F.lit(0.0), lambda a, p: a + (p["t"] - tm) * (p["t"] - tm)).alias("_sxx"),
    )
    per_key = sums.groupBy("key").agg(
        F.sum("_obs").cast("bigint").alias("n_obs"),
        F.sum("_sxy").alias("_sxy"),
        F.sum("_sxx").alias("_sxx"),
        F.collect_list(F.struct("moy", "tm", "ym")).alias("_months"),
    )
    slope = F.when(F.col("_sxx") != 0, F.col("_sxy") / F.col("_sxx"))
    fitted = per_key.filter(F.col("n_obs") >= 2).withColumn("slope", slope)
    months = F.col("_months")
    effects = F.transform(
        F.sequence(F.lit(1), F.lit(12)),
        lambda j: F.try_element_at(
            F.transform(F.filter(months, lambda m: m["moy"] == j), lambda m: m["ym"] - F.col("slope") * m["tm"]),
            F.lit(1),
        ),
    )
    return fitted.select("key", "n_obs", "slope", effects.alias("effects"))
