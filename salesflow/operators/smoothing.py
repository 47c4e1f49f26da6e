"""Exponential smoothing per series, fitted inside Spark SQL expressions.

Model (additive trend, additive season of period 12, undamped), for
``t = 1..n``::

    e    = y[t] - (l + b + s[t-12])
    l   := l + b + alpha * e
    b   := b + alpha * beta * e
    s[t] = s[t-12] + gamma * e

*Holt-Winters* (at least 24 observed months) starts from the means ``m1``,
``m2`` of years one and two: ``b = (m2 - m1) / 12``, ``l = m1 - 6.5 b`` and
each month's season the mean of ``y[t] - (l + t b)`` over both years.
*Holt linear* (fewer months) starts from the least-squares line through the
first ``min(n, 10)`` points, ``l`` its value at ``t = 0``, with no season.
The parameters are chosen from a grid by the least sum of squared one-step
errors, ties going to the smallest ``(alpha, beta, gamma)``.

Every series is one row holding its values as an array, so the whole fit is
a projection: ``transform`` runs the grid, ``aggregate`` folds each
candidate over the values (carrying the seasonal states as rotating struct
fields), and ``array_min`` picks the best.  No Python runs
and no second shuffle is needed; series are spread over tasks by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.operators.series import MIN_OBS, SEASONAL_MIN_OBS

PERIOD = 12

# Parameter grid, in tenths: alpha in {.1,.3,.5,.7,.9}, beta and gamma in
# {0,.1,.3}, with beta <= alpha and alpha + gamma <= 1 (39 candidates, 14 of
# them without a season).
ALPHAS = (1, 3, 5, 7, 9)
BETAS = (0, 1, 3)
GAMMAS = (0, 1, 3)
DEFAULT_GRID: list[tuple[float, float, float]] = [
    (a / 10, b / 10, g / 10) for a in ALPHAS for b in BETAS for g in GAMMAS if b <= a and a + g <= 10
]

MODEL_COLUMNS = [
    "key", "model", "status", "n_obs", "last_ds", "sse",
    "alpha", "beta", "gamma", "level", "trend", "season",
]


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def _grid_literal(grid: list[tuple[float, float, float]]) -> Column:
    return F.array(
        *[
            F.struct(F.lit(a).alias("alpha"), F.lit(b).alias("beta"), F.lit(g).alias("gamma"))
            for a, b, g in grid
        ]
    )


def _with_start_values(df: DataFrame, ys: str, seasonal: Column) -> DataFrame:
    """Add ``_l0``, ``_b0`` and ``_s0`` (12 seasonal states for t-12 = -11..0)."""
    y = F.col(ys)
    m1 = _sum(F.slice(y, 1, PERIOD)) / PERIOD
    m2 = _sum(F.slice(y, PERIOD + 1, PERIOD)) / PERIOD
    hw = df.withColumn("_hw_b", (m2 - m1) / PERIOD).withColumn("_hw_l", m1 - 6.5 * F.col("_hw_b"))
    hw_l, hw_b = F.col("_hw_l"), F.col("_hw_b")
    hw_s = F.transform(
        F.sequence(F.lit(1), F.lit(PERIOD)),
        lambda j: (
            (F.element_at(y, j) - (hw_l + j * hw_b))
            + (F.element_at(y, j + PERIOD) - (hw_l + (j + PERIOD) * hw_b))
        )
        / 2,
    )
    k = F.least(F.size(y), F.lit(10))
    hl = hw.withColumn("_k", k).withColumn("_tbar", (F.col("_k") + 1) / 2).withColumn(
        "_ybar", _sum(F.slice(y, 1, F.col("_k"))) / F.col("_k")
    )
    tbar, ybar = F.col("_tbar"), F.col("_ybar")
    ts = F.sequence(F.lit(1), F.col("_k"))
    sxy = F.aggregate(ts, F.lit(0.0), lambda acc, t: acc + (t - tbar) * (F.element_at(y, t) - ybar))
    sxx = F.aggregate(ts, F.lit(0.0), lambda acc, t: acc + (t - tbar) * (t - tbar))
    hl = hl.withColumn("_hl_b", F.try_divide(sxy, sxx)).withColumn("_hl_l", ybar - F.col("_hl_b") * tbar)
    zeros = F.array_repeat(F.lit(0.0), PERIOD)
    return (
        hl.withColumn("_l0", F.when(seasonal, hw_l).otherwise(F.col("_hl_l")))
        .withColumn("_b0", F.when(seasonal, hw_b).otherwise(F.col("_hl_b")))
        .withColumn("_s0", F.when(seasonal, hw_s).otherwise(zeros))
        .drop("_hw_b", "_hw_l", "_k", "_tbar", "_ybar", "_hl_b", "_hl_l")
    )


def _fold(ys: Column, l0: Column, b0: Column, s0: Column, c: Column) -> Column:
    """Run one candidate over the series; returns struct(sse, alpha, beta, gamma, level, trend, season).

    The 12 seasonal states travel as struct fields in rotating order: field
    ``s0`` always holds ``s[t-12]`` for the step at hand, and the updated
    state is appended as ``s11``.  After the last step the fields hold
    ``s[n-11..n]`` oldest first, and no step indexes or rebuilds an array.
    """
    alpha, beta, gamma = c["alpha"], c["beta"], c["gamma"]
    names = [f"s{k}" for k in range(PERIOD)]
    zero = F.struct(
        l0.alias("l"),
        b0.alias("b"),
        *[F.element_at(s0, k + 1).alias(n) for k, n in enumerate(names)],
        F.lit(0.0).alias("sse"),
    )

    def merge(acc: Column, y: Column) -> Column:
        prev_s = acc["s0"]
        e = y - (acc["l"] + acc["b"] + prev_s)
        return F.struct(
            (acc["l"] + acc["b"] + alpha * e).alias("l"),
            (acc["b"] + alpha * beta * e).alias("b"),
            *[acc[names[k + 1]].alias(names[k]) for k in range(PERIOD - 1)],
            (prev_s + gamma * e).alias(names[-1]),
            (acc["sse"] + e * e).alias("sse"),
        )

    def finish(acc: Column) -> Column:
        return F.struct(
            acc["sse"].alias("sse"),
            alpha.alias("alpha"),
            beta.alias("beta"),
            gamma.alias("gamma"),
            acc["l"].alias("level"),
            acc["b"].alias("trend"),
            F.array(*[acc[n] for n in names]).alias("season"),
        )

    return F.aggregate(ys, zero, merge, finish)


def fit_smoothing(
    series_rows: DataFrame,
    ys: str = "ys",
    n_obs: str = "n_obs",
    grid: list[tuple[float, float, float]] | None = None,
) -> DataFrame:
    """Fit one model per row of ``series_rows`` (one row per series, values in month order).

    Adds ``model, status, sse, alpha, beta, gamma, level, trend, season``;
    ``season`` lists the 12 final seasonal states oldest first (NULL for
    holt_linear), and too-short series get NULL parameters.
    """
    grid = grid or DEFAULT_GRID
    obs = F.col(n_obs)
    seasonal = obs >= SEASONAL_MIN_OBS
    ok = obs >= MIN_OBS
    started = _with_start_values(series_rows, ys, seasonal)
    candidates = F.filter(_grid_literal(grid), lambda c: seasonal | (c["gamma"] == 0))
    y = F.col(ys)
    best = F.array_min(
        F.transform(candidates, lambda c: _fold(y, F.col("_l0"), F.col("_b0"), F.col("_s0"), c))
    )
    fitted = started.withColumn("_best", F.when(ok, best)).drop("_l0", "_b0", "_s0")
    season = F.col("_best")["season"]
    return fitted.select(
        *[c for c in fitted.columns if c != "_best"],
        F.when(seasonal, F.lit("holt_winters")).otherwise(F.lit("holt_linear")).alias("model"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("too_short")).alias("status"),
        F.col("_best")["sse"].alias("sse"),
        F.col("_best")["alpha"].alias("alpha"),
        F.col("_best")["beta"].alias("beta"),
        F.col("_best")["gamma"].alias("gamma"),
        F.col("_best")["level"].alias("level"),
        F.col("_best")["trend"].alias("trend"),
        F.when(ok & seasonal, season).alias("season"),
    )


def smoothing_forecast_value(level: Column, trend: Column, season: Column, h: Column, model: Column) -> Column:
    """yhat for h months ahead: level + h*trend (+ season[((h-1) mod 12) + 1] with a season)."""
    base = level + h * trend
    return F.when(model == "holt_winters", base + F.element_at(season, ((h - 1) % PERIOD) + 1)).otherwise(base)
