"""Monthly series from training rows: gap filling, model choice and profiling.

A series is the rows of one key, one per calendar month.  Raw rows are
aggregated to (key, month) first, so a series holds at most one row per
month however many lines fed it; windows below therefore only ever see one
key's months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.calendar import months_apart

SERIES_COLUMNS = ["key", "ds", "y", "observed"]
SEASONAL_MIN_OBS = 24
MIN_OBS = 2


def monthly_series(
    features: DataFrame,
    key: str = "PRODUCTLINE",
    value: str = "monthly_sales",
    gaps: str = "fill",
) -> DataFrame:
    """One row per key and month: ``key, ds, y, observed``.

    Rows with a NULL key, year or month are left out; exact repeats count
    once and different rows of the same month are added.  With
    ``gaps="fill"`` every calendar month between a key's first and last
    observed month is present, missing ones with ``y = 0`` and
    ``observed = false``; with ``gaps="skip"`` only observed months are.

    Gaps are filled without a join: each observed month, ordered within its
    key, emits itself and the missing months up to the next observed one.
    """
    if gaps not in ("fill", "skip"):
        raise ValueError("gaps must be 'fill' or 'skip'")
    valid = features.filter(
        F.col(key).isNotNull()
        & F.col("year").isNotNull()
        & F.col("month").between(1, 12)
    ).distinct()
    observed = valid.groupBy(
        F.col(key).alias("key"), F.make_date("year", "month", F.lit(1)).alias("ds")
    ).agg(F.sum(F.col(value).cast("double")).alias("y"))
    if gaps == "skip":
        return observed.select("key", "ds", "y", F.lit(True).alias("observed"))
    nxt = F.lead("ds").over(Window.partitionBy("key").orderBy("ds"))
    with_next = observed.withColumn("_next", nxt)
    missing = F.when(
        F.col("_next").isNotNull() & (months_apart(F.col("_next"), F.col("ds")) > 1),
        F.sequence(F.add_months("ds", 1), F.add_months("_next", -1), F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))
    rows = F.concat(
        F.array(F.struct(F.col("ds").alias("ds"), F.col("y").alias("y"), F.lit(True).alias("observed"))),
        F.transform(missing, lambda d: F.struct(d.alias("ds"), F.lit(0.0).alias("y"), F.lit(False).alias("observed"))),
    )
    return with_next.select("key", F.inline(rows))


def collect_series(series: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """One row per series with its values in month order.

    Columns: the group columns, ``first_ds``, ``last_ds``, ``n`` (months),
    ``n_obs`` (observed months), ``ys`` (values) and ``obs`` (observed
    flags), both ``array`` in month order.
    """
    group_cols = group_cols or ["key"]
    points = F.array_sort(F.collect_list(F.struct("ds", "y", "observed")))
    # The rows that follow are expensive to compute but small, so spread the
    # series over the configured number of tasks rather than letting adaptive
    # execution merge them by size; the grouping reuses this partitioning.
    parts = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        series.repartition(parts, *group_cols)
        .groupBy(*group_cols)
        .agg(points.alias("_p"), F.count_if("observed").alias("n_obs"))
        .select(
            *group_cols,
            F.col("_p")[0]["ds"].alias("first_ds"),
            F.element_at("_p", -1)["ds"].alias("last_ds"),
            F.size("_p").alias("n"),
            "n_obs",
            F.transform("_p", lambda p: p["y"]).alias("ys"),
            F.transform("_p", lambda p: p["observed"]).alias("obs"),
        )
    )


def model_choice(n_obs):
    """'holt_winters' from 24 observed months on, else 'holt_linear'."""
    return F.when(n_obs >= SEASONAL_MIN_OBS, F.lit("holt_winters")).otherwise(F.lit("holt_linear"))


def model_status(n_obs):
    return F.when(n_obs < MIN_OBS, F.lit("too_short")).otherwise(F.lit("ok"))


def select_smoothing_model(series: DataFrame) -> DataFrame:
    """Per key: observed months, the smoothing family they allow, and the fit status."""
    per_key = series.groupBy("key").agg(F.count_if("observed").alias("n_obs"))
    return per_key.select("key", "n_obs", model_choice(F.col("n_obs")).alias("model"), model_status(F.col("n_obs")).alias("status"))


def series_profile(features: DataFrame, key: str = "PRODUCTLINE") -> DataFrame:
    """Per key (NULL being one key): rows, undated rows, repeats, months, span, gaps, conflicts.

    Two aggregations: distinct rows per (key, month), then per key.
    """
    dated = F.col("year").isNotNull() & F.col("month").isNotNull()
    cols = features.columns
    per_row = features.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_month = per_row.groupBy(key, "year", "month").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    ds = F.when(dated, F.make_date("year", "month", F.lit(1)))
    per_key = per_month.groupBy(key).agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum(F.when(~dated, F.col("_rows")).otherwise(0)).cast("bigint").alias("n_undated"),
        F.sum(F.when(dated, F.col("_rows") - F.col("_distinct")).otherwise(0)).cast("bigint").alias("n_repeats"),
        F.count_if(dated).alias("n_months"),
        F.min(ds).alias("first_month"),
        F.max(ds).alias("last_month"),
        F.count_if(dated & (F.col("_distinct") >= 2)).alias("n_conflicts"),
    )
    n_missing = F.when(
        F.col("first_month").isNotNull(),
        (months_apart(F.col("last_month"), F.col("first_month")) + 1 - F.col("n_months")).cast("bigint"),
    )
    return per_key.select(
        key, "n_rows", "n_undated", "n_repeats", "n_months", "first_month", "last_month",
        n_missing.alias("n_missing"), "n_conflicts",
    )
