"""Model and forecast tables.

Model rows are stored as Parquet tables, one folder per model family; the
forecasts of both families are published as one table beside gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.forecast import forecast_smoothing, train_smoothing_models
from salesflow.operators.series import monthly_series
from salesflow.operators.trend import fit_trend_seasonal, forecast_trend_seasonal
from salesflow.sources.tables import replace_table

FORECAST_COLUMNS = ["key", "model", "ds", "yhat"]


def store_models(models: DataFrame, table: str) -> DataFrame:
    """Replace a model table (one per family)."""
    replace_table(models, table)
    return models.sparkSession.table(table)


def training_series(features: DataFrame, key: str = "PRODUCTLINE", value: str = "monthly_sales") -> DataFrame:
    """Gap-filled monthly series of a feature set; NULL keys and dates are left out."""
    return monthly_series(features, key=key, value=value)


def publish_forecasts(spark: SparkSession, series: DataFrame, table: str, horizon: int = 12) -> DataFrame:
    """Replace the forecasts table with both families' forecasts: ``key, model, ds, yhat``."""
    smoothing = forecast_smoothing(train_smoothing_models(series), horizon).select(*FORECAST_COLUMNS)
    trend = forecast_trend_seasonal(fit_trend_seasonal(series), horizon).select(*FORECAST_COLUMNS)
    both = smoothing.unionByName(trend)
    replace_table(both, table)
    return spark.table(table)


def forecast_products(spark: SparkSession, features: DataFrame, model_table: str, forecast_table: str, horizon: int = 12) -> DataFrame:
    """Fit a smoothing model per product code, store the models, and publish 12-month forecasts."""
    series = monthly_series(features, key="PRODUCTCODE", value="monthly_sales")
    models = store_models(train_smoothing_models(series), model_table)
    fc = forecast_smoothing(models, horizon)
    replace_table(fc, forecast_table)
    return spark.table(forecast_table)
