"""The whole sales flow in one session: landing files to gold, features and models.

Steps run in dependency order and every output is a table or folder
replaced as a whole (a new version, then a catalog switch), so a failing
step raises, leaves the tables published before it readable, and a rerun
equals one run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesflow.operators.forecast import train_smoothing_models
from salesflow.operators.trend import fit_trend_seasonal
from salesflow.plans.bronze import ingest_bronze
from salesflow.plans.gold import publish_features, publish_gold
from salesflow.plans.models import store_models, training_series
from salesflow.plans.silver import build_silver


@dataclass(frozen=True)
class SalesFlowOutputs:
    bronze: str
    silver: str
    gold: str
    features: str
    smoothing_models: str
    trend_models: str


def outputs_for(root: str, namespace: str) -> SalesFlowOutputs:
    root = root.rstrip("/")
    return SalesFlowOutputs(
        bronze=f"{root}/bronze/sales",
        silver=f"{namespace}.sales",
        gold=f"{namespace}.sales_gold",
        features=f"{root}/features/monthly_sales",
        smoothing_models=f"{namespace}.models_exponential_smoothing",
        trend_models=f"{namespace}.models_trend_seasonal",
    )


def run_sales_etl(spark: SparkSession, landing: str, root: str, namespace: str = "sales") -> DataFrame:
    """Land bronze, build silver, publish gold and features, fit both model families.

    Returns the gold table.
    """
    out = outputs_for(root, namespace)
    ingest_bronze(spark, landing, out.bronze)
    build_silver(spark, out.bronze, out.silver)
    gold = publish_gold(spark, out.silver, out.gold)
    features = publish_features(spark, out.silver, out.features)
    series = training_series(features)
    store_models(train_smoothing_models(series), out.smoothing_models)
    store_models(fit_trend_seasonal(series), out.trend_models)
    return gold
