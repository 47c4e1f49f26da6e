"""Runnable jobs over a folder of source tables.

Each function takes a ``SparkSession`` and the folder holding the source
tables (``order_lines_raw``, ``landed_files``, ``train_features``,
``documents``, one Parquet data set each) and returns the job's result as a
DataFrame.  Jobs that publish tables write them below the session's shared
folder (``spark.checkpoint.dir``), each run into fresh folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import baskets as BA
from salesflow.operators import forecast as FC
from salesflow.operators import intervals as IV
from salesflow.operators import quality as Q
from salesflow.operators import reports as R
from salesflow.operators import rollups as U
from salesflow.operators import series as SE
from salesflow.operators import sketches as K
from salesflow.operators import trend as TR
from salesflow.operators.clean import clean_lines
from salesflow.plans import current as CU
from salesflow.plans import gold as G
from salesflow.plans import models as M
from salesflow.plans import silver as SV
from salesflow.schema import LANDED_AT, SALES_COLUMNS
from salesflow.session import new_work_dir, unique_suffix


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed order lines: the 25 export fields as text plus ``src_file`` and ``landed_at``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/order_lines_raw.parquet")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/landed_files.parquet")


def train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/train_features.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines cleaned by the silver rules (typed, zero-filled)."""
    return clean_lines(order_lines(spark, data_dir))


def training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.monthly_series(train_features(spark, data_dir))


# -- landed lines: listing, rollups and dashboards --------------------------

def distinct_product_lines(spark, data_dir):
    return U.distinct_values(order_lines(spark, data_dir), "PRODUCTLINE")


def seasonal_sales(spark, data_dir):
    return U.seasonal_sales(cleaned_lines(spark, data_dir))


def preview_rows(spark, data_dir, n: int = 10):
    return U.preview_rows(cleaned_lines(spark, data_dir).select(*SALES_COLUMNS), n)


def word_count(spark, data_dir):
    return U.word_count(documents(spark, data_dir), "text")


def product_monthly_features(spark, data_dir):
    path = new_work_dir(spark, "product_features")
    return G.publish_product_features(cleaned_lines(spark, data_dir), path)


def monthly_sales_trend(spark, data_dir):
    return R.monthly_sales_trend(cleaned_lines(spark, data_dir))


def top_product_lines(spark, data_dir):
    return R.top_product_lines(cleaned_lines(spark, data_dir))


def sales_by_territory(spark, data_dir):
    return R.sales_by_territory(cleaned_lines(spark, data_dir))


def sales_by_country_month(spark, data_dir):
    return R.sales_by_country_month(cleaned_lines(spark, data_dir))


def deal_size_mix(spark, data_dir):
    return R.deal_size_mix(cleaned_lines(spark, data_dir))


def status_breakdown(spark, data_dir):
    return R.status_breakdown(cleaned_lines(spark, data_dir))


def top_customers(spark, data_dir):
    return R.top_customers(cleaned_lines(spark, data_dir))


def top_products_per_line(spark, data_dir):
    return R.top_products_per_line(cleaned_lines(spark, data_dir))


def yoy_growth_by_line(spark, data_dir):
    return R.yoy_growth_by_line(cleaned_lines(spark, data_dir))


def quarterly_sales(spark, data_dir):
    return R.quarterly_sales(cleaned_lines(spark, data_dir))


def ytd_cumulative_sales(spark, data_dir):
    return R.ytd_cumulative_sales(cleaned_lines(spark, data_dir))


def rolling_three_month_sales(spark, data_dir):
    return R.rolling_three_month_sales(cleaned_lines(spark, data_dir))


def price_discount_by_line(spark, data_dir):
    return R.price_discount_by_line(cleaned_lines(spark, data_dir))


def order_totals(spark, data_dir):
    return R.order_totals(cleaned_lines(spark, data_dir))


def customer_order_summary(spark, data_dir):
    return R.customer_order_summary(cleaned_lines(spark, data_dir))


def customer_rfm_scores(spark, data_dir):
    return R.customer_rfm_scores(cleaned_lines(spark, data_dir))


def products_bought_together(spark, data_dir):
    return BA.products_bought_together(order_lines(spark, data_dir))


def sales_cube(spark, data_dir):
    return R.sales_cube(cleaned_lines(spark, data_dir))


def pareto_products(spark, data_dir):
    return R.pareto_products(cleaned_lines(spark, data_dir))


def seasonal_index_by_line(spark, data_dir):
    return R.seasonal_index_by_line(cleaned_lines(spark, data_dir))


def line_share_by_month(spark, data_dir):
    return R.line_share_by_month(cleaned_lines(spark, data_dir))


def active_products_by_month(spark, data_dir):
    return R.active_products_by_month(cleaned_lines(spark, data_dir))


def approx_distinct_customers_monthly(spark, data_dir):
    return K.approx_distinct_customers_monthly(cleaned_lines(spark, data_dir))


def approx_sales_quantiles(spark, data_dir):
    return K.approx_sales_quantiles(cleaned_lines(spark, data_dir))


def approx_top_products(spark, data_dir):
    return K.frequent_products(order_lines(spark, data_dir))


# -- data quality -----------------------------------------------------------

def data_quality_report(spark, data_dir):
    return Q.data_quality_report(order_lines(spark, data_dir))


def quarantine_bad_rows(spark, data_dir):
    run = unique_suffix()
    return SV.quarantine_and_load(
        spark, order_lines(spark, data_dir), f"sales.silver_{run}", f"sales.quarantine_{run}")


def duplicate_lines_by_file(spark, data_dir):
    return Q.duplicate_lines_by_file(order_lines(spark, data_dir))


def late_arrivals_report(spark, data_dir):
    return Q.late_arrivals_report(order_lines(spark, data_dir))


def landing_file_audit(spark, data_dir):
    return Q.landing_file_audit(landed_files(spark, data_dir), order_lines(spark, data_dir))


def file_ingest_summary(spark, data_dir):
    return Q.file_ingest_summary(order_lines(spark, data_dir))


def implausible_amounts(spark, data_dir):
    return Q.implausible_amounts(order_lines(spark, data_dir))


def calendar_id_mismatches(spark, data_dir):
    return Q.calendar_id_mismatches(order_lines(spark, data_dir))


# -- incremental maintenance of silver and gold ----------------------------

def landed_batches(spark: SparkSession, data_dir: str, cutoffs: tuple[str, ...] = ("2022-12-31", "2024-12-31")) -> list[DataFrame]:
    """Landed lines in batches by landing time, as successive loads meet them; a cut-off belongs to the batch before it."""
    lines = order_lines(spark, data_dir)
    number = sum((F.col(LANDED_AT) > F.lit(c).cast("timestamp")).cast("int") for c in cutoffs)
    return [lines.filter(number == k) for k in range(len(cutoffs) + 1)]


def silver_upsert_latest(spark, data_dir):
    run = unique_suffix()
    for batch in landed_batches(spark, data_dir):
        current = CU.upsert_latest(spark, batch, f"sales.current_{run}", f"sales.upsert_quarantine_{run}")
    return current


def order_status_history(spark, data_dir):
    """Status periods of every order line, from batches in order of landing."""
    run = unique_suffix()
    for batch in landed_batches(spark, data_dir):
        history = CU.record_statuses(spark, batch, f"sales.status_history_{run}")
    return history


def gold_restatements(spark, data_dir, cutoff: str = "2024-12-31 00:00:00"):
    """Monthly figures that lines landed after the cut-off added or changed."""
    return G.report_restatements(spark, cleaned_lines(spark, data_dir), cutoff, f"sales.gold_{unique_suffix()}")


def gold_incremental_refresh(spark, data_dir, cutoff: str = "2024-12-31 00:00:00"):
    run = unique_suffix()
    return G.gold_incremental(spark, cleaned_lines(spark, data_dir), cutoff, f"sales.gold_{run}")


# -- series and models ------------------------------------------------------

def monthly_series(spark, data_dir):
    return SE.monthly_series(train_features(spark, data_dir))


def select_smoothing_model(spark, data_dir):
    return SE.select_smoothing_model(training_series(spark, data_dir))


def series_profile(spark, data_dir):
    return SE.series_profile(train_features(spark, data_dir))


def train_smoothing_models(spark, data_dir):
    run = unique_suffix()
    models = FC.train_smoothing_models(training_series(spark, data_dir))
    return M.store_models(models, f"sales.models_exponential_smoothing_{run}")


def train_trend_seasonal_models(spark, data_dir):
    run = unique_suffix()
    models = TR.fit_trend_seasonal(training_series(spark, data_dir))
    return M.store_models(models, f"sales.models_trend_seasonal_{run}")


def trend_month_effects_fit(spark, data_dir):
    return TR.trend_month_effects_fit(training_series(spark, data_dir))


def forecast_smoothing(spark, data_dir, horizon: int = 12):
    return FC.forecast_smoothing(FC.train_smoothing_models(training_series(spark, data_dir)), horizon)


def forecast_trend_seasonal(spark, data_dir, horizon: int = 12):
    return TR.forecast_trend_seasonal(TR.fit_trend_seasonal(training_series(spark, data_dir)), horizon)


def forecast_intervals(spark, data_dir):
    return IV.forecast_intervals(training_series(spark, data_dir))


def forecast_interval_coverage(spark, data_dir):
    return IV.interval_coverage(training_series(spark, data_dir))


def forecast_vs_actual(spark, data_dir):
    return FC.forecast_vs_actual(training_series(spark, data_dir))


def forecast_accuracy_summary(spark, data_dir):
    return FC.forecast_accuracy_summary(FC.forecast_vs_actual(training_series(spark, data_dir)))


def trend_seasonal_accuracy(spark, data_dir):
    """Hold-out accuracy of the trend-seasonal family per series (last 12 months held out)."""
    return FC.forecast_accuracy_summary(FC.trend_seasonal_holdout(training_series(spark, data_dir)))


def forecast_backtest(spark, data_dir):
    return FC.forecast_backtest(training_series(spark, data_dir))


def best_model_by_holdout(spark, data_dir):
    run = unique_suffix()
    choice = FC.best_model_by_holdout(training_series(spark, data_dir))
    return M.store_models(choice, f"sales.model_choice_{run}")


def publish_forecasts(spark, data_dir):
    run = unique_suffix()
    return M.publish_forecasts(spark, training_series(spark, data_dir), f"sales.forecasts_{run}")


def forecast_by_product(spark, data_dir):
    run = unique_suffix()
    root = new_work_dir(spark, "product_forecasts")
    features = G.publish_product_features(cleaned_lines(spark, data_dir), f"{root}/features")
    return M.forecast_products(
        spark, features, f"sales.product_models_{run}", f"sales.product_forecasts_{run}")
