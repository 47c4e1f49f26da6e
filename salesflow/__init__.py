"""salesflow: sales analytics and forecasting on Apache Spark.

Raw order-line CSV exports are landed as bronze Parquet with lineage, cleaned
into a typed silver table partitioned by product line and order month, rolled
up into gold tables and dashboard reports, and turned into per-series monthly
training sets on which exponential-smoothing and trend-plus-seasonality models
are fitted in parallel.  Every step is a DataFrame transformation, so Catalyst
plans it and Spark distributes it.
"""

__all__ = ["schema"]
