"""Dashboard reports over cleaned order lines.

Each report takes the cleaned lines (``clean_lines`` of the landed rows or
the silver table) and returns one DataFrame.  Money is summed exactly as
``DECIMAL(38, 6)`` and rounded half up to cents only at the end; ranks,
shares and differences are computed from the exact totals.

Grand totals used for shares are scalar subqueries: Spark computes them once
with partial aggregation and inlines the value, so no join is needed.
Windows only ever run over already aggregated rows whose groups are bounded
(months of one product line, product lines of one month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.calendar import month_start
from salesflow.functions.money import MONEY, exact_amount, money_total, round_money
from salesflow.operators.ordered import global_running_total, top_k, top_k_per_group


def _dated(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("ORDERDATE").isNotNull())


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def monthly_sales_trend(lines: DataFrame, key: str = "PRODUCTLINE") -> DataFrame:
    """Monthly sales per key with the change from the previous calendar month.

    ``change`` is NULL when the immediately preceding month has no row.
    """
    monthly = _dated(lines).groupBy(F.col(key), month_start("ORDERDATE").alias("month_start")).agg(
        F.round(money_total("SALES"), 2).alias("_sales")
    )
    w = Window.partitionBy(key).orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    prev_sales = F.lag("_sales").over(w)
    return monthly.select(
        F.col(key),
        "month_start",
        F.col("_sales").cast("double").alias("sales"),
        F.when(prev_month == F.add_months("month_start", -1), (F.col("_sales") - prev_sales).cast("double")).alias(
            "change"
        ),
    )


def top_product_lines(lines: DataFrame, k: int = 5) -> DataFrame:
    """The first k product lines by sales, with their share of all non-NULL lines' sales."""
    per_line = (
        lines.filter(F.col("PRODUCTLINE").isNotNull())
        .groupBy("PRODUCTLINE")
        .agg(money_total("SALES").alias("_sales"))
    )
    ranked = top_k(per_line, [F.col("_sales").desc(), F.col("PRODUCTLINE").asc()], k)
    ranked = ranked.withColumn("_total", per_line.select(F.sum("_sales")).scalar())
    total = F.col("_total")
    return ranked.select(
        "PRODUCTLINE",
        round_money(F.col("_sales")).alias("sales"),
        F.when(total != 0, F.col("_sales").cast("double") / total.cast("double")).alias("share"),
        F.col("rank").cast("int"),
    )


def sales_by_territory(lines: DataFrame) -> DataFrame:
    """Sales, quantity and distinct orders per territory and order year."""
    return lines.groupBy(F.col("TERRITORY"), F.year("ORDERDATE").alias("year")).agg(
        round_money(money_total("SALES")).alias("sales"),
        F.sum(F.col("QUANTITYORDERED").cast("bigint")).alias("quantity"),
        F.countDistinct("ORDERNUMBER").alias("n_orders"),
    )


def sales_by_country_month(lines: DataFrame) -> DataFrame:
    """Monthly sales and distinct customers per customer country."""
    return _dated(lines).groupBy(F.col("COUNTRY"), month_start("ORDERDATE").alias("month_start")).agg(
        round_money(money_total("SALES")).alias("sales"),
        F.countDistinct("CUSTOMERNAME").alias("n_customers"),
    )


def deal_size_mix(lines: DataFrame) -> DataFrame:
    """Lines and sales per deal size class and order month."""
    return _dated(lines).groupBy(F.col("DEALSIZE"), month_start("ORDERDATE").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        round_money(money_total("SALES")).alias("sales"),
    )


def status_breakdown(lines: DataFrame) -> DataFrame:
    """Lines, distinct orders and sales per order status (exact text) and order year."""
    return lines.groupBy(F.col("STATUS"), F.year("ORDERDATE").alias("year")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("ORDERNUMBER").alias("n_orders"),
        round_money(money_total("SALES")).alias("sales"),
    )


def top_customers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k biggest customers by sales, with their distinct order counts."""
    per_customer = (
        lines.filter(F.col("CUSTOMERNAME").isNotNull())
        .groupBy("CUSTOMERNAME")
        .agg(money_total("SALES").alias("_sales"), F.countDistinct("ORDERNUMBER").alias("n_orders"))
    )
    ranked = top_k(per_customer, [F.col("_sales").desc(), F.col("CUSTOMERNAME").asc()], k)
    return ranked.select(
        "CUSTOMERNAME", round_money(F.col("_sales")).alias("sales"), "n_orders", F.col("rank").cast("int")
    )


def top_products_per_line(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products of every product line."""
    per_product = (
        lines.filter(F.col("PRODUCTLINE").isNotNull() & F.col("PRODUCTCODE").isNotNull())
        .groupBy("PRODUCTLINE", "PRODUCTCODE")
        .agg(money_total("SALES").alias("_sales"), F.sum(F.col("QUANTITYORDERED").cast("bigint")).alias("quantity"))
    )
    ranked = top_k_per_group(
        per_product,
        ["PRODUCTLINE"],
        [F.col("_sales").desc(), F.col("PRODUCTCODE").asc()],
        ["PRODUCTCODE"],
        k,
    )
    return ranked.select(
        "PRODUCTLINE",
        "PRODUCTCODE",
        round_money(F.col("_sales")).alias("sales"),
        "quantity",
        F.col("rank").cast("int"),
    )


def yoy_growth_by_line(lines: DataFrame) -> DataFrame:
    """Monthly sales per product line against the same month one year earlier."""
    monthly = _dated(lines).groupBy(
        F.col("PRODUCTLINE"), F.year("ORDERDATE").alias("year"), F.month("ORDERDATE").alias("month")
    ).agg(round_money(money_total("SALES")).alias("sales"))
    w = Window.partitionBy("PRODUCTLINE", "month").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("sales").over(w))
    with_prev = monthly.withColumn("prev_sales", prev)
    return with_prev.select(
        "PRODUCTLINE",
        "year",
        "month",
        "sales",
        "prev_sales",
        F.when(F.col("prev_sales") != 0, F.col("sales") / F.col("prev_sales") - 1).alias("growth"),
    )


def quarterly_sales(lines: DataFrame) -> DataFrame:
    """Sales and quantity per product line and calendar quarter of the order date."""
    return lines.groupBy(
        F.col("PRODUCTLINE"), F.year("ORDERDATE").alias("year"), F.quarter("ORDERDATE").alias("quarter")
    ).agg(
        round_money(money_total("SALES")).alias("sales"),
        F.sum(F.col("QUANTITYORDERED").cast("bigint")).alias("quantity"),
    )


def ytd_cumulative_sales(lines: DataFrame) -> DataFrame:
    """Monthly and year-to-date sales per product line."""
    monthly = _dated(lines).groupBy(
        F.col("PRODUCTLINE"), F.year("ORDERDATE").alias("year"), F.month("ORDERDATE").alias("month")
    ).agg(money_total("SALES").alias("_sales"))
    w = Window.partitionBy("PRODUCTLINE", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "PRODUCTLINE",
        "year",
        "month",
        round_money(F.col("_sales")).alias("sales"),
        round_money(F.sum("_sales").over(w)).alias("ytd_sales"),
    )


def rolling_three_month_sales(lines: DataFrame) -> DataFrame:
    """Sales of each month and of the three calendar months ending with it, per product line."""
    monthly = _dated(lines).groupBy(F.col("PRODUCTLINE"), month_start("ORDERDATE").alias("month_start")).agg(
        money_total("SALES").alias("_sales")
    )
    w = Window.partitionBy("PRODUCTLINE").orderBy(_month_index(F.col("month_start"))).rangeBetween(-2, 0)
    rolling = F.sum("_sales").over(w)
    return monthly.select(
        "PRODUCTLINE",
        "month_start",
        round_money(F.col("_sales")).alias("sales"),
        round_money(rolling).alias("rolling_sales"),
        round_money(rolling / 3).alias("rolling_avg"),
    )


def price_discount_by_line(lines: DataFrame) -> DataFrame:
    """Unit price against list price per product line and order year, for priced lines."""
    priced = lines.filter((F.col("PRICEEACH") > 0) & (F.col("MSRP") > 0))
    return priced.groupBy(F.col("PRODUCTLINE"), F.year("ORDERDATE").alias("year")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.avg(F.col("PRICEEACH") / F.col("MSRP")).alias("avg_ratio"),
        F.count_if(F.col("PRICEEACH") < F.col("MSRP")).alias("below_list"),
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order number: lines, value, quantity, earliest order date and distinct statuses."""
    return lines.groupBy("ORDERNUMBER").agg(
        F.count(F.lit(1)).alias("n_lines"),
        round_money(money_total("SALES")).alias("total_sales"),
        F.sum(F.col("QUANTITYORDERED").cast("bigint")).alias("total_quantity"),
        F.min("ORDERDATE").alias("order_date"),
        F.countDistinct("STATUS").alias("n_statuses"),
    )


def customer_order_summary(lines: DataFrame) -> DataFrame:
    """Per customer name: orders, lines, sales, average order value, first and last order."""
    per_customer = (
        lines.filter(F.col("CUSTOMERNAME").isNotNull())
        .groupBy("CUSTOMERNAME")
        .agg(
            F.countDistinct("ORDERNUMBER").alias("n_orders"),
            F.count(F.lit(1)).alias("n_lines"),
            money_total("SALES").alias("_sales"),
            F.min("ORDERDATE").alias("first_order"),
            F.max("ORDERDATE").alias("last_order"),
        )
    )
    return per_customer.select(
        "CUSTOMERNAME",
        "n_orders",
        "n_lines",
        round_money(F.col("_sales")).alias("total_sales"),
        (F.col("_sales").cast("double") / F.col("n_orders")).alias("avg_order"),
        "first_order",
        "last_order",
    )


def worse_customers(summary: DataFrame, value: str) -> DataFrame:
    """For each distinct ``value``, how many rows of ``summary`` have a smaller one."""
    counts = summary.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    return global_running_total(counts, [F.col(value).asc()], "_n", "_up_to").select(value, (F.col("_up_to") - F.col("_n")).alias(f"_{value}"))


def customer_rfm_scores(lines: DataFrame) -> DataFrame:
    """Scores from 1 to 5 per customer for recency, frequency and amount of orders; equal values get equal scores.

    A score is ``1 + floor(5 * w / N)``, where ``w`` of the ``N`` dated customers do worse. Customers
    are counted per distinct value first, and the counts are summed up in order over all tasks.
    """
    summary = customer_order_summary(lines).filter("last_order IS NOT NULL").select("CUSTOMERNAME", "last_order", "n_orders", "total_sales")
    every = summary.agg(F.count(F.lit(1)).alias("n")).scalar()
    scored = summary
    for value in ("last_order", "n_orders", "total_sales"):
        scored = scored.join(worse_customers(summary, value), value)
    score = lambda value: (1 + F.floor(5 * F.col(f"_{value}") / every)).cast("int")
    return scored.select(*summary.columns, score("last_order").alias("r_score"), score("n_orders").alias("f_score"), score("total_sales").alias("m_score"))


def sales_cube(lines: DataFrame) -> DataFrame:
    """Sales and lines for all 8 groupings of territory, product line and year.

    ``level`` is the grouping id: 4 when territory is rolled up, 2 for product
    line, 1 for year; rolled-up dimensions are NULL.
    """
    return (
        lines.withColumn("year", F.year("ORDERDATE"))
        .cube("TERRITORY", "PRODUCTLINE", "year")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            round_money(money_total("SALES")).alias("sales"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        .select("TERRITORY", "PRODUCTLINE", "year", "level", "sales", "n_lines")
    )


def pareto_products(lines: DataFrame) -> DataFrame:
    """ABC classes of products by cumulative share of sales.

    Products are ordered by sales descending, ties by code; ``class`` is A
    while the share before a product is below 80%, B below 95%, else C.  The
    running share is computed without moving all products into one task.
    """
    per_product = (
        lines.filter(F.col("PRODUCTCODE").isNotNull())
        .groupBy("PRODUCTCODE")
        .agg(money_total("SALES").alias("_sales"))
    )
    order = [F.col("_sales").desc(), F.col("PRODUCTCODE").asc()]
    running = global_running_total(per_product, order, "_sales", "_cum", position_col="rank", total_col="_total")
    total = F.col("_total")
    share = F.when(total != 0, F.col("_sales").cast("double") / total.cast("double"))
    cum_share = F.when(total != 0, F.col("_cum").cast("double") / total.cast("double"))
    prior = F.when(total != 0, (F.col("_cum") - F.col("_sales")).cast("double") / total.cast("double"))
    return running.select(
        "PRODUCTCODE",
        F.col("_sales").cast("double").alias("sales"),
        F.col("rank").cast("int"),
        share.alias("share"),
        cum_share.alias("cum_share"),
        F.when(prior < 0.80, "A").when(prior < 0.95, "B").otherwise("C").alias("class"),
    )


def seasonal_index_by_line(lines: DataFrame) -> DataFrame:
    """Seasonal index per product line and month of year: 12 * month sales / line total.

    One aggregation computes the twelve monthly sums of every line side by
    side, so every month appears even without lines and no join is needed.
    """
    dated = _dated(lines).filter(F.col("PRODUCTLINE").isNotNull())
    m = F.month("ORDERDATE")
    amount = exact_amount("SALES")
    zero = F.lit(0).cast(MONEY)
    per_line = dated.groupBy("PRODUCTLINE").agg(
        *[F.coalesce(F.sum(F.when(m == i, amount)), zero).alias(f"m{i}") for i in range(1, 13)],
        F.sum(amount).alias("_total"),
    )
    months = F.array(*[F.struct(F.lit(i).alias("month"), F.col(f"m{i}").alias("s")) for i in range(1, 13)])
    exploded = per_line.select("PRODUCTLINE", "_total", F.inline(months))
    return exploded.select(
        "PRODUCTLINE",
        F.col("month").cast("int"),
        F.col("s").cast("double").alias("sales"),
        F.when(F.col("_total") != 0, 12 * F.col("s").cast("double") / F.col("_total").cast("double")).alias("index"),
    )


def line_share_by_month(lines: DataFrame) -> DataFrame:
    """Each product line's share of every month's sales."""
    monthly = _dated(lines).groupBy(month_start("ORDERDATE").alias("month_start"), F.col("PRODUCTLINE")).agg(
        money_total("SALES").alias("_sales")
    )
    month_total = F.sum("_sales").over(Window.partitionBy("month_start"))
    return monthly.select(
        "month_start",
        "PRODUCTLINE",
        round_money(F.col("_sales")).alias("sales"),
        F.when(month_total != 0, F.col("_sales").cast("double") / month_total.cast("double")).alias("share"),
    )


def active_products_by_month(lines: DataFrame) -> DataFrame:
    """Distinct products sold, and products sold for the first time, per product line and month."""
    pm = (
        _dated(lines)
        .filter(F.col("PRODUCTCODE").isNotNull())
        .select("PRODUCTLINE", "PRODUCTCODE", month_start("ORDERDATE").alias("month_start"))
        .distinct()
    )
    first = F.min("month_start").over(Window.partitionBy("PRODUCTLINE", "PRODUCTCODE"))
    flagged = pm.withColumn("_new", (F.col("month_start") == first).cast("int"))
    return flagged.groupBy("PRODUCTLINE", "month_start").agg(
        F.count(F.lit(1)).alias("n_products"), F.sum("_new").cast("bigint").alias("n_new")
    )
