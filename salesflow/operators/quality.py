"""Data-quality checks over landed order lines and the landing bucket listing.

They run on the raw text fields, before zero filling hides missing values.
Each is a single aggregation (or an aggregation and one equi-join), so it
scales with the table and never gathers a file or a line group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.money import money_total, round_money
from salesflow.functions.parsing import parse_decimal, parse_integer, parse_order_date
from salesflow.operators.clean import clean_lines, typed_field
from salesflow.schema import DATE_COLUMN, LANDED_AT, NUMERIC_COLUMNS, SALES_COLUMNS, SRC_FILE

# Fields whose failure sends a line to quarantine, in the order reasons are listed.
REQUIRED_PARSED_FIELDS = ["ORDERNUMBER", "ORDERLINENUMBER", "QUANTITYORDERED", "PRICEEACH", "SALES", "ORDERDATE"]
REQUIRED_PRESENT_FIELDS = ["PRODUCTLINE"]
TYPED_TEXT_FIELDS = NUMERIC_COLUMNS + [DATE_COLUMN]


def data_quality_report(bronze: DataFrame) -> DataFrame:
    """Per export column: rows, NULL values, and non-NULL values that do not parse.

    One pass computes all 75 counts; the result is unpivoted to 25 rows.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in SALES_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        if c in TYPED_TEXT_FIELDS:
            aggs.append(F.count_if(F.col(c).isNotNull() & typed_field(c).isNull()).alias(f"{c}__invalid"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{c}__invalid"))
    counts = bronze.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col("_n").alias("n_rows"),
                F.col(f"{c}__null").alias("n_null"),
                F.col(f"{c}__invalid").alias("n_invalid"),
            )
            for c in SALES_COLUMNS
        ]
    )
    return counts.select(F.inline(rows))


def failure_reasons(df: DataFrame) -> Column:
    """Names of the failed required fields of a raw line, in a fixed order (empty when it passes)."""
    flags = [F.when(typed_field(c).isNull(), F.lit(c)) for c in REQUIRED_PARSED_FIELDS]
    flags += [F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_PRESENT_FIELDS]
    return F.array_compact(F.array(*flags))


def split_valid_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing, quarantined): every raw line lands in exactly one of the two.

    The quarantine keeps the 25 raw text fields, ``src_file`` and ``reasons``.
    """
    with_reasons = raw.withColumn("reasons", failure_reasons(raw))
    failing = with_reasons.filter(F.size("reasons") > 0).select(*SALES_COLUMNS, SRC_FILE, "reasons")
    passing = with_reasons.filter(F.size("reasons") == 0).drop("reasons")
    return passing, failing


def quarantine_bad_rows(raw: DataFrame) -> DataFrame:
    return split_valid_lines(raw)[1]


def duplicate_lines_by_file(raw: DataFrame) -> DataFrame:
    """Exact repeats per landing file, and lines that also occur in another file.

    A line's 25 fields are shuffled as one SHA-256 digest.  Copies are first counted
    per (line, file) with partial aggregation, so a line copied a million times is
    one row per file.  A line occurs in several files when it has several of those rows.
    """
    # Each field with its length, so that no two lines give the same text.
    fields = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in SALES_COLUMNS]
    lines = raw.select(F.unhex(F.sha2(F.concat(*fields), 256)).alias("_line"), SRC_FILE)
    per_file = lines.groupBy("_line", SRC_FILE).agg(F.count(F.lit(1)).alias("_copies"))
    shared = F.count(F.lit(1)).over(Window.partitionBy("_line")) > 1
    return (
        per_file.select(SRC_FILE, "_copies", shared.alias("_shared")).groupBy(SRC_FILE)
        .agg(
            F.sum("_copies").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.count_if("_shared").alias("n_shared"),
        )
        .select(SRC_FILE, "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_extra"), "n_shared")
    )


def late_arrivals_report(raw: DataFrame, late_days: int = 14) -> DataFrame:
    """How many days after the order date lines land, per landing month."""
    d = parse_order_date(DATE_COLUMN)
    landed_day = F.to_date(LANDED_AT)
    lag = F.datediff(landed_day, d)
    return (
        raw.select(F.trunc(landed_day, "month").alias("landed_month"), d.alias("_d"), lag.alias("_lag"))
        .groupBy("landed_month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("_d").alias("n_dated"),
            F.count_if(F.col("_lag") > late_days).alias("n_late"),
            F.max("_lag").cast("int").alias("max_lag"),
            F.count_if(F.col("_lag") < 0).alias("n_future"),
        )
    )


def landing_file_audit(listing: DataFrame, raw: DataFrame) -> DataFrame:
    """Reconcile the bucket listing with the loaded lines.

    One row per listed object plus one per loaded file the listing lacks.
    Both sides have one row per file, so the full outer join is by file name
    on pre-aggregated inputs.
    """
    loaded = raw.groupBy(SRC_FILE).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(LANDED_AT).alias("_first_landed"),
        F.max(LANDED_AT).alias("_last_landed"),
    )
    j = listing.join(loaded, listing["file_name"] == loaded[SRC_FILE], "full_outer")
    name = F.coalesce(listing["file_name"], loaded[SRC_FILE])
    n_lines = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    listed = listing["file_name"].isNotNull()
    status = (
        F.when(name.endswith(".part"), "partial")
        .when(n_lines == 0, "empty")
        .when(~listed, "unlisted")
        .otherwise("loaded")
    )
    time_match = F.when(
        listed & (n_lines > 0),
        (F.col("_first_landed") == listing["modified_at"]) & (F.col("_last_landed") == listing["modified_at"]),
    )
    return j.select(
        name.alias("file_name"),
        listing["size_bytes"],
        listing["modified_at"],
        n_lines.alias("n_lines"),
        status.alias("status"),
        time_match.alias("time_match"),
    )


def file_ingest_summary(raw: DataFrame) -> DataFrame:
    """Lineage record per landing file: lines, failed validations, order-date span, sales."""
    with_flags = raw.withColumn("_failed", F.size(failure_reasons(raw)) > 0)
    cleaned = clean_lines(with_flags)
    return cleaned.groupBy(SRC_FILE).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("_failed").alias("n_failed"),
        F.min("ORDERDATE").alias("first_order"),
        F.max("ORDERDATE").alias("last_order"),
        F.max(LANDED_AT).alias("landed_at"),
        round_money(money_total("SALES")).alias("total_sales"),
    )


def calendar_id_mismatches(raw: DataFrame) -> DataFrame:
    """Per order year: lines whose YEAR_ID, QTR_ID or MONTH_ID disagree with the parsed date."""
    typed = clean_lines(raw, fill_zero=False).filter(F.col("ORDERDATE").isNotNull())
    y, q, m = F.year("ORDERDATE"), F.quarter("ORDERDATE"), F.month("ORDERDATE")

    def off(col: str, truth: Column) -> Column:
        return F.count_if(F.col(col).isNull() | (F.col(col) != truth))

    return typed.groupBy(y.alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        off("YEAR_ID", y).alias("n_year"),
        off("QTR_ID", q).alias("n_quarter"),
        off("MONTH_ID", m).alias("n_month"),
    )


def implausible_amounts(raw: DataFrame, factor: int = 10) -> DataFrame:
    """Landed lines whose amount is over ``factor`` times quantity times price, or under that part of it.

    Signs don't matter, and the comparison is exact. Lines without a valid amount, quantity or
    price, or where quantity times price is 0, are left out.
    """
    exact = lambda c: F.col(c).try_cast("decimal(38, 6)")
    typed = raw.select(SRC_FILE, "ORDERNUMBER", "ORDERLINENUMBER", parse_decimal("SALES").alias("sales"), parse_integer("QUANTITYORDERED").alias("quantity"), parse_decimal("PRICEEACH").alias("price"))
    priced = typed.withColumn("expected", F.try_multiply(F.col("quantity").cast("decimal(10, 0)"), F.col("price").try_cast("decimal(27, 6)")))
    amount, expected = F.abs(exact("sales")), F.abs(F.col("expected"))
    far = (amount > expected * factor) | (amount * factor < expected)
    return priced.filter((F.col("expected") != 0) & far).select(
        SRC_FILE, "ORDERNUMBER", "ORDERLINENUMBER", "sales", F.col("expected").cast("double").alias("expected"), (F.col("sales") / F.col("expected").cast("double")).alias("ratio")
    )
