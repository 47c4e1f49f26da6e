"""Column layout of the sales export and of the tables derived from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 fields of the sales CSV export, in file order, with their intended types.
SALES_FIELDS: list[tuple[str, T.DataType]] = [
    ("ORDERNUMBER", T.IntegerType()),
    ("QUANTITYORDERED", T.IntegerType()),
    ("PRICEEACH", T.DoubleType()),
    ("ORDERLINENUMBER", T.IntegerType()),
    ("SALES", T.DoubleType()),
    ("ORDERDATE", T.DateType()),
    ("STATUS", T.StringType()),
    ("QTR_ID", T.IntegerType()),
    ("MONTH_ID", T.IntegerType()),
    ("YEAR_ID", T.IntegerType()),
    ("PRODUCTLINE", T.StringType()),
    ("MSRP", T.IntegerType()),
    ("PRODUCTCODE", T.StringType()),
    ("CUSTOMERNAME", T.StringType()),
    ("PHONE", T.StringType()),
    ("ADDRESSLINE1", T.StringType()),
    ("ADDRESSLINE2", T.StringType()),
    ("CITY", T.StringType()),
    ("STATE", T.StringType()),
    ("POSTALCODE", T.StringType()),
    ("COUNTRY", T.StringType()),
    ("TERRITORY", T.StringType()),
    ("CONTACTLASTNAME", T.StringType()),
    ("CONTACTFIRSTNAME", T.StringType()),
    ("DEALSIZE", T.StringType()),
]

SALES_COLUMNS: list[str] = [name for name, _ in SALES_FIELDS]

INTEGER_COLUMNS: list[str] = [n for n, t in SALES_FIELDS if isinstance(t, T.IntegerType)]
DECIMAL_COLUMNS: list[str] = [n for n, t in SALES_FIELDS if isinstance(t, T.DoubleType)]
# The nine numeric columns whose missing values are filled with zero.
NUMERIC_COLUMNS: list[str] = [n for n, t in SALES_FIELDS if isinstance(t, (T.IntegerType, T.DoubleType))]
DATE_COLUMN = "ORDERDATE"
ORDER_DATE_FORMAT = "M/d/yyyy H:mm"

# Lineage columns added when files are landed as bronze.
INGESTION_TIME = "ingestion_time"
SOURCE_FILE = "source_file"
LINEAGE_COLUMNS = [INGESTION_TIME, SOURCE_FILE]

# Partition column of silver: calendar month of the order date as yyyy-MM.
ORDER_MONTH = "order_ym"
SILVER_PARTITION_COLUMNS = ["PRODUCTLINE", ORDER_MONTH]

# Landing columns of the raw order-line table.
SRC_FILE = "src_file"
LANDED_AT = "landed_at"

TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in SALES_COLUMNS])
TYPED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SALES_FIELDS])

BRONZE_SCHEMA = T.StructType(
    TEXT_SCHEMA.fields
    + [
        T.StructField(INGESTION_TIME, T.TimestampType(), True),
        T.StructField(SOURCE_FILE, T.StringType(), True),
    ]
)

SILVER_SCHEMA = T.StructType(
    TYPED_SCHEMA.fields
    + [
        T.StructField(INGESTION_TIME, T.TimestampType(), True),
        T.StructField(SOURCE_FILE, T.StringType(), True),
        T.StructField(ORDER_MONTH, T.StringType(), True),
    ]
)

SILVER_COLUMNS: list[str] = [f.name for f in SILVER_SCHEMA.fields]

GOLD_COLUMNS = ["PRODUCTLINE", "year", "month", "total_sales", "total_quantity"]
FEATURE_COLUMNS = ["PRODUCTLINE", "year", "month", "monthly_sales", "monthly_quantity"]
