"""Cleaning landed order lines into typed silver rows.

``clean_lines`` applies the silver rules to any DataFrame that carries the 25
text fields of the sales export; every other column (lineage, landing
columns) passes through unchanged.  It is one ``select`` of guarded casts, so
it fuses with the scan and with whatever aggregation follows it, and Catalyst
prunes the fields a query does not use down to the Parquet ``ReadSchema``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.functions.calendar import order_month_bucket
from salesflow.functions.parsing import parse_decimal, parse_integer, parse_order_date
from salesflow.schema import (
    DATE_COLUMN,
    DECIMAL_COLUMNS,
    INTEGER_COLUMNS,
    LINEAGE_COLUMNS,
    NUMERIC_COLUMNS,
    ORDER_MONTH,
    SALES_COLUMNS,
    SALES_FIELDS,
    SILVER_COLUMNS,
)


def typed_field(name: str) -> Column:
    """The parsed value of one export field, before zero filling."""
    if name in INTEGER_COLUMNS:
        return parse_integer(name)
    if name in DECIMAL_COLUMNS:
        return parse_decimal(name)
    if name == DATE_COLUMN:
        return parse_order_date(name)
    return F.col(name)


def apply_schema(df: DataFrame) -> DataFrame:
    """Give the 25 text fields their declared types; invalid text becomes NULL.

    Other columns are kept, after the 25 fields.
    """
    extra = [c for c in df.columns if c not in SALES_COLUMNS]
    return df.select(*[typed_field(n).alias(n) for n in SALES_COLUMNS], *extra)


def fill_numeric_nulls(df: DataFrame, value: int = 0, columns: list[str] | None = None) -> DataFrame:
    """Replace NULL (and NaN) in the numeric columns with ``value``, keeping column types."""
    cols = set(columns if columns is not None else NUMERIC_COLUMNS)
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in cols:
            if types[c] in ("double", "float"):
                e = F.when(F.col(c).isNull() | F.isnan(c), F.lit(float(value))).otherwise(F.col(c))
            else:
                e = F.coalesce(F.col(c), F.lit(value).cast(types[c]))
            out.append(e.alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def clean_lines(df: DataFrame, fill_zero: bool = True) -> DataFrame:
    """Typed, cleaned order lines: parse every field and fill missing numbers with 0.

    Text fields are kept exactly, case and spaces included.  Columns other
    than the 25 export fields pass through after them.
    """
    typed = apply_schema(df)
    return fill_numeric_nulls(typed) if fill_zero else typed


def to_silver(bronze: DataFrame) -> DataFrame:
    """Silver rows from bronze: cleaned fields, lineage, and the ``order_ym`` partition value."""
    cleaned = clean_lines(bronze)
    with_month = cleaned.withColumn(ORDER_MONTH, order_month_bucket(DATE_COLUMN))
    for c in LINEAGE_COLUMNS:
        if c not in with_month.columns:
            raise ValueError(f"bronze rows lack the lineage column {c!r}")
    return with_month.select(*SILVER_COLUMNS)
