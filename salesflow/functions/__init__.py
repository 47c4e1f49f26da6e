"""Column expressions shared by the jobs: parsing, money and calendar helpers.

All of them are built from ``pyspark.sql.functions`` so that they run inside
whole-stage code generation on the JVM.
"""

from salesflow.functions.calendar import month_start, order_month_bucket
from salesflow.functions.money import exact_amount, money_total, round_money
from salesflow.functions.parsing import (
    is_valid_decimal,
    is_valid_integer,
    parse_decimal,
    parse_integer,
    parse_order_date,
)
from salesflow.functions.text import split_words

__all__ = [
    "exact_amount",
    "is_valid_decimal",
    "is_valid_integer",
    "money_total",
    "month_start",
    "order_month_bucket",
    "parse_decimal",
    "parse_integer",
    "parse_order_date",
    "round_money",
    "split_words",
]
