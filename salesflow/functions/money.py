"""Exact money arithmetic.

Amounts are stored as ``double`` in silver, but totals must be exact decimal
sums rounded half up to cents: a double sum depends on the order in which a
distributed aggregation meets its inputs, and ``round`` on a double rounds
``1.005`` differently from the decimal value it stands for.  Each amount is
therefore converted to ``DECIMAL(38, 6)`` before summing; for amounts with
at most six fraction digits and below 10^9 the conversion recovers the decimal
text exactly, and the 32 integer digits leave room for any table size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 6)


def exact_amount(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def money_total(c: str | Column) -> Column:
    """Exact decimal sum of an amount column (an aggregate expression)."""
    return F.sum(exact_amount(c))


def round_money(total: Column) -> Column:
    """Round an exact decimal total half up to cents and return it as ``double``."""
    return F.round(total, 2).cast("double")
