"""Calendar helpers for monthly rollups and partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "month")


def order_month_bucket(d: str | Column) -> Column:
    """Partition value naming year and month together, ``yyyy-MM``; NULL for a NULL date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_format(d, "yyyy-MM")


def months_apart(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both first days of months)."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
