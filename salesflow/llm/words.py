"""Column expressions on words: runs of anything but space, tab, line feed, \\v, \\f and carriage return."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words, as the inside of a regular-expression set.
GAPS = r"\x20\x09-\x0D"
#: The same characters as text.
GAP_CHARACTERS = " \t\n\x0b\x0c\r"


def word_array(text: Column) -> Column:
    """The words of a text in order; none for null and blank texts."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(GAP_CHARACTERS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{GAPS}]+"))


def word_count(text: Column) -> Column:
    return F.size(word_array(text)).cast("long")


def bound(value: Column, use) -> Column:
    """``use(x)`` with ``x`` computed once from ``value``, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]
