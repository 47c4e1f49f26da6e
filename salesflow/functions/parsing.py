"""Strict parsing of the text fields of the sales export.

The rules are those of the silver table:

* integers are an optional sign and decimal digits, within the 32-bit range;
* decimals are an optional sign, digits and an optional fraction, and finite;
* surrounding white space is ignored; anything else (``n/a``, ``NaN``,
  ``$12.50``, ``12.00 USD``, ``30.0`` for an integer, ``1e5``) is invalid;
* order dates are ``M/d/yyyy H:mm`` with one or two digits for month, day and
  hour and two for minutes, and must name a real date and time.

Invalid text parses to NULL.  ``try_cast`` alone is too lenient (it accepts
exponents and, for decimals, stray forms), so each cast is guarded by a
regular expression that states the accepted shape exactly; the cast itself
then ignores the surrounding white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.schema import ORDER_DATE_FORMAT

# Accepted shapes of numeric text, surrounding white space allowed.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"
# Accepted shape of an order date; the calendar check is done by the parser.
ORDER_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: str | Column) -> Column:
    """Text to ``int``; NULL unless it is a signed decimal integer that fits 32 bits."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_decimal(c: str | Column) -> Column:
    """Text to ``double``; NULL unless it is a plain, finite decimal number."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_order_date(c: str | Column) -> Column:
    """``M/d/yyyy H:mm`` text to ``date``, dropping the time; NULL if not a real date and time."""
    c = _col(c)
    return F.when(
        c.rlike(ORDER_DATE_PATTERN),
        F.to_date(F.try_to_timestamp(c, F.lit(ORDER_DATE_FORMAT))),
    )


def is_valid_integer(c: str | Column) -> Column:
    """True when the text is not NULL and parses as an integer."""
    return parse_integer(c).isNotNull()


def is_valid_decimal(c: str | Column) -> Column:
    return parse_decimal(c).isNotNull()
