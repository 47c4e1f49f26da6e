"""The silver cleaning rules written as DuckDB SQL, for checking the Spark jobs.

``CLEAN_LINES_CTE`` defines ``lines``: the landed rows of ``order_lines_raw``
cleaned and zero-filled exactly as ``clean_lines`` does, with ``src_file``
and ``landed_at`` kept.  ``TYPED_LINES_CTE`` defines ``typed_lines``, the
same before zero filling.  Query checks append their own SELECT.
"""

from __future__ import annotations

from salesflow.schema import DATE_COLUMN, DECIMAL_COLUMNS, INTEGER_COLUMNS, SALES_COLUMNS

_WS = "' \\t\\n\\r\\f'"


def typed_field(c: str) -> str:
    if c in INTEGER_COLUMNS:
        return (
            f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(trim({c}, {_WS}) AS INTEGER) END"
        )
    if c in DECIMAL_COLUMNS:
        return (
            f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*') "
            f"THEN TRY_CAST(trim({c}, {_WS}) AS DOUBLE) END"
        )
    if c == DATE_COLUMN:
        return (
            f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%m/%d/%Y %H:%M') AS DATE) END"
        )
    return c


def filled_field(c: str) -> str:
    e = typed_field(c)
    if c in INTEGER_COLUMNS:
        return f"COALESCE({e}, 0)"
    if c in DECIMAL_COLUMNS:
        return f"COALESCE({e}, 0.0)"
    return e


TYPED_LINES_CTE = (
    "typed_lines AS (SELECT "
    + ", ".join(f"{typed_field(c)} AS {c}" for c in SALES_COLUMNS)
    + ", src_file, landed_at FROM order_lines_raw)"
)

CLEAN_LINES_CTE = (
    "WITH lines AS (SELECT "
    + ", ".join(f"{filled_field(c)} AS {c}" for c in SALES_COLUMNS)
    + ", src_file, landed_at FROM order_lines_raw)"
)

# Exact money total of a group, rounded half up to cents.
MONEY_SUM = "CAST(round(sum(CAST(SALES AS DECIMAL(38,6))), 2) AS DOUBLE)"
EXACT_SUM = "sum(CAST(SALES AS DECIMAL(38,6)))"
