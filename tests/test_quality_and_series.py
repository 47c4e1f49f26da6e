"""Data-quality checks, rollups and series operators against their DuckDB statements."""

import pytest

from salesflow.operators import quality as Q
from salesflow.schema import SALES_COLUMNS


def _raw(spark, d):
    return spark.read.parquet(f"{d}/order_lines_raw.parquet")


def _features(spark, d):
    return spark.read.parquet(f"{d}/train_features.parquet")


def test_repeated_lines_are_compared_field_by_field(spark):
    """Made-up lines whose fields, joined, give the same text; the fields themselves aren't shuffled."""
    schema = ", ".join(f"{c} string" for c in [*SALES_COLUMNS, "src_file"])
    rest = [None] * (len(SALES_COLUMNS) - 2)
    lines = [("a", "b"), ("a", "b"), ("ab", None), ("ab", ""), ("", "ab"), (None, "ab"), ("-", None)]
    raw = spark.createDataFrame([(*x, *rest, "f1") for x in lines] + [("a", "b", *rest, "f2"), (None, "-", *rest, "f2")], schema)
    found = Q.duplicate_lines_by_file(raw)
    assert sorted(map(tuple, found.collect())) == [("f1", 7, 6, 1, 1), ("f2", 2, 2, 0, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any(SALES_COLUMNS[0] in line for line in plan.splitlines() if "Exchange" in line)
