"""Table versions, retention, status history and restatements on small made-up order lines."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from salesflow.sources.tables import (
    current_version,
    drop_old_versions,
    drop_table,
    read_version,
    replace_table,
    restore_version,
    table_location,
    versions,
)


def texts(df):
    return sorted(r[0] for r in df.collect())


def test_failed_publication_leaves_the_old_version(spark):
    name = "tversions.failing"
    replace_table(spark.createDataFrame([("old",)], "x string"), name)
    reader = spark.table(name)
    with pytest.raises(Exception, match="made up"):
        replace_table(spark.range(1).select(F.raise_error(F.lit("made up")).cast("string").alias("x")), name)
    assert texts(spark.table(name)) == ["old"] and current_version(spark, name) == 1
    assert replace_table(spark.table(name).select(F.upper("x").alias("x"), F.lit(1).alias("y")), name) == 3
    assert texts(spark.table(name)) == ["OLD"] and texts(reader) == ["old"]
    assert [(n, now) for n, _, now in versions(spark, name)] == [(1, False), (3, True)]


def test_other_sessions_see_a_switch_at_once(spark):
    name, other = "tversions.shared", spark.newSession()
    for word in ("one", "two", "three"):
        replace_table(spark.createDataFrame([(word,)], "x string"), name)
        assert texts(other.table(name)) == [word]
    for _ in range(2):
        restore_version(spark, name, 2)
        assert texts(other.table(name)) == ["two"]
    assert [texts(read_version(other, name, n)) for n in (1, 2, 3)] == [["one"], ["two"], ["three"]]
    folders = os.path.dirname(table_location(spark, name).replace("file:", ""))
    assert drop_old_versions(spark, name, keep=2) == [3] and texts(spark.table(name)) == ["two"]
    assert drop_old_versions(spark, name) == [1] and len(glob.glob(f"{folders}/shared__v*")) == 1
    assert replace_table(spark.table(name), name) == 3
    drop_table(spark, name)
    drop_table(spark, name)
    assert not spark.catalog.tableExists(name) and not glob.glob(f"{folders}/shared__v*")


# Made-up status changes of three order lines: (order, status, day of landing).
CHANGES = [("1", "In Process", 1), ("1", "In Process", 2), ("1", None, 3), ("1", None, 4), ("1", "Shipped", 5), ("2", "Shipped", 2), ("2", "Shipped", 6), ("3000", "On Hold", 3), ("3000", "Cancelled", 6), ("x", "Shipped", 1)]
