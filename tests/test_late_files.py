"""Loads must not depend on the age of files or on namespaces that an earlier job made."""

import os
import uuid

from salesflow.plans.bronze import ingest_direct, ingest_new_files, read_bronze
from salesflow.schema import SALES_COLUMNS, INGESTION_TIME


def _land(folder, name, order, modified):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(",".join(SALES_COLUMNS) + "\n" + ",".join([order] + ["1"] * (len(SALES_COLUMNS) - 1)) + "\n")
    os.utime(path, (modified, modified))


def test_files_much_older_than_the_newest_are_loaded(spark, tmp_path):
    landing, bronze, state = (str(tmp_path / x) for x in ("landing", "bronze", "state"))
    os.makedirs(landing)
    _land(landing, "new.csv", "2", 1_700_000_000)
    ingest_new_files(spark, landing, bronze, state)
    _land(landing, "old.csv", "1", 1_600_000_000)
    _land(landing, "older.csv", "0", 1_500_000_000)
    ingest_new_files(spark, landing, bronze, state, max_files_per_batch=1)
    ingest_new_files(spark, landing, bronze, state)
    rows = read_bronze(spark, bronze).collect()
    assert sorted(r["ORDERNUMBER"] for r in rows) == ["0", "1", "2"]
    assert len({r[INGESTION_TIME] for r in rows}) == 2  # one per run that found files


def test_direct_load_makes_its_namespace(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _land(landing, "a.csv", "7", 1_700_000_000)
    table = f"fresh_{uuid.uuid4().hex[:8]}.sales"
    ingest_direct(spark, landing, table, str(tmp_path / "copy"))
    assert spark.table(table).count() == 1
