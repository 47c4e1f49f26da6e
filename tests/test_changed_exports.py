"""Loading landing files whose columns changed, on made-up files."""

import glob
import os

from salesflow.plans.bronze import append_bronze, ingest_bronze, read_all_bronze, read_bronze
from salesflow.schema import SALES_COLUMNS


def _land(folder, name, header, *rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join([header, *rows]) + "\n")


def test_fields_follow_their_header(spark, tmp_path):
    landing, later, bronze = (str(tmp_path / x) for x in ("landing", "later", "bronze"))
    _land(landing, "a.csv", "ORDERNUMBER,SALES,STATUS", '1,1.50,"On\nHold"', "2,,NA")
    _land(landing, "b.csv", "status, sales ,ordernumber", "Shipped,3.00,3")
    _land(landing, "c.csv.part", "ORDERNUMBER", "9")
    ingest_bronze(spark, landing, bronze)
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{bronze}/*.parquet")}
    _land(later, "d.csv", '\ufeffsales,region,ORDERNUMBER,"unit, kind"', "4.00,North,4,box")
    _land(later, "e.csv", "ORDERNUMBER")
    append_bronze(spark, later, bronze)
    rows = read_all_bronze(spark, bronze)
    assert rows.columns == [*SALES_COLUMNS, "ingestion_time", "source_file", "REGION", "UNIT, KIND"]
    found = {r.ORDERNUMBER: (r.SALES, r.STATUS, r.REGION, r["UNIT, KIND"], r.source_file[-5:]) for r in rows.collect()}
    assert found == {
        "1": ("1.50", "On\nHold", None, None, "a.csv"),
        "2": (None, "NA", None, None, "a.csv"),
        "3": ("3.00", "Shipped", None, None, "b.csv"),
        "4": ("4.00", None, "North", "box", "d.csv"),
    }
    assert {p: os.path.getmtime(p) for p in before} == before and read_bronze(spark, bronze).count() == 4


def test_an_empty_landing_folder_gives_empty_bronze(spark, tmp_path):
    os.makedirs(tmp_path / "nothing")
    assert read_bronze(spark, ingest_bronze(spark, str(tmp_path / "nothing"), str(tmp_path / "bronze"))).count() == 0
