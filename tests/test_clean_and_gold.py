"""Cleaning rules and the gold rollup on a hand-written CSV with odd rows."""

import os
import tempfile

from pyspark.sql import functions as F
from salesflow.operators.clean import clean_lines
from salesflow.schema import SALES_COLUMNS

# Made-up order lines for the test: padded dates, junk quantities, an
# impossible date, a product line with a comma, a missing product line and
# the territory text NA (North America, not a missing value).
EDGE_ROWS = [
    ("1", "10", "100.25", "1/5/2003 0:00", "Bikes", "NA"),
    ("2", "5", "50.50", "01/31/2003 23:59", "Bikes", "EMEA"),
    ("3", "2", "20.00", "1/7/2004 0:00", "Bikes", ""),
    ("4", "", "", "2/1/2003 0:00", "Bikes", "APAC"),
    ("5", "x", "7.75", "2/2/2003 0:00", '"Boats, small"', "EMEA"),
    ("6", "3", "30.00", "2/30/2003 0:00", '"Boats, small"', "EMEA"),
    ("7", "1", "9.99", "3/1/2003 0:00", "", "EMEA"),
]


def _edge_csv() -> str:
    folder = tempfile.mkdtemp(prefix="salesflow-edge-")
    path = os.path.join(folder, "sales.csv")
    lines = [",".join(SALES_COLUMNS)]
    for num, qty, sales, date, line, territory in EDGE_ROWS:
        fields = dict.fromkeys(SALES_COLUMNS, "")
        fields.update(ORDERNUMBER=num, QUANTITYORDERED=qty, SALES=sales, ORDERDATE=date, PRODUCTLINE=line, TERRITORY=territory)
        lines.append(",".join(fields[c] for c in SALES_COLUMNS))
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_parsing_rules(spark):
    df = spark.createDataFrame(
        [(" 11", "12.50 ", "1/5/2003 0:00"), ("30.0", "1e5", "2/30/2021 0:00"), ("+5", "$12.50", "03/04/2021 00:00"),
         ("2147483648", "NaN", "1/14/2023 0:00:00"), ("007", "-3", "2021-03-04"), ("n/a", "12.00 USD", "unknown")],
        "QUANTITYORDERED string, SALES string, ORDERDATE string",
    )
    for c in SALES_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    typed = clean_lines(df.select(*SALES_COLUMNS), fill_zero=False).collect()
    assert [r.QUANTITYORDERED for r in typed] == [11, None, 5, None, 7, None]
    assert [r.SALES for r in typed] == [12.5, None, None, None, -3.0, None]
    assert [str(r.ORDERDATE) if r.ORDERDATE else None for r in typed] == [
        "2003-01-05", None, "2021-03-04", None, None, None
    ]
    filled = clean_lines(df.select(*SALES_COLUMNS)).collect()
    assert [r.QUANTITYORDERED for r in filled] == [11, 0, 5, 0, 7, 0]
    assert filled[1].SALES == 0.0
