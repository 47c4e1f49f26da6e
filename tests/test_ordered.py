"""Distributed top-k and running totals against brute force on small made-up rows."""

import random

from pyspark.sql import functions as F

from salesflow.operators.ordered import global_running_total, top_k_per_group


def test_top_k_per_group_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), f"p{i:03d}", float(rnd.randint(0, 5))) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, code string, v double")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("code").asc()], ["code"], 4, salt_buckets=7)
    got = sorted((r.g or "", r.code, r["rank"]) for r in got.collect())
    want = []
    for g in {r[0] for r in rows}:
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:4]
        want += [(g or "", r[1], i + 1) for i, r in enumerate(members)]
    assert got == sorted(want)


def test_running_total_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(f"k{i:04d}", float(rnd.randint(-3, 9))) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(6)
    got = global_running_total(df, [F.col("v").desc(), F.col("k").asc()], "v", "cum", position_col="pos")
    got = {r.k: (r.cum, r.pos) for r in got.collect()}
    acc = 0.0
    for i, (k, v) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1):
        acc += v
        assert got[k] == (acc, i)
