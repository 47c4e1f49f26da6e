"""Which products customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.parsing import parse_integer

#: Products per part of a large order; each two parts of an order are paired in one place.
PART = 500


def product_pairs(items: DataFrame, part: int = PART) -> DataFrame:
    """``product_a``, ``product_b`` (the greater) and the number of orders that hold both, from distinct (order, product) rows.

    Pairs are made from one array per order. An order of more than ``part`` products is cut into parts
    by hash, and each pair of parts gets an array of its own, so that its pairs are made by many tasks.
    """
    sizes = items.groupBy("order").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts")).filter("parts > 1")
    placed = items.join(sizes, "order", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("product"), F.col("parts")).cast("int"))
    meets = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    arrays = meets.groupBy("order", low.alias("low"), high.alias("high")).agg(F.sort_array(F.collect_list(F.struct("product", "own"))).alias("items"))
    # Products of one part meet where the part meets itself, others where their parts meet.
    later = lambda x, i: F.filter(F.slice("items", i + 2, F.size("items")), lambda y: (F.col("low") == F.col("high")) | (x["own"] != y["own"]))
    pairs = F.flatten(F.transform("items", lambda x, i: F.transform(later(x, i), lambda y: F.struct(x["product"].alias("product_a"), y["product"].alias("product_b")))))
    return arrays.select(F.inline(pairs)).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_together"))


def products_bought_together(raw: DataFrame, part: int = PART) -> DataFrame:
    """Each pair of products that share an order, with the orders of both and of each, and the lift over chance.

    An order is a valid order number, and its products are the distinct codes of its landed lines, so
    repeated and re-sent lines don't matter. Lines without a valid number or a code are left out.
    """
    named = raw.select(parse_integer("ORDERNUMBER").alias("order"), F.col("PRODUCTCODE").alias("product"))
    items = named.filter("order IS NOT NULL AND product IS NOT NULL").distinct()
    orders = items.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    every = items.agg(F.count_distinct("order").alias("all")).scalar()
    pairs = product_pairs(items, part)
    for side in "ab":
        pairs = pairs.join(orders.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    lift = F.col("n_together") * every / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("product_a", "product_b", "n_together", "n_a", "n_b", lift.alias("lift"))
