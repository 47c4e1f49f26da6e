"""Find groups of linked rows without listing all pairs of a group.

Rows that share a key are candidates for a link. A key may be shared by a large part of
all rows, mostly near copies of each other. So links are sought in two steps:

1. Each row is tried with one row per key only, the key's centre. That joins most of
   a group with few pairs.
2. Rows that share a key but still belong to different groups are tried in pairs. Pairs
   within a group can't change the result and are never tried.

Both steps together find the same groups as a test of all candidate pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.session import written

SIEVE_CELLS = 1 << 22


def sieved(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """All ``rows`` whose ``column`` occurs in ``wanted`` (one column of distinct values), and few others.

    The rows stay in place, however wide they are: only the used ones of ``SIEVE_CELLS`` numbers are sent to them.
    """
    cell = lambda c: F.pmod(F.xxhash64(c), F.lit(SIEVE_CELLS))
    cells = wanted.select(cell(wanted.columns[0]).alias("__cell")).distinct()
    return rows.join(F.broadcast(cells), cell(column) == F.col("__cell"), "left_semi")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that links reach) of every id in the pairs ``a``, ``b``."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.col("component").alias("before"), F.least("component", "near").alias("to"))
        jump = labels.select(F.col("id").alias("to"), F.col("component").alias("further"))
        after = lower.join(jump, "to").select("id", F.least("to", "further").alias("component"), (F.least("to", "further") < F.col("before")).alias("moved")).checkpoint()
        labels = after.select("id", "component")
        if after.filter("moved").isEmpty():
            return labels


def grouped(
    nodes: DataFrame,
    possible: str,
    verify: Callable[[DataFrame], DataFrame],
    sketches: DataFrame,
    sketched: str,
    able: str = "true",
) -> DataFrame:
    """Components over ``nodes`` of (id, n, keys), as in :func:`components`; ids without links are left out.

    ``keys`` is an array of long integers; a key's place in it is ``at``. Most keys occur once, so only these few
    numbers are shuffled by key, and once. A key's centre is its row with the smallest place.

    ``possible`` is a symmetric condition on a pair's ``n`` and ``at``, whose names end in ``_a`` and ``_b``.
    ``able`` is a condition that a row must meet to link with any other of its key, where ``low`` is the key's
    smallest ``n``. ``sketches`` has wider columns by ``id``, and ``sketched`` a condition on them. ``verify``
    gets distinct pairs (a, b) that meet both, and keeps the linked ones.
    """
    alike = Window.partitionBy("key")
    keyed = nodes.select("id", "n", F.posexplode("keys").alias("at", "key"))
    met = keyed.select("*", F.count(F.lit(1)).over(alike).alias("rows"), F.min(F.struct("at", "n", "id")).over(alike).alias("first"), F.min("n").over(alike).alias("low"))
    shared = written(met.filter(f"rows > 1 AND {able}").drop("rows", "low"))

    def distinct(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumnsRenamed({c: f"{c}_{name}" for c in rows.columns if c != "key"})

    fields = ["id", "n", "at"]
    with_centre = shared.select(*[F.col(f"first.{c}").alias(f"{c}_a") for c in fields], *[F.col(c).alias(f"{c}_b") for c in fields])
    near = distinct(with_centre.filter(f"id_a <> id_b AND {possible}"))
    for name in "ab":
        near = near.join(side(sketches, name), F.col(name) == F.col(f"id_{name}"))
    tried = near.filter(sketched).select("a", "b").distinct().checkpoint()
    links = verify(tried).checkpoint()
    groups = components(links)

    placed = shared.drop("first").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("rows"))
    largest = parts.groupBy("key").agg(F.max(F.struct("rows", "component")).alias("most"), F.count(F.lit(1)).alias("parts"))
    placed = written(placed.join(largest.filter("parts > 1").select("key", F.col("most.component").alias("main")), "key"))
    # Rows outside the key's largest group are tried with all others; those within it never with each other.
    once = "component_a <> component_b AND (component_b = main_b OR id_a < id_b)"
    across = side(placed.filter("component <> main"), "a").join(side(placed, "b"), "key").filter(f"{once} AND {possible}")
    untried = distinct(across)
    for name in "ab":
        untried = untried.join(side(sketches, name), F.col(name) == F.col(f"id_{name}"))
    untried = untried.filter(sketched).select("a", "b").distinct().join(tried, ["a", "b"], "left_anti").checkpoint()
    more = verify(untried).checkpoint()
    return groups if more.isEmpty() else components(links.union(more))
