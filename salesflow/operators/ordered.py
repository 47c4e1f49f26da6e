"""Ordered operators that stay distributed: top-k per group and running totals.

A window over a whole group puts that group into one task.  When a group can
be arbitrarily large (all products of one product line, all products of the
table) these operators split the work first:

* ``top_k_per_group`` ranks inside ``(group, salt)`` buckets, keeps each
  bucket's first k, and ranks the at most ``k * salt_buckets`` survivors of
  a group; the overall first k of a group are always among them, so the
  result is exact.
* ``global_running_total`` range-partitions the rows in sort order, sums each
  partition, turns the per-partition sums (one row per partition) into
  offsets, and adds each partition's offset to its local running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    tie_cols: list[str],
    k: int,
    rank_col: str = "rank",
    salt_buckets: int = 32,
) -> DataFrame:
    """Rows ranked 1..k (no gaps) within each group by ``order``.

    ``tie_cols`` must make the order total within a group (they feed the
    salt, so equal rows land in the same bucket).
    """
    salt = F.pmod(F.xxhash64(*tie_cols), F.lit(salt_buckets))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    candidates = (
        df.withColumn("_salt", salt)
        .withColumn("_local_rank", F.row_number().over(local))
        .filter(F.col("_local_rank") <= k)
        .drop("_local_rank", "_salt")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of a total order, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a distributed take-ordered: every
    partition keeps its own first k and only those reach the final merge.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_running_total(
    df: DataFrame,
    order: list[Column],
    value_col: str,
    out_col: str,
    position_col: str | None = None,
    total_col: str | None = None,
) -> DataFrame:
    """Add the running sum of ``value_col`` (and optionally the 1-based position and the grand total).

    The order must be total (ties broken by a unique column), otherwise the
    split between partitions is not defined.
    """
    from salesflow.session import shared_root

    shared_root(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Pin each row's range partition with a reliable checkpoint, so the local
    # sums and the per-partition totals below agree on where every row lives
    # even when a lost stage is recomputed.
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local_sum", F.sum(value_col).over(local_w))
    if position_col:
        local = local.withColumn("_local_pos", F.count(F.lit(1)).over(local_w))
    totals = ranged.groupBy("_part").agg(F.sum(value_col).alias("_part_sum"), F.count(F.lit(1)).alias("_part_n"))
    prefix_w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "_part",
        F.sum("_part_sum").over(everything).alias("_grand_total"),
        F.coalesce(F.sum("_part_sum").over(prefix_w), F.lit(0).cast(totals.schema["_part_sum"].dataType)).alias("_offset"),
        F.coalesce(F.sum("_part_n").over(prefix_w), F.lit(0)).alias("_offset_n"),
    )
    # One row per partition of the range shuffle: bounded by the partition count.
    out = local.join(F.broadcast(offsets), "_part")
    out = out.withColumn(out_col, F.col("_offset") + F.col("_local_sum"))
    if position_col:
        out = out.withColumn(position_col, (F.col("_offset_n") + F.col("_local_pos")).cast("int"))
        out = out.drop("_local_pos")
    if total_col:
        out = out.withColumnRenamed("_grand_total", total_col)
    return out.drop("_part", "_local_sum", "_offset", "_offset_n", "_grand_total")
