"""Mix documents of many sources towards target weights, by Sainte-Lague apportionment of token blocks.

1. Sources get target sizes: shares of the mix by weight, where no source may
   stand more than ``most_passes`` times in the mix. What a capped source
   can't take is shared anew by weight among the others.
2. Documents fall into shards of their source by a seeded hash. A shard's
   documents lie in seeded order and are cut into blocks of equal word counts.
3. All blocks of the mix are apportioned to the shards: each goes to the shard
   with the highest quotient ``weight / (2 * blocks so far + 1)``. Most seats
   follow by rounding, so only the last few per shard are compared.
4. A shard takes its blocks in seeded order: whole passes over its documents
   first, then the blocks from the start up to its quota.

Only numbers are shuffled, never texts. A shard is bounded in rows, so a source
of any size spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.words import word_count
from salesflow.operators.ordered import global_running_total


def target_sizes(sources: DataFrame, share: float, most_passes: float) -> DataFrame:
    """Add ``target`` to rows of (source_size, weight): ``share`` of all sizes, split by weight under the caps."""
    cap = most_passes * F.col("source_size")
    level = 0.0
    while True:  # only three sums come back from each pass; a pass caps sources or is the last
        capped = F.col("weight") * level >= cap
        full, free, total = sources.agg(F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight"))), F.sum("source_size")).first()
        after = (share * (total or 0) - (full or 0.0)) / free if free else level
        if after <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(max(after, level))).cast("double"))
        level = after


def apportion(cells: DataFrame, weight: str, seats: int, keys: list[str]) -> DataFrame:
    """Add ``seats``: how many of ``seats`` each row gets by the highest quotients ``weight / (2k + 1)``.

    Ties go to the smaller ``keys``. With n rows, the final quotas lie between the
    weights rounded for ``seats - n / 2`` and for ``seats + n / 2`` seats. At most 2n
    quotients lie in between; the highest of them take the seats left.
    """
    total, n = cells.agg(F.sum(weight), F.count(F.lit(1))).first()
    if not total or not seats:
        return cells.withColumn("seats", F.lit(0).cast("long"))

    def rounded(all_seats: float) -> Column:
        return F.floor(F.col(weight) * F.lit(max(0.0, all_seats) / total) + 0.5)

    cells = cells.withColumns({"__low": rounded(seats - n / 2 - 1), "__high": rounded(seats + n / 2 + 1)})
    left = seats - cells.agg(F.sum("__low")).first()[0]
    rivals = cells.filter("__high > __low").select(*keys, weight, F.explode(F.sequence(F.col("__low") + 1, F.col("__high"))).alias("__seat"))
    won = rivals.orderBy((F.col(weight) / (2 * F.col("__seat") - 1)).desc(), *keys, "__seat").limit(int(left))
    won = won.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(F.count(F.lit(1)).alias("__won"))
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"__{k}"))
    out = cells.join(won, same, "left").withColumn("seats", F.col("__low") + F.coalesce("__won", F.lit(0)))
    return out.select(*[c for c in cells.columns if c not in ("__low", "__high")], "seats")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most_passes: int = 2,
    block_words: int = 64,
    shard_docs: int = 20_000,
    seed: int = 7,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to documents with ``doc_id``, ``text`` and ``source``.

    ``size`` counts the text's words (0 for null). Sources in code-point order, null
    last, weigh ``weights`` in turn. ``taken`` is the number of words that the mix takes
    of a document, repeats counted: at most ``most_passes * size``, 0 for empty texts.
    Blocks hold ``block_words`` words, or a tenth of the smallest source's target if that is less.
    Reruns give the same numbers; identical rows get the same. An empty table gives no
    rows. Other columns stay; those with the names of the new ones are replaced.
    """
    new = ["size", "source_size", "target", "taken"]
    sized = docs.drop(*new).withColumn("size", word_count(F.col("text")))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"))

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    placed = global_running_total(sources, [F.col("source").asc_nulls_last()], "source_size", "upto", position_col="place")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    placed = placed.withColumn("weight", turn[(F.col("place") - 1) % len(weights)]).drop("upto", "place").checkpoint()
    targets = target_sizes(placed, share, most_passes).withColumn("__shards", F.ceil(F.col("n") / shard_docs))
    smallest = targets.filter("target > 0").agg(F.min("target")).first()[0] or 0
    block_words = max(1, min(block_words, int(smallest / 10)))
    targets = targets.select(F.col("source").alias("__source"), "source_size", "target", "__shards")

    shard = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("doc_id")), F.col("__shards"))
    sized = sized.join(targets, F.col("source").eqNullSafe(F.col("__source"))).withColumns({"__shard": shard, "__order": order})
    narrow = sized.select("source", "__shard", "__order", "size", "source_size", "target").filter("size > 0").checkpoint()

    cells = narrow.groupBy("source", "__shard").agg(F.sum("size").alias("words"), (F.first("target") * F.sum("size") / F.first("source_size")).alias("share"))
    cells = cells.checkpoint()
    seats = round((cells.agg(F.sum("share")).first()[0] or 0) / block_words)
    quota = F.least(F.col("seats") * block_words, F.col("words") * most_passes)
    cells = apportion(cells, "share", seats, ["source", "__shard"]).select(
        F.col("source").alias("__source"), F.col("__shard").alias("__cell"), F.floor(quota / F.col("words")).alias("__passes"), F.pmod(quota, F.col("words")).alias("rest")
    )

    upto = F.sum("size").over(Window.partitionBy("source", "__shard").orderBy("__order").rowsBetween(Window.unboundedPreceding, 0))
    same = F.col("source").eqNullSafe(F.col("__source")) & (F.col("__shard") == F.col("__cell"))
    last = narrow.withColumn("upto", upto).join(cells.filter("rest > 0"), same).filter("upto >= rest AND upto - size < rest")
    last = last.select(F.col("source").alias("__source"), F.col("__shard").alias("__cell"), F.col("__order").alias("__last"), (F.col("rest") - F.col("upto") + F.col("size")).alias("__part"))
    ends = cells.join(last.withColumnsRenamed({"__source": "s", "__cell": "c"}), F.col("__source").eqNullSafe(F.col("s")) & (F.col("__cell") == F.col("c")), "left").drop("s", "c", "rest")

    more = F.when(F.col("__order") < F.col("__last"), F.col("size")).when(F.col("__order") == F.col("__last"), F.col("__part")).otherwise(0)
    taken = F.coalesce(F.col("__passes") * F.col("size") + more, F.lit(0)).cast("long")
    out = sized.drop("__source").join(ends, same, "left").withColumn("taken", taken)
    return out.select(*[c for c in docs.columns if c not in new], *new)
