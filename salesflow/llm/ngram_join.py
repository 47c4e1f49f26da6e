"""Join documents whose five-word shingles have a Jaccard similarity over a threshold.

The join is a T-occurrence search over inverted lists in the DivideSkip way: documents
that reach the threshold share T shingles, so at most T - 1 of them can hide in the
longest lists. Only the short lists are merged (by a shuffle on the shingle). The
long lists are never read: a candidate's sorted shingle set is probed by binary search.

In a large group of near copies, most pairs that share a short list still differ too much.
A parity sketch of each set tells: two sets differ in at least as many shingles as their
sketches do in bits, so pairs with too many different bits need no probing.

List lengths come from a table of counts of fixed size over all documents, where several
shingles share a cell. Its numbers only order the shingles, so results are exact all the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.batches import slices, span_hashes
from salesflow.llm.links import grouped, sieved
from salesflow.session import shared_root, written

WORDS = 5
CELL_BITS = 17
SKETCH_LONGS = 16


def shingles(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in a row, and how many each text has; a shorter text's whole word sequence counts as one."""
    parts = [(t or b"").lower().split() for t in texts]
    data = np.frombuffer(b" ".join([w for words in parts for w in words]) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    sizes = np.array([len(words) for words in parts])
    firsts = np.cumsum(sizes) - sizes
    counts = np.where(sizes > 0, np.maximum(sizes - WORDS + 1, 1), 0)
    begins = np.cumsum(counts) - counts
    heads = np.repeat(firsts - begins, counts) + np.arange(counts.sum())
    tails = heads + np.repeat(np.minimum(sizes, WORDS), counts) - 1
    return span_hashes(data, starts[heads], ends[tails]) if len(heads) else np.zeros(0, np.uint64), counts


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    hashes, counts = shingles(texts)
    return [np.unique(part) for part in np.split(hashes, np.cumsum(counts)[:-1])]


def cells_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """For each of 1024 classes of shingles, whether the set has an odd number of them, as bits of long integers."""
    odd = np.bincount((hashes % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << CELL_BITS, np.int64)
    for batch in slices(batches, "text"):
        counts += np.bincount(cells_of(shingles(batch["text"].to_pylist())[0]), minlength=1 << CELL_BITS)
    used = np.flatnonzero(counts)
    for k in range(0, len(used), 100_000):
        part = used[k : k + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(counts[part])], ["cell", "n"])


def list_lengths(texts: DataFrame) -> np.ndarray:
    """How many shingles of all ``texts`` (binary ``text``) fall into each cell: one number per cell, at every corpus size."""
    cells = texts.select("text").mapInArrow(count_cells, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    lengths = np.zeros(1 << CELL_BITS, np.int64)
    lengths[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return lengths


def join_similar(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs`` (``doc_id``, ``text``).

    Documents link when ``100 * common >= percent * union`` of their shingle sets; a component's
    id is its smallest ``doc_id``. Texts without words, and rows without an id, link with
    nothing (the latter have no component). Rows that share an id count as one node.
    """
    shared_root(docs.sparkSession)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(list_lengths(texts))

    def short_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"].to_pylist())
            rare = [s[np.lexsort((s, shared.value[cells_of(s)]))[: len(s) - -(-percent * len(s) // 100) + 1]] if len(s) else s for s in sets]
            print_of = [int.from_bytes(blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets]
            arrays = [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(print_of, pa.int64()), pa.array([s.view(np.int64) for s in rare], pa.list_(pa.int64())), pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "print", "rare", "sketch"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sets = texts.mapInArrow(short_lists, f"doc_id {id_type}, n_shingles long, print long, rare array<long>, sketch array<long>")
    sets = written(sets)
    full = sets.filter("doc_id IS NOT NULL AND n_shingles > 0")

    # Equal sets are linked through their smallest id; only that one is searched.
    copies = full.groupBy("print", "n_shingles").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("print", "first")
    copies = written(full.select("print", "doc_id").join(copies, "print").filter("doc_id <> first").select("print", "doc_id", "first").distinct())
    single = full.join(copies.select("print", "doc_id"), ["print", "doc_id"], "left_anti")
    nodes = single.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.col("rare").alias("keys"))
    sketches = single.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "sketch")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["set_a"].to_pylist(), batch["set_b"].to_pylist(), strict=True):
                few, many = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
                common = int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())
                keep.append(100 * common >= percent * (len(few) + len(many) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([s.tobytes() for s in shingle_sets(batch["text"].to_pylist())], pa.binary())], ["id", "set"])

    def verify(pairs: DataFrame) -> DataFrame:
        used = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        own = sieved(texts, "doc_id", used).mapInArrow(packed, f"id {id_type}, set binary")
        sides = pairs.join(own.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a").join(own.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b")
        return sides.mapInArrow(probe, f"a {id_type}, b {id_type}").distinct()

    # Both sets must be large enough, and have enough shingles left from the common one on.
    needed = f"ceil({percent} * (n_a + n_b) / {100 + percent})"
    possible = f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b) AND least(n_a - at_a, n_b - at_b) >= {needed}"
    able = f"n - at >= ceil({percent} * (n + greatest(low, ceil({percent} * n / 100))) / {100 + percent})"
    different = " + ".join(f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(SKETCH_LONGS))
    fewest = needed.replace("n_", "size_")
    # The document with the fewest rarer shingles lies nearest to what the documents of a list have in common.
    groups = grouped(nodes, possible, verify, sketches, f"{different} <= size_a + size_b - 2 * {fewest}", able)
    linked = copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    copied = linked.join(groups.withColumnRenamed("id", "b"), "b", "left").select(F.col("a").alias("id"), F.coalesce("component", "b").alias("component"))
    found = groups.union(copied).groupBy("id").agg(F.min("component").alias("component"))
    return sets.join(found, F.col("doc_id") == F.col("id"), "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
