"""Approximate nearest neighbours with learned partitions.

A bounded sample of vectors gives a neighbour graph, which is cut into parts of equal size
with few neighbours apart. A small classifier learns in which parts a vector's neighbours
lie. It puts each vector of the table into its likeliest part, and sends a query to
several of the likeliest, where all vectors are compared exactly. How many parts a query
needs is measured on the sample, for the wanted recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the graph and classifier are fitted on, and parts that they are cut into.
SAMPLE, PARTS = 6000, 16
#: Vectors and queries that one task compares at a time.
CHUNK, BLOCK = 40_000, 10_000


def nearest(vectors: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest inner products of each vector with the others, a block of rows at a time."""
    out = np.empty((len(vectors), k), np.int64)
    for a in range(0, len(vectors), 256):
        scores = vectors[a : a + 256] @ vectors.T
        scores[np.arange(len(scores)), np.arange(a, a + len(scores))] = -np.inf
        best = np.argpartition(scores, -k, axis=1)[:, -k:]
        out[a : a + 256] = np.take_along_axis(best, np.argsort(-np.take_along_axis(scores, best, 1), axis=1), 1)
    return out


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, sweeps: int = 20, seed: int = 2) -> np.ndarray:
    """Part of each node of a neighbour graph; all parts have about n / parts nodes."""
    n, room = len(graph), -(-len(graph) // parts)
    rng = np.random.default_rng(seed)
    affinity = vectors @ vectors[rng.choice(n, parts, replace=n < parts)].T
    for _ in range(sweeps):
        part, free = np.full(n, -1), np.full(parts, room)
        order = np.argsort(np.sort(affinity, axis=1)[:, -2:] @ [1, -1]) if parts > 1 else np.arange(n)
        choice = np.argsort(-affinity, axis=1)
        for i in order:  # those with most to lose come first
            part[i] = next(p for p in choice[i] if free[p])
            free[part[i]] -= 1
        near = np.eye(parts)[part]
        centre = near.T @ vectors / np.maximum(near.sum(0), 1)[:, None]
        # neighbours in a part decide; nearness to its centre settles ties
        affinity = near[graph].sum(1) + near + np.tanh(vectors @ centre.T)
    return part


def fit_classifier(vectors: np.ndarray, wanted: np.ndarray, steps: int = 400, hidden: int = 64, rate: float = 0.01) -> list[np.ndarray]:
    """Two-layer network from vectors to the shares ``wanted`` of each part, by Adam."""
    rng = np.random.default_rng(4)
    w = [rng.normal(0, 1 / np.sqrt(vectors.shape[1]), (vectors.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.1, (hidden, wanted.shape[1])), np.zeros(wanted.shape[1])]
    first, second = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(vectors), 512)
        x = vectors[pick]
        h = np.tanh(x @ w[0] + w[1])
        error = (softmax(h @ w[2] + w[3]) - wanted[pick]) / len(pick)
        back = error @ w[2].T * (1 - h**2)
        for k, g in enumerate((x.T @ back, back.sum(0), h.T @ error, error.sum(0))):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            w[k] -= rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-9)
    return w


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


class Partitions:
    """A classifier that knows the likeliest parts of a vector, and how many a query needs."""

    def __init__(self, sample: np.ndarray, k: int, recall: float):
        self.scale = float(np.sqrt((sample**2).sum(1).mean())) if len(sample) else 1.0
        x, n = sample / self.scale, len(sample)
        self.parts = min(PARTS, max(1, n // 100))
        self.weights, self.probes = None, self.parts
        if self.parts > 1:
            near = nearest(x, min(k, n - 1))
            part = balanced_parts(near, x, self.parts)
            train = np.arange(n) % 5 > 0
            self.weights = fit_classifier(x[train], np.eye(self.parts)[part][near].mean(1)[train])
            ranks = self.ranked(sample)
            place = np.argsort(ranks, axis=1)  # of each part in a vector's order
            needed = np.take_along_axis(place[~train], ranks[:, 0][near[~train]], axis=1)
            reached = [(needed <= m).mean() for m in range(self.parts)]
            self.probes = 1 + next((m for m, r in enumerate(reached) if r >= recall), self.parts - 1)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, the likeliest first."""
        if self.weights is None:
            return np.zeros((len(vectors), 1), np.int64)
        a, b, c, d = self.weights
        return np.argsort(-(np.tanh(vectors / self.scale @ a + b) @ c + d), axis=1)


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(float)


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = 20, recall: float = 0.96) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of about the ``k`` largest inner products per query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where the condition ``queries`` holds are
    searched among all others. Vectors that are null, zero, hold null or non-finite numbers or
    have another length than most take no part; nor do rows without an id. Of rows that share
    an id the smallest vector counts. Ties go to the smaller ``vec_id``. Scores are exact.
    """
    fine = "vec_id IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(v, x -> x <> 0)"
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).filter(fine)
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = common["n"] if common else 1
    rows = rows.filter(F.size("v") == width).groupBy("vec_id").agg(F.min("v").alias("v"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    model = Partitions(matrix(sample["v"], width), k, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = model.ranked(matrix(batch["v"], width)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([*parts], pa.list_(pa.int32()))], ["vec_id", "v", "parts"])

    placed = rows.mapInArrow(place, "vec_id long, v array<double>, parts array<int>")
    base = placed.select("vec_id", "v", F.col("parts")[0].alias("part"))
    asked = placed.filter(queries).select("vec_id", "v", F.explode(F.slice("parts", 1, model.probes)).alias("part"))
    counts = base.select("part", F.lit(0).alias("q")).union(asked.select("part", F.lit(1).alias("q"))).groupBy("part").agg(F.sum(1 - F.col("q")).alias("n"), F.sum("q").alias("q"))
    sizes = {r["part"]: (-(-r["n"] // CHUNK), -(-r["q"] // BLOCK)) for r in counts.collect()}  # one row per part
    by_part = [F.array(*[F.lit(max(1, sizes.get(p, (1, 1))[j])) for p in range(model.parts)]) for j in (0, 1)]
    chunks, blocks = (F.element_at(x, F.col("part") + 1) for x in by_part)
    base = base.select("*", F.pmod(F.xxhash64("vec_id"), chunks).cast("int").alias("chunk"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    asked = asked.select("*", F.pmod(F.xxhash64("vec_id"), blocks).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk"))

    def compare(asked: pa.Table, base: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if asked.num_rows and base.num_rows:
            base = base.sort_by("vec_id")
            ids, v = base["vec_id"].to_numpy(), matrix(base["v"], width)
            query_ids, q = asked["vec_id"].to_numpy(), matrix(asked["v"], width)
            slack = 1e-9 * np.abs(q).max() * np.abs(v).max() * width
            for a in range(0, len(q), 256):
                scores = q[a : a + 256] @ v.T
                most = min(k + 1, len(v))
                least = np.partition(scores, len(v) - most, axis=1)[:, len(v) - most] - slack
                for i, row in enumerate(scores):
                    near = np.flatnonzero(row >= least[i])
                    near = near[ids[near] != query_ids[a + i]]
                    exact = (v[near] * q[a + i]).sum(1)  # the same sum for equal vectors, wherever they stand
                    best = np.argsort(-exact, kind="stable")[:k]
                    out.append((np.full(len(best), query_ids[a + i]), ids[near[best]], exact[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    keys = ["part", "chunk", "block"]
    found = asked.groupBy(*keys).cogroup(base.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
