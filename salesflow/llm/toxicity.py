"""Toxicity scores by a bidirectional gated recurrent network with attention pooling.

The network reads windows of words. A word enters with what labelled texts say about
it as a word and about its character runs, so that inflected and unseen forms of
toxic words count too. Two recurrent passes, one each way, give every word a state;
attention weighs the states, and their mean decides. A document scores as its worst
window. Windows overlap by half, so that no phrase of up to 16 words is cut in all of them.

The network is fitted with numpy on a bounded sample of labelled texts. Scoring runs
over whole texts, many windows at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from math import copysign, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.batches import slices

WINDOW, STRIDE, STATE, GRAM = 32, 16, 8, 4
#: At most so many labelled texts of each class, each under so many characters, fit the network.
SAMPLE_TEXTS, SAMPLE_CHARS = 2000, 30_000
#: Words whose inputs a worker keeps before it starts afresh.
KEPT_WORDS = 500_000

_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_PLAIN).split()


@lru_cache(100_000)
def grams_of(word: bytes) -> list[bytes]:
    marked = b"<" + word + b">"
    return [marked[k : k + GRAM] for k in range(max(1, len(marked) - GRAM + 1))]


class Evidence:
    """Log odds of words and character runs between toxic and other texts."""

    def __init__(self, texts: list[list[bytes]], toxic: np.ndarray, least: int = 3):
        self.words, self.grams = {}, {}
        parts = (lambda ws: ws, lambda ws: {g for w in ws for g in grams_of(w)})
        sizes = toxic.sum() + 1, len(toxic) - toxic.sum() + 1
        for table, cut in zip((self.words, self.grams), parts, strict=True):
            seen = Counter(), Counter()
            for ws, label in zip(texts, toxic, strict=True):
                seen[0 if label else 1].update(cut(set(ws)))
            for x in set(seen[0]) | set(seen[1]):
                a, b = seen[0][x] + 0.5, seen[1][x] + 0.5
                odds = log(a / sizes[0]) - log(b / sizes[1])
                sure = abs(odds) - 2 * sqrt(1 / a + 1 / b)  # what is left after two standard errors
                if sure > 0 and a + b > least:
                    table[x] = copysign(sure, odds) / 4

    def inputs(self, word: bytes) -> tuple[float, ...]:
        grams = [self.grams.get(g, 0.0) for g in grams_of(word)]
        return self.words.get(word, 0.0), sum(grams) / len(grams), max(grams), 1.0


def windows_of(n: int) -> list[int]:
    """Starts of the windows that cover ``n`` words; one for an empty text."""
    return [*range(0, max(1, n - WINDOW + STRIDE), STRIDE)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Weights: per direction inputs to gates, states to gates; attention; output."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        h = STATE
        self.w = {f"{n}{d}": rng.normal(0, 0.4, size).astype(np.float32) for d in "fb" for n, size in (("x", (4, 3 * h)), ("h", (h, 3 * h)))}
        self.w |= {"att": rng.normal(0, 0.4, 2 * h).astype(np.float32), "out": rng.normal(0, 0.4, 2 * h).astype(np.float32), "bias": np.zeros(1, np.float32)}

    def forward(self, projected: dict[str, np.ndarray], rows: np.ndarray, there: np.ndarray, keep: bool = False) -> tuple:
        """Logit of each window; ``rows`` [windows, WINDOW] point into the projected inputs, ``there`` marks words."""
        h, states, steps = STATE, [], {}
        for d, order in (("f", range(WINDOW)), ("b", range(WINDOW - 1, -1, -1))):
            state, out, steps[d] = np.zeros((len(rows), h), np.float32), np.empty((WINDOW, len(rows), h), np.float32), []
            for t in order:
                x, u = projected[d][rows[:, t]], state @ self.w["h" + d]
                gates = sigmoid(x[:, : 2 * h] + u[:, : 2 * h])
                stay, reset = gates[:, :h], gates[:, h:]
                new = np.tanh(x[:, 2 * h :] + reset * u[:, 2 * h :])
                before, state = state, np.where(there[:, t, None], new + stay * (state - new), state)
                out[t] = state
                if keep:
                    steps[d].append((t, before, stay, reset, new, u))
            states.append(out)
        both = np.concatenate(states, axis=2)
        weight = np.where(there.T, np.exp(np.clip(both @ self.w["att"], -30, 30)), np.float32(1e-9))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, both)
        return pooled @ self.w["out"] + self.w["bias"], both, weight, pooled, steps

    def project(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        return {d: inputs @ self.w["x" + d] for d in "fb"}

    def gradients(self, inputs: np.ndarray, rows: np.ndarray, there: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        inputs, rows = inputs[rows.ravel()], np.arange(rows.size).reshape(rows.shape)
        logit, both, weight, pooled, steps = self.forward(self.project(inputs), rows, there, keep=True)
        error = ((sigmoid(logit) - toxic) / len(rows)).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in self.w.items()}
        g["out"], g["bias"][0] = pooled.T @ error, error.sum()
        to_pooled = error[:, None] * self.w["out"]
        to_score = weight * (np.einsum("tnh,nh->tn", both, to_pooled) - (pooled * to_pooled).sum(1))
        g["att"] = np.einsum("tn,tnh->h", to_score, both)
        to_both = weight[:, :, None] * to_pooled + to_score[:, :, None] * self.w["att"]
        h = STATE
        for k, d in enumerate("fb"):
            carried = np.zeros((len(rows), h), np.float32)
            for t, before, stay, reset, new, u in reversed(steps[d]):
                whole = carried + to_both[t, :, k * h : (k + 1) * h]
                mine = np.where(there[:, t, None], whole, 0)
                to_new = mine * (1 - stay) * (1 - new**2)
                to_stay = mine * (before - new) * stay * (1 - stay)
                to_reset = to_new * u[:, 2 * h :] * reset * (1 - reset)
                to_u = np.concatenate([to_stay, to_reset, to_new * reset], axis=1)
                g["h" + d] += before.T @ to_u
                g["x" + d] += inputs[rows[:, t]].T @ np.concatenate([to_stay, to_reset, to_new], axis=1)
                carried = (whole - mine) + mine * stay + to_u @ self.w["h" + d].T
        return g

    def fit(self, inputs: np.ndarray, rows: np.ndarray, there: np.ndarray, toxic: np.ndarray, steps: int = 500, batch: int = 128, rate: float = 0.01, seed: int = 5) -> None:
        """Adam on random batches."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(rows), batch)
            for k, g in self.gradients(inputs, rows[pick], there[pick], toxic[pick]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.w[k] = self.w[k] - np.float32(rate) * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + np.float32(1e-7))


class ToxicityModel:
    """A fitted network with its evidence tables."""

    def __init__(self, texts: list[bytes], toxic: list[int]):
        labels, cut = np.array(toxic, np.int64), [words_of(t) for t in texts]
        # Evidence on a text comes from the other half: its own label must not show in its inputs.
        halves = [Evidence(cut[1 - k :: 2], labels[1 - k :: 2]) for k in (0, 1)]
        inputs, signs, places = [(0.0,) * 4], [0.0], ({}, {})
        rows, there, wanted = [], [], []
        rng = np.random.default_rng(1)
        for k, (words, label) in enumerate(zip(cut, labels, strict=True)):
            place = places[k % 2]
            for w in [w for w in set(words) if w not in place]:
                place[w] = len(inputs)
                inputs.append(halves[k % 2].inputs(w))
                signs.append(sum(inputs[-1][:3]))
            own = [place[w] for w in words]
            starts = windows_of(len(own))
            upto = [0.0, *accumulate(map(signs.__getitem__, own))]
            worst = max(starts, key=lambda s: upto[min(s + WINDOW, len(own))] - upto[min(s, len(own))])
            for s in {worst} if label else {worst, starts[rng.integers(len(starts))]}:
                part = own[s : s + WINDOW]
                rows.append(part + [0] * (WINDOW - len(part)))
                there.append([True] * len(part) + [False] * (WINDOW - len(part)))
                wanted.append(label)
        self.evidence, self.network = Evidence(cut, labels), Network()
        if 0 < labels.sum() < len(labels):
            self.network.fit(np.array(inputs, np.float32), np.array(rows), np.array(there), np.array(wanted, np.float32))
        self.known: dict[bytes, int] = {}

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """The highest chance of any window of each text."""
        if not self.known or len(self.known) > KEPT_WORDS:
            self.known, self.table = {b"": 0}, np.zeros((1, 4), np.float32)
        cut = [words_of(t) for t in texts]
        new = [w for w in set().union(*cut) if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.table = np.concatenate([self.table, np.array([self.evidence.inputs(w) for w in new], np.float32)])
        ids = np.array([self.known[w] for words in cut for w in words] + [0] * WINDOW)
        sizes = np.array([len(words) for words in cut])
        begins = np.cumsum(sizes) - sizes
        counts = np.array([len(windows_of(n)) for n in sizes])
        of = np.repeat(np.arange(len(texts)), counts)
        local = (np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
        place = local[:, None] + np.arange(WINDOW)
        there = place < sizes[of, None]
        used, rows = np.unique(np.where(there, ids[np.minimum(begins[of, None] + place, len(ids) - 1)], 0), return_inverse=True)
        logits = self.network.forward(self.network.project(self.table[used]), rows.reshape(there.shape), there)[0]
        return sigmoid(np.maximum.reduceat(logits.astype(float), np.cumsum(counts) - counts))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded, seeded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null labels don't count, and a document
    with several labels is toxic if one says so). Without both classes, all texts score alike.
    """
    known = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id", F.lit(11)), F.col("doc_id")
    sample = known.filter("toxic = 1").orderBy(*order).limit(SAMPLE_TEXTS).union(known.filter("toxic = 0").orderBy(*order).limit(SAMPLE_TEXTS))
    texts = docs.filter(F.length("text") <= SAMPLE_CHARS).select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = texts.join(F.broadcast(sample), "doc_id").orderBy(*order, "text").toArrow().to_pydict()  # at most 2 * SAMPLE_TEXTS ids
    return ToxicityModel(rows["text"], rows["toxic"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) to documents with ``text``, from whole texts; null counts as empty.

    All other columns and repeated rows stay; an older ``score`` is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "__bytes"):
            scores = shared.value.score(batch["__bytes"].to_pylist())
            kept = batch.drop_columns(["__bytes"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(scores, pa.float64())], [*kept.schema.names, "score"])

    schema = docs.withColumn("score", F.lit(0.0)).schema
    return docs.withColumn("__bytes", F.col("text").cast("binary")).mapInArrow(score, schema)
