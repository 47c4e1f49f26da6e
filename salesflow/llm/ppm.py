"""Score texts by prediction by partial matching (PPM) with a byte-context trie.

The trie holds how often each byte follows the up to five bytes before it, over all
training texts. A byte seen in the longest context gets its share there. Else
the model escapes to the next shorter context, where bytes already seen in the longer
one are excluded. The escape chance follows the number of different bytes seen
(method C).

The trie is a table of byte runs that grows with the corpus and stays in Spark. A byte's
chance depends on the run that it ends, so each different run is looked up once.
Runs and words that make up more than one in ``SHARE`` of the training data are sent to
the tasks; there are at most ``SHARE`` of either at every corpus size. The rest is joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.batches import slices, span_hashes
from salesflow.llm.links import written
from salesflow.session import shared_root

#: Bytes of context at most.
ORDER = 5
#: Entries with less than this part of the training data are joined instead of sent to the tasks.
SHARE = 1 << 22
#: Distinct keys that a counting task holds before it hands them on.
HELD = 3_000_000
END = 10


FREE = np.uint64(2**64 - 1)


class Lookup:
    """A read-only hash table from 64-bit keys to float32 values, for whole arrays at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(3 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, FREE), np.zeros(1 << bits, np.float32)
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = self.keys[slots] == FREE
            self.keys[slots[free]] = keys[left[free]]  # of several for one slot, the last stays
            won = self.keys[slots] == keys[left]
            self.values[slots[won]] = values[left[won]]
            slots, left = (slots[~won] + 1) & self.mask, left[~won]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is there, and its value (0 if not)."""
        slots = self._slots(keys)
        at = self.keys[slots]
        found = at == keys
        values = np.where(found, self.values[slots], np.float32(0))
        left = np.flatnonzero(~found & (at != FREE))
        slots = slots[left]
        while len(left):
            slots = (slots + 1) & self.mask
            at = self.keys[slots]
            hit = at == keys[left]
            found[left[hit]], values[left[hit]] = True, self.values[slots[hit]]
            more = ~hit & (at != FREE)
            left, slots = left[more], slots[more]
        return found, values


def low_bytes(run: Column, n: int) -> Column:
    """The last ``n`` bytes of a run."""
    return run.bitwiseAND(F.lit((1 << 8 * n) - 1))


class ContextTrie:
    """Byte chances (log10) by context, from a table of the training texts' runs of ``ORDER + 1`` bytes (``key``, ``n``)."""

    def __init__(self, counts: DataFrame):
        #: By order: runs of that many bytes and one more with their last byte's chance, and contexts with their escape's.
        self.symbols: list[DataFrame] = []
        self.escapes: list[DataFrame] = []
        levels = [counts.select(F.col("key").alias("run"), "n")]
        for k in range(ORDER, 0, -1):
            levels.append(written(levels[-1].groupBy(low_bytes(F.col("run"), k).alias("run")).agg(F.sum("n").alias("n"))))
        for k, runs in enumerate(reversed(levels)):
            context = F.shiftright("run", 8)
            of = Window.partitionBy("context")  # a context has 256 rows at most
            share = F.col("n") / (F.sum("n").over(of) + F.count(F.lit(1)).over(of))
            symbols = written(runs.withColumn("context", context).select("run", "context", "n", share.alias("share")))
            # Bytes seen in a context are seen in the shorter one too.
            if k:
                shorter = self.symbols[-1].select(F.col("run").alias("end"), F.col("share").alias("before"))
                seen = symbols.join(shorter, low_bytes(F.col("run"), k) == F.col("end"))
            else:
                seen = symbols.withColumn("before", F.lit(1 / 256))
            left = F.greatest(1 - F.sum("before"), F.lit(1e-9))
            escape = F.log10(F.count(F.lit(1)) / (F.sum("n") + F.count(F.lit(1))) / left)
            self.symbols.append(symbols)
            self.escapes.append(seen.groupBy("context").agg(escape.alias("escape")))

    def logs(self, runs: DataFrame, order: int = ORDER) -> DataFrame:
        """Add ``chance``, the log10 chance of the last byte after those before it, to distinct ``run``s of ``order + 1`` bytes."""
        known = self.symbols[order].select("run", F.log10("share").alias("chance"))
        found = written(runs.join(known, "run", "left"))
        unseen = found.filter("chance IS NULL").select("run")
        if unseen.isEmpty():
            return found
        if order:
            ends = self.logs(unseen.select(low_bytes(F.col("run"), order).alias("run")).distinct(), order - 1).withColumnRenamed("run", "end")
            unseen = unseen.join(ends, low_bytes(F.col("run"), order) == F.col("end"))
        else:
            unseen = unseen.withColumn("chance", F.lit(-math.log10(256)))
        unseen = unseen.withColumn("context", F.shiftright("run", 8)).join(self.escapes[order], "context", "left")
        return found.filter("chance IS NOT NULL").union(unseen.select("run", F.col("chance") + F.coalesce("escape", F.lit(0.0))))


def normal(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as one byte array: lower-cased words, a space between, a line feed after each text; where each text ends."""
    parts = [b" ".join((t or b"").lower().split()) + b"\n" for t in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts])


def runs_of(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each byte, itself and the ``ORDER`` bytes before it in one integer; texts start after line feeds."""
    wide, out = data.astype(np.uint64), np.zeros(len(data), np.uint64)
    for back in range(ORDER, -1, -1):
        out <<= np.uint64(8)
        out[back:] |= wide[: len(data) - back]
    for start in (0, *ends[:-1]):  # what a text's first bytes would see of the text before
        for k in range(min(ORDER, len(data) - start)):
            low = np.uint64((1 << 8 * (k + 1)) - 1)
            out[start + k] = (out[start + k] & low) | (np.uint64(0x0A0A0A0A0A0A) & ~low)
    return out


def counted(runs: np.ndarray, places: np.ndarray, ends: np.ndarray) -> tuple[pa.ListArray, pa.ListArray]:
    """For each text, the different runs at ``places`` in it, and how often each stands there."""
    text, run = np.searchsorted(ends, places, "right"), runs[places]
    order = np.lexsort((run, text))
    text, run = text[order], run[order]
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (run[1:] != run[:-1])])[: len(run)])
    upto = pa.array(np.searchsorted(text[first], np.arange(len(ends) + 1)), pa.int32())
    times = np.diff(np.concatenate([first, [len(run)]]))
    return pa.ListArray.from_arrays(upto, pa.array(run[first].view(np.int64))), pa.ListArray.from_arrays(upto, pa.array(times, pa.int64()))


def token_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte's place of each token: words and ends of texts."""
    breaks = np.flatnonzero((data == 32) | (data == END))
    starts = np.concatenate([[0], breaks[:-1] + 1])
    words = breaks > starts
    stops = breaks[data[breaks] == END]
    starts = np.concatenate([starts[words], stops])
    hashes = span_hashes(data, starts, np.concatenate([breaks[words], stops + 1]))
    order = np.argsort(starts, kind="stable")
    return hashes[order], starts[order]


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of tokens (``kind`` 0) and byte runs (1) over the texts of a task."""
    held: list[list[pa.Table]] = [[], []]

    def summed(kind: int) -> pa.Table:
        return pa.concat_tables(held[kind]).group_by("key").aggregate([("n", "sum")]).rename_columns(["key", "n"])

    def handed(kind: int) -> Iterator[pa.RecordBatch]:
        for batch in summed(kind).to_batches(max_chunksize=100_000):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(batch.num_rows, kind, np.int32)), batch["key"], batch["n"]], ["kind", "key", "n"])
        held[kind] = []

    for batch in slices(batches, "text", 4 << 20):
        data, ends = normal(batch["text"].to_pylist())
        for kind, keys in enumerate((token_hashes(data)[0], runs_of(data, ends))):
            found = pc.value_counts(pa.array(keys.view(np.int64)))
            held[kind].append(pa.table({"key": found.field("values"), "n": found.field("counts")}))
            if len(held[kind]) >= 8:
                held[kind] = [summed(kind)]
                if held[kind][0].num_rows > HELD:
                    yield from handed(kind)
    for kind in (0, 1):
        if held[kind]:
            yield from handed(kind)


def score_texts(docs: DataFrame, held_out: str = "held_out", smoothing: float = 0.1, keep_text: bool = False, share: int = SHARE) -> DataFrame:
    """Score documents with ``text`` by models of those where the boolean column ``held_out`` isn't true.

    Adds ``n_tokens`` (lower-cased words and one end), ``n_known`` (those that training
    has), ``train_tokens``, ``base_score`` (log10 chance by single-token counts with
    additive smoothing) and ``score`` (log10 chance by the context trie). A null text
    counts as empty: one end. Without training texts, all bytes are equally likely.
    Other columns and repeated rows stay, the text only with ``keep_text``; columns named
    like new ones are replaced. ``share`` sets how much is joined instead of sent to the tasks, not the results.
    """
    shared_root(docs.sparkSession)
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = docs.drop(*new)
    train = docs.filter(~F.coalesce(held_out, F.lit(False))).select(F.col("text").cast("binary").alias("text"))
    counts = train.mapInArrow(count_batches, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))
    counts = written(counts)
    tokens = counts.filter("kind = 0").select("key", "n")
    n_train, n_distinct = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    denominator = n_train + smoothing * (n_distinct + 1)

    trie = ContextTrie(counts.filter("kind = 1").select("key", "n"))
    n_bytes = counts.filter("kind = 1").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = trie.symbols[ORDER].filter(F.col("n") >= n_bytes / share).select("run", F.log10("share").alias("chance")).toArrow()
    common = common["run"].to_numpy().view(np.uint64), common["chance"].to_numpy()
    frequent = tokens.filter(F.col("n") >= n_train / share).toArrow()
    frequent = frequent["key"].to_numpy().view(np.uint64), np.log10((frequent["n"].to_numpy() + smoothing) / denominator)
    model = docs.sparkSession.sparkContext.broadcast((common, frequent))

    kept = [c for c in docs.columns if keep_text or c != "text"]
    columns = "n_tokens long, n_known long, base_score double, score double, __words array<long>, __runs array<long>, __times array<long>"
    schema = docs.select(*kept, *[F.lit(None).cast(c.split(" ")[1]).alias(c.split(" ")[0]) for c in columns.split(", ")]).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, known = Lookup(*model.value[0]), Lookup(*model.value[1])
        for batch in slices(batches, "__bytes"):
            data, ends = normal(batch["__bytes"].to_pylist())
            hashes, places = token_hashes(data)
            found, value = known.find(hashes)
            first = np.concatenate([[0], np.searchsorted(places, ends)])
            starts = np.concatenate([[0], ends[:-1]])
            runs = runs_of(data, ends)
            met, chance = near.find(runs)
            rare_upto = np.concatenate([[0], np.cumsum(~found)])[first]
            values = [
                np.diff(first),
                np.add.reduceat(found.astype(np.int64), first[:-1]),
                np.add.reduceat(value.astype(float), first[:-1]),
                np.add.reduceat(chance.astype(float), starts),
            ]
            rare = pa.ListArray.from_arrays(pa.array(rare_upto, pa.int32()), pa.array(hashes[~found].view(np.int64)))
            whole = batch.drop_columns(["__bytes"])
            yield pa.RecordBatch.from_arrays([*whole.columns, *map(pa.array, values), rare, *counted(runs, np.flatnonzero(~met), ends)], [f.name for f in schema])

    scored = docs.select(*kept, F.col("text").cast("binary").alias("__bytes")).mapInArrow(score, schema)
    scored = written(scored.withColumn("__row", F.monotonically_increasing_id()))
    chance = F.log10((F.coalesce("n", F.lit(0)) + smoothing) / denominator)
    words = scored.select(F.col("__row").alias("__of"), F.explode("__words").alias("key")).join(tokens, "key", "left")
    words = words.groupBy("__of").agg(F.count("n").alias("__known"), F.sum(chance).alias("__base"))
    runs = scored.select(F.col("__row").alias("__in"), F.col("__runs").alias("run"), F.col("__times").alias("times"))
    runs = runs.select("__in", F.explode(F.arrays_zip("run", "times")).alias("x")).select("__in", "x.*")
    runs = runs.join(trie.logs(runs.select("run").distinct()), "run").groupBy("__in").agg(F.sum(F.col("times") * F.col("chance")).alias("__score"))
    return scored.join(words, F.col("__row") == F.col("__of"), "left").join(runs, F.col("__row") == F.col("__in"), "left").select(
        *kept,
        "n_tokens",
        (F.col("n_known") + F.coalesce("__known", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("__base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("__score", F.lit(0.0))).alias("score"),
    )
