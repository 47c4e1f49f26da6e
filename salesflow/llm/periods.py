"""Find passages that say the same few words over and over, and cut them to one round.

A run is a stretch of words in which words ``q`` apart are identical, over at least four
such periods. A suffix automaton of the words read so far has one state per set of phrases
that always end together; its links form a tree. Each state remembers where its phrases
ended last. A new word ends all phrases on one path to the root, so that path gets the new
end. Before that, it falls into segments with one former end each: a segment with phrases
of up to ``l`` words that ended ``d`` words earlier tells that the last ``l + d`` words
have the period ``d``. If ``l >= d``, they hold a square, and the last square with the same
start and period ends the run. A link-cut tree keeps the segments, so that reading a word
takes logarithmic time on average.

Most texts hold no run at all. A stretch that holds one repeats its five-word phrases at
short distance all along, which sorted hashes show for many texts at once. Only such
stretches are read word by word; none that holds a run is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.batches import mix, slices, span_hashes

#: Fewest periods and words of a run.
PERIODS, LEAST = 4, 6
#: Words of the phrases whose repeats mark a stretch; any run repeats at least one of them.
PHRASE = 5


def periodic_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``words``, in this order."""
    # States from 1, the root, on: longest phrase, link, and next states by word.
    size, link, after = [0, 0], [0, 0], [{}, {}]
    # The segments of the link tree as splay trees: parent (or the state above the segment), the
    # shallower and the deeper side. A splay tree's root holds the segment's last end.
    up, above, below, ended = [0, 0], [0, 0], [0, 0], [0, 0]

    def rotate(x: int) -> None:
        p = up[x]
        g = up[p]
        if above[g] == p:
            above[g] = x
        elif below[g] == p:
            below[g] = x
        if above[p] == x:
            above[p] = c = below[x]
            below[x] = p
        else:
            below[p] = c = above[x]
            above[x] = p
        if c:
            up[c] = p
        up[p], up[x] = x, g
        ended[x] = ended[p]

    def splay(x: int) -> None:
        while (p := up[x]) and (above[p] == x or below[p] == x):
            if (g := up[p]) and (above[g] == p or below[g] == p):
                rotate(p if (above[g] == p) == (above[p] == x) else x)
            rotate(x)

    def state(longest: int, to: int, steps: dict) -> int:
        for column, value in ((size, longest), (link, to), (after, steps), (up, to), (above, 0), (below, 0), (ended, 0)):
            column.append(value)
        return len(size) - 1

    ends: dict[tuple[int, int], int] = {}
    tail = 1
    for end, word in enumerate(words, 1):
        new, p = state(end, 1, {}), tail
        while p and word not in after[p]:
            after[p][word] = new
            p = link[p]
        if p:
            q = after[p][word]
            if size[q] > size[p] + 1:
                # Phrases up to this length now end at more places than the longer ones: they get a state of their own.
                part = state(size[p] + 1, link[q], dict(after[q]))
                splay(q)
                above[part], up[part] = above[q], q
                if above[part]:
                    up[above[part]] = part
                above[q] = link[q] = part
                while p and after[p].get(word) == q:
                    after[p][word] = part
                    p = link[p]
                q = part
            link[new] = up[new] = q
        tail = new
        x, joined = new, 0
        while x:
            splay(x)
            before = ended[x]
            distance, length = end - before, size[x]
            if before and length >= (PERIODS - 1) * distance and length + distance >= LEAST:
                ends[end - distance - length, distance] = end
            if below[x]:
                ended[below[x]] = before
            below[x], joined, x = joined, x, up[x]
        ended[joined] = end
    return sorted((start, end - start, period) for (start, period), end in ends.items())


def periodic_stretches(texts: list[list[bytes]]) -> list[list[tuple[int, int]]]:
    """Per text, word ranges that hold all its runs; mostly none."""
    sizes = np.array([len(words) for words in texts], np.int64)
    firsts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b" ".join([w for words in texts for w in words]) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    owner = np.repeat(np.arange(len(texts)), sizes)
    at = np.flatnonzero(np.arange(sizes.sum()) + PHRASE <= (firsts + sizes)[owner])
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    if not len(at):
        return found
    phrases = span_hashes(data, starts[at], ends[at + PHRASE - 1]) ^ mix(owner[at].astype(np.uint64))
    order = np.argsort(phrases, kind="stable")
    again = np.flatnonzero(phrases[order[1:]] == phrases[order[:-1]])
    at, back = at[order[again + 1]], at[order[again + 1]] - at[order[again]]
    order = np.argsort(at)
    at, back = at[order], back[order]
    # A run of period q has 3q - 4 such phrases in a row at least, each repeated q words on or sooner.
    while len(at):
        heads = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        lengths = np.diff(heads, append=len(at))
        most = (lengths + PHRASE - 1) // (PERIODS - 1)
        near = back <= np.repeat(most, lengths)
        if near.all():
            break
        at, back = at[near], back[near]
    if len(at):
        for a, n, period in zip(at[heads].tolist(), lengths.tolist(), most.tolist(), strict=True):
            text = int(owner[a])
            first = int(firsts[text])
            low, high = max(a - first - period, 0), a - first + n + PHRASE - 1
            while found[text] and found[text][-1][1] >= low:
                low = min(low, found[text].pop()[0])
            found[text].append((low, high))
    return found


def find_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs``, an array of (start, length, period), and ``collapsed``, instead of ``text``.

    Words are what stands between ASCII white space, numbered from 0. ``period`` is the
    smallest one, and no run can be extended. ``collapsed`` has the text's words joined by
    spaces, where each run keeps its first period alone. Null and blank texts have no words,
    so no runs and an empty ``collapsed``. Repeated rows and other columns stay; input columns
    named ``runs`` or ``collapsed`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "runs", "collapsed")]
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [(t or b"").split() for t in batch["text"].to_pylist()]
            runs, collapsed = [], []
            for words, stretches in zip(texts, periodic_stretches(texts), strict=True):
                own = [(low + start, *rest) for low, high in stretches for start, *rest in periodic_runs(words[low:high])]
                if own:
                    stays = np.ones(len(words), bool)
                    for start, length, period in own:
                        stays[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(stays)]
                runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in own])
                collapsed.append(b" ".join(words))
            added = [pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, *added], [*kept, "runs", "collapsed"])

    empty = F.array().cast("array<struct<start: long, length: long, period: long>>")
    schema = docs.select(*kept, empty.alias("runs"), F.lit("").alias("collapsed")).schema
    return docs.select(*kept, F.col("text").cast("binary").alias("text")).mapInArrow(read, schema)
