"""Repair the order of turns in damaged conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a user's
and an assistant's turn. Edits keep, rename or delete a turn, or insert an empty one. They
span a lattice: a node says how many turns are read and whose turn came last, an edge is an
edit. Two searches by rising cost, one from the start and one from the end, meet in
the middle. All crossings of the least cost are finished, and the least edit string wins.

Turns are put in order by a range sort, so a long conversation is spread over tasks. It is solved in
blocks, for each state at both ends of a block, and the blocks' solutions are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.words import GAP_CHARACTERS, GAPS
from salesflow.session import shared_root

BLOCK_TURNS = 1024
DELETE, RENAME, INSERT = 3, 2, 2
#: Whose turn came last: nobody's, the system's, the user's, the assistant's; and who may follow.
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
SOUND_ENDS = (0, 3)
NAMES = {2: "user", 3: "assistant"}
#: A turn's code has its role's initial (s, u, a or another) in steps of four, and its fault.
INITIALS, FAULTS = "sua", ("none", "truncated", "blank", "duplicate")


def row_edits(code: str) -> list[tuple[str, int, int, int]]:
    """Edits of a turn: (initial, cost, state before, state after)."""
    who, fault = divmod(ord(code) - ord("a"), 4)
    edits = [("D", DELETE, state, state) for state in FOLLOWS]
    if fault < 2:
        for state, later in FOLLOWS.items():
            edits += [("K", fault, state, to) for to in later if to == who + 1]
            edits += [("R", RENAME + fault, state, to) for to in later if to in NAMES]
    return edits


INSERTS = [("I", INSERT, state, to) for state, later in FOLLOWS.items() for to in later if to in NAMES]
#: Per code, direction and state: the edits that lead on from there.
EDITS = {
    code: [{state: [(e, cost, (b, a)[side]) for e, cost, a, b in edits if (a, b)[side] == state] for state in FOLLOWS} for side in (0, 1)]
    for code, edits in [("", INSERTS), *((chr(ord("a") + k), row_edits(chr(ord("a") + k))) for k in range(16))]
}


@lru_cache(maxsize=1 << 16)
def cheapest_edits(codes: str, enter: int, leave: int) -> tuple[int, str] | None:
    """Least cost, and the ASCII-least edits of that cost, that lead over ``codes`` from one state to the other."""
    n = len(codes)

    def onward(i: int, state: int, side: int) -> Iterator[tuple[str, int, tuple[int, int]]]:
        if i < n if side == 0 else i > 0:
            j = i - 1 if side else i + 1
            for edit, cost, to in EDITS[codes[min(i, j)]][side][state]:
                yield edit, cost, (j, to)
        for edit, cost, to in EDITS[""][side][state]:
            yield edit, cost, (i, to)

    labels = ({(0, enter): (0, "")}, {(n, leave): (0, "")})
    # Among equal costs, nodes nearer to a search's origin come first, so an edit string is final when its node is.
    heaps = ([(0, 0, enter)], [(0, 0, leave)])
    done: tuple[set, set] = (set(), set())
    least = inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, far, state = heappop(heaps[side])
        node = (n - far if side else far, state)
        if node in done[side]:
            continue
        done[side].add(node)
        edits = labels[side][node][1]
        for edit, more, to in onward(*node, side):
            label = (cost + more, edit + edits if side else edits + edit)
            before = labels[side].get(to, (inf, ""))
            if label < before:
                labels[side][to] = label
                if label[0] < before[0]:
                    heappush(heaps[side], (label[0], n - to[0] if side else to[0], to[1]))
            if to in done[1 - side]:
                least = min(least, label[0] + labels[1 - side][to][0])
    crossings = [
        (labels[0][node][0] + cost + labels[1][to][0], labels[0][node][1] + edit + labels[1][to][1])
        for node in done[0]
        for edit, cost, to in onward(*node, 0)
        if to in done[1] and labels[0][node][0] + cost + labels[1][to][0] == least
    ]
    return min(crossings, default=None)


def solve_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cheapest edits of each block between each pair of states; a whole conversation starts and ends in sound ones."""
    for batch in batches:
        paths = []
        for codes, whole in zip(batch["codes"].to_pylist(), batch["whole"].to_pylist(), strict=True):
            pairs = [(0, b) for b in SOUND_ENDS] if whole else [(a, b) for a in FOLLOWS for b in FOLLOWS]
            paths.append([{"enter": a, "leave": b, "cost": x[0], "edits": x[1]} for a, b in pairs if (x := cheapest_edits(codes, a, b))])
        kind = pa.list_(pa.struct([("enter", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["block"], batch["codes"], pa.array(paths, kind)], ["conv_id", "block", "codes", "paths"])


def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for blocks in batch["blocks"].to_pylist():
            ways = {0: (0, "")}
            for block in blocks:
                steps = [(p["leave"], (ways[p["enter"]][0] + p["cost"], ways[p["enter"]][1] + p["edits"])) for p in block["paths"] if p["enter"] in ways]
                ways = {to: min(way for other, way in steps if other == to) for to in {to for to, _ in steps}}
            codes = [divmod(ord(c) - ord("a"), 4) for block in blocks for c in block["codes"]]
            faults = [fault for _, fault in codes]
            illegal = sum(b[0] == 3 or b[0] + 1 not in FOLLOWS.get(a[0] + 1, ()) for a, b in zip(codes, codes[1:], strict=False))
            rows.append((faults.count(2), faults.count(3), faults.count(1), illegal, *min(ways[end] for end in SOUND_ENDS if end in ways)))
        arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 5 + [pa.string()], strict=True)] if rows else []
        if rows:
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *arrays], ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def in_words(turns: DataFrame) -> DataFrame:
    """Needed columns alone; a missing role or text is one space."""
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))


def find_edits(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): its faults and cheapest repair.

    Columns: ``conv_id``; ``gaps``, the turn numbers missing between the least and the greatest;
    ``blank``, ``duplicate`` and ``truncated`` turns, each counted under its first fault;
    ``illegal``, neighbours that may not follow each other; ``cost`` and ``audit``, the initials of the
    edits. Turns stand in order of number (null first), role and text. An empty table gives no rows.
    """
    shared_root(turns.sparkSession)
    bare = F.rtrim("text", F.lit(GAP_CHARACTERS))
    fault = F.when(~F.col("text").rlike(f"[^{GAPS}]"), 2).when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), 1).otherwise(0)
    who = F.when(F.col("role") == "", 3).otherwise(F.pmod(F.instr(F.lit(INITIALS), F.left("role", F.lit(1))) - 1, F.lit(4)))
    ordered = in_words(turns).repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    placed = ordered.select("conv_id", "turn", F.monotonically_increasing_id().alias("at"), who.alias("who"), fault.alias("fault"), F.xxhash64("role", "text").alias("said")).checkpoint()

    first = placed.groupBy("conv_id", "said").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    code = 4 * F.col("who") + F.when((F.col("fault") != 2) & F.col("new").isNull(), 3).otherwise(F.col("fault"))
    coded = placed.join(first, "at", "left").select("conv_id", "at", F.char(code + ord("a")).alias("code"))
    blocks = coded.groupBy("conv_id", F.floor(F.col("at") / BLOCK_TURNS).alias("block")).agg(F.sort_array(F.collect_list(F.struct("at", "code"))).alias("codes"))
    blocks = blocks.select("conv_id", "block", F.array_join("codes.code", "").alias("codes"))

    spans = placed.groupBy("conv_id", "turn").agg(F.count(F.lit(1)).alias("rows")).groupBy("conv_id").agg(
        F.sum("rows").alias("rows"), F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    one = F.col("rows") == F.length("codes")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    path = "array<struct<enter: int, leave: int, cost: long, edits: string>>"
    solved = blocks.join(spans, "conv_id").select("conv_id", "block", "codes", one.alias("whole")).mapInArrow(solve_block, f"conv_id {id_type}, block long, codes string, paths {path}")
    gathered = solved.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "codes", "paths"))).alias("blocks"))
    repairs = gathered.mapInArrow(join_blocks, f"conv_id {id_type}, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    return repairs.join(spans.select("conv_id", "gaps"), "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def apply_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` (from 0), ``role`` and ``text``, by ``audit`` of :func:`find_edits`.

    Each conversation stands in order in one partition, through which it flows without being gathered.
    """
    rows = in_words(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = edits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    flow = heads.unionByName(rows.withColumn("turn", F.col("turn").cast("long"))).repartition("conv_id")
    flow = flow.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        conversation, audit, at, state, place = None, "", 0, 0, 0

        def turn(role: str, text: str) -> None:
            nonlocal state, place
            out.append((conversation, place, role, text))
            state, place = INITIALS.index(role[0]) + 1, place + 1

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                turn(NAMES[max(FOLLOWS[state])], "")
                at += 1

        def taken() -> pa.RecordBatch:
            columns = zip(*out, strict=True) if out else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.string(), pa.string()), strict=True)], ["conv_id", "place", "role", "text"])

        for batch in batches:
            kind = batch["conv_id"].type
            for key, role, text, edits in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "audit")), strict=True):
                if edits is not None:
                    insert()
                    conversation, audit, at, state, place = key, edits, 0, 0, 0
                    continue
                insert()
                edit, at = audit[at], at + 1
                if edit != "D":
                    turn(role if edit == "K" else NAMES[max(FOLLOWS[state])], text)
            yield taken()
            out.clear()
        insert()
        if out:
            yield taken()

    return flow.mapInArrow(repair, f"conv_id {id_type}, place long, role string, text string")


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines, read in the order of :func:`apply_edits`."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, digest, kind = None, None, None

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x[0] for x in ready], kind), pa.array([x[1] for x in ready])], ["conv_id", "sha256"])

        for batch in batches:
            kind, ready = batch["conv_id"].type, []
            for key, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text")), strict=True):
                if place == 0:
                    if digest:
                        ready.append((open_id, digest.hexdigest()))
                    open_id, digest = key, sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if ready:
                yield closed()
        if digest:
            ready = [(open_id, digest.hexdigest())]
            yield closed()

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(read, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
