"""Find license notices in documents by an exact set-similarity join with notice templates.

A run of words matches a template when it holds at least the share ``threshold`` of the
template's distinct words and is about as long: with w words in the template, at most
``w / threshold``. Line breaks don't matter. The join finds every such run:

* Template words are ordered by their frequency over all documents, rarest first.
* Prefix filter: a match must hold one of the ``n - needed + 1`` rarest words of a
  template of n distinct words, so only the words around these leave the scan.
* Count filter: a neighbourhood with fewer template words than needed can't match.

Candidates are then verified on every run around the rare word.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.words import bound
from salesflow.session import shared_root

#: What separates words: all ASCII but digits and letters (texts are lower-cased before).
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label and text of the notices that the join looks for.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("lgpl", "Licensed under the GNU Lesser General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "Dedicated to the public domain under CC0 1.0 Universal"),
]


def lowered(text: Column) -> Column:
    """Lower case for A-Z only."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(lower: Column) -> Column:
    """Words of a lower-cased text, in order."""
    return F.filter(F.split(lower, f"[{SEPARATORS}]+"), lambda w: w != "")


def phrase_starts(words: Column, phrase: str) -> Column:
    parts = phrase.split()

    def starts(w: Column) -> Column:
        def here(i: Column) -> Column:
            return F.coalesce(*[F.when(F.get(w, i + k) != part, False) for k, part in enumerate(parts) if k], F.get(w, i + len(parts) - 1).isNotNull())

        return F.filter(F.transform(w, lambda x, i: F.when((x == parts[0]) & here(i), i)), lambda i: i.isNotNull())

    return bound(words, starts)


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.9) -> DataFrame:
    """Add license findings to documents with ``text``; all other columns and repeated rows stay.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: count, smallest and largest
    start (in words from 0, else null) of the places of ``PHRASES``; ``base_labels`` of these
    phrases; ``labels`` with those of matching templates too (distinct, sorted, joined by
    commas, empty if none); ``score``: the best share of a template found in one run, 1
    for a phrase, 0 without any. A null text counts as empty.
    """
    shared_root(docs.sparkSession)
    new = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kept = [c for c in docs.columns if c not in new]
    read_templates = [(label, re.findall(f"[^{SEPARATORS}]+", text.lower())) for label, text in templates]
    sets = [(label, sorted(set(words))) for label, words in read_templates]
    widths = [math.floor(len(words) / threshold + 1e-9) for _, words in read_templates]
    reach = max(widths) - 1
    vocabulary = sorted({w for _, words in sets for w in words})

    # One count per template word comes back from all documents.
    read = docs.select(words_of(lowered(F.col("text"))).alias("w"))
    counts = read.select(F.explode(F.array_intersect("w", F.array(*map(F.lit, vocabulary)))).alias("word")).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in counts.collect()}
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    ranked = [(label, sorted(map(order.index, words)), math.ceil(threshold * len(words) - 1e-9)) for label, words in sets]
    prefixes = sorted({r for _, ranks, needed in ranked for r in ranks[: len(ranks) - needed + 1]})
    fewest = min(needed for _, _, needed in ranked)
    rare = F.array(*[F.lit(order[r]) for r in prefixes])
    ordered = F.array(*map(F.lit, order))

    def blocks(words: Column) -> Column:
        """Ranks of the words around each rare one (-1 for other words), and its own place among them."""

        def around(w: Column) -> Column:
            places = F.filter(F.transform(w, lambda x, i: F.when(F.array_contains(rare, x), i)), lambda i: i.isNotNull())
            near = F.transform(places, lambda i: F.struct(F.least(i, F.lit(reach)).alias("place"), F.slice(w, F.greatest(i - reach, F.lit(0)) + 1, F.least(i, F.lit(reach)) + reach + 1).alias("near")))
            near = F.filter(near, lambda b: F.size(F.array_intersect(b["near"], ordered)) >= fewest)
            return F.transform(near, lambda b: F.struct(b["place"].alias("place"), F.transform(b["near"], lambda x: F.array_position(ordered, x).cast("int") - 1).alias("ranks")))

        return bound(words, around)

    starts = [phrase_starts(F.col("__words"), phrase) for phrase in PHRASES]
    spaced = F.concat_ws(" ", F.lit(""), "__words", F.lit(""))
    some = spaced.rlike(" (" + "|".join(PHRASES) + ") ")
    found = [F.when(F.size(s) > 0, F.lit(label)) for s, label in zip([F.col(f"__at{k}") for k in range(len(starts))], PHRASES.values(), strict=True)]
    none = F.array().cast("array<int>")
    every = F.concat(*[F.col(f"__at{k}") for k in range(len(starts))])
    scanned = (
        docs.select(*kept, lowered(F.col("text")).alias("__lower"))
        .select(*kept, "__lower", words_of(F.col("__lower")).alias("__words"))
        .select(
            *kept,
            F.size("__words").cast("long").alias("n_words"),
            F.when(some, F.array(*starts)).otherwise(F.array(*[none] * len(starts))).alias("__at"),
            F.when(F.arrays_overlap("__words", rare), blocks(F.col("__words"))).alias("__blocks"),
        )
        .select(*kept, "n_words", *[F.col("__at")[k].alias(f"__at{k}") for k in range(len(starts))], "__blocks")
        .select(
            *kept,
            "n_words",
            F.size(every).cast("long").alias("n_base"),
            F.array_min(every).cast("long").alias("first_word"),
            F.array_max(every).cast("long").alias("last_word"),
            F.array_compact(F.array(*found)).alias("__base"),
            "__blocks",
            F.monotonically_increasing_id().alias("__row"),
        )
        .checkpoint()
    )

    spark = docs.sparkSession
    index = spark.createDataFrame([(r, label, ranks, needed, width) for (label, ranks, needed), width in zip(ranked, widths, strict=True) for r in ranks[: len(ranks) - needed + 1]], "rank int, label string, template array<int>, needed int, width int")
    candidates = scanned.select("__row", F.explode("__blocks").alias("block")).select("__row", "block.*", F.get("block.ranks", F.col("block.place")).alias("rank")).join(index, "rank")

    def held(before: Column) -> Column:
        """Template words in the run that starts ``before`` words ahead of the rare one."""
        start = F.col("place") - before
        return F.size(F.array_intersect(F.slice("ranks", F.greatest(start, F.lit(0)) + 1, F.col("width") + F.least(start, F.lit(0))), "template"))

    candidates = candidates.withColumn("common", F.array_max(F.transform(F.sequence(F.lit(0), F.col("width") - 1), held)))
    matches = candidates.filter("common >= needed").groupBy(F.col("__row").alias("__match")).agg(F.collect_set("label").alias("__more"), F.max(F.col("common") / F.size("template")).alias("__share"))
    joined = scanned.join(matches, F.col("__row") == F.col("__match"), "left")
    all_labels = F.array_union("__base", F.coalesce("__more", F.array().cast("array<string>")))
    return joined.select(
        *kept,
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.concat_ws(",", F.sort_array(F.array_distinct("__base"))).alias("base_labels"),
        F.concat_ws(",", F.sort_array(all_labels)).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("__share", F.lit(0.0))).alias("score"),
    )
