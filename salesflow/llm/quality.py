"""Quality rules whose cutoffs keep the false rejection of good documents in check.

Each rule is a ratio that is high in junk. Labelled documents show how many good
ones a cutoff would reject. A cutoff is used only if an exact binomial test says
that it rejects at most the allowed share of good documents of its stratum. Cutoffs
are tested from the mildest on, and the first failure ends the row of tests, so
these need no correction among themselves; rules and strata share the error level
evenly (Bonferroni). Rules share the allowed rejection evenly too, so a stratum keeps
its limit over all rules together.

Everything is DataFrame functions: texts are read once, only numbers are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.words import GAP_CHARACTERS, bound, word_array
from salesflow.session import shared_root

SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Rule scores from the measures of a document; null (an empty text) never exceeds a cutoff.
RULES = {
    "symbol_share": "n_symbols / nullif(word_chars, 0)",
    "dup_line_share": "n_dup_lines / nullif(n_lines, 0)",
    "repeat_share": "n_repeat_words / nullif(n_words, 0)",
}
#: Cutoffs on trial for each rule, from the mildest to the strictest.
CUTOFFS = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.04, 0.03, 0.02]


def characters_in(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def repeated_words(words: Column) -> Column:
    """How many words stand in windows of eight that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

        def twice(s: Column) -> Column:
            same = lambda e, i: (F.get(s, i - 1)["x"] == e["x"]) | (F.get(s, i + 1)["x"] == e["x"])
            return F.filter(s, lambda e, i: F.coalesce(same(e, i), F.lit(False)))

        starts = F.sort_array(F.transform(bound(placed, twice), lambda e: e["i"]))
        nothing = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(starts, nothing, lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")))["n"]

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(windows))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, bound(bound(hashes, windows), count)).otherwise(0).cast("long")


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and the measures that rules use, from whole texts (null counts as empty)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(GAP_CHARACTERS)) != "")
    return (
        docs.select(*keep, text.alias("__text"), word_array(text).alias("__words"), lines.alias("__lines"))
        .select(
            *keep,
            F.size("__words").cast("long").alias("n_words"),
            (F.length("__text") - characters_in(F.col("__text"), GAP_CHARACTERS)).cast("long").alias("word_chars"),
            characters_in(F.col("__text"), SYMBOLS).alias("n_symbols"),
            (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("__words")).alias("n_repeat_words"),
            F.size("__lines").cast("long").alias("n_lines"),
        )
    )


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series above 20 (to 13 digits)."""
    x = F.greatest(n, F.lit(1)).cast("double")
    series = (x + 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """Chance of at most ``k`` hits in ``n`` draws of chance ``p``; 1 where k reaches n * p, as no test passes there.

    Terms are summed from the k-th down to ten deviations lower, where they no longer show in a double.
    """
    first = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p))
    low = F.greatest(F.lit(1), F.floor(k - 10 * F.sqrt(n * p) - 60)).cast("long")
    start = F.struct(first.alias("term"), first.alias("sum"))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] * i * (1 - p) / ((n - i + 1) * p)
        return F.struct(term.alias("term"), (a["sum"] + term).alias("sum"))

    total = F.when(k < 1, first).otherwise(F.aggregate(F.sequence(F.greatest(k, F.lit(1)), low, F.lit(-1).cast("long")), start, add)["sum"])
    return F.when(k >= n * p, 1.0).otherwise(total)


def safe_cutoffs(labelled: DataFrame, stratum: str, false_rejection: float, error: float) -> DataFrame:
    """One row per stratum with a cutoff for each rule; null where no cutoff passes its test.

    ``labelled`` holds the good documents' measures.
    """
    counts = [F.sum(F.when(F.expr(rule) > c, 1).otherwise(0)).alias(f"{name}_{j}") for name, rule in RULES.items() for j, c in enumerate(CUTOFFS)]
    strata = labelled.groupBy(stratum).agg(F.count(F.lit(1)).alias("n_good"), *counts).checkpoint()
    level = error / max(1, len(RULES) * strata.count())

    trials = [F.struct(F.lit(name).alias("rule"), F.lit(j).alias("j"), F.col(f"{name}_{j}").alias("k")) for name in RULES for j in range(len(CUTOFFS))]
    tested = strata.select(stratum, "n_good", F.explode(F.array(*trials)).alias("t")).select(
        stratum, "t.*", (binomial_at_most(F.col("t.k"), F.col("n_good"), false_rejection / len(RULES)) <= level).alias("passed")
    )
    cutoffs = F.array(*map(F.lit, CUTOFFS))

    def strictest(name: str) -> Column:
        failure = F.min(F.when((F.col("rule") == name) & ~F.col("passed"), F.col("j")))
        return F.get(cutoffs, F.coalesce(failure, F.lit(len(CUTOFFS))) - 1).alias(f"{name}_cutoff")

    return tested.groupBy(F.col(stratum).alias("__stratum")).agg(*map(strictest, RULES))


def quality_verdicts(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejection: float = 0.05, error: float = 0.1
) -> DataFrame:
    """Measures of each document with ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and the ``stratum`` column (null is a stratum of its
    own); ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad), where a document
    labelled twice is good if any label says so and null labels don't count. At the
    chance ``1 - error``, every stratum loses at most the share ``false_rejection`` of its
    good documents to the rules' cutoffs. ``base_failed`` marks texts under 20 words and
    those with over 30% of repeated words; they aren't kept. Strata with few or no labels get no cutoffs.
    """
    shared_root(docs.sparkSession)
    measured = measure(docs, ["doc_id", stratum]).checkpoint()
    good = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality")).filter("quality = 1").select("doc_id")
    cutoffs = safe_cutoffs(measured.join(good, "doc_id", "left_semi"), stratum, false_rejection, error)
    judged = measured.join(cutoffs, F.col(stratum).eqNullSafe(F.col("__stratum")), "left")
    over = F.lit(False)
    for name, rule in RULES.items():
        over |= F.coalesce(F.expr(rule) > F.col(f"{name}_cutoff"), F.lit(False))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.withColumns({"base_failed": failed, "kept": ~failed & ~over}).drop("__stratum")
