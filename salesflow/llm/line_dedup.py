"""Remove lines that repeat, exactly or nearly, across a corpus; one occurrence of each stays.

Lines are compared in a normal form. Equal ones meet by hash. Others meet by pairs of their
longest words: of each line's four longest, with ties in the order of their hashes, two must be
the same. A changed word moves one of the four at most, so lines that differ in up to two
words always meet, and most of those that differ in a quarter of their words do. Long words
are rare, so few other lines meet. Lines that meet are compared by a sketch of their words and
then by edit distance, and linked lines form groups.

Only DataFrame functions are used. Texts stay in place until the last join; hashes,
positions and the lines that have to be compared are shuffled.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.links import grouped, sieved
from salesflow.llm.words import GAP_CHARACTERS, GAPS, bound
from salesflow.session import shared_root, written

#: White space that counts as a space, and characters that don't count in a comparison.
BLANK, IGNORED = r"[\t\r\x0b\x0c]", r"""[0-9.,;:!?"'()\[\]{}\-_*#%&$|<>/\\]+"""
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters, whose words have no spaces between them.
UNSPACED = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
#: Lines are compared if at most this share of their distinct words changed, or so few words (a small
#: edit changes a whole word, so the share is twice that of edited characters).
SPREAD, FEW = 2, 4
#: Words of a line that lead to others, and long integers of its parity sketch (a power of two).
LONGEST, SKETCH_LONGS = 4, 2


def normal_line(line: Column) -> Column:
    return F.btrim(F.lower(F.regexp_replace(F.regexp_replace(line, IGNORED, ""), BLANK, " ")))


def line_words(line: Column) -> Column:
    """Words between spaces; without spaces, each character with the next one counts as a word."""
    # Each such character takes three bytes or more, so most lines needn't be searched for them.
    apart = F.when(F.octet_length(line) < F.length(line) + 4, line).otherwise(F.regexp_replace(line, f"({UNSPACED})(?=({UNSPACED}))", "$1$2 "))
    return F.split(apart, " +")


def word_codes(words: Column) -> Column:
    """Sorted codes of the distinct words: long words first, then by hash."""

    def code(word: Column) -> Column:
        rank = F.shiftleft((127 - F.least(F.length(word), F.lit(127))).cast("long"), 56)
        return rank.bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 8))

    return F.array_distinct(F.sort_array(F.transform(words, code)))


def meeting_keys(codes: list[Column]) -> Column:
    """A key for each two of a line's first word codes; lines with fewer words also have keys of single ones."""
    pairs = [F.when(a.isNotNull(), F.xxhash64(a, b)) for a, b in combinations(codes, 2)]
    return F.array_distinct(F.array_compact(F.array(*pairs)))


def parity(codes: Column, part: int) -> Column:
    """For each of 64 classes of words, whether the line has an odd number of them, as bits; each part has other classes."""

    def bit(code: Column) -> Column:
        mine = (F.shiftright(code, 6).bitwiseAND(F.lit(SKETCH_LONGS - 1)) == part).cast("long")
        return F.call_function("shiftleft", mine, code.bitwiseAND(F.lit(63)).cast("int"))

    return F.aggregate(codes, F.lit(0).cast("long"), lambda bits, code: bits.bitwiseXOR(bit(code)))


def changed_words(few: Column, similarity: float) -> Column:
    """How many of a line's ``few`` distinct words may be others in a line that it is compared with."""
    return F.greatest(F.floor(few * (SPREAD * (1 - similarity)) + 1e-9).cast("int"), F.least(F.lit(FEW), few - 1))


def share_words(a: Column, b: Column, similarity: float) -> Column:
    """Whether two lines have enough words in common to be compared."""
    x, y = F.array_distinct(line_words(a)), F.array_distinct(line_words(b))
    enough = lambda w: F.size(F.array_except(w["x"], w["y"])) + F.size(F.array_except(w["y"], w["x"])) <= changed_words(F.size(w["x"]), similarity) + changed_words(F.size(w["y"]), similarity)
    return bound(F.struct(x.alias("x"), y.alias("y")), enough)


def within(a: Column, b: Column, most: Column) -> Column:
    """Whether the edit distance of two lines is at most ``most``.

    The time to find the distance grows with the product of the lengths. So lines are linked at once if it is enough to
    replace the words that differ place by place. Of others, only what lies between the first and last such word is compared,
    and distances over ``most`` aren't worked out.
    """

    def costs(x: Column, y: Column) -> Column:
        return F.zip_with(x, y, lambda p, q: F.when(p.eqNullSafe(q), 0).otherwise(F.greatest(F.length(p), F.length(q)) + 1))

    def equal(x: Column, y: Column) -> Column:
        """How many words are equal from the start on."""
        first = F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
        return F.when(first > 0, first - 1).otherwise(F.size(x)).cast("int")

    def between(x: Column, start: Column, end: Column) -> Column:
        middle = F.slice(x, start + 1, F.size(x) - start - end)
        return F.when(F.size(middle) > 0, F.concat(F.array_join(middle, " "), F.lit(" "))).otherwise("")

    def compared(lines: Column) -> Column:
        x, y = lines["x"], lines["y"]
        start = equal(x, y)
        end = F.least(equal(F.reverse(x), F.reverse(y)), F.least(F.size(x), F.size(y)) - start)
        middles = bound(F.struct(start.alias("start"), end.alias("end")), lambda at: F.call_function("levenshtein", between(x, at["start"], at["end"]), between(y, at["start"], at["end"]), most))
        return (F.aggregate(costs(x, y), F.lit(0), lambda total, cost: total + cost) <= most) | (middles >= 0)

    return bound(F.struct(F.split(a, " ").alias("x"), F.split(b, " ").alias("y")), compared)


def dedup_lines(docs: DataFrame, least_words: int = 5, similarity: float = 0.85) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus ``n_lines`` and ``n_removed``.

    Lines under ``least_words`` words (in scripts without spaces, characters count) are compared for equality alone,
    blank ones not at all. Of each group of equal or similar lines, the
    occurrence in the smallest ``doc_id`` stays (null ids last), there the first. Similar means
    an edit distance of at most ``1 - similarity`` of the longer line. Rows with the same id
    and text are treated alike, so their lines stay or go in all of them. Null texts stay
    null; a text may become empty. Other columns stay.
    """
    shared_root(docs.sparkSession)
    docs = docs.drop("n_lines", "n_removed")
    identity = F.xxhash64("doc_id", "text").alias("doc")
    # Each text is hashed before it is split into rows.
    texts = docs.filter("text IS NOT NULL").select("doc_id", identity, F.split("text", "\n").alias("lines"))
    lines = texts.select("doc_id", "doc", F.posexplode("lines").alias("at", "raw")).filter(f"raw RLIKE '[^{GAPS}]'")
    plain = lines.select("doc_id", "doc", "at", "raw", normal_line(F.col("raw")).alias("line"))
    lines = plain.select("*", line_words(F.col("line")).alias("words"))
    # Short lines are compared as they stand, as little is left of them in normal form.
    short = F.size("words") < least_words
    lines = lines.select("doc_id", "doc", "at", F.when(short, F.btrim("raw", F.lit(GAP_CHARACTERS))).otherwise(F.col("line")).alias("line"), F.when(~short, word_codes(F.col("words"))).alias("codes"))
    longest = [f"w{k}" for k in range(LONGEST)]
    sketch = [f"s{part}" for part in range(SKETCH_LONGS)]
    hashed = written(lines.select(
        "doc_id", "doc", "at", F.xxhash64("line", F.col("codes").isNull()).alias("id"), F.length("line").alias("size"), F.size("codes").alias("few"),
        *[F.get("codes", F.lit(k)).alias(c) for k, c in enumerate(longest)],
        *[parity(F.col("codes"), part).alias(c) for part, c in enumerate(sketch)],
        F.when(F.col("codes").isNotNull(), F.col("line")).alias("line"),
    ))

    long_lines = hashed.filter("w0 IS NOT NULL").select("id", "size", "few", *longest, *sketch).dropDuplicates(["id"])
    nodes = long_lines.select("id", F.col("size").alias("n"), meeting_keys([F.col(c) for c in longest]).alias("keys"))
    sketches = long_lines.select("id", changed_words(F.col("few"), similarity).alias("changed"), *sketch)

    def verify(pairs: DataFrame) -> DataFrame:
        used = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        texts = sieved(hashed.filter("w0 IS NOT NULL").select("id", "line"), "id", used).dropDuplicates(["id"])
        both = pairs.join(texts.withColumnsRenamed({"id": "a", "line": "line_a"}), "a").join(texts.withColumnsRenamed({"id": "b", "line": "line_b"}), "b")
        most = F.floor((1 - similarity) * F.greatest(F.length("line_a"), F.length("line_b")) + 1e-9).cast("int")
        return both.filter(share_words(F.col("line_a"), F.col("line_b"), similarity) & within(F.col("line_a"), F.col("line_b"), most)).select("a", "b")

    different = " + ".join(f"bit_count(s{part}_a ^ s{part}_b)" for part in range(SKETCH_LONGS))
    near = f"abs(n_a - n_b) <= {1 - similarity} * greatest(n_a, n_b) + 1e-9"
    groups = grouped(nodes, near, verify, sketches, f"{different} <= changed_a + changed_b")
    placed = hashed.select("doc_id", "doc", "at", "id").join(groups, "id", "left").select("doc_id", "doc", "at", F.coalesce("component", "id").alias("group"))
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "doc", "at")
    first = placed.groupBy("group").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("group", "first")
    gone = placed.join(first, "group").filter((F.col("doc") != F.col("first.doc")) | (F.col("at") != F.col("first.at")))
    gone = gone.groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("at").alias("__gone"))

    split = F.split("text", "\n")
    left = F.array_join(F.filter(split, lambda line, i: ~F.array_contains("__gone", i)), "\n")
    return docs.join(gone, identity == F.col("__doc"), "left").select(
        *[F.when(F.col("__gone").isNull(), F.col("text")).otherwise(left).alias("text") if c == "text" else c for c in docs.columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(split)).cast("long").alias("n_lines"),
        F.coalesce(F.size("__gone"), F.lit(0)).cast("long").alias("n_removed"),
    )
