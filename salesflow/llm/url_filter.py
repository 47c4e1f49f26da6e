"""Judge web addresses by rules, and hosts that no rule names by the company they keep.

Rules decide addresses that they fit. Other hosts are judged by links: trust starts at the
hosts of allowed addresses and flows along links, distrust starts at those of blocked
addresses and flows against them, since a host answers for what it links to, not for who
links to it. Both are personalised PageRanks over weighted host edges. A host with more
distrust than trust is blocked.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.session import shared_root

#: Addresses that a page links to: whole ones, and those on its own host that start with a slash.
LINK = r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?((?:(?:https?:)?/)?/[^"'\s>]*)"""
#: Share of a host's score that it passes on, and rounds: what flows further is under 3% of all.
DAMPING, ROUNDS = 0.75, 12


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and start of path) that fits the host or a parent of it; null if none does."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def verdict_of(rule: Column, rules: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[rule]


def host_edges(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``source``, ``target``, ``links``, and whether rules allow or block any of the linked addresses.

    A page's own address counts as a link from its host to itself.
    """
    site = F.concat(F.lit("http://"), host_of(F.col("url")))
    whole = lambda x: F.when(x.startswith("//"), F.concat(F.lit("http:"), x)).when(x.startswith("/"), F.concat(site, x)).otherwise(x)
    links = F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), whole)
    targets = F.concat(F.array("url"), F.coalesce(links, F.array().cast("array<string>")))
    linked = pages.select(host_of(F.col("url")).alias("source"), F.explode(targets).alias("to"))
    judged = linked.select("source", host_of(F.col("to")).alias("target"), verdict_of(rule_of(host_of(F.col("to")), path_of(F.col("to")), rules), rules).alias("verdict"))
    return judged.groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("links"), F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") == "block").alias("blocked")
    ).filter("source <> '' AND target <> ''")


def host_scores(edges: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` from edges as :func:`host_edges` gives them; each kind starts with 1 in total."""
    shared_root(edges.sparkSession)
    edges = edges.checkpoint()
    kinds = edges.select("target", F.explode(F.array(F.struct(F.lit("trust").alias("kind"), F.col("allowed").alias("n")), F.struct(F.lit("distrust").alias("kind"), F.col("blocked").alias("n")))).alias("x"))
    seeds = kinds.groupBy(F.col("x.kind").alias("kind"), F.col("target").alias("host")).agg(F.sum("x.n").alias("n")).filter("n > 0")
    number = seeds.groupBy("kind").agg(F.count(F.lit(1)).alias("hosts"))
    seeds = seeds.join(F.broadcast(number), "kind").select("kind", "host", (1 / F.col("hosts")).alias("score")).checkpoint()

    ways = F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to")),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to")),
    )
    steps = edges.filter("source <> target").select("links", F.explode(ways).alias("x")).select("x.*", "links")
    total = steps.groupBy("kind", "host").agg(F.sum("links").alias("all"))
    steps = steps.join(total, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("all")).alias("share")).checkpoint()

    scores = seeds
    for k in range(ROUNDS):
        passed = scores.join(steps, ["kind", "host"]).select("kind", F.col("to").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score"))
        fresh = seeds.select("kind", "host", ((1 - DAMPING) * F.col("score")).alias("score"))
        scores = fresh.union(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if k % 4 == 3:
            scores = scores.checkpoint()
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages`` (``url``, ``html``); ``html`` is left out.

    ``rules`` maps a host and the start of a path, such as ``example.com/shop``, to ``allow`` or
    ``block``; the longest that fits decides. It is a list of exceptions that fits into a plan;
    all other hosts are judged by their links. Without links or a usable address, a page is
    allowed. Null pages have no links. Repeated rows and other columns stay; input
    columns with the names of the new ones are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    bad = host_scores(host_edges(pages, rules)).filter("distrust > trust").select(F.col("host").alias("__host"), F.lit("block").alias("__bad"))
    url = F.col("url")
    named = pages.drop("html", *added).withColumn("__x", F.struct(host_of(url).alias("host"), path_of(url).alias("path")))
    ruled = named.withColumn("__rule", rule_of(F.col("__x.host"), F.col("__x.path"), rules))
    joined = ruled.join(bad, F.col("__x.host") == F.col("__host"), "left")
    verdict = F.coalesce(verdict_of(F.col("__rule"), rules), F.col("__bad"), F.lit("allow"))
    kept = [c for c in pages.columns if c not in ("html", *added)]
    return joined.select(*kept, "__x.host", "__x.path", F.col("__rule").alias("rule"), verdict.alias("verdict"))
