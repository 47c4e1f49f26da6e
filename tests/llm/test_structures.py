"""Periodic runs, conversation repair and URL verdicts against brute-force versions. All rows are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from salesflow.llm import dialogues
from salesflow.llm.dialogues import apply_edits, cheapest_edits, digest_conversations, find_edits
from salesflow.llm.periods import find_runs
from salesflow.llm.runs import conversation_repairs, word_runs
from salesflow.llm.url_filter import DAMPING, ROUNDS, host_edges, judge_urls


def all_runs(words):
    """Every run, by comparing all words at each distance."""
    found = set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            n = j + q - i
            if j > i and n >= max(6, 4 * q) and not any(all(words[k] == words[k + r] for k in range(i, i + n - r)) for r in range(1, q)):
                found.add((i, n, q))
            i = max(j, i + 1)
    return sorted(found)


def looping(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        names = [f"w{rng.randrange(rng.choice([2, 3, 30]))}" for _ in range(rng.randint(1, 7))]
        words += [names[i % len(names)] for i in range(rng.randint(1, 8 * len(names)))]
        words += [f"w{rng.randrange(30)}" for _ in range(rng.choice([0, 0, 9]))]
    return words


def test_runs_match_brute_force(spark):
    rng = random.Random(5)
    texts = {k: rng.choice([" ", "\n ", "\t"]).join(looping(rng)) for k in range(600)}
    texts |= {600: "", 601: " \n", 602: "a " * 5000, 603: "é " * 6, 604: "a a " * 6, 605: "a " * 5}
    rows = [(k, t, "x") for k, t in texts.items()] + [(606, None, "x"), (3, texts[3], "x")]
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts.get(r.doc_id) or "")
        runs = all_runs(words)
        assert [tuple(x) for x in r.runs] == runs
        gone = {i for start, n, q in runs for i in range(start + q, start + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_run_digest_names_the_longest_run(spark):
    text = "a b " * 4 + "x " + "c d " * 4 + "y"
    row = word_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (2, 0, 8, 2, 4000)
    assert row[0].runs_sha256 == hashlib.sha256(b"0,8,2\n9,8,2\n").hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"a b x c d y").hexdigest()
    assert row[1][1:6] == (0, None, None, None, None) and row[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def least_audit(turns):
    """Cheapest edits of (role initial, fault) turns by a table over all places and states."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def insert(labels):
        for _ in range(3):
            for last, (cost, edits) in list(labels.items()):
                for to in after[last].replace("s", ""):
                    labels[to] = min(labels.get(to, (99999, "")), (cost + 2, edits + "I"))
        return labels

    best = insert(best)
    for initial, fault in turns:
        new = {}
        for last, (cost, edits) in best.items():
            ways = [(cost + 3, edits + "D", last)]
            if fault in ("", "truncated"):
                more = fault == "truncated"
                ways += [(cost + more, edits + "K", to) for to in after[last] if to == initial]
                ways += [(cost + more + 2, edits + "R", to) for to in after[last] if to != "s"]
            for c, e, to in ways:
                new[to] = min(new.get(to, (99999, "")), (c, e))
        best = insert(new)
    return min(best[last] for last in ("", "a") if last in best)


def repaired(turns, audit):
    out, at, last = [], 0, ""
    for edit in audit:
        due = "assistant" if last == "u" else "user"
        if edit == "I":
            out.append((due, ""))
        else:
            role, text = turns[at]
            at += 1
            if edit == "D":
                continue
            out.append((role if edit == "K" else due, text))
        last = out[-1][0][0]
    return "\n".join(f"{role}:{text}" for role, text in out)


@pytest.mark.parametrize("block", [1024, 3])
def test_repairs_match_a_full_table(spark, monkeypatch, block):
    monkeypatch.setattr(dialogues, "BLOCK_TURNS", block)
    rng = random.Random(block)
    texts = ["Yes.", "No!", "Why?  ", "cut", "cut off, ", "", " \t", "Well. then", None]
    rows = [
        (c, rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]), rng.choice(texts) if rng.random() < 0.5 else f"Made up {rng.random()}.")
        for c in range(120)
        for _ in range(rng.randint(1, 12))
    ]
    rows += rows[:20]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    every = data.select("conv_id").union(spark.range(500, 501).toDF("conv_id")).withColumn("audit", F.lit("x"))
    found = {r.conv_id: r for r in conversation_repairs(data, every).collect()}
    assert len(found) == 121 and found[500][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for c in range(120):
        own = sorted((((t is not None, t or 0), " " if r is None else r, " " if x is None else x) for i, t, r, x in rows if i == c))
        seen, faults = set(), []
        for _, role, text in own:
            bare = text.strip(" \t\n\r\x0b\x0c")
            faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
            seen.add((role, text))
        numbers = {t[1] for t, *_ in own if t[0]}
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:], strict=False)]
        cost, audit = least_audit([(role[:1], fault) for (_, role, _), fault in zip(own, faults, strict=True)])
        digest = hashlib.sha256(repaired([x[1:] for x in own], audit).encode()).hexdigest()
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert tuple(found[c]) == (c, gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, digest)


def test_long_conversations_are_solved_in_blocks(spark):
    turns = spark.range(5000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0 or id = 4001, 'user', 'assistant') role", "concat('Made up ', id, '.') text")
    edits = find_edits(turns)
    row = edits.collect()[0]
    assert (row.cost, row.illegal, len(row.audit)) == (2, 2, 5000) and row.audit.index("R") == 4001
    assert digest_conversations(apply_edits(turns, edits)).count() == 1
    assert find_edits(turns.filter("false")).count() == 0
    assert cheapest_edits("a", 0, 0) == (3, "D")


RULES = {"net/": "block", "good.org/": "allow", "org/fr/": "allow", "shop.org/fr/old": "block"}


def test_url_verdicts_match_a_plain_page_rank(spark):
    rng = random.Random(2)
    hosts = [f"h{k}.org" for k in range(12)] + ["good.org", "www.good.org", "bad.net", "x.bad.net"]
    rows = []
    for k in range(150):
        links = " ".join(f"<a class=x href={q}{rng.choice(['http://', 'https://', '//'])}{rng.choice(hosts)}/p?x{q}>" for q in rng.choices(["'", '"'], k=rng.randint(0, 3)))
        rows.append((k, f"http://{rng.choice(hosts).upper() if k % 2 else rng.choice(hosts)}{rng.choice(['', '/', '/de/1', '?a=/fr/'])}#x", f"<p>{links}<a href='/own'>"))
    rows += [(900, None, None), (901, "no address", ""), (902, "http://shop.org/fr/older", None), (903, "http://shop.org/fr/o", None), (904, "http://xgood.org/", None), (904, "http://xgood.org/", None)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1)), RULES).collect()
    assert len(found) == len(rows)

    def parts(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        return (m[1].lower(), m[2]) if m else ("", "")

    def rule(host, path):
        fits = [r for r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        return max(fits, key=len, default=None)

    links = []
    for _, url, html in rows:
        for to in [url, *[x if "://" in x else "http:" + x for x in re.findall(r"href=['\"]((?:https?:)?//[^'\"]+)", html or "")]]:
            if parts(url)[0] and parts(to)[0]:
                links.append((parts(url)[0], parts(to)[0], RULES.get(rule(*parts(to)))))
    scores = {}
    for kind, verdict in (("trust", "allow"), ("distrust", "block")):
        seeds = {b for _, b, v in links if v == verdict}
        steps = [(a, b) if kind == "trust" else (b, a) for a, b, _ in links if a != b]
        out = [a for a, _ in steps]
        now = dict.fromkeys(seeds, 1 / len(seeds))
        for _ in range(ROUNDS):
            new = {s: (1 - DAMPING) / len(seeds) for s in seeds}
            for a, b in steps:
                new[b] = new.get(b, 0) + DAMPING * now.get(a, 0) / out.count(a)
            now = new
        scores[kind] = now
    verdicts = set()
    for r in found:
        host, path = parts(r.url)
        by_rule = rule(host, path)
        trust, distrust = scores["trust"].get(host, 0), scores["distrust"].get(host, 0)
        assert by_rule or trust == distrust == 0 or abs(trust - distrust) > 1e-9
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, by_rule, RULES[by_rule] if by_rule else "block" if distrust > trust else "allow")
        verdicts.add((by_rule is None, r.verdict))
    assert len(verdicts) == 4
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0


def test_links_within_a_host_count_for_rules(spark):
    pages = [(1, "http://www.some.org/de/", "<a href='/fr/news'>"), (2, "http://other.com/", "<a href=http://www.some.org/>"), (3, "http://bad.net/", "<a href=//www.some.org>")]
    edges = host_edges(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES)
    assert {(r.source, r.target): (r.links, r.allowed, r.blocked) for r in edges.collect()} == {
        ("www.some.org", "www.some.org"): (2, 1, 0), ("other.com", "other.com"): (1, 0, 0), ("other.com", "www.some.org"): (1, 0, 0),
        ("bad.net", "bad.net"): (1, 0, 1), ("bad.net", "www.some.org"): (1, 0, 0),
    }
