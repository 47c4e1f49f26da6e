"""Text, page and vector operators against brute-force versions. All texts are made up for the tests."""

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesflow.llm.licenses import scan_licenses
from salesflow.llm.line_dedup import dedup_lines, line_words, meeting_keys, within, word_codes
from salesflow.llm.links import sieved
from salesflow.llm.mixing import mix_sources
from salesflow.llm.neighbours import nearest_neighbours
from salesflow.llm.ngram_join import join_similar, list_lengths
from salesflow.llm.pages import extract_main_text
from salesflow.llm.ppm import score_texts
from salesflow.llm.quality import binomial_at_most, quality_verdicts
from salesflow.llm.toxicity import WINDOW, ToxicityModel, score_toxicity, windows_of

WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "se", "mo") for b in ("lan", "dor", "vi", "x", "nem", "gat", "pu")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(k, prose(rng, rng.randint(1, 120)), f"s{k % 4}") for k in range(60)]
    base = prose(rng, 100)
    near = base.split()
    near[40] = "changed"
    rows += [(60, base, "s0"), (61, " ".join(near).upper(), "s1"), (62, base, None), (62, base, None)]
    rows += [(63, None, "s0"), (64, "", "s1"), (65, " \n\t ", "s2"), (None, base, "s3"), (66, "two words", "s0"), (67, "Two  WORDS", "s0")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").checkpoint()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_similar_documents_match_all_pairs(docs, empty):
    rows = [(r.doc_id, [w.lower() for w in words(r.text)]) for r in docs.collect()]
    sets = [(i, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()) for i, w in rows]
    group = {i: i for i, _ in sets if i is not None}
    for _ in range(3):
        for i, a in sets:
            for j, b in sets:
                if i is not None and j is not None and a and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = join_similar(docs.select("doc_id", "text")).collect()
    assert Counter(map(tuple, found)) == Counter((i, len(s), group.get(i)) for i, s in sets)
    assert join_similar(empty.select("doc_id", "text")).count() == 0


def test_list_lengths_count_every_document(spark):
    texts = spark.range(12_000).selectExpr("CAST(concat('one two three four five ', id) AS binary) AS text")
    lengths = list_lengths(texts)
    assert lengths.sum() == 24_000 and lengths.max() >= 12_000


def test_wide_rows_are_picked_in_place(spark):
    rows = spark.range(20_000).selectExpr("id", "repeat('x', 10) AS text")
    wanted = spark.range(0, 20_000, 400).selectExpr("id AS wanted")
    picked = sieved(rows, "id", wanted)
    assert "BroadcastHashJoin" in picked._jdf.queryExecution().executedPlan().toString()
    found = {r.id for r in picked.collect()}
    assert set(range(0, 20_000, 400)) <= found and len(found) < 100


def test_mix_meets_targets(docs, empty):
    rows = mix_sources(docs, block_words=4).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r["size"] and r["size"] == len(words(r.text)) for r in rows)
    assert rows and sorted(map(str, rows)) == sorted(map(str, mix_sources(docs, block_words=4).collect()))
    distinct = {(r.doc_id, r.source): r for r in rows if r.source is not None}.values()
    for source in {r.source for r in distinct}:
        own = [r for r in distinct if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 8
    assert mix_sources(empty).count() == 0


def test_mix_serves_small_sources(spark):
    rows = [(k, prose(random.Random(k), 10), f"s{k:02}", "x", "y") for k in range(60)]
    rows += [(100 + k, prose(random.Random(k), 400), "t", "x", "y") for k in range(50)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, shards string, passes string")).collect()
    assert len(found) == 110 and all(r.shards == "x" and r.passes == "y" for r in found)
    assert all(abs(r.taken - r.target) <= 2 and r.target > 0 for r in found if r.source != "t")
    large = [r for r in found if r.source == "t"]
    assert abs(sum(r.taken for r in large) - large[0].target) <= 0.01 * large[0].target


def test_binomial_bound_is_exact(spark):
    rows = [(k, n) for n in (1, 30, 400) for k in range(0, n + 1, max(1, n // 9))]
    from pyspark.sql import functions as F

    for r in spark.createDataFrame(rows, "k long, n long").select("*", binomial_at_most(F.col("k"), F.col("n"), 0.2).alias("p")).collect():
        exact = sum(math.comb(r.n, i) * 0.2**i * 0.8 ** (r.n - i) for i in range(r.k + 1)) if r.k < 0.2 * r.n else 1
        assert math.isclose(r.p, exact, rel_tol=1e-9)


def test_quality_rules_reject_junk_and_keep_good_texts(spark):
    rng = random.Random(2)
    rows = [(k, prose(rng, 60) if k % 4 else " ".join(w + "%$#" for w in prose(rng, 60).split()), "x") for k in range(2400)]
    docs = spark.createDataFrame([*rows, (5000, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k, _, _ in rows] + [(None, 1), (3, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_verdicts(docs, labels).collect()}
    assert sum(kept[k] for k, _, _ in rows if k % 4) >= 0.95 * 1800 and not any(kept[k] for k, _, _ in rows if k % 4 == 0) and kept[5000] is False


def test_license_notices_and_phrases(spark, empty):
    texts = [
        "some text\nLicensed under the Apache License, Version 2.0.\nmore",
        "under CC-BY and cc by, All Rights\nReserved",
        "license version apache under",
        None,
    ]
    found = scan_licenses(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found] == [
        (11, 0, None, None, "", "apache"),
        (9, 3, 1, 6, "cc-by,reserved", "cc-by,reserved"),
        (4, 0, None, None, "", ""),
        (0, 0, None, None, "", ""),
    ]
    assert scan_licenses(empty).count() == 0


def test_license_notices_run_across_lines(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    scattered = " filler words stand here ".join("Redistribution and use in source and binary forms with or without modification are permitted".split())
    texts = [mit, f"first line\n{bsd}", scattered, f"{mit}\n\n{bsd}"]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.labels, r.score) for r in found] == [("mit", 1.0), ("bsd", 1.0), ("", 0.0), ("bsd,mit", 1.0)]


def test_repeated_lines_keep_one_occurrence(spark):
    line, other = "one two three four five six seven eight nine ten", "a line that stands alone in its text here"
    rows = [(2, f"{line}\n{other}"), (1, f"short one\n{line}."), (3, line.upper()), (4, None), (5, "")]
    left = {r.doc_id: (r.text, r.n_removed) for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {1: (f"short one\n{line}.", 0), 2: (other, 1), 3: ("", 1), 4: (None, 0), 5: ("", 0)}


def test_repeated_lines_without_spaces(spark):
    han = "".join(chr(0x4E00 + 37 * k) for k in range(30))
    texts = [han, han, han[:12] + "\u4e01" + han[13:], "one\ttwo\tthree\tfour\tfive\tsix", "one\ttwo\tthree\tfour\tfive\tsix", han[:3], han[:3]]
    found = dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_removed for r in found] == [0, 1, 1, 0, 1, 0, 1]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_lines_with_changed_words_match_all_pairs(spark):
    rng = random.Random(7)
    lines = []
    for n in (6, 10, 20, 50) * 5:
        ws = prose(rng, n).split()
        lines.append(" ".join(ws))
        for changes in (1, max(1, n // 8)):
            for k in rng.sample(range(n), changes):
                ws[k] = rng.choice(WORDS)
            lines.append(" ".join(ws))
    group = list(range(len(lines)))
    for b in range(len(lines)):
        for a in range(b):
            longest = max(len(lines[a]), len(lines[b]))
            if abs(len(lines[a]) - len(lines[b])) <= 0.15 * longest and edits(lines[a], lines[b]) <= 0.15 * longest:
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = dedup_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.n_removed == 0} == set(group) and len(set(group)) < 30


def test_edit_distance_limit_of_lines(spark):
    rng = random.Random(11)
    pairs = []
    for n in (1, 5, 12, 30) * 6:
        old = prose(rng, n).split()
        new = [w for w in old if rng.random() > 0.1] + [rng.choice(WORDS)] * rng.randint(0, 1)
        pairs += [(" ".join(old), " ".join(new)), (" ".join(old), prose(rng, n)), (" ".join(new), " ".join(reversed(new)))]
    rows = [(a, b, most, edits(a, b) <= most) for a, b in pairs for most in (0, 3, 6, 20)]
    found = spark.createDataFrame(rows, "a string, b string, most int, wanted boolean").select("wanted", within(F.col("a"), F.col("b"), F.col("most")).alias("found")).collect()
    assert {r.wanted for r in found} == {True, False} and all(r.wanted == r.found for r in found)


def test_long_lines_have_few_meeting_keys(spark):
    rng = random.Random(12)
    lines = spark.createDataFrame([(prose(rng, n),) for n in (5, 50, 500)], "line string").select(word_codes(line_words(F.col("line"))).alias("codes"))
    assert all(1 <= r[0] <= 6 for r in lines.select(F.size(meeting_keys([F.get("codes", F.lit(k)) for k in range(4)]))).collect())


def test_language_model_counts_and_chances(docs, empty):
    from pyspark.sql import functions as F

    marked = docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False)))
    tokens = [(r, [w.lower() for w in words(r.text)] + ["\n"]) for r in marked.collect()]
    counts = Counter(w for r, ws in tokens if not r.held_out for w in ws)
    n = sum(counts.values())
    wanted = Counter((r.doc_id, len(ws), sum(w in counts for w in ws), n, round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in ws), 3)) for r, ws in tokens)
    scored = score_texts(marked).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in scored) == wanted
    assert all(r.score < 0 for r in scored)
    assert score_texts(empty.withColumn("held_out", F.lit(False))).count() == 0


def chance_by_plain_matching(data, at, counts):
    """log10 chance of byte ``at``, from the counts of following bytes by context."""

    def escape(context):
        seen = counts[context]
        left = 1.0
        for byte, n in seen.items():
            left -= counts[context[1:]][byte] / (sum(counts[context[1:]].values()) + len(counts[context[1:]])) if context else 1 / 256
        return math.log10(len(seen) / (sum(seen.values()) + len(seen)) / max(left, 1e-9))

    total = 0.0
    for k in range(5, -1, -1):
        context = data[at - k : at]
        if context not in counts:
            continue
        seen = counts[context]
        if data[at] in seen:
            return total + math.log10(seen[data[at]] / (sum(seen.values()) + len(seen)))
        total += escape(context)
    return total - math.log10(256)


@pytest.mark.parametrize("share", [1 << 22, 200, 1])
def test_language_model_equals_plain_matching(spark, share):
    rng = random.Random(12)
    texts = [prose(rng, rng.randint(0, 25)) for _ in range(30)] + ["Zebra qu\u00e9 \u4e00\u4e01 jazz", "", None, "one two one two", "one two one two"]
    rows = [(k, t, k % 3 == 0, "r", 1) for k, t in enumerate(texts)]
    padded = {k: b"\n" * 5 + b" ".join((t or "").lower().encode().split()) + b"\n" for k, t, *_ in rows}
    counts = {}
    for k, data in padded.items():
        for at in range(5, len(data) if k % 3 else 0):
            for order in range(6):
                counts.setdefault(data[at - order : at], Counter())[data[at]] += 1
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, rare string, n long")
    found = score_texts(table, share=share).collect()
    assert len(found) == len(rows) and all(r.rare == "r" and r.n == 1 for r in found)
    for r in found:
        data = padded[r.doc_id]
        assert math.isclose(r.score, sum(chance_by_plain_matching(data, at, counts) for at in range(5, len(data))), abs_tol=1e-4)


def test_neighbours_are_nearly_those_of_a_full_search(spark):
    rng = np.random.default_rng(3)
    v = rng.normal(size=(1500, 8))
    v[100:130] = v[7]
    rows = [(k, x.tolist()) for k, x in enumerate(v)] + [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", k=5).collect()
    hits = 0
    for q in range(0, 1500, 20):
        scores = (v * v[q]).sum(1)
        scores[q] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(-scores, kind="stable")[:5].tolist()))
    assert len(found) == 75 * 5 and hits >= 0.9 * 375


def test_page_texts_hold_the_article_alone(spark):
    rng = random.Random(4)
    wanted, rows = {}, []
    for k in range(12):
        title, body = prose(rng, 5), [prose(rng, 30) for _ in range(1 + k % 3)]
        wanted[k] = "\n".join([title, *body]).replace("ba", "b&a")
        parts = "".join(f"<p>{p}" for p in body).replace("ba", "b&amp;a")
        noise = f"<nav><a href='/'>{prose(rng, 3)}</a></nav><div class='cookie-notice'>We use cookies</div>"
        rows.append((k, f"http://a{k % 2}.example/{k}", f"<html><head><title>x</title><script>'<p>'</script></head><body>{noise}<article><h1>{title.replace('ba', 'b&amp;a')}</h1>{parts}</article><section class=comments><p>Nice!</section><footer>&copy; us</footer>"))
    rows += [(20, None, None), (21, "::", "")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == wanted | {20: "", 21: ""}


def test_page_texts_leave_out_unmarked_notices(spark):
    rng = random.Random(8)
    notice, long_notice = "Read this on our app today", prose(rng, 60)
    wanted, rows = {}, []
    for k in range(12):
        body = [prose(rng, 30) for _ in range(3)]
        wanted[k] = "\n".join(body)
        tag = "article" if k % 2 else "div"
        rows.append((k, f"http://b{k % 2}.example/{k}", f"<html><body><{tag}><p>{body[0]}<p>{notice}<p>{body[1]}<p>{body[2]}<div>{long_notice}</div></{tag}></body></html>"))
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == wanted


@pytest.mark.parametrize("sent_tokens", [1_000_000, 0])
def test_page_texts_keep_articles_that_a_host_repeats(spark, sent_tokens):
    rng = random.Random(9)
    articles = ["\n".join(prose(rng, 30) for _ in range(3)) for _ in range(3)]

    def page(article, shown):
        return f"<html><body><nav>Home</nav><article><p>{'</p><p>'.join(article.splitlines())}</p></article><div class=share>{shown}</div></body></html>"

    # Most addresses of one host show the same article; another host has one page, stored three times.
    rows = [(k, f"http://c.example/{k}", page(articles[k == 3], k), "x") for k in range(4)] + [(9, "http://d.example/", page(articles[2], 0), "x")] * 3
    rows.append((10, "http://d.example/long", "<p>" + "word " * 300_000, None))
    table = spark.createDataFrame(rows, "page_id long, url string, html string, template string")
    found = extract_main_text(table, sent_tokens).collect()
    wanted = [(k, articles[k == 3], "x") for k in range(4)] + [(9, articles[2], "x")] * 3 + [(10, ("word " * 300_000).strip(), None)]
    assert Counter((r.page_id, r.text, r.template) for r in found) == Counter(wanted)
    assert extract_main_text(table.filter("false"), sent_tokens).count() == 0


def test_short_passages_are_whole_in_a_window():
    for n in range(16, 200):
        assert all(any(s <= at and at + 16 <= s + WINDOW for s in windows_of(n)) for at in range(n - 15))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    texts, toxic = [], []
    for k in range(900):
        ws = prose(rng, rng.randint(5, 90)).split()
        if k % 3 == 0:
            ws[rng.randrange(len(ws))] = "vilestem" + rng.choice(WORDS)  # an insult made up for the test, with endings
        texts.append(" ".join(ws))
        toxic.append(int(k % 3 == 0))
    model = ToxicityModel([t.encode() for t in texts[:600]], toxic[:600])
    rows = spark.createDataFrame([(k, texts[k]) for k in range(600, 900)] + [(-1, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(rows, model).collect()}
    assert sum((scores[k] >= 0.3) == bool(toxic[k]) for k in range(600, 900)) >= 285 and 0 <= scores[-1] <= 1


def test_encoding_equals_the_library_and_decodes(spark):
    from tokenizers import Tokenizer

    from salesflow.llm.bpe import encode_texts

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, rng = Tokenizer.from_file(file), random.Random(6)
    texts = ["", None, "It's I'LL 1234 ΑΣ <|endoftext|>x", "é   日本語 🙂🙂", "aaaaaaaaaaaaaaaaaaaaa" * 9]
    texts += ["".join(rng.choice("abcdefghijklmnopqrstuvwxyzéü'-. \n") for _ in range(200)) for _ in range(50)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in encode_texts(rows, file).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.decoded == library.decode(ids, skip_special_tokens=False)


def test_encoded_words_take_little_memory():
    from salesflow.llm.bpe import TextEncoder

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choices("aeinorst", k=10)) for _ in range(1_000)) for _ in range(100)]
    encoder.encoder.fits_after = encoder.encoder.fit  # counts the words alone
    tracemalloc.start()
    for text in texts:
        encoder.encode([text])
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 300 * len(encoder.ids)
