"""Extract the main text of web pages by deducing the template that a host's pages share.

Tokens of a page are its tags with their classes, and its texts, also those inside the article.
Tokens that occur equally often on each page of a host have the same occurrence vector and
form an equivalence class. Classes of two or more tokens that stand once on most pages
make the template. It cuts a page into slots, in which repeated tags (list items,
paragraphs) nest. Slots of menus, notices, adverts and the like are dropped with the
template's own texts; what remains is the article.

A host may show one article at many addresses. Such pages count as one, so only what
different articles share enters the template.

A class is found without gathering a host's pages: a token's vector is summed into two
hashes, and equal sums mean equal vectors. Pages stay where they are read; only token
hashes are shuffled.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.batches import slices
from salesflow.llm.links import written
from salesflow.session import shared_root

PARTS = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold no article text.
NOISE_TAGS = set("head nav header footer aside form button select textarea noscript template iframe svg menu dialog object".split())
#: Words in class, id or role that mark an element as no part of the article.
NOISE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|masthead|menu|modal|nav\w*|newsletter|notice"
    r"|pagination|popup|promo\w*|related|replies|reply|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)(?=$|[\s_-])",
    re.I,
)
#: Template tokens (8 bytes each) that are sent to every task at most; with more, pages are joined by host.
SENT_TOKENS = 4_000_000
#: Parts that a host's pages are dealt into by that join.
HOST_PARTS = 32


def host_key(url: str) -> Column:
    """Hash of the lower-case host of an address column; addresses without one share a key."""
    return F.xxhash64(F.lower(F.coalesce(F.try_parse_url(F.col(url), F.lit("HOST")), F.lit(""))))


def blocks_of(page: str) -> Iterator[tuple[str, str, bool, bool, int]]:
    """Tags and text blocks in page order: (tag token or "", text, in noise, in an article, characters in links)."""
    stack: list[tuple[str, bool, bool]] = []
    text: list[str] = []
    linked = at = depth = 0

    def block() -> Iterator[tuple[str, str, bool, bool, int]]:
        nonlocal linked
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            yield "", words, any(x[1] for x in stack), any(x[2] for x in stack), linked
        text.clear()
        linked = 0

    for m in PARTS.finditer(page):
        text.append(page[at : m.start()])
        linked += (m.start() - at) * (depth > 0)
        at = m.end()
        if m[3] is None:
            continue
        closing, name = bool(m[2]), m[3].lower()
        if name in INLINE:
            depth = (0 if closing else 1) if name == "a" else depth
            text.append(" " if name == "br" else "")
            continue
        yield from block()
        depth = 0
        names = " ".join(next(filter(None, x), "") for x in NAMED.findall(m[4]))
        yield f"{m[2]}{name} {names}".strip(), "", False, False, 0
        if closing:
            places = [k for k, x in enumerate(stack) if x[0] == name]
            if places:
                del stack[places[-1] :]
        elif name not in VOID and name != "p":
            article = name in ("article", "main") or "role" in m[4] and "main" in names.split()
            inside = any(x[2] for x in stack)
            noise = name in NOISE_TAGS and not (name == "header" and inside) or name not in ("html", "body", "article", "main") and bool(NOISE_NAMES.search(names))
            stack.append((name, noise, article))
    text.append(page[at:])
    yield from block()


def text_token(text: str) -> int:
    """What stands for a text in occurrence vectors: an odd number."""
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True) | 1


@lru_cache(100_000)
def tag_token(tag: str) -> int:
    """What stands for a tag: an even number."""
    return text_token(tag) - 1


def token_of(tag: str, text: str) -> int:
    return tag_token(tag) if tag else text_token(text)


def main_text(page: str | None, template: set[int]) -> str:
    """Blocks of the remaining slots, one per line."""
    slots: list[list[tuple[str, bool, int]]] = [[]]
    for tag, text, noise, article, linked in blocks_of(page or ""):
        token = token_of(tag, text)
        if token in template:
            slots.append([])
        elif text and not noise:
            slots[-1].append((text, article, linked))
    slots = [s for s in slots if any(x[1] for x in s) or 2 * sum(x[2] for x in s) <= sum(len(x[0]) for x in s)]
    found = [x for s in slots for x in s]
    in_article = [x for x in found if x[1]]
    return "\n".join(x[0] for x in in_article or found)


def article_key(texts: dict[int, int]) -> int:
    """Equal for pages with the same article, from the lengths of a page's texts by token.

    Texts under an eighth of the longest one, such as dates and counters, don't tell articles apart.
    """
    longest = max(texts.values(), default=0)
    told = sorted(token for token, length in texts.items() if 8 * length >= longest)
    return text_token(",".join(map(str, told)))


def token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html", 4 << 20):
        rows = []
        for page, host, text in zip(*(batch[c].to_pylist() for c in ("page", "host", "html")), strict=True):
            counts: Counter[int] = Counter()
            texts = {}
            for tag, words, noise, *_ in blocks_of((text or b"").decode("utf-8", "replace")):
                token = token_of(tag, words)
                counts[token] += 1
                if words and not noise:
                    texts[token] = len(words)
            article = article_key(texts)
            rows += [(host, token, page, article, n) for token, n in counts.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["host", "token", "page", "article", "n"])


def templates(pages: DataFrame) -> DataFrame:
    """``host`` (its key) and the tokens of its template, from ``url`` and ``html`` of all its pages."""
    read = pages.select(F.xxhash64("url", "html").alias("page"), host_key("url").alias("host"), F.col("html").cast("binary").alias("html"))
    counts = read.mapInArrow(token_counts, "host long, token long, page long, article long, n long")
    half = lambda seed: F.sum(F.xxhash64(F.lit(seed), "page", "n").bitwiseAND(F.lit(0xFFFFFFFF)))
    met = counts.groupBy("host", "token", "article").agg(half(1).alias("one"), half(2).alias("two"), F.max("n").alias("most"))
    vectors = met.groupBy("host", "token").agg(F.sum("one").alias("one"), F.sum("two").alias("two"), F.max("most").alias("most"), F.count(F.lit(1)).alias("articles"))
    # What only one article has can't be a template's, unless it is the host's only one.
    vectors = written(vectors.filter("articles > 1 OR token % 2 = 0"))
    # The tag "html" or another one is on all pages, so the widest token tells the number of articles.
    hosts = vectors.groupBy("host").agg(F.max("articles").alias("all"))
    single = vectors.filter("most = 1 AND (articles > 2 OR token % 2 = 0)").join(hosts, "host").filter("2 * articles > all")
    classes = single.groupBy("host", "one", "two").agg(F.collect_list("token").alias("tokens"))
    return classes.filter("size(tokens) > 1").groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def extract_main_text(pages: DataFrame, sent_tokens: int = SENT_TOKENS) -> DataFrame:
    """Add ``text``, the article of each page, to rows with ``url`` and ``html``; ``html`` itself is left out.

    Character references are decoded, white space in a block becomes one space, blocks are
    joined by line feeds. Null pages and pages without article text give an empty text.
    Pages without a usable address share one host. Other columns and repeated rows stay;
    a column ``text`` is replaced. An empty table gives no rows.

    Templates are sent to every task if they hold ``sent_tokens`` tokens at most.
    """
    shared_root(pages.sparkSession)
    kept = [c for c in pages.columns if c not in ("html", "text")]
    named = templates(pages).checkpoint()
    part = F.pmod(F.xxhash64("url", "html"), F.lit(HOST_PARTS))
    rows = pages.select(F.struct(*kept).alias("row"), F.col("html").cast("binary").alias("html"), host_key("url").alias("host"), part.alias("part"))
    if (named.agg(F.sum(F.size("template"))).first()[0] or 0) <= sent_tokens:
        joined = rows.join(F.broadcast(named), "host", "left")
    else:
        joined = rows.join(named.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)).cast("array<bigint>"))), ["host", "part"], "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, set[int]] = {}
        for batch in slices(batches, "html", 4 << 20):
            texts = []
            for page, host, template in zip(batch["html"].to_pylist(), batch["host"].to_pylist(), batch["template"], strict=True):
                if host not in known:
                    known = {} if len(known) > 1000 else known
                    known[host] = set(template.as_py() or ())
                texts.append(main_text((page or b"").decode("utf-8", "replace"), known[host]))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])

    schema = rows.select("row", F.lit("").alias("text")).schema
    found = joined.select("row", "html", "host", "template").mapInArrow(extract, schema)
    return found.select(*[F.col("row").getField(c).alias(c) for c in kept], "text")
