"""One function per operator: it reads whole tables, or takes them, and returns a digest per row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.bpe import encode_texts
from salesflow.llm.dialogues import apply_edits, digest_conversations, find_edits
from salesflow.llm.licenses import scan_licenses
from salesflow.llm.line_dedup import dedup_lines
from salesflow.llm.mixing import mix_sources
from salesflow.llm.neighbours import nearest_neighbours
from salesflow.llm.ngram_join import join_similar
from salesflow.llm.pages import extract_main_text
from salesflow.llm.periods import find_runs
from salesflow.llm.ppm import score_texts
from salesflow.llm.quality import quality_verdicts
from salesflow.llm.toxicity import fit_toxicity, score_toxicity
from salesflow.llm.url_filter import judge_urls


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(table(spark, data_dir, "documents").select("doc_id", "text"), file).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality_verdicts(docs, table(spark, data_dir, "labels").select("doc_id", "quality")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log chances of every document by models of nine tenths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", (fold("doc_id", 10) == 0).alias("held_out"))
    return score_texts(docs).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def fold(column: str, parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to; 1 for a null id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts, F.lit(1))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a network fitted on three of four label folds."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, table(spark, data_dir, "labels").filter(fold("doc_id", 4) != 2))
    # The text itself isn't needed after scoring; the flag takes its place.
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by similar word sequences."""
    return join_similar(table(spark, data_dir, "documents").select("doc_id", "text"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return dedup_lines(table(spark, data_dir, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all others."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


#: Addresses that are decided by hand; the rest is left to the link graph.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(pages: DataFrame) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return judge_urls(pages.select("page_id", "url", "html"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns for every ``conv_id`` of ``conversations``, with turns or without."""
    edits = find_edits(turns).checkpoint()
    digests = digest_conversations(apply_edits(turns, edits))
    every = conversations.select("conv_id").distinct().join(edits, "conv_id", "left").join(digests, "conv_id", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return every.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))


def word_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the longest one, and digests of all runs and of the text without them."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    found = find_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    length, period = F.col("longest")["length"], -F.col("longest")["period"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest")["start"]).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
