"""Reports over the tables of a data folder, one for each operation on training text."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewise.llm import chat
from candlewise.llm.byte_bpe import round_trip_digests
from candlewise.llm.decontaminate import find_leaks
from candlewise.llm.fingerprints import similar_fingerprints
from candlewise.llm.language_id import identify_language
from candlewise.llm.language_model import score_rows
from candlewise.llm.licenses import find_licenses
from candlewise.llm.near_duplicates import near_duplicates
from candlewise.llm.secret_scan import KINDS, find_secrets
from candlewise.llm.source_audit import audit_sources
from candlewise.llm.token_counts import count_tokens
from candlewise.llm.top_k import top_k
from candlewise.sources.tables import read_table

#: Tokens that fit into a model's context.
CONTEXT_TOKENS = 1024
VOCABULARY = "byte_bpe_50k.json"


def tokenizer_definition(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def fold(count: int) -> Column:
    """One of ``count`` parts of the documents, fixed by doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts by kind, a digest of the plain matches, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    # A document is the smallest unit that is copied as a whole; its source owns it.
    found = find_secrets(docs.select("doc_id", F.col("doc_id").alias("repository"), F.col("source").alias("owner"), "text"))
    kinds = [kind for kind, *_ in KINDS]
    base = F.filter("findings", lambda f: f["kind"].isin(kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def number(field: str, value: str) -> Column:
        return F.size(F.filter("findings", lambda f: f[field] == value)).cast("bigint").alias(f"n_{value}")

    return found.select("doc_id", *(number("kind", k) for k in kinds), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"), number("verdict", "live"), number("verdict", "copied"))


def round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and checksums of each document's ids and of the text decoded from them."""
    return round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_definition())


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document and whether they exceed the context."""
    counted = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_definition())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Checksums of conversations (conv_id, turn, role, text) as read back from their formatted text."""
    content = turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts"))
    joined = chat.join_conversations(chat.format_turns(content)).select(
        "conv_id", "attachments", F.length("formatted").cast("bigint").alias("formatted_chars"),
        chat.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(chat.read_loss(F.col("formatted"), F.col("loss")), "").alias("learned"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return joined.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
                         F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                         "formatted_chars", F.size("attachments").cast("bigint").alias("n_attachments"))


def licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases, labels and confidence of each document."""
    found = find_licenses(read_table(spark, data_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    named = F.col("phrases.label")
    # Priorities run from 1, a bare name, to 4, an identifier.
    strongest = F.coalesce(F.array_max("detections.priority") / 4.0, F.when(F.size("phrases") > 0, 0.25), F.lit(0.0))
    return found.select("doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
                        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
                        joined(named).alias("base_labels"), joined(F.concat(named, "detections.label")).alias("labels"),
                        strongest.cast("double").alias("score"))


def similar_vectors_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most similar other vectors of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    x = F.col("embedding")
    sound = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.where(x.isNotNull() & sound).select(F.col("vec_id").alias("id"), F.transform(
        x, lambda v: F.floor(256 * v.cast("double"))).alias("weights"))
    return top_k(rows, rows.where("id % 50 = 0"), k)


def text_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under models of nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    # A null doc_id is in no part, so its text is scored but not learned.
    scored = score_rows(docs.select("doc_id", "text", F.lit(True).alias("scored"), F.coalesce(fold(10) != 0, F.lit(False)).alias("learned")))
    return scored.select("doc_id", (fold(10) == 0).alias("held_out"), *scored.columns[1:])


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify_language(docs, docs.where(fold(3) != 1))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of each document, by pairs of words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and its group of documents with similar ones."""
    return similar_fingerprints(read_table(spark, data_dir, "documents"))


def source_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ from one another, and by which terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))
