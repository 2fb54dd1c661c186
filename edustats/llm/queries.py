"""The text preparation operations bound to a folder of stored tables.

Each function takes (spark, data_dir) and returns the full result over the
whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.llm import near_duplicates as near
from edustats.llm import (
    exact_duplicates, html_text, packing, quality_rules, repeated_passages, sampled_encoding, similar_vectors, surrogates,
    token_alignment, token_counts, url_filter,
)
from edustats.session import stored
from edustats.sources.tables import load_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: doc_id, class_id, kept."""
    return near.near_duplicates(spark, load_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality_rules.apply_rules(load_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *(f"quality.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))


#: The site policy for crawled pages.
URL_RULES = (
    url_filter.UrlRule("com", "/", "allow"),
    url_filter.UrlRule("example.com", "/en/", "block"),
    url_filter.UrlRule("www.example.com", "/en/", "allow"),
    url_filter.UrlRule("net", "/es/", "block"),
    url_filter.UrlRule("net", "/fr/", "block"),
)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(spark, pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: str = "documents") -> DataFrame:
    """Every document with surrogates in place of personal data: doc_id, text, n_entities."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(spark, docs, key)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document: doc_id, n_tokens."""
    return token_counts.count_tokens(load_table(spark, data_dir, "documents"))


def documents_sampled_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in sampled word pieces, and the text read back from them: doc_id, ids, text."""
    return sampled_encoding.encode_sampled(load_table(spark, data_dir, "documents"), decoded="text")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack(spark, load_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page: page_id, url, text, n_chars."""
    texts = html_text.extract_text(load_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every embedding to those with a cosine of 0.95 or more."""
    return similar_vectors.similar_vectors(spark, load_table(spark, data_dir, "embeddings"))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of passages of 50 words or more that also stand in an earlier document."""
    return repeated_passages.repeated_passages(spark, load_table(spark, data_dir, "documents"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and the one that stays of each group."""
    return exact_duplicates.exact_duplicates(spark, load_table(spark, data_dir, "documents"))


def aligned_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are in all documents.

    groups_sha256 is a digest of the groups, to compare documents or runs without storing all ids.
    """
    aligned = token_alignment.align(load_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = stored(spark, aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), digest, "links"), "aligned-tokens")
    counts = token_alignment.count_links(aligned)
    return token_alignment.sum_links(aligned, counts, token_alignment.most_frequent_partner(counts))
