"""The corpus operators as queries: functions of (spark, data_dir) over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import (
    byte_pairs,
    decontamination,
    html_text,
    language_id,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    secret_scan,
    toxicity,
    url_filter,
)
from fundlake.sources.tables import read_table


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    return language_id.predict_languages(documents, language_id.learn_from(documents))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, with a digest of the items found."""
    report = decontamination.contamination_report(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of exact and near copies of every document."""
    return near_duplicates.duplicate_classes(read_table(spark, data_dir, "documents")).drop("text_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mixture by source weights takes."""
    return mixing.taken_documents(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the pattern matches, and all spans."""
    found = personal_data.with_personal_spans(read_table(spark, data_dir, "documents"))
    kinds = personal_data.BASE_KINDS
    counts = [_count_kind(number).alias(f"n_{kind}") for number, kind in enumerate(kinds)]
    base = F.filter("spans", lambda s: s["kind"] < len(kinds))
    return found.select(
        F.col("document.doc_id").alias("doc_id"), *counts,
        F.sha2(personal_data.named_spans(base).cast("binary"), 256).alias("base_sha256"),
        personal_data.named_spans(F.col("spans")).alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the pattern matches, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", *[_count_kind(number).alias(f"n_{kind}") for number, kind in enumerate(secret_scan.KINDS[:3])],
        F.sha2(secret_scan.named_spans(base).cast("binary"), 256).alias("base_sha256"),
        secret_scan.named_spans(F.col("spans")).alias("spans"),
    )


def _count_kind(number: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every document passes the quality rules, with the figures they rest on."""
    judged = quality_rules.judge_quality(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "stats.*", "base_failed", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_pages(read_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, read_table(spark, data_dir, "labels")))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    ranks = byte_pairs.read_ranks()
    encoded = read_table(spark, data_dir, "documents").select("doc_id", byte_pairs.token_ids("text", ranks).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.token_bytes("ids", ranks), 256).alias("decoded_sha256"),
    )
