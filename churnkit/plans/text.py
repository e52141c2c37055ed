"""Text-path queries over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.text import blank_as
from churnkit.operators import sentiment as sent
from churnkit.operators import text as ops
from churnkit.operators import themes
from churnkit.operators.normalize import current_accounts
from churnkit.sources.tables import ACCOUNTS, LEXICON, REQUESTS, STOP_WORDS, read_table


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cleaned_requests(read_table(spark, data_dir, REQUESTS), read_table(spark, data_dir, STOP_WORDS))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return sent.with_sentiment(_cleaned(spark, data_dir), read_table(spark, data_dir, LEXICON))


def weighted_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason-weighted text per request row."""
    return ops.with_weighted_text(read_table(spark, data_dir, REQUESTS)).select("request_id", "weighted_text_raw")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned weighted text per request row."""
    return _cleaned(spark, data_dir).select("request_id", "weighted_text")


def text_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with usable text after cleaning, and all requests."""
    return ops.text_coverage(_cleaned(spark, data_dir))


def note_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon polarity and label per request row."""
    return _scored(spark, data_dir).select("request_id", "sentiment", "sentiment_label")


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per sentiment label."""
    return sent.sentiment_distribution(_scored(spark, data_dir))


def sentiment_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean note polarity over all request rows."""
    return sent.sentiment_mean(_scored(spark, data_dir))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5,000 most frequent terms of the cleaned text."""
    return ops.term_frequencies(_cleaned(spark, data_dir))


def doc_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse request-by-term counts over the vocabulary."""
    cleaned = _cleaned(spark, data_dir)
    return ops.doc_term_counts(cleaned, ops.term_frequencies(cleaned))


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 most frequent terms."""
    return ops.top_keywords(ops.term_frequencies(_cleaned(spark, data_dir)))


def keyword_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-cloud weights of the top keywords."""
    return ops.keyword_weights(ops.top_keywords(ops.term_frequencies(_cleaned(spark, data_dir))))


def top_primary_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most common primary reasons, blanks as Unknown."""
    return ops.top_reason_values(read_table(spark, data_dir, REQUESTS), "churn_primary_reason")


def top_secondary_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most common secondary reasons, blanks as Unknown."""
    return ops.top_reason_values(read_table(spark, data_dir, REQUESTS), "churn_secondary_reason")


def keywords_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent terms within each primary reason."""
    return ops.keywords_by_reason(_cleaned(spark, data_dir))


def sentiment_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment and label mix per primary reason."""
    scored = _scored(spark, data_dir).withColumn("reason", blank_as("churn_primary_reason"))
    return sent.sentiment_by_group(scored, "reason")


def sentiment_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment and share of negative notes per current account segment."""
    scored = _scored(spark, data_dir)
    current = current_accounts(read_table(spark, data_dir, ACCOUNTS)).select("account_id", "segment")
    joined = scored.join(current, "account_id", "left")
    return (
        joined.groupBy("segment")
        .agg(
            F.count("*").alias("n"),
            F.avg("sentiment").cast("double").alias("avg_sentiment"),
            F.avg((F.col("sentiment_label") == "Negative").cast("double")).alias("negative_share"),
        )
        .orderBy(F.col("n").desc(), F.col("segment").asc_nulls_last())
    )


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent terms for very large note volumes, from mergeable per-partition counts."""
    return ops.approx_top_terms(_cleaned(spark, data_dir))


def cancellation_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's theme among a few that its words suggest, with the theme's leading terms."""
    return themes.request_themes(_cleaned(spark, data_dir))
