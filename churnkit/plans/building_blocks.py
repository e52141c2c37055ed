"""The individual operators of the three paths, each runnable on its own over the tables.

These expose the steps that the larger queries compose (scans and sinks,
casts and measures, joins, lookbacks, labels) so each can be inspected and
tested over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.usage import breadth, total_events, whole_number
from churnkit.operators import cohort as cohort_ops
from churnkit.operators import features, reports, sentiment, text
from churnkit.operators.normalize import daily_usage, typed_activity
from churnkit.plans import cohort, io
from churnkit.plans.incremental import state_dir
from churnkit.sources import files
from churnkit.sources.tables import (
    ACCOUNTS,
    ACTIVITY,
    LEXICON,
    REQUESTS,
    STOP_WORDS,
    read_table,
    require_activity_columns,
    require_columns,
    require_request_columns,
)


def _export_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    return f"{state_dir(spark, name, data_dir)}/export"


# Scans and sinks ------------------------------------------------------------------


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests exported as comma-separated text, read back with a header and inferred types."""
    path = _export_dir(spark, "scan_csv_inferred", data_dir)
    files.export_csv(read_table(spark, data_dir, REQUESTS), path)
    return files.read_csv_inferred(spark, path)


def scan_csv_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests read from a comma-separated export with their date columns parsed, month first."""
    requests = read_table(spark, data_dir, REQUESTS)
    path = _export_dir(spark, "scan_csv_dates", data_dir)
    files.export_csv(requests, path)
    return io.parse_request_date_columns(files.read_csv(spark, path, requests.schema))


def validate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table after its required columns were checked (a schema check, no job)."""
    requests = require_request_columns(read_table(spark, data_dir, REQUESTS))
    require_columns(read_table(spark, data_dir, ACCOUNTS), ["account_id"], ACCOUNTS)
    require_activity_columns(read_table(spark, data_dir, ACTIVITY), with_usage=True)
    return requests


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched cancellations written once as a table and read back for reuse."""
    path = f"{state_dir(spark, 'materialize_table', data_dir)}/churn_enriched"
    reports.churn_enriched(
        read_table(spark, data_dir, REQUESTS), read_table(spark, data_dir, ACCOUNTS), read_table(spark, data_dir, ACTIVITY)
    ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk indicators written as comma-separated text (NULL an empty field) and read back."""
    risk = reports.risk_indicators(_enriched(spark, data_dir))
    path = _export_dir(spark, "export_csv", data_dir)
    files.export_csv(risk, path)
    return files.read_csv(spark, path, risk.schema)


# Casts and per-row measures --------------------------------------------------------


def usage_cast_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity with the 11 usage columns cast to INT, NULL read as 0, and the parsed day."""
    return typed_activity(read_table(spark, data_dir, ACTIVITY))


def usage_coerce_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity with every *_usage and *_access column leniently coerced: junk and NULL give 0."""
    activity = read_table(spark, data_dir, ACTIVITY)
    cols = [c for c in activity.columns if c.endswith("_usage") or c.endswith("_access")]
    return activity.withColumns({c: whole_number(F.col(c), activity.schema[c].dataType) for c in cols})


def usage_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw activity row, the sum of its usage columns."""
    typed = typed_activity(read_table(spark, data_dir, ACTIVITY))
    return typed.select("account_id", "dt", total_events().alias("events_all"))


def usage_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw activity row, the number of usage columns above 0."""
    typed = typed_activity(read_table(spark, data_dir, ACTIVITY))
    return typed.select("account_id", "dt", breadth().alias("categories_used"))


def recency_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from last activity and from account creation to each enriched cancellation."""
    return _enriched(spark, data_dir).select(
        "account_id", "churn_dt", "last_active_dt", "created_date", "days_since_last_use", "tenure_days"
    )


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_enriched(
        read_table(spark, data_dir, REQUESTS), read_table(spark, data_dir, ACCOUNTS), read_table(spark, data_dir, ACTIVITY)
    )


def breadth_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled cohort rows with their peak 30-day breadth bucket (NULL for breadth 11)."""
    return cohort.labeled_cohort(spark, data_dir).withColumn("breadth_30d_bucket", cohort_ops.breadth_bucket())


def inactivity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled cohort rows with the 14-day inactivity flag."""
    return cohort.labeled_cohort(spark, data_dir).withColumn("no_use_14d", cohort_ops.inactivity_flag())


# Joins and lookbacks ---------------------------------------------------------------


def _request_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        features.request_anchors(read_table(spark, data_dir, REQUESTS))
        .select(F.col("account_id").cast("string").alias("account_id"), "churn_dt")
        .where(F.col("account_id").isNotNull() & F.col("churn_dt").isNotNull())
        .distinct()
    )


def activity_before_request(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Each dated request's account days in the ``days`` before it; requests without any survive.

    A bucketed range join: each request meets at most ``2 * days`` candidate
    days of its account, never its whole history.
    """
    anchors = _request_anchors(spark, data_dir)
    daily = daily_usage(read_table(spark, data_dir, ACTIVITY)).select("account_id", "date", "events_all", "categories_used")
    return features.lookback_pairs(anchors, daily, days).select(
        "account_id", "churn_dt", "date", "events_all", "categories_used"
    )


def lookback_range_join(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Each dated request's account days in the ``days`` before it (only matching pairs)."""
    anchors = _request_anchors(spark, data_dir)
    daily = daily_usage(read_table(spark, data_dir, ACTIVITY)).select("account_id", "date", "events_all", "categories_used")
    return features.lookback_pairs(anchors, daily, days, how="inner").select(
        "account_id", "churn_dt", "date", "events_all", "categories_used"
    )


def last_activity_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct dated request's latest account day strictly before it, however old."""
    anchors = _request_anchors(spark, data_dir).withColumnRenamed("churn_dt", "anchor_dt")
    daily = daily_usage(read_table(spark, data_dir, ACTIVITY))
    return features.anchor_features(anchors, daily, ()).select(
        "account_id", F.col("anchor_dt").alias("churn_dt"), "last_active_dt"
    )


def lookback_aggregate(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Events, active days and peak breadth in a ``days`` lookback per distinct dated request; 0 when empty."""
    anchors = _request_anchors(spark, data_dir).withColumnRenamed("churn_dt", "anchor_dt")
    daily = daily_usage(read_table(spark, data_dir, ACTIVITY))
    feats = features.anchor_features(anchors, daily, (days,))
    return feats.select(
        "account_id",
        F.col("anchor_dt").alias("churn_dt"),
        F.coalesce(f"events_{days}d", F.lit(0).cast("long")).alias(f"events_{days}d"),
        F.coalesce(f"active_days_{days}d", F.lit(0).cast("long")).alias(f"active_days_{days}d"),
        F.coalesce(f"breadth_max_{days}d", F.lit(0)).alias(f"breadth_max_{days}d"),
    )


def attach_account_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled cohort rows with their account's current attributes."""
    return cohort.cohort_with_attributes(spark, data_dir)


def retained_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily usage rows of the retained accounts (a semi join)."""
    activity = read_table(spark, data_dir, ACTIVITY)
    daily = daily_usage(activity)
    ids = features.retained_accounts(read_table(spark, data_dir, REQUESTS), daily)
    return daily.join(ids, "account_id", "left_semi")


def retained_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each retained account with the shared churn date (latest activity date) and its anchor a day later."""
    activity = read_table(spark, data_dir, ACTIVITY)
    latest = features.latest_activity_date(activity)
    ids = features.retained_accounts(read_table(spark, data_dir, REQUESTS), daily_usage(activity))
    return ids.select("account_id", latest.alias("churn_dt"), F.date_add(latest, 1).alias("anchor_dt"))


# Text steps ------------------------------------------------------------------------


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = text.cleaned_requests(read_table(spark, data_dir, REQUESTS), read_table(spark, data_dir, STOP_WORDS))
    return sentiment.with_sentiment(cleaned, read_table(spark, data_dir, LEXICON))


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity of each request row's cleaned text."""
    return _scored(spark, data_dir).select("request_id", "weighted_text", "sentiment")


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of each request row's polarity: Positive above 0.05, Negative below -0.05."""
    return _scored(spark, data_dir).select("request_id", "sentiment", "sentiment_label")


def enriched_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request row and column plus the weighted, cleaned and scored text."""
    requests = read_table(spark, data_dir, REQUESTS)
    return _scored(spark, data_dir).select(
        *requests.columns, "weighted_text_raw", "weighted_text", "sentiment", "sentiment_label"
    )

