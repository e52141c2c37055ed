"""Queries on what precedes and follows cancellation requests, over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import comparison, history, movements, retention
from churnkit.operators.features import latest_activity_date
from churnkit.operators.normalize import current_accounts, daily_usage
from churnkit.operators.normalize import latest_account_row as _latest_account_row
from churnkit.sources.tables import ACCOUNTS, ACTIVITY, REQUESTS, STOP_WORDS, read_table


def request_activity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its account's whole usage history."""
    return history.request_activity_join(read_table(spark, data_dir, REQUESTS), read_table(spark, data_dir, ACTIVITY))


def usage_known_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day usage as known when each request arrived, against what is known now."""
    return history.usage_known_at_request(read_table(spark, data_dir, REQUESTS), read_table(spark, data_dir, ACTIVITY))


def silence_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How silences of two weeks or more ended, by length: when a silent account is worth a call."""
    activity = read_table(spark, data_dir, ACTIVITY)
    return retention.silence_outcomes(read_table(spark, data_dir, REQUESTS), activity, latest_activity_date(activity))


def survival_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of accounts not yet asking to cancel, by days since their start and segment."""
    accounts = current_accounts(read_table(spark, data_dir, ACCOUNTS))
    return retention.survival_by_segment(read_table(spark, data_dir, REQUESTS), accounts, latest_activity_date(read_table(spark, data_dir, ACTIVITY)))


def related_requests_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, how many accounts of the same group had asked to cancel before: whether cancellations spread."""
    accounts = _latest_account_row(read_table(spark, data_dir, ACCOUNTS))
    return retention.related_requests_before_churn(read_table(spark, data_dir, REQUESTS), accounts)


def monthly_account_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the active accounts of each month come from, and how many were lost."""
    return movements.monthly_account_movements(read_table(spark, data_dir, REQUESTS), read_table(spark, data_dir, ACTIVITY))


def emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """New complaints: words whose share of cancellation requests rises from month to month."""
    return movements.emerging_terms(read_table(spark, data_dir, REQUESTS), read_table(spark, data_dir, STOP_WORDS))


def cancellation_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of today's accounts are expected to ask to cancel within 30, 90 and 180 days, per segment."""
    accounts = current_accounts(read_table(spark, data_dir, ACCOUNTS))
    return retention.cancellation_outlook(read_table(spark, data_dir, REQUESTS), accounts, latest_activity_date(read_table(spark, data_dir, ACTIVITY)))


def churn_by_product_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products keep customers together: churn rate by every single product, pair and triple in use."""
    activity = read_table(spark, data_dir, ACTIVITY)
    return comparison.churn_by_product_set(read_table(spark, data_dir, REQUESTS), daily_usage(activity), latest_activity_date(activity))


def usage_against_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage before each cancellation against accounts of the same segment that stayed through the same days."""
    accounts = current_accounts(read_table(spark, data_dir, ACCOUNTS))
    return comparison.usage_against_peers(read_table(spark, data_dir, REQUESTS), accounts, daily_usage(read_table(spark, data_dir, ACTIVITY)))
