"""Account lifecycle queries over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import lifecycle
from churnkit.operators.features import latest_activity_date
from churnkit.operators.normalize import current_accounts, daily_usage
from churnkit.sources.tables import ACCOUNTS, ACTIVITY, REQUESTS, read_table


def product_usage_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, mean 30-day usage of churned versus retained rows: which products decline first."""
    activity = read_table(spark, data_dir, ACTIVITY)
    rows = lifecycle.product_lookback(
        read_table(spark, data_dir, REQUESTS), daily_usage(activity), latest_activity_date(activity)
    )
    return lifecycle.product_usage_before_churn(rows)


def account_lifecycle_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account on record: created date, first and last activity, requests, saves and win-backs."""
    return lifecycle.account_lifecycle_timeline(
        current_accounts(read_table(spark, data_dir, ACCOUNTS)),
        daily_usage(read_table(spark, data_dir, ACTIVITY)),
        read_table(spark, data_dir, REQUESTS),
    )


def cohort_retention_by_start_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per creation month with the share still active 30, 90 and 180 days later."""
    return lifecycle.cohort_retention_by_start_month(account_lifecycle_timeline(spark, data_dir))


def location_usage_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: locations, events and the busiest location's share, to tell site closures from decline."""
    return lifecycle.location_usage_concentration(read_table(spark, data_dir, ACTIVITY))


def churn_reason_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary reason of each repeat request against the account's previous one, with saves."""
    return lifecycle.reason_transitions(read_table(spark, data_dir, REQUESTS))


def location_decline_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: the account's locations active in the 30 days before it, the 30 before those, and gone silent."""
    return lifecycle.location_decline(read_table(spark, data_dir, REQUESTS), read_table(spark, data_dir, ACTIVITY))
