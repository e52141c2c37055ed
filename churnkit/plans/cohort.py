"""Cohort-path queries over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import cohort as ops
from churnkit.operators import features
from churnkit.operators.normalize import current_accounts
from churnkit.operators.normalize import daily_usage as _daily_usage
from churnkit.operators.normalize import latest_account_row as _latest_account_row
from churnkit.sources.tables import ACCOUNTS, ACTIVITY, REQUESTS, read_table


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's usage summed per account and day, with events and breadth."""
    return _daily_usage(read_table(spark, data_dir, ACTIVITY))


def churned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """7, 30 and 60-day features for every request row."""
    activity = read_table(spark, data_dir, ACTIVITY)
    return features.churned_features(read_table(spark, data_dir, REQUESTS), _daily_usage(activity))


def retained_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with dated activity and no request at all."""
    activity = read_table(spark, data_dir, ACTIVITY)
    return features.retained_accounts(read_table(spark, data_dir, REQUESTS), _daily_usage(activity))


def retained_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of retained accounts, anchored the day after the latest activity date."""
    activity = read_table(spark, data_dir, ACTIVITY)
    return features.retained_features(
        read_table(spark, data_dir, REQUESTS),
        _daily_usage(activity),
        features.latest_activity_date(activity),
    )


def labeled_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned and retained rows with a 0/1 label."""
    activity = read_table(spark, data_dir, ACTIVITY)
    requests = read_table(spark, data_dir, REQUESTS)
    daily = _daily_usage(activity)
    churned = features.churned_features(requests, daily)
    retained = features.retained_features(requests, daily, features.latest_activity_date(activity))
    return ops.labeled_cohort(churned, retained)


def latest_account_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's newest record in export order; records without an account id count as one account."""
    return current_accounts(read_table(spark, data_dir, ACCOUNTS), unnamed=True)


def cohort_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled cohort rows with their account's current attributes."""
    current = current_accounts(read_table(spark, data_dir, ACCOUNTS))
    return ops.cohort_with_attributes(labeled_cohort(spark, data_dir), current)


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned versus retained mean of each feature."""
    return ops.feature_means(labeled_cohort(spark, data_dir))


def churn_rate_by_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by peak 30-day breadth bucket."""
    return ops.churn_rate_by_breadth(spark, labeled_cohort(spark, data_dir))


def churn_rate_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of rows idle at least 14 days versus the rest."""
    return ops.churn_rate_by_inactivity(labeled_cohort(spark, data_dir))


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per current segment."""
    return ops.churn_rate_by(cohort_with_attributes(spark, data_dir), "segment")


def churn_rate_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per current acquisition channel."""
    return ops.churn_rate_by(cohort_with_attributes(spark, data_dir), "market")


def churn_rate_by_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per current success-management status."""
    return ops.churn_rate_by(cohort_with_attributes(spark, data_dir), "onboarding_type")


def modeling_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready cohort rows."""
    return ops.modeling_dataset(cohort_with_attributes(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten rows of the modeling dataset by account, date and label."""
    return ops.preview_rows(modeling_dataset(spark, data_dir))


def lookback_activity_window(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Events, active days and peak breadth in an N-day lookback before each request."""
    activity = read_table(spark, data_dir, ACTIVITY)
    return features.lookback_window(read_table(spark, data_dir, REQUESTS), _daily_usage(activity), days)


def usage_trend_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events in the last 30 days against the 30 days before, per request row."""
    return ops.usage_trend(churned_features(spark, data_dir))


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of 30-day events for churned and retained rows."""
    return ops.usage_quantiles(labeled_cohort(spark, data_dir))
