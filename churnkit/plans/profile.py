"""Usage-profile, data-quality, request-summary and hierarchy queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import hierarchy, profile
from churnkit.operators.normalize import current_accounts
from churnkit.operators.normalize import daily_usage as _daily_usage
from churnkit.sources.tables import ACCOUNTS, ACTIVITY, REQUESTS, read_table


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily_usage(read_table(spark, data_dir, ACTIVITY))


def activity_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row data-quality profile of the activity feed."""
    return profile.activity_quality_profile(read_table(spark, data_dir, ACTIVITY), read_table(spark, data_dir, ACCOUNTS))


def late_activity_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usage month, how many activity rows arrived late."""
    return profile.late_activity_arrivals(read_table(spark, data_dir, ACTIVITY))


def top_accounts_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 accounts with the most activity rows."""
    return profile.top_accounts_by_rows(read_table(spark, data_dir, ACTIVITY))


def access_flags_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently coerced access flags per account and day."""
    return profile.access_flags_lenient(read_table(spark, data_dir, ACTIVITY))


def weekly_product_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts using each product per week."""
    return profile.weekly_product_adoption(_daily(spark, data_dir))


def daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and using accounts per day."""
    return profile.daily_active_accounts(_daily(spark, data_dir))


def account_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime usage profile per account."""
    return profile.account_usage_summary(_daily(spark, data_dir))


def breadth_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-days per number of products used."""
    return profile.breadth_distribution(_daily(spark, data_dir))


def approx_monthly_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active accounts per month and product."""
    return profile.approx_monthly_active_accounts(_daily(spark, data_dir))


def accounts_never_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts on record that never have a dated activity row."""
    return profile.accounts_never_active(
        current_accounts(read_table(spark, data_dir, ACCOUNTS)),
        _daily(spark, data_dir),
        read_table(spark, data_dir, REQUESTS),
    )


def activity_after_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose account kept using the product on or after the request date."""
    return profile.activity_after_request(read_table(spark, data_dir, REQUESTS), _daily(spark, data_dir))


def repeat_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that asked to cancel more than once."""
    return profile.repeat_requesters(read_table(spark, data_dir, REQUESTS))


def save_winback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly requests, saves and win-backs."""
    return profile.save_winback_summary(read_table(spark, data_dir, REQUESTS))


def segment_churn_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: accounts on record, active, requested and retained."""
    return profile.segment_churn_funnel(
        current_accounts(read_table(spark, data_dir, ACCOUNTS)),
        _daily(spark, data_dir),
        read_table(spark, data_dir, REQUESTS),
    )


def account_hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level parent of every account, loops flagged."""
    return hierarchy.account_hierarchy_roots(read_table(spark, data_dir, ACCOUNTS))


def churn_by_root_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and cancelling accounts per organisation tree."""
    roots = hierarchy.account_hierarchy_roots(read_table(spark, data_dir, ACCOUNTS))
    return hierarchy.churn_by_root_account(roots, read_table(spark, data_dir, REQUESTS))


def request_quality_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request row with its first problem, NULL when usable."""
    return profile.request_problems(read_table(spark, data_dir, REQUESTS), read_table(spark, data_dir, ACCOUNTS))


def quarantined_requests(problems: DataFrame) -> DataFrame:
    return problems.where(F.col("problem").isNotNull()).select("request_id", "account_id", "churn_date", "problem")
