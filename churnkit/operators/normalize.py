"""Normalization of the raw exports into typed dimensions and facts.

Nothing here removes repeats unless its name says so: the report path keeps
every raw row, and its counts depend on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.dates import month_start, parse_date
from churnkit.functions.usage import USAGE_COLUMNS, breadth, strict_int, total_events


def dim_accounts(accounts: DataFrame) -> DataFrame:
    """Typed, renamed account attributes; one row per raw account row, repeats kept."""
    return accounts.select(
        F.col("account_id").cast("string").alias("account_id"),
        F.col("facility_id").cast("string").alias("facility_id"),
        F.col("org_id").cast("string").alias("org_id"),
        F.col("parent_account_id").cast("string").alias("parent_account_id"),
        parse_date("created_date").alias("created_date"),
        F.col("customer_segment").alias("segment"),
        F.col("channel_category").alias("market"),
        F.col("csm_status").alias("onboarding_type"),
    )


def churn_date_column(requests: DataFrame) -> str:
    """The requested-cancellation date column: churn_date, else request_date."""
    if "churn_date" in requests.columns:
        return "churn_date"
    if "request_date" in requests.columns:
        return "request_date"
    raise ValueError("requests are missing required columns: churn_date or request_date")


def with_churn_date(requests: DataFrame) -> DataFrame:
    """Requests with ``churn_date`` parsed as a DATE, taken from request_date when absent."""
    src = churn_date_column(requests)
    return requests.withColumn("churn_date", parse_date(src))


def churn_events(requests: DataFrame) -> DataFrame:
    """One normalized event per request row: parsed date, month, one reason and the notes.

    The reason is the primary reason unless it is NULL; empty or blank primary
    reasons are kept as they are. Rows with a NULL account or a bad date stay.
    """
    date_col = churn_date_column(requests)
    events = requests.select(
        F.col("account_id").cast("string").alias("account_id"),
        parse_date(date_col).alias("request_date"),
        F.coalesce(F.col("churn_primary_reason"), F.col("churn_secondary_reason")).alias("reason"),
        F.col("churn_notes").alias("notes"),
    )
    return events.select(
        "account_id",
        "request_date",
        month_start("request_date").alias("request_month"),
        "reason",
        "notes",
    )


def typed_activity(activity: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw activity with the parsed day ``dt``, the 11 usage columns as INT (NULL read as 0) and any columns to ``keep``."""
    return activity.select(
        F.col("account_id").cast("string").alias("account_id"),
        parse_date("date").alias("dt"),
        *[strict_int(c, activity.schema[c].dataType).alias(c) for c in USAGE_COLUMNS],
        *(keep or []),
    )


def fct_activity(activity: DataFrame) -> DataFrame:
    """Per raw activity row with a valid date: total events and product breadth. No rollup."""
    typed = typed_activity(activity).where(F.col("dt").isNotNull())
    return typed.select(
        "account_id",
        "dt",
        total_events().alias("events_all"),
        breadth().alias("categories_used"),
    )


def daily_usage(activity: DataFrame) -> DataFrame:
    """Usage summed per account and day, with the day's total events and breadth.

    The aggregate combines map-side first, so an account that reports from
    thousands of locations is reduced per partition before the shuffle on
    (account_id, date), and its days spread over many reducers.
    """
    typed = typed_activity(activity).where(F.col("account_id").isNotNull() & F.col("dt").isNotNull())
    sums = typed.groupBy("account_id", F.col("dt").alias("date")).agg(
        *[F.sum(F.col(c).cast("long")).alias(c) for c in USAGE_COLUMNS]
    )
    return sums.select(
        "account_id",
        "date",
        *USAGE_COLUMNS,
        total_events().alias("events_all"),
        breadth().alias("categories_used"),
    )


def latest_account_row(accounts: DataFrame, unnamed: bool = False) -> DataFrame:
    """Each account's record with the largest ``src_order``: its newest export row.

    Records without an account id are left out, since no row can refer to
    them. With ``unnamed`` the newest of them stays, as one row with a NULL id.

    ``max_by`` is an ordinary aggregate with a map-side partial step, so an
    account with a very large number of records never lands whole on one task.
    """
    cols = ["customer_segment", "channel_category", "csm_status", "created_date", "parent_account_id", "src_order"]
    picked = (
        (accounts if unnamed else accounts.where(F.col("account_id").isNotNull()))
        .groupBy(F.col("account_id").cast("string").alias("account_id"))
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("src_order")).alias("r"))
    )
    return picked.select(
        "account_id",
        F.col("r.customer_segment").alias("segment"),
        F.col("r.channel_category").alias("market"),
        F.col("r.csm_status").alias("onboarding_type"),
        parse_date(F.col("r.created_date")).alias("created_date"),
        F.col("r.parent_account_id").cast("string").alias("parent_account_id"),
        F.col("r.src_order").alias("src_order"),
    )


def current_accounts(accounts: DataFrame, unnamed: bool = False) -> DataFrame:
    """The attribute columns of :func:`latest_account_row`."""
    return latest_account_row(accounts, unnamed).select("account_id", "segment", "market", "onboarding_type", "created_date")
