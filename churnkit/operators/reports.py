"""Report path: enriched cancellations and the reports built on them.

Every request row with an account and a valid date is kept, once per matching
account record, so the reports count rows, not accounts. Report aggregates run
over a few columns of the enriched rows and shuffle only their grouped results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.dates import month_start
from churnkit.operators.features import fct_prechurn
from churnkit.operators.normalize import churn_events, dim_accounts, fct_activity

ENRICHED_COLUMNS = [
    "account_id",
    "churn_dt",
    "reason",
    "segment",
    "market",
    "onboarding_type",
    "created_date",
    "last_active_dt",
    "events_7d",
    "events_30d",
    "active_days_30d",
    "max_categories_30d",
    "days_since_last_use",
    "tenure_days",
]


def round_half_away(x: Column, digits: int) -> Column:
    """Round a DOUBLE half away from zero at ``digits`` decimals, by its decimal value: 0.575 gives 0.58."""
    return F.round(x.cast("double"), digits)


def churn_enriched_from(events: DataFrame, prechurn: DataFrame, accounts_dim: DataFrame) -> DataFrame:
    """Join dated requests to their pre-request features and every matching account row."""
    dated = events.where(F.col("account_id").isNotNull() & F.col("request_date").isNotNull()).select(
        "account_id", F.col("request_date").alias("churn_dt"), "reason"
    )
    with_feats = dated.join(prechurn, on=["account_id", "churn_dt"], how="inner")
    dims = accounts_dim.select("account_id", "segment", "market", "onboarding_type", "created_date")
    joined = with_feats.join(dims, on="account_id", how="left")
    return joined.select(
        "account_id",
        "churn_dt",
        "reason",
        "segment",
        "market",
        "onboarding_type",
        "created_date",
        "last_active_dt",
        "events_7d",
        "events_30d",
        "active_days_30d",
        "max_categories_30d",
        F.datediff("churn_dt", "last_active_dt").alias("days_since_last_use"),
        F.datediff("churn_dt", "created_date").alias("tenure_days"),
    )


def churn_enriched(requests: DataFrame, accounts: DataFrame, activity: DataFrame) -> DataFrame:
    """Raw requests, accounts and activity to enriched cancellation rows."""
    events = churn_events(requests)
    prechurn = fct_prechurn(events, fct_activity(activity), include_unkeyed=False)
    return churn_enriched_from(events, prechurn, dim_accounts(accounts))


def _grand_total() -> Window:
    # Used only on grouped rows, one per report key.
    return Window.partitionBy()


def top_reasons(enriched: DataFrame) -> DataFrame:
    """Rows and share of all rows per reason, largest first, ties by reason (NULL last)."""
    counts = enriched.groupBy("reason").agg(F.count("*").alias("n"))
    pct = round_half_away(F.lit(100.0) * F.col("n") / F.sum("n").over(_grand_total()), 1)
    return counts.select("reason", "n", pct.alias("pct")).orderBy(
        F.col("n").desc(), F.col("reason").asc_nulls_last()
    )


def monthly_churn(enriched: DataFrame) -> DataFrame:
    """Enriched rows per calendar month, ascending; empty months are absent."""
    return (
        enriched.groupBy(month_start("churn_dt").alias("month"))
        .agg(F.count("*").alias("churned"))
        .orderBy("month")
    )


def reasons_by_segment(enriched: DataFrame) -> DataFrame:
    """Rows per (segment, reason) pair that occurs; NULL is a group in either column."""
    return enriched.groupBy("segment", "reason").agg(F.count("*").alias("n"))


def usage_by_segment(enriched: DataFrame) -> DataFrame:
    """NULL-skipping means of 30-day events, active days and recency per segment, to 2 decimals."""
    return (
        enriched.groupBy("segment")
        .agg(
            round_half_away(F.avg("events_30d"), 2).alias("avg_events_30d"),
            round_half_away(F.avg("active_days_30d"), 2).alias("avg_active_days_30d"),
            round_half_away(F.avg("days_since_last_use"), 2).alias("avg_days_since_last_use"),
        )
        .orderBy(F.col("segment").asc_nulls_last())
    )


def risk_indicators(enriched: DataFrame) -> DataFrame:
    """Per-cancellation risk signals, NULLs kept, no score."""
    return enriched.select(
        "account_id",
        "segment",
        "market",
        "onboarding_type",
        "events_30d",
        "active_days_30d",
        "max_categories_30d",
        "days_since_last_use",
        "tenure_days",
    )


def imputed_features(enriched: DataFrame) -> DataFrame:
    """Model-ready churned rows with fixed defaults: 999 recency, 0 numbers, ``UNK`` categories."""
    return enriched.select(
        F.lit(1).alias("churned"),
        F.coalesce("events_30d", F.lit(0).cast("long")).alias("events_30d"),
        F.coalesce("active_days_30d", F.lit(0).cast("long")).alias("active_days_30d"),
        F.coalesce("max_categories_30d", F.lit(0)).alias("max_categories_30d"),
        F.coalesce("days_since_last_use", F.lit(999)).alias("days_since_last_use"),
        F.coalesce("tenure_days", F.lit(0)).alias("tenure_days"),
        F.coalesce("segment", F.lit("UNK")).alias("segment"),
        F.coalesce("market", F.lit("UNK")).alias("market"),
        F.coalesce("onboarding_type", F.lit("UNK")).alias("onboarding_type"),
    )


def monthly_churn_by_segment(enriched: DataFrame) -> DataFrame:
    """Enriched rows per month and segment, ordered by month then segment (NULL last)."""
    return (
        enriched.groupBy(month_start("churn_dt").alias("month"), "segment")
        .agg(F.count("*").alias("churned"))
        .orderBy("month", F.col("segment").asc_nulls_last())
    )


def reasons_by_month(enriched: DataFrame) -> DataFrame:
    """Rows per month and reason with the reason's unrounded share of the month."""
    counts = enriched.groupBy(month_start("churn_dt").alias("month"), "reason").agg(F.count("*").alias("n"))
    month_total = F.sum("n").over(Window.partitionBy("month"))
    return counts.select("month", "reason", "n", (F.lit(100.0) * F.col("n") / month_total).alias("pct")).orderBy(
        "month", F.col("n").desc(), F.col("reason").asc_nulls_last()
    )


# Tenure bands in days: (label, lower bound inclusive, upper bound exclusive).
TENURE_BANDS = [("0-89", 0, 90), ("90-179", 90, 180), ("180-364", 180, 365), ("365-729", 365, 730)]


def tenure_band(days: Column) -> Column:
    expr = F.when(days.isNull(), F.lit("unknown")).when(days < 0, F.lit("negative"))
    for label, low, high in TENURE_BANDS:
        expr = expr.when((days >= low) & (days < high), F.lit(label))
    return expr.otherwise(F.lit("730+"))


def churn_by_tenure_band(enriched: DataFrame) -> DataFrame:
    """Enriched rows, mean 30-day events and rows without history per tenure band."""
    return (
        enriched.groupBy(tenure_band(F.col("tenure_days")).alias("tenure_band"))
        .agg(
            F.count("*").alias("n"),
            F.avg("events_30d").alias("avg_events_30d"),
            F.count_if(F.col("last_active_dt").isNull()).alias("no_history"),
        )
        .orderBy(F.col("n").desc(), "tenure_band")
    )
