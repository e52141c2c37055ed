"""Report-path queries over the tables of one folder.

Each function takes a session and the folder holding the raw tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import reports
from churnkit.operators.features import fct_prechurn as _fct_prechurn
from churnkit.operators.normalize import churn_events as _churn_events
from churnkit.operators.normalize import dim_accounts as _dim_accounts
from churnkit.operators.normalize import fct_activity as _fct_activity
from churnkit.sources.tables import ACCOUNTS, ACTIVITY, REQUESTS, read_table


def dim_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, renamed account attributes, one row per raw account row."""
    return _dim_accounts(read_table(spark, data_dir, ACCOUNTS))


def churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized cancellation events, one per request row."""
    return _churn_events(read_table(spark, data_dir, REQUESTS))


def fct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed activity facts per raw row with a valid date."""
    return _fct_activity(read_table(spark, data_dir, ACTIVITY))


def fct_prechurn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time usage before each distinct (account, request date)."""
    events = _churn_events(read_table(spark, data_dir, REQUESTS))
    return _fct_prechurn(events, _fct_activity(read_table(spark, data_dir, ACTIVITY)))


def churn_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched cancellations: attributes, pre-request usage, recency and tenure."""
    return reports.churn_enriched(
        read_table(spark, data_dir, REQUESTS),
        read_table(spark, data_dir, ACCOUNTS),
        read_table(spark, data_dir, ACTIVITY),
    )


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of enriched cancellations per reason, largest first."""
    return reports.top_reasons(churn_enriched(spark, data_dir))


def monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched cancellation rows per calendar month."""
    return reports.monthly_churn(churn_enriched(spark, data_dir))


def reasons_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched cancellations per segment and reason."""
    return reports.reasons_by_segment(churn_enriched(spark, data_dir))


def usage_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 30-day usage, active days and recency per segment."""
    return reports.usage_by_segment(churn_enriched(spark, data_dir))


def risk_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cancellation risk signals, NULLs kept."""
    return reports.risk_indicators(churn_enriched(spark, data_dir))


def imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-path churned rows with NULLs imputed by fixed defaults."""
    return reports.imputed_features(churn_enriched(spark, data_dir))


def monthly_churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly churn trend split by segment."""
    return reports.monthly_churn_by_segment(churn_enriched(spark, data_dir))


def reasons_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons per month with each reason's share of the month."""
    return reports.reasons_by_month(churn_enriched(spark, data_dir))


def churn_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched cancellations and their 30-day usage by tenure band."""
    return reports.churn_by_tenure_band(churn_enriched(spark, data_dir))
