"""Whole jobs: validate inputs, compute, write every output, return the main table.

Each job writes its shared intermediate once and builds its reports from the
written table, which cuts the lineage and means a lost executor never forces
the whole job to be recomputed. Every output is written in overwrite mode, so
a rerun after a stop leaves the same tables with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.dates import parse_date
from churnkit.operators import cohort as cohort_ops
from churnkit.operators import backtest, comparison, features, reports, sentiment, snapshots, text
from churnkit.operators.exports import daily_usage_of_exports
from churnkit.operators.joins import left_join_known
from churnkit.operators.normalize import current_accounts, daily_usage
from churnkit.operators.profile import request_problems
from churnkit.plans.incremental import state_dir
from churnkit.plans.profile import quarantined_requests
from churnkit.sources.tables import (
    ACCOUNTS,
    ACTIVITY,
    LEXICON,
    REQUESTS,
    REQUIRED_ACCOUNT_COLUMNS,
    REQUIRED_REQUEST_COLUMNS,
    REQUIRED_TEXT_COLUMNS,
    STOP_WORDS,
    read_optional_accounts,
    read_table,
    require_activity_columns,
    require_columns,
    require_request_columns,
    try_read,
)


def _out(spark: SparkSession, out_dir: str | None, job: str, data_dir: str) -> str:
    """The caller's folder, or one of the job's own for each source, so runs on two sources never replace each other's tables."""
    return (out_dir or state_dir(spark, f"{job}_job", data_dir)).rstrip("/")


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with the rows of ``df``."""
    df.write.mode("overwrite").parquet(path)


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.parquet(path)


def churn_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw requests, accounts and activity to enriched cancellations and four reports.

    Writes ``churn_enriched``, ``monthly_churn``, ``top_reasons``,
    ``reasons_by_segment`` and ``risk_indicators`` under ``out_dir`` and
    returns the enriched rows.
    """
    requests = read_table(spark, data_dir, REQUESTS)
    accounts = read_table(spark, data_dir, ACCOUNTS)
    activity = read_table(spark, data_dir, ACTIVITY)
    require_columns(requests, REQUIRED_REQUEST_COLUMNS, REQUESTS)
    require_columns(accounts, REQUIRED_ACCOUNT_COLUMNS, ACCOUNTS)
    require_activity_columns(activity, with_usage=True)

    out = _out(spark, out_dir, "report", data_dir)
    enriched = _materialize(spark, reports.churn_enriched(requests, accounts, activity), f"{out}/churn_enriched")
    write_table(reports.monthly_churn(enriched), f"{out}/monthly_churn")
    write_table(reports.top_reasons(enriched), f"{out}/top_reasons")
    write_table(reports.reasons_by_segment(enriched), f"{out}/reasons_by_segment")
    write_table(reports.risk_indicators(enriched), f"{out}/risk_indicators")
    return enriched


COHORT_RATE_TABLES = {
    "churn_rate_by_segment": "segment",
    "churn_rate_by_market": "market",
    "churn_rate_by_onboarding": "onboarding_type",
}


def churn_cohort_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Churned versus retained cohort, comparisons, churn-rate tables and the modeling dataset.

    Usage columns are found by name, so an export may have any of them. Account
    records are optional: when the source is missing or empty, the attribute
    columns and the attribute rate tables are left out; rate tables of an earlier
    run in the same folder become empty.
    """
    requests = require_request_columns(read_table(spark, data_dir, REQUESTS))
    activity = require_activity_columns(read_table(spark, data_dir, ACTIVITY), with_usage=False)
    accounts = read_optional_accounts(spark, data_dir)

    out = _out(spark, out_dir, "cohort" if accounts is not None else "cohort_without_accounts", data_dir)
    daily = _materialize(spark, daily_usage_of_exports([activity]), f"{out}/_daily_usage")
    churned = features.churned_features(requests, daily)
    retained = features.retained_features(requests, daily, features.latest_activity_date(activity))
    labeled = cohort_ops.labeled_cohort(churned, retained)
    current = current_accounts(accounts) if accounts is not None else None
    cohort = _materialize(spark, cohort_ops.cohort_with_attributes(labeled, current), f"{out}/_cohort")

    write_table(cohort_ops.feature_means(cohort), f"{out}/feature_means")
    write_table(cohort_ops.churn_rate_by_breadth(spark, cohort), f"{out}/churn_rate_by_breadth")
    write_table(cohort_ops.churn_rate_by_inactivity(cohort), f"{out}/churn_rate_by_inactivity")
    for name, column in COHORT_RATE_TABLES.items():
        rates = cohort_ops.churn_rate_by(cohort, column)
        if rates is None and try_read(spark, f"{out}/{name}") is not None:
            rates = spark.createDataFrame([], f"{column} string, churn_rate double")  # replaces the rates of an earlier run with accounts
        if rates is not None:
            write_table(rates, f"{out}/{name}")
    return _materialize(spark, cohort_ops.modeling_dataset(cohort), f"{out}/modeling_dataset")


def churn_text_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weighted, cleaned and scored cancellation notes plus keyword, reason and sentiment tables."""
    requests = require_columns(read_table(spark, data_dir, REQUESTS), REQUIRED_TEXT_COLUMNS, REQUESTS)
    stop_words = read_table(spark, data_dir, STOP_WORDS)
    lexicon = read_table(spark, data_dir, LEXICON)

    out = _out(spark, out_dir, "text", data_dir)
    scored = sentiment.with_sentiment(text.cleaned_requests(requests, stop_words), lexicon)
    columns = requests.columns + ["weighted_text_raw", "weighted_text", "sentiment", "sentiment_label"]
    enriched = _materialize(spark, scored.select(*columns), f"{out}/enriched_notes")

    write_table(text.top_keywords(text.term_frequencies(enriched)), f"{out}/top_keywords")
    write_table(text.top_reason_values(enriched, "churn_primary_reason"), f"{out}/top_primary_reasons")
    write_table(text.top_reason_values(enriched, "churn_secondary_reason"), f"{out}/top_secondary_reasons")
    write_table(sentiment.sentiment_distribution(enriched), f"{out}/sentiment_distribution")
    return enriched


def request_quality_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split requests into a usable table and a quarantine table with each row's first problem."""
    out = _out(spark, out_dir, "quarantine", data_dir)
    requests = read_table(spark, data_dir, REQUESTS)
    problems = _materialize(
        spark, request_problems(requests, read_table(spark, data_dir, ACCOUNTS)), f"{out}/_checked"
    )
    write_table(problems.where(problems["problem"].isNull()).drop("problem"), f"{out}/usable_requests")
    return _materialize(spark, quarantined_requests(problems), f"{out}/quarantined_requests")


FIRST_SNAPSHOT, LAST_SNAPSHOT = dt.date(2023, 4, 1), dt.date(2024, 6, 1)


def churn_training_panel_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, first: dt.date = FIRST_SNAPSHOT, last: dt.date = LAST_SNAPSHOT
) -> DataFrame:
    """Monthly snapshots of every live account with its usage until then, labelled by what happened in the 30 days after."""
    requests = require_request_columns(read_table(spark, data_dir, REQUESTS))
    activity = require_activity_columns(read_table(spark, data_dir, ACTIVITY), with_usage=True)
    panel = snapshots.training_panel(requests, daily_usage(activity), snapshots.month_starts(first, last))
    return _materialize(spark, panel, f"{_out(spark, out_dir, 'training_panel', data_dir)}/training_panel")


def evolving_activity_job(spark: SparkSession, exports: list[DataFrame], out_dir: str) -> DataFrame:
    """Activity exports with usage columns of their own rolled up into one daily table, written with every column found."""
    daily = _materialize(spark, daily_usage_of_exports(exports), f"{out_dir.rstrip('/')}/daily_usage")
    return daily.select("account_id", "date", "events_all", "categories_used")


def churn_backtest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every live account on past snapshots with a model of what was known by then, and write how well the scores ranked."""
    out = _out(spark, out_dir, "backtest", data_dir)
    panel = churn_training_panel_job(spark, data_dir, f"{out}/panel")
    scores = _materialize(spark, backtest.backtest_scores(panel), f"{out}/scores")
    write_table(backtest.ranking_quality(scores), f"{out}/ranking_quality")
    return scores


def retention_watchlist_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every retained account with its latest usage and how often accounts that used the product alike asked to cancel."""
    requests = require_request_columns(read_table(spark, data_dir, REQUESTS))
    activity = require_activity_columns(read_table(spark, data_dir, ACTIVITY), with_usage=True)
    out = _out(spark, out_dir, "watchlist", data_dir)
    daily = _materialize(spark, daily_usage(activity), f"{out}/_daily_usage")
    retained = features.retained_features(requests, daily, features.latest_activity_date(activity))
    cohort = _materialize(spark, cohort_ops.labeled_cohort(features.churned_features(requests, daily), retained), f"{out}/_cohort")
    accounts = current_accounts(read_table(spark, data_dir, ACCOUNTS))
    return _materialize(spark, comparison.retention_watchlist(cohort.where("churned = 0"), cohort, accounts), f"{out}/watchlist")


def request_dossier_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One wide row per request: who asked to cancel, how they used the product, what they wrote and how it ended."""
    requests = require_request_columns(read_table(spark, data_dir, REQUESTS)).dropDuplicates(["request_id"])
    activity = require_activity_columns(read_table(spark, data_dir, ACTIVITY), with_usage=True)
    out = _out(spark, out_dir, "dossier", data_dir)
    scored = sentiment.with_sentiment(text.cleaned_requests(requests, read_table(spark, data_dir, STOP_WORDS)), read_table(spark, data_dir, LEXICON))
    known = {
        "reason": F.coalesce("churn_primary_reason", "churn_secondary_reason"),
        "saved": parse_date("saved_date").isNotNull(),
        "won_back": parse_date("winback_date").isNotNull(),
    }
    date = features.churn_date_column(requests)
    told = [*known, "sentiment", "sentiment_label"]
    asked = _materialize(spark, scored.withColumns(known).select("request_id", "account_id", date, *told), f"{out}/_requests")
    usage = features.request_features(asked, daily_usage(activity), (30,), keep=["request_id", *told])
    accounts = current_accounts(read_table(spark, data_dir, ACCOUNTS)).withColumnRenamed("account_id", "_account")
    rows = left_join_known(usage, accounts, "account_id", "_account").withColumn("tenure_days", F.datediff("churn_dt", "created_date"))
    dossier = rows.select(
        "request_id", "account_id", "churn_dt", "reason", "segment", "market", "onboarding_type", "tenure_days", "events_30d", "active_days_30d",
        "breadth_max_30d", "days_since_last_use", "sentiment", "sentiment_label", "saved", "won_back",
    )
    return _materialize(spark, dossier, f"{out}/dossier")
