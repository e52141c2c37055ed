"""Cohort path: churned versus retained accounts and the rates and datasets built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.features import WINDOWS, feature_columns
from churnkit.operators.joins import left_join_known

COHORT_FEATURES = feature_columns(WINDOWS) + ["days_since_last_use"]
ATTRIBUTE_COLUMNS = ["segment", "market", "onboarding_type"]


def labeled_cohort(churned: DataFrame, retained: DataFrame) -> DataFrame:
    """Churned rows labelled 1 and retained rows labelled 0, matched by name; no deduplication."""
    return churned.withColumn("churned", F.lit(1)).unionByName(retained.withColumn("churned", F.lit(0)))


def cohort_with_attributes(cohort: DataFrame, current: DataFrame | None) -> DataFrame:
    """Cohort rows with their account's current attributes; NULLs when there is no record.

    ``current`` has one row per account, so the join never adds rows. When the
    account source is absent the attribute columns are left out.
    """
    if current is None:
        return cohort
    attrs = current.select(F.col("account_id").alias("_account"), *ATTRIBUTE_COLUMNS, "created_date")
    return left_join_known(cohort, attrs, "account_id", "_account").select("account_id", *[c for c in cohort.columns if c != "account_id"], *attrs.columns[1:])


def modeling_dataset(cohort: DataFrame) -> DataFrame:
    """Keys, label, dates, the ten usage features and whichever attributes exist."""
    attrs = [c for c in ATTRIBUTE_COLUMNS if c in cohort.columns]
    return cohort.select("account_id", "churned", "churn_dt", "last_active_dt", *COHORT_FEATURES, *attrs)


def feature_means(cohort: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Mean of each feature for retained (0) and churned (1) rows, sorted by their difference."""
    features = COHORT_FEATURES if features is None else features
    label = F.col("churned")
    aggs = []
    for f in features:
        aggs += [
            F.avg(F.when(label == 0, F.col(f))).alias(f"r__{f}"),
            F.avg(F.when(label == 1, F.col(f))).alias(f"c__{f}"),
        ]
    wide = cohort.agg(*aggs)
    stacked = ", ".join(f"'{f}', `r__{f}`, `c__{f}`" for f in features)
    long = wide.selectExpr(f"stack({len(features)}, {stacked}) as (feature, retained_mean, churned_mean)")
    return long.select(
        "feature",
        F.col("retained_mean").cast("double").alias("retained_mean"),
        F.col("churned_mean").cast("double").alias("churned_mean"),
        (F.col("churned_mean") - F.col("retained_mean")).cast("double").alias("delta_churned_minus_retained"),
    ).orderBy(F.col("delta_churned_minus_retained").asc_nulls_last(), "feature")


# Peak 30-day breadth buckets, right-closed: (label, lowest breadth, highest breadth).
BREADTH_BUCKETS = [("0", 0, 0), ("1", 1, 1), ("2", 2, 2), ("3", 3, 3), ("4+", 4, 10)]


def breadth_bucket(col: str = "breadth_max_30d"):
    c = F.col(col)
    expr = None
    for label, low, high in BREADTH_BUCKETS:
        cond = (c >= low) & (c <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def churn_rate_by_breadth(spark: SparkSession, cohort: DataFrame) -> DataFrame:
    """Mean label per breadth bucket, always five rows in bucket order; breadth 11 has no bucket."""
    rates = (
        cohort.select(breadth_bucket().alias("breadth_30d_bucket"), "churned")
        .where(F.col("breadth_30d_bucket").isNotNull())
        .groupBy("breadth_30d_bucket")
        .agg(F.avg("churned").alias("churn_rate"))
    )
    domain = spark.createDataFrame(
        [(label, i) for i, (label, _, _) in enumerate(BREADTH_BUCKETS)], "breadth_30d_bucket string, _pos int"
    )
    return (
        F.broadcast(domain)
        .join(rates, "breadth_30d_bucket", "left")
        .orderBy("_pos")
        .select("breadth_30d_bucket", F.col("churn_rate").cast("double").alias("churn_rate"))
    )


def inactivity_flag(days: int = 14):
    """1 when recency is at least ``days``; 0 otherwise, never-active rows included."""
    return F.when(F.col("days_since_last_use") >= days, F.lit(1)).otherwise(F.lit(0))


def churn_rate_by_inactivity(cohort: DataFrame, days: int = 14) -> DataFrame:
    """Mean label for rows idle at least ``days`` days versus the rest."""
    return (
        cohort.select(inactivity_flag(days).alias("no_use_14d"), "churned")
        .groupBy("no_use_14d")
        .agg(F.avg("churned").cast("double").alias("churn_rate"))
        .orderBy("no_use_14d")
    )


def churn_rate_by(cohort: DataFrame, column: str) -> DataFrame | None:
    """Mean label per non-NULL value of an attribute; None when the column is absent."""
    if column not in cohort.columns:
        return None
    return (
        cohort.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.avg("churned").cast("double").alias("churn_rate"))
        .orderBy(column)
    )


def preview_rows(dataset: DataFrame, n: int = 10, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stated order, NULLs last in each key."""
    order = order or ["account_id", "churn_dt", "churned"]
    return dataset.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def usage_trend(features: DataFrame) -> DataFrame:
    """Events in the last 30 days against the 30 days before them, per request row."""
    prior = (F.col("events_60d") - F.col("events_30d")).alias("events_prior_30d")
    base = features.select("account_id", "churn_dt", "events_30d", prior)
    return base.select(
        "account_id",
        "churn_dt",
        "events_30d",
        "events_prior_30d",
        F.when(F.col("events_prior_30d") != 0, F.col("events_30d") / F.col("events_prior_30d"))
        .cast("double")
        .alias("change_ratio"),
        (F.col("events_30d") < F.col("events_prior_30d")).alias("declined"),
    )


def usage_quantiles(cohort: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of 30-day events per label.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    partitions, and returns values that occur in the data; an accuracy of
    10,000 bounds the rank error at 1/10,000 of the group's rows.
    """
    q = F.percentile_approx("events_30d", [0.5, 0.9, 0.99], accuracy)
    return (
        cohort.groupBy("churned")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select(
            "churned",
            "n",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
        .orderBy("churned")
    )
