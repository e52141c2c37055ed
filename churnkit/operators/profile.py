"""Usage profiles, data-quality checks and request summaries.

All of these are grouped aggregates with a map-side partial step, so the hot
account that reports from thousands of locations is reduced per partition
before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.dates import month_start, parse_date, utc_date, week_start
from churnkit.functions.usage import PRODUCTS, USAGE_COLUMNS, lenient_long


def activity_quality_profile(activity: DataFrame, accounts: DataFrame) -> DataFrame:
    """One-row data-quality profile of the activity feed.

    Hardly any row repeats another, so grouping rows before the shuffle would
    fill memory without making them fewer. They are dealt out by account and
    day instead and numbered in sorted order: a day's second row marks a day
    with several rows, and a row that ranks below its number repeats the one
    before it. No task needs more of an account than some of its days.
    """
    columns = [F.col(f"`{c}`") for c in activity.columns if c != "account_id"]
    in_day = Window.partitionBy("account_id", "_dt").orderBy(*columns)
    rows = activity.withColumn("_dt", parse_date("date")).withColumns({"_number": F.row_number().over(in_day), "_rank": F.rank().over(in_day)})
    named, dated = F.col("account_id").isNotNull(), F.col("_dt").isNotNull()
    per_account = rows.groupBy("account_id").agg(
        F.count("*").alias("_n"),
        F.count_if(F.col("_rank") < F.col("_number")).alias("_repeats"),
        F.count_if(~dated).alias("_undated"),
        F.count_if(named & dated & (F.col("_number") == 2)).alias("_multi"),
        F.sum(reduce(lambda a, c: a + F.col(c).isNull().cast("long"), USAGE_COLUMNS, F.lit(0).cast("long"))).alias("_nulls"),
        F.sum(reduce(lambda a, c: a + F.coalesce(F.col(c) < 0, F.lit(False)).cast("long"), USAGE_COLUMNS, F.lit(0).cast("long"))).alias("_neg"),
    )
    known = accounts.select(F.col("account_id").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    flagged = per_account.join(known, F.col("account_id") == F.col("_known"), "left")

    def total(column: str, where: Column | None = None) -> Column:
        return F.coalesce(F.sum(column if where is None else F.when(where, F.col(column))), F.lit(0))

    return flagged.agg(
        total("_n").alias("rows"),
        total("_repeats").alias("exact_repeat_rows"),
        total("_n", ~named).alias("null_account_rows"),
        total("_undated").alias("bad_date_rows"),
        total("_n", named & F.col("_known").isNull()).alias("unknown_account_rows"),
        total("_multi").alias("multi_row_account_days"),
        total("_nulls").alias("null_usage_cells"),
        total("_neg").alias("negative_usage_cells"),
    )


def late_activity_arrivals(activity: DataFrame, late_days: int = 3) -> DataFrame:
    """Per usage month: rows, rows loaded ``late_days`` or more after their day, and the largest lag."""
    dated = activity.select(parse_date("date").alias("dt"), "loaded_at").where(F.col("dt").isNotNull())
    lag = F.datediff(utc_date("loaded_at"), F.col("dt"))
    return (
        dated.select(month_start("dt").alias("month"), lag.alias("lag_days"))
        .groupBy("month")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("lag_days") >= late_days).alias("late_rows"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
        .orderBy("month")
    )


def top_accounts_by_rows(activity: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most raw activity rows, their share of all rows and locations."""
    total = activity.select(F.count("*").alias("c")).scalar()
    return (
        activity.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count("*").alias("rows"), F.count_distinct("location_no").alias("locations"))
        .orderBy(F.col("rows").desc(), "account_id")
        .limit(k)
        .select("account_id", "rows", (F.col("rows") / total).cast("double").alias("share"), "locations")
    )


def access_flags_lenient(activity: DataFrame) -> DataFrame:
    """Leniently coerced access flags summed per account and day."""
    dated = activity.select(
        "account_id",
        parse_date("date").alias("date"),
        lenient_long("pos_access").alias("pos_access"),
        F.coalesce(F.col("d2c_access").cast("long"), F.lit(0).cast("long")).alias("d2c_access"),
    ).where(F.col("account_id").isNotNull() & F.col("date").isNotNull())
    return dated.groupBy("account_id", "date").agg(
        F.sum("pos_access").alias("pos_access"), F.sum("d2c_access").alias("d2c_access")
    )


def weekly_product_adoption(daily: DataFrame) -> DataFrame:
    """Accounts using each product per week, and the product's events that week.

    Each account's week is rolled up first (a used-flag and a sum per
    product), so the distinct account count becomes a plain sum of flags.
    """
    weekly = daily.groupBy("account_id", week_start("date").alias("week")).agg(
        *[F.max((F.col(f"{p}_usage") > 0).cast("int")).alias(f"{p}__used") for p in PRODUCTS],
        *[F.sum(f"{p}_usage").alias(f"{p}__events") for p in PRODUCTS],
    )
    stacked = ", ".join(f"'{p}', `{p}__used`, `{p}__events`" for p in PRODUCTS)
    long = weekly.select("week", F.expr(f"stack({len(PRODUCTS)}, {stacked}) as (product, used, events)"))
    return (
        long.groupBy("week", "product")
        .agg(F.sum("used").cast("long").alias("accounts"), F.sum("events").cast("long").alias("events"))
        .where(F.col("accounts") > 0)
        .orderBy("week", "product")
    )


def daily_active_accounts(daily: DataFrame) -> DataFrame:
    """Accounts with a row, accounts with usage, and events per day."""
    return (
        daily.groupBy("date")
        .agg(
            F.count("*").alias("active_accounts"),
            F.count_if(F.col("events_all") > 0).alias("using_accounts"),
            F.sum("events_all").alias("events"),
        )
        .orderBy("date")
    )


def account_usage_summary(daily: DataFrame) -> DataFrame:
    """Lifetime usage per account: first and last day, active days, events, peak breadth, products used."""
    ever = reduce(
        lambda a, c: a + F.max((F.col(c) > 0).cast("int")),
        USAGE_COLUMNS,
        F.lit(0),
    )
    return daily.groupBy("account_id").agg(
        F.min("date").alias("first_active_dt"),
        F.max("date").alias("last_active_dt"),
        F.count("*").alias("active_days"),
        F.sum("events_all").alias("events_total"),
        F.max("categories_used").alias("breadth_max"),
        ever.cast("int").alias("products_ever"),
    )


def breadth_distribution(daily: DataFrame) -> DataFrame:
    """Account-days and accounts per number of products used that day."""
    total = F.sum("account_days").over(Window.partitionBy())  # over the few grouped rows
    return (
        daily.groupBy("categories_used")
        .agg(F.count("*").alias("account_days"), F.count_distinct("account_id").alias("accounts"))
        .select("categories_used", "account_days", "accounts", (F.col("account_days") / total).cast("double").alias("share"))
        .orderBy("categories_used")
    )


def approx_monthly_active_accounts(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active accounts per month and product (plus ``any``).

    HyperLogLog++ sketches are merged across partitions; ``rsd`` 0.01 keeps
    the estimate well inside a 5% relative error.
    """
    names = PRODUCTS + ["any"]
    cols = [f"`{p}_usage`" for p in PRODUCTS] + ["events_all"]
    stacked = ", ".join(f"'{n}', {c}" for n, c in zip(names, cols))
    long = daily.select(
        "account_id", month_start("date").alias("month"), F.expr(f"stack({len(names)}, {stacked}) as (product, usage)")
    ).where(F.col("usage") > 0)
    return (
        long.groupBy("month", "product")
        .agg(F.approx_count_distinct("account_id", rsd).alias("active_accounts"))
        .orderBy("month", "product")
    )


def accounts_never_active(current: DataFrame, daily: DataFrame, requests: DataFrame) -> DataFrame:
    """Accounts on record with no dated activity, and whether they asked to cancel."""
    active = daily.select("account_id").distinct()
    requesters = requests.select(F.col("account_id").alias("_r")).where(F.col("_r").isNotNull()).distinct()
    idle = current.join(active, "account_id", "left_anti")
    return idle.join(requesters, idle["account_id"] == requesters["_r"], "left").select(
        "account_id",
        "segment",
        "market",
        "onboarding_type",
        "created_date",
        F.col("_r").isNotNull().alias("has_request"),
    )


def activity_after_request(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Requests whose account kept using the product on or after the request date.

    Anchors and days are unioned and ordered by day within each account, the
    latest first, so running totals hold each anchor's later days without
    pairing anchors with days.
    """
    anchors = (
        requests.select(F.col("account_id"), parse_date("churn_date").alias("churn_dt"))
        .where(F.col("account_id").isNotNull() & F.col("churn_dt").isNotNull())
        .distinct()
    )
    a = anchors.select(
        "account_id",
        F.unix_date("churn_dt").alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("int").alias("_d"),
        F.lit(None).cast("long").alias("_ev"),
    )
    d = daily.select(
        "account_id",
        F.unix_date("date").alias("_t"),
        F.lit(1).alias("_kind"),
        F.unix_date("date").alias("_d"),
        F.col("events_all").alias("_ev"),
    )
    later = Window.partitionBy("account_id").orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    scored = a.unionByName(d).select(
        "account_id",
        "_t",
        "_kind",
        F.count("_d").over(later).alias("post_active_days"),
        F.sum("_ev").over(later).alias("post_events"),
        F.min("_d").over(later).alias("_first"),
        F.max("_d").over(later).alias("_last"),
    )
    return scored.where((F.col("_kind") == 0) & (F.col("post_active_days") > 0)).select(
        "account_id",
        F.date_from_unix_date("_t").alias("churn_dt"),
        F.col("post_active_days").cast("long").alias("post_active_days"),
        F.col("post_events").cast("long").alias("post_events"),
        F.date_from_unix_date("_first").alias("first_post_dt"),
        F.date_from_unix_date("_last").alias("last_post_dt"),
    )


def repeat_requesters(requests: DataFrame) -> DataFrame:
    """Accounts with at least two distinct request ids, their count and date range."""
    once = requests.where(F.col("account_id").isNotNull()).select(
        "account_id", "request_id", parse_date("churn_date").alias("dt")
    ).dropDuplicates(["account_id", "request_id"])
    return (
        once.groupBy("account_id")
        .agg(
            F.count_distinct("request_id").alias("n_requests"),
            F.min("dt").alias("first_request_date"),
            F.max("dt").alias("last_request_date"),
        )
        .where(F.col("n_requests") >= 2)
    )


def save_winback_summary(requests: DataFrame) -> DataFrame:
    """Per request month: distinct requests, how many were saved and how many came back."""
    once = requests.dropDuplicates(["request_id"]).select(
        parse_date("churn_date").alias("dt"),
        parse_date("saved_date").isNotNull().alias("saved"),
        parse_date("winback_date").isNotNull().alias("won_back"),
    )
    return (
        once.where(F.col("dt").isNotNull())
        .groupBy(month_start("dt").alias("month"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if("saved").alias("saved"),
            F.count_if("won_back").alias("won_back"),
        )
        .select("month", "requests", "saved", "won_back", (F.col("saved") / F.col("requests")).cast("double").alias("save_rate"))
        .orderBy("month")
    )


def request_problems(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every request row with the first problem found, NULL when it is usable."""
    known = accounts.select(F.col("account_id").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    tagged = requests.join(known, requests["account_id"] == known["_known"], "left")
    problem = (
        F.when(F.col("account_id").isNull(), F.lit("null_account"))
        .when(parse_date("churn_date").isNull(), F.lit("bad_date"))
        .when(F.col("_known").isNull(), F.lit("unknown_account"))
    )
    return tagged.withColumn("problem", problem).drop("_known")


def segment_churn_funnel(current: DataFrame, daily: DataFrame, requests: DataFrame) -> DataFrame:
    """Per segment: accounts on record, with activity, that requested, and retained."""
    active = daily.select(F.col("account_id").alias("_a")).distinct()
    requesters = requests.select(F.col("account_id").alias("_r")).where(F.col("_r").isNotNull()).distinct()
    flagged = current.join(active, current["account_id"] == active["_a"], "left").join(
        requesters, current["account_id"] == requesters["_r"], "left"
    )
    has_activity = F.col("_a").isNotNull()
    requested = F.col("_r").isNotNull()
    return (
        flagged.groupBy("segment")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(has_activity).alias("active_accounts"),
            F.count_if(requested).alias("requested_accounts"),
            F.count_if(has_activity & ~requested).alias("retained_accounts"),
        )
        .orderBy(F.col("accounts").desc(), F.col("segment").asc_nulls_last())
    )
