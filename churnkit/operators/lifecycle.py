"""Account lifecycles: per-product decline before churn, timelines, start-month retention,
location concentration of usage and reason changes between repeat requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.dates import month_start, parse_date
from churnkit.functions.text import blank_as
from churnkit.functions.usage import PRODUCTS, USAGE_COLUMNS, strict_int, total_events
from churnkit.operators.features import request_anchors


def product_lookback(requests: DataFrame, daily: DataFrame, latest_dt: Column, days: int = 30) -> DataFrame:
    """Each product's usage in the ``days`` before every cohort row's anchor, with its label.

    Churned rows are request rows anchored at their churn date (repeats kept,
    computed once per distinct anchor); retained rows are accounts without any
    request, anchored the day after ``latest_dt``. As for the other features,
    anchors and days are unioned and summed with a range frame per account.
    """
    req = request_anchors(requests).select(F.col("account_id").cast("string").alias("account_id"), "churn_dt")
    keyed = req.where(F.col("account_id").isNotNull() & F.col("churn_dt").isNotNull())
    anchors = keyed.select("account_id", F.unix_date("churn_dt").alias("_t")).distinct()
    a = anchors.select("account_id", "_t", F.lit(True).alias("_a"), *[F.lit(None).cast("long").alias(p) for p in PRODUCTS])
    d = daily.select(
        "account_id", F.unix_date("date").alias("_t"), F.lit(False).alias("_a"), *[F.col(f"{p}_usage").alias(p) for p in PRODUCTS]
    )
    frame = Window.partitionBy("account_id").orderBy("_t").rangeBetween(-days, -1)
    sums = a.unionByName(d).select(
        "account_id", "_t", "_a", *[F.sum(p).over(frame).alias(p) for p in PRODUCTS]
    ).where("_a")
    churned_keyed = keyed.join(
        sums.select("account_id", F.date_from_unix_date("_t").alias("churn_dt"), *PRODUCTS), ["account_id", "churn_dt"], "left"
    )
    unkeyed = req.where(F.col("account_id").isNull() | F.col("churn_dt").isNull()).select(
        "account_id", "churn_dt", *[F.lit(None).cast("long").alias(p) for p in PRODUCTS]
    )
    churned = churned_keyed.unionByName(unkeyed).select(
        F.lit(1).alias("churned"), *[F.coalesce(F.col(p), F.lit(0).cast("long")).alias(p) for p in PRODUCTS]
    )
    anchored = daily.withColumn("_anchor", F.date_add(latest_dt, 1))
    inside = (F.col("date") >= F.date_sub("_anchor", days)) & (F.col("date") < F.col("_anchor"))
    per_account = anchored.groupBy("account_id").agg(
        *[F.coalesce(F.sum(F.when(inside, F.col(f"{p}_usage"))), F.lit(0).cast("long")).alias(p) for p in PRODUCTS]
    )
    requesters = requests.select(F.col("account_id").cast("string").alias("account_id")).where(F.col("account_id").isNotNull())
    retained = per_account.join(requesters, "account_id", "left_anti").select(F.lit(0).alias("churned"), *PRODUCTS)
    return churned.unionByName(retained)


def product_usage_before_churn(rows: DataFrame) -> DataFrame:
    """Per product: mean usage in the lookback for churned and retained rows, and their difference."""
    aggs = []
    for p in PRODUCTS:
        aggs += [
            F.avg(F.when(F.col("churned") == 1, F.col(p))).alias(f"c__{p}"),
            F.avg(F.when(F.col("churned") == 0, F.col(p))).alias(f"r__{p}"),
        ]
    stacked = ", ".join(f"'{p}', `c__{p}`, `r__{p}`" for p in PRODUCTS)
    long = rows.agg(*aggs).selectExpr(f"stack({len(PRODUCTS)}, {stacked}) as (product, churned_mean, retained_mean)")
    return long.select(
        "product",
        F.col("churned_mean").cast("double").alias("churned_mean"),
        F.col("retained_mean").cast("double").alias("retained_mean"),
        (F.col("churned_mean") - F.col("retained_mean")).cast("double").alias("delta_churned_minus_retained"),
    ).orderBy(F.col("delta_churned_minus_retained").asc_nulls_last(), "product")


def account_lifecycle_timeline(current: DataFrame, daily: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per account on record: start, first and last activity, requests, saves and win-backs.

    Activity and requests are each aggregated to one row per account before
    they meet the account table, so the joins are one-to-one.
    """
    usage = daily.groupBy("account_id").agg(
        F.min("date").alias("first_active_dt"),
        F.max("date").alias("last_active_dt"),
        F.count("*").alias("active_days"),
    )
    once = requests.where(F.col("account_id").isNotNull()).dropDuplicates(["request_id"])
    asks = once.groupBy(F.col("account_id").cast("string").alias("account_id")).agg(
        F.count("*").alias("requests"),
        F.min(parse_date("churn_date")).alias("first_request_date"),
        F.max(parse_date("churn_date")).alias("last_request_date"),
        F.count_if(parse_date("saved_date").isNotNull()).alias("saved"),
        F.count_if(parse_date("winback_date").isNotNull()).alias("won_back"),
    )
    joined = current.select("account_id", "segment", "created_date").join(usage, "account_id", "left").join(
        asks, "account_id", "left"
    )
    return joined.select(
        "account_id",
        "segment",
        "created_date",
        "first_active_dt",
        "last_active_dt",
        F.coalesce("active_days", F.lit(0).cast("long")).alias("active_days"),
        F.coalesce("requests", F.lit(0).cast("long")).alias("requests"),
        "first_request_date",
        "last_request_date",
        F.coalesce("saved", F.lit(0).cast("long")).alias("saved"),
        F.coalesce("won_back", F.lit(0).cast("long")).alias("won_back"),
    )


RETENTION_DAYS = (30, 90, 180)


def cohort_retention_by_start_month(timeline: DataFrame, days: tuple[int, ...] = RETENTION_DAYS) -> DataFrame:
    """Accounts per creation month and the share still active N days after creation.

    An account counts as retained at N days when its last active day is at
    least N days after its created date. Accounts without a valid created date
    are left out.
    """
    dated = timeline.where(F.col("created_date").isNotNull())
    span = F.datediff("last_active_dt", "created_date")
    aggs = [F.count("*").alias("accounts")]
    for n in days:
        aggs.append(F.avg(F.coalesce(span >= n, F.lit(False)).cast("double")).alias(f"retained_{n}d_share"))
    return dated.groupBy(month_start("created_date").alias("start_month")).agg(*aggs).orderBy("start_month")


def location_usage_concentration(activity: DataFrame) -> DataFrame:
    """Per account: how its usage spreads over the locations that report it.

    Rows with a NULL account or no valid date are left out; every other row
    counts, repeats included, as in the daily rollup. ``locations`` counts
    distinct non-NULL location numbers. The busiest location is the one with
    the most events (the lowest number on a tie); its share is its events over
    the account's events, NULL when the account's events are not above 0.

    Both steps are ordinary aggregates with map-side partial sums: the first
    shuffles on (account, location), so an account reporting from thousands
    of locations spreads over many reducers, and the second reduces those
    per-location rows per partition before the shuffle on the account alone.
    """
    typed = typed_activity_with_location(activity).where(F.col("account_id").isNotNull() & F.col("dt").isNotNull())
    per_location = typed.groupBy("account_id", "location_no").agg(
        F.count("*").alias("rows"), F.sum("events").alias("events")
    )
    ranked = F.when(F.col("location_no").isNotNull(), F.struct("events", (-F.col("location_no")).alias("neg_location")))
    per_account = per_location.groupBy("account_id").agg(
        F.sum("rows").alias("rows"),
        F.count("location_no").alias("locations"),
        F.sum("events").alias("events_all"),
        F.max(ranked).alias("top"),
    )
    return per_account.select(
        "account_id",
        "rows",
        "locations",
        "events_all",
        (-F.col("top.neg_location")).alias("busiest_location_no"),
        F.col("top.events").alias("busiest_location_events"),
        F.when(F.col("events_all") > 0, F.col("top.events") / F.col("events_all")).alias("busiest_location_share"),
    )


def typed_activity_with_location(activity: DataFrame) -> DataFrame:
    """Account, parsed day, location number and the row's total events."""
    typed = activity.select(
        F.col("account_id").cast("string").alias("account_id"),
        parse_date("date").alias("dt"),
        F.col("location_no").cast("int").alias("location_no"),
        *[strict_int(c).alias(c) for c in USAGE_COLUMNS],
    )
    return typed.select("account_id", "dt", "location_no", total_events().alias("events"))


def reason_transitions(requests: DataFrame) -> DataFrame:
    """How the primary reason of one request relates to the same account's next request.

    Requests are taken once per request id, with a known account and a valid
    churn date, and ordered per account by date and then request id. Each
    consecutive pair counts once under (from_reason, to_reason); reasons are
    stripped, with NULL or blank read as ``Unknown``. ``from_saved`` counts
    pairs whose earlier request was saved, and ``avg_days_between`` is the mean
    gap between the two churn dates.

    The window is partitioned by account over requests only, a table that
    holds well under one row per account; each partition is sorted and
    streamed, spilling if an account ever holds very many requests.
    """
    once = requests.where(F.col("account_id").isNotNull()).dropDuplicates(["request_id"]).select(
        F.col("account_id").cast("string").alias("account_id"),
        "request_id",
        parse_date("churn_date").alias("dt"),
        blank_as("churn_primary_reason").alias("reason"),
        parse_date("saved_date").isNotNull().alias("saved"),
    ).where(F.col("dt").isNotNull())
    order = Window.partitionBy("account_id").orderBy("dt", "request_id")
    pairs = once.select(
        F.col("reason").alias("from_reason"),
        F.lead("reason").over(order).alias("to_reason"),
        "saved",
        F.datediff(F.lead("dt").over(order), F.col("dt")).alias("gap"),
    ).where(F.col("to_reason").isNotNull())
    return (
        pairs.groupBy("from_reason", "to_reason")
        .agg(
            F.count("*").alias("transitions"),
            F.count_if("saved").alias("from_saved"),
            F.avg("gap").alias("avg_days_between"),
        )
        .orderBy(F.col("transitions").desc(), "from_reason", "to_reason")
    )


def location_decline(requests: DataFrame, activity: DataFrame, days: int = 30) -> DataFrame:
    """Per request: locations active in the ``days`` before it, in the ``days`` before those, and gone silent.

    Requests are taken once per request id, with a known account and a valid
    churn date. For a request on day t, ``locations_active_recent`` counts the
    account's locations with a dated row in [t-N, t-1], ``locations_active_prior``
    those with one in [t-2N, t-N-1], and ``locations_gone_silent`` those active
    in the prior window but not in the recent one.

    No anchor is paired with a location. Each active day d of a location, with
    the location's next active day n, decides the anchors it counts for:
    recent on [d+1, min(d+N, n)], prior on [d+N+1, min(d+2N, n+N)] and silent
    on [d+N+1, min(d+2N, n)]. Those intervals become +1/-1 changes, which are
    summed per (account, day) before anything is keyed by account alone, so an
    account reporting from thousands of locations still leaves at most a few
    rows per day. A running sum per account over those days, with the anchors
    interleaved, gives the three counts.
    """
    loc_days = (
        activity.select(
            F.col("account_id").cast("string").alias("account_id"),
            F.col("location_no").cast("int").alias("location_no"),
            F.unix_date(parse_date("date")).alias("d"),
        )
        .where(F.col("account_id").isNotNull() & F.col("location_no").isNotNull() & F.col("d").isNotNull())
        .distinct()
    )
    following = Window.partitionBy("account_id", "location_no").orderBy("d")
    nd = loc_days.select(
        "account_id", "d", F.coalesce(F.lead("d").over(following), F.col("d") + 2 * days).alias("n")
    )
    d, n = F.col("d"), F.col("n")
    silent = F.when(n >= d + days + 1, 1).otherwise(0)

    def change(day: Column, recent: Column | int, prior: Column | int, gone: Column | int) -> Column:
        return F.struct(
            day.alias("t"),
            F.lit(recent).cast("int").alias("dr"),
            F.lit(prior).cast("int").alias("dp"),
            F.lit(gone).cast("int").alias("ds"),
        )

    changes = nd.select(
        "account_id",
        F.inline(
            F.array(
                change(d + 1, 1, 0, 0),
                change(F.least(d + days, n) + 1, -1, 0, 0),
                change(d + days + 1, 0, 1, silent),
                change(F.least(d + 2 * days, n + days) + 1, 0, -1, 0),
                change(F.least(d + 2 * days, n) + 1, 0, 0, -silent),
            )
        ),
    )
    per_day = changes.groupBy("account_id", "t").agg(
        F.sum("dr").alias("dr"), F.sum("dp").alias("dp"), F.sum("ds").alias("ds"), F.lit(None).cast("bigint").alias("request_id")
    )
    once = requests.where(F.col("account_id").isNotNull()).dropDuplicates(["request_id"]).select(
        F.col("account_id").cast("string").alias("account_id"), "request_id", F.unix_date(parse_date("churn_date")).alias("t")
    ).where(F.col("t").isNotNull())
    anchors = once.select(
        "account_id", "t", *[F.lit(0).cast("long").alias(c) for c in ("dr", "dp", "ds")], "request_id"
    )
    upto = Window.partitionBy("account_id").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    counted = per_day.unionByName(anchors).select(
        "account_id",
        "t",
        "request_id",
        F.sum("dr").over(upto).alias("recent"),
        F.sum("dp").over(upto).alias("prior"),
        F.sum("ds").over(upto).alias("gone"),
    )
    return counted.where(F.col("request_id").isNotNull()).select(
        "request_id",
        "account_id",
        F.date_from_unix_date("t").alias("churn_dt"),
        F.col("recent").cast("long").alias("locations_active_recent"),
        F.col("prior").cast("long").alias("locations_active_prior"),
        F.col("gone").cast("long").alias("locations_gone_silent"),
    )
