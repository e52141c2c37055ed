"""Point-in-time usage features: what an account did in the days before an anchor date.

An anchor is a (account, date) pair, usually a cancellation request. For every
anchor we need, over the account's days strictly before the anchor:

* the latest active day, however old (a backward as-of lookup), and
* totals, day counts and peak breadth over N-day lookbacks ``[anchor - N, anchor - 1]``.

Instead of a range join, which would pair each anchor with each earlier day,
anchors and days are unioned and ordered by day number inside each account;
range-framed window aggregates then read every lookback in one linear pass.
The only shuffle is the union's exchange on the account key, and its rows are
already rolled up to one per account and day, so a hot account carries at most
one row per calendar day into its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.dates import parse_date
from churnkit.operators.normalize import churn_date_column

WINDOWS = (7, 30, 60)


def anchor_features(
    anchors: DataFrame,
    days: DataFrame,
    windows: tuple[int, ...] = WINDOWS,
    *,
    key: str = "account_id",
    anchor: str = "anchor_dt",
    carry: list[str] | None = None,
) -> DataFrame:
    """Lookback features for distinct anchors.

    ``anchors`` holds distinct, non-null ``(key, anchor)`` pairs plus any
    ``carry`` columns. ``days`` holds one row per ``(key, date)`` with
    ``events_all`` and ``categories_used``. For each window N the result has
    ``events_Nd`` (NULL when the window is empty), ``active_days_Nd`` (0 when
    empty) and ``breadth_max_Nd`` (NULL when empty), plus ``last_active_dt``,
    the latest day before the anchor.
    """
    carry = carry or []
    day_no = F.unix_date
    a = anchors.select(
        F.col(key).alias("_k"),
        day_no(F.col(anchor)).alias("_t"),
        F.lit(True).alias("_is_anchor"),
        F.lit(None).cast("long").alias("_ev"),
        F.lit(None).cast("int").alias("_br"),
        F.lit(None).cast("int").alias("_d"),
        *[F.col(c) for c in carry],
    )
    # Days of accounts without an anchor are left out first, where anchors are few even before the rollup of ``days``.
    d = days.join(anchors.select(key), key, "left_semi").select(
        F.col(key).alias("_k"),
        day_no(F.col("date")).alias("_t"),
        F.lit(False).alias("_is_anchor"),
        F.col("events_all").cast("long").alias("_ev"),
        F.col("categories_used").cast("int").alias("_br"),
        day_no(F.col("date")).alias("_d"),
        *[F.lit(None).alias(c) for c in carry],
    )
    ordered = Window.partitionBy("_k").orderBy("_t")
    feats: list[Column] = [
        F.max("_d").over(ordered.rangeBetween(Window.unboundedPreceding, -1)).alias("_last")
    ]
    for n in windows:
        frame = ordered.rangeBetween(-n, -1)
        feats += [
            F.sum("_ev").over(frame).alias(f"events_{n}d"),
            F.count("_d").over(frame).alias(f"active_days_{n}d"),
            F.max("_br").over(frame).alias(f"breadth_max_{n}d"),
        ]
    scored = a.unionByName(d).select("_k", "_t", "_is_anchor", *carry, *feats).where(F.col("_is_anchor"))
    out = [
        F.col("_k").alias(key),
        F.date_from_unix_date("_t").alias(anchor),
        *[F.col(c) for c in carry],
        F.date_from_unix_date("_last").alias("last_active_dt"),
    ]
    for n in windows:
        out += [
            F.col(f"events_{n}d").cast("long").alias(f"events_{n}d"),
            F.col(f"active_days_{n}d").cast("long").alias(f"active_days_{n}d"),
            F.col(f"breadth_max_{n}d").cast("int").alias(f"breadth_max_{n}d"),
        ]
    return scored.select(*out)


def feature_columns(windows: tuple[int, ...] = WINDOWS) -> list[str]:
    cols = []
    for n in windows:
        cols += [f"events_{n}d", f"active_days_{n}d", f"breadth_max_{n}d"]
    return cols


def _zero_filled(windows: tuple[int, ...]) -> list[Column]:
    out = []
    for n in windows:
        out += [
            F.coalesce(F.col(f"events_{n}d"), F.lit(0).cast("long")).alias(f"events_{n}d"),
            F.coalesce(F.col(f"active_days_{n}d"), F.lit(0).cast("long")).alias(f"active_days_{n}d"),
            F.coalesce(F.col(f"breadth_max_{n}d"), F.lit(0)).alias(f"breadth_max_{n}d"),
        ]
    return out


def request_anchors(requests: DataFrame) -> DataFrame:
    """Requests with ``churn_dt`` parsed (from churn_date, else request_date)."""
    src = churn_date_column(requests)
    return requests.withColumn("churn_dt", parse_date(src))


def request_features(
    requests: DataFrame,
    daily: DataFrame,
    windows: tuple[int, ...] = WINDOWS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Features for every request row, zeros for empty windows, repeats never inflating.

    Features are computed once per distinct (account_id, churn_dt) and joined
    back to the request rows; a request with a NULL account or date matches
    nothing and gets zeros and NULL recency.
    """
    keep = keep or []
    req = request_anchors(requests).select(*keep, F.col("account_id").cast("string").alias("account_id"), "churn_dt")
    keyed = F.col("account_id").isNotNull() & F.col("churn_dt").isNotNull()
    dated = req.where(keyed)
    anchors = dated.select("account_id", F.col("churn_dt").alias("anchor_dt")).distinct()
    feats = anchor_features(anchors, daily, windows).withColumnRenamed("anchor_dt", "churn_dt")
    # Rows without an account or a date match nothing; they skip the join, so a
    # very common NULL key never lands on one task.
    unkeyed = req.where(~keyed)
    empty = unkeyed.select(
        *keep,
        "account_id",
        "churn_dt",
        F.lit(None).cast("date").alias("last_active_dt"),
        *[F.lit(None).cast(t).alias(f"{k}_{n}d") for n in windows for k, t in _FEATURE_TYPES],
    )
    joined = dated.join(feats, on=["account_id", "churn_dt"], how="left").unionByName(empty)
    return joined.select(
        *keep,
        "account_id",
        "churn_dt",
        "last_active_dt",
        *_zero_filled(windows),
        F.datediff("churn_dt", "last_active_dt").alias("days_since_last_use"),
    )


_FEATURE_TYPES = [("events", "long"), ("active_days", "long"), ("breadth_max", "int")]


def fixed_anchor_features(
    daily: DataFrame,
    anchor_dt: Column,
    windows: tuple[int, ...] = WINDOWS,
) -> DataFrame:
    """Features of every account in ``daily`` at one anchor date shared by all of them.

    ``anchor_dt`` is a DATE expression, such as a scalar subquery. It is
    projected once into a column that every filtered aggregate reads, so a
    subquery runs once rather than once per feature, and it comes out as
    ``anchor_dt``. With one anchor the lookbacks are plain filtered aggregates
    per account, combined map-side before the shuffle.
    """
    day, anchor = F.col("date"), F.col("_anchor")
    rows = daily.select("account_id", "date", "events_all", "categories_used", anchor_dt.alias("_anchor"))
    aggs = [F.max("_anchor").alias("anchor_dt"), F.max(F.when(day < anchor, day)).alias("last_active_dt")]
    for n in windows:
        inside = (day >= F.date_sub(anchor, n)) & (day < anchor)
        aggs += [
            F.sum(F.when(inside, F.col("events_all"))).alias(f"events_{n}d"),
            F.count(F.when(inside, day)).alias(f"active_days_{n}d"),
            F.max(F.when(inside, F.col("categories_used"))).alias(f"breadth_max_{n}d"),
        ]
    return rows.groupBy("account_id").agg(*aggs)


def churned_features(requests: DataFrame, daily: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """7, 30 and 60-day features for every request row (the churned cohort)."""
    return request_features(requests, daily, windows)


def latest_activity_date(activity: DataFrame) -> Column:
    """Latest parsed activity date over all rows, whatever their account, as a scalar."""
    return activity.select(F.max(parse_date("date")).alias("max_dt")).scalar()


def retained_features(
    requests: DataFrame,
    daily: DataFrame,
    latest_dt: Column,
    windows: tuple[int, ...] = WINDOWS,
) -> DataFrame:
    """Features of each retained account, anchored the day after ``latest_dt``.

    ``churn_dt`` is ``latest_dt`` itself on every row; recency is measured from
    the anchor, so it is at least 1.
    """
    per_account = fixed_anchor_features(daily, F.date_add(latest_dt, 1), windows)
    requesters = requests.select(F.col("account_id").cast("string").alias("account_id")).where(
        F.col("account_id").isNotNull()
    )
    kept = per_account.join(requesters, "account_id", "left_anti")
    return kept.select(
        "account_id",
        F.date_sub("anchor_dt", 1).alias("churn_dt"),
        "last_active_dt",
        *_zero_filled(windows),
        F.datediff("anchor_dt", "last_active_dt").alias("days_since_last_use"),
    )


def retained_accounts(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Accounts with dated activity and no cancellation request at all, ordered by id."""
    active = daily.select("account_id").distinct()
    requesters = requests.select(F.col("account_id").cast("string").alias("account_id")).where(
        F.col("account_id").isNotNull()
    )
    return active.join(requesters, "account_id", "left_anti").orderBy("account_id")


def lookback_window(requests: DataFrame, daily: DataFrame, days: int = 90) -> DataFrame:
    """Events, active days and peak breadth in an N-day lookback before each request row."""
    if int(days) < 1:
        raise ValueError("the lookback must be at least 1 day")
    n = int(days)
    feats = request_features(requests, daily, (n,), keep=["request_id"])
    return feats.select(
        "request_id",
        "account_id",
        "churn_dt",
        F.lit(n).alias("lookback_days"),
        F.col(f"events_{n}d").alias("events"),
        F.col(f"active_days_{n}d").alias("active_days"),
        F.col(f"breadth_max_{n}d").alias("breadth_max"),
    )


def prechurn_days(facts: DataFrame) -> DataFrame:
    """Raw activity facts rolled up to one row per account and day for the report path.

    The report path sums raw rows and takes breadth per raw row, so a day keeps
    the sum of its events and the largest single-row breadth.
    """
    return (
        facts.where(F.col("account_id").isNotNull())
        .groupBy("account_id", F.col("dt").alias("date"))
        .agg(F.sum("events_all").alias("events_all"), F.max("categories_used").alias("categories_used"))
    )


def fct_prechurn(events: DataFrame, facts: DataFrame, include_unkeyed: bool = True) -> DataFrame:
    """Report-path usage before each distinct (account_id, request_date).

    k identical requests of a group multiply its event sums by k, as a join of
    each request row to the raw activity rows would. Empty windows give NULL
    events and breadth and 0 active days; NULL keys form their own groups with
    NULL features, unless ``include_unkeyed`` is false (for callers that join
    on the keys and would drop them anyway).
    """
    groups = events.groupBy("account_id", "request_date").agg(F.count("*").alias("copies"))
    valid = groups.where(F.col("account_id").isNotNull() & F.col("request_date").isNotNull())
    invalid = groups.where(F.col("account_id").isNull() | F.col("request_date").isNull())
    feats = anchor_features(
        valid.withColumnRenamed("request_date", "anchor_dt"),
        prechurn_days(facts),
        (7, 30),
        carry=["copies"],
    )
    scored = feats.select(
        "account_id",
        F.col("anchor_dt").alias("churn_dt"),
        "last_active_dt",
        (F.col("events_7d") * F.col("copies")).alias("events_7d"),
        (F.col("events_30d") * F.col("copies")).alias("events_30d"),
        F.col("active_days_30d"),
        F.col("breadth_max_30d").alias("max_categories_30d"),
    )
    if not include_unkeyed:
        return scored
    empty = invalid.select(
        "account_id",
        F.col("request_date").alias("churn_dt"),
        F.lit(None).cast("date").alias("last_active_dt"),
        F.lit(None).cast("long").alias("events_7d"),
        F.lit(None).cast("long").alias("events_30d"),
        F.lit(0).cast("long").alias("active_days_30d"),
        F.lit(None).cast("int").alias("max_categories_30d"),
    )
    return scored.unionByName(empty)


def lookback_pairs(anchors: DataFrame, daily: DataFrame, days: int, how: str = "left") -> DataFrame:
    """Range join of anchors to their account's days in ``[anchor - days, anchor - 1]``.

    Days are bucketed by ``floor(day / days)``; a window of ``days`` days spans
    at most two buckets, so each anchor is expanded to those two bucket keys and
    equi-joined on (account, bucket). Every anchor meets at most ``2 * days``
    candidate days, however long the account's history is. ``anchors`` holds
    distinct (account_id, churn_dt); the result has one row per matching day, or
    one row with NULL day columns when ``how`` is "left" and none match.
    """
    n = int(days)
    day_no = F.unix_date
    keyed = anchors.select(
        "account_id",
        "churn_dt",
        F.explode(
            F.array_distinct(
                F.array(F.floor((day_no("churn_dt") - n) / n), F.floor((day_no("churn_dt") - 1) / n))
            )
        ).alias("_bucket"),
    )
    candidates = daily.select(
        F.col("account_id").alias("_acct"),
        F.floor(day_no("date") / n).alias("_day_bucket"),
        *[F.col(c) for c in daily.columns if c != "account_id"],
    )
    cond = (
        (keyed["account_id"] == candidates["_acct"])
        & (keyed["_bucket"] == candidates["_day_bucket"])
        & (candidates["date"] >= F.date_sub(keyed["churn_dt"], n))
        & (candidates["date"] < keyed["churn_dt"])
    )
    pairs = keyed.join(candidates, cond, "inner").drop("_acct", "_day_bucket", "_bucket")
    if how == "inner":
        return pairs
    unmatched = anchors.join(pairs.select("account_id", "churn_dt").distinct(), ["account_id", "churn_dt"], "left_anti")
    return pairs.unionByName(unmatched, allowMissingColumns=True)
