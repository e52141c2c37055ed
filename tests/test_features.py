from collections import Counter

from pyspark.sql import functions as F

from churnkit.operators import cohort, features, reports
from churnkit.operators.normalize import daily_usage
from tables import ACCOUNT_DDL, ACTIVITY_DDL, LOOKBACK_ACTIVITY, LOOKBACK_REQUESTS, REQUEST_DDL


def _inputs(spark):
    activity = spark.createDataFrame(LOOKBACK_ACTIVITY, ACTIVITY_DDL)
    requests = spark.createDataFrame(LOOKBACK_REQUESTS, REQUEST_DDL)
    accounts = spark.createDataFrame([], ACCOUNT_DDL)
    return activity, requests, accounts


def test_report_path_lookbacks(spark):
    activity, requests, accounts = _inputs(spark)
    rows = reports.churn_enriched(requests, accounts, activity).collect()
    got = Counter(
        (r.account_id, r.events_7d, r.events_30d, r.active_days_30d, r.max_categories_30d, r.days_since_last_use)
        for r in rows
    )
    assert got == Counter(
        {
            ("a", 3, 7, 3, 1, 1): 1,
            ("b", None, None, 0, None, None): 1,
            ("c", 10, 10, 1, 1, 2): 2,
            ("d", None, None, 0, None, 89): 1,
        }
    )


def _cells(r):
    return tuple((r[f"events_{n}d"], r[f"active_days_{n}d"], r[f"breadth_max_{n}d"]) for n in (7, 30, 60))


def test_cohort_path_lookbacks(spark):
    activity, requests, _ = _inputs(spark)
    daily = daily_usage(activity)
    churned = features.churned_features(requests, daily)
    retained = features.retained_features(requests, daily, features.latest_activity_date(activity))
    labeled = cohort.labeled_cohort(churned, retained).withColumn("no_use_14d", cohort.inactivity_flag())
    got = Counter((r.account_id, r.churned, _cells(r), r.days_since_last_use, r.no_use_14d) for r in labeled.collect())
    zero = ((0, 0, 0), (0, 0, 0), (0, 0, 0))
    assert got == Counter(
        {
            ("a", 1, ((3, 2, 2), (7, 3, 2), (15, 4, 2)), 1, 0): 1,
            ("b", 1, zero, None, 0): 1,
            ("c", 1, ((5, 1, 1), (5, 1, 1), (5, 1, 1)), 2, 0): 2,
            ("d", 1, zero, 89, 1): 1,
            ("e", 1, zero, None, 0): 1,
            ("r", 0, ((0, 0, 0), (4, 1, 2), (4, 1, 2)), 14, 1): 1,
        }
    )


def test_later_activity_never_changes_features(spark):
    activity, requests, _ = _inputs(spark)
    later = spark.createDataFrame(
        [("a", "2023-04-05", 50, 0) + (0,) * 9, ("a", "2023-03-31", 7, 0) + (0,) * 9], ACTIVITY_DDL
    )
    before = features.churned_features(requests, daily_usage(activity)).where("account_id = 'a'").first()
    after = features.churned_features(requests, daily_usage(activity.unionByName(later))).where("account_id = 'a'").first()
    assert before.asDict() == after.asDict()


def test_longer_windows_never_lower_counts(spark, sf001):
    from churnkit.sources.tables import read_table

    requests = read_table(spark, sf001, "cancel_requests")
    daily = daily_usage(read_table(spark, sf001, "product_activity"))
    feats = features.churned_features(requests, daily)
    bad = feats.where(
        (F.col("active_days_7d") > F.col("active_days_30d"))
        | (F.col("active_days_30d") > F.col("active_days_60d"))
        | (F.col("breadth_max_7d") > F.col("breadth_max_30d"))
        | (F.col("breadth_max_30d") > F.col("breadth_max_60d"))
    )
    assert bad.count() == 0


def test_repartitioning_changes_nothing(spark, sf001):
    from churnkit.sources.tables import read_table

    requests = read_table(spark, sf001, "cancel_requests")
    activity = read_table(spark, sf001, "product_activity")
    a = features.churned_features(requests, daily_usage(activity)).collect()
    b = features.churned_features(requests.repartition(3), daily_usage(activity.repartition(17))).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))


def test_report_totals_agree(spark, sf001):
    from churnkit.sources.tables import read_table

    enriched = reports.churn_enriched(
        read_table(spark, sf001, "cancel_requests"),
        read_table(spark, sf001, "account_dims"),
        read_table(spark, sf001, "product_activity"),
    ).cache()
    n = enriched.count()
    assert reports.monthly_churn(enriched).agg(F.sum("churned")).first()[0] == n
    assert reports.top_reasons(enriched).agg(F.sum("n")).first()[0] == n
    assert reports.reasons_by_segment(enriched).agg(F.sum("n")).first()[0] == n
    assert reports.risk_indicators(enriched).count() == n
    enriched.unpersist()


def test_bucketed_range_join_matches_brute_force(spark):
    import datetime as dt
    import random

    from churnkit.operators.features import lookback_pairs

    rng = random.Random(11)
    base = dt.date(2023, 1, 1)
    days = [("a", base + dt.timedelta(days=rng.randrange(0, 200)), rng.randrange(0, 5)) for _ in range(300)]
    days = list({(a, d): (a, d, e) for a, d, e in days}.values()) + [("b", base, 1)]
    anchors = [("a", base + dt.timedelta(days=rng.randrange(0, 220))) for _ in range(40)] + [("b", base), ("z", base)]
    anchors = sorted(set(anchors))
    daily = spark.createDataFrame(days, "account_id string, date date, events_all int")
    anchor_df = spark.createDataFrame(anchors, "account_id string, churn_dt date")
    for n in (1, 7, 30, 61):
        got = Counter(tuple(r) for r in lookback_pairs(anchor_df, daily, n).select("account_id", "churn_dt", "date").collect())
        want = Counter()
        for acct, anchor in anchors:
            hits = [d for a, d, _ in days if a == acct and anchor - dt.timedelta(days=n) <= d < anchor]
            for d in hits:
                want[(acct, anchor, d)] += 1
            if not hits:
                want[(acct, anchor, None)] += 1
        assert got == want, n
