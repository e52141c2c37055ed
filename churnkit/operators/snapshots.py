"""Training data without hindsight: what was known of every account on shared snapshot dates.

Every account day counts towards the few snapshots whose lookbacks it lies in,
and towards the next snapshot after it, which remembers it as the latest
activity. Days are dealt out by account before they are copied to snapshots, so
each is moved once, however many snapshots there are. An account has one row a
day at most, so even the busiest is small by then. Snapshots without recent
activity are filled in from the one before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.dates import parse_date
from churnkit.operators.features import WINDOWS
from churnkit.operators.normalize import churn_date_column


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first days of all months from ``first`` to ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.date(m // 12, m % 12 + 1, 1) for m in months]


def snapshot_features(daily: DataFrame, snapshots: list[dt.date], windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Lookback features of every account at every snapshot after its first active day.

    ``daily`` has one row per account and date. Windows end the day before the
    snapshot; empty ones give 0.
    """
    dates = F.array(*[F.lit(s) for s in sorted(set(snapshots))])
    snapshot, day = F.col("snapshot"), F.col("date")
    later = F.filter(dates, lambda s: s > day)
    reached = F.filter(later, lambda s, i: (i == 0) | (s <= F.date_add(day, max(windows))))
    days = daily.select("account_id", "date", "events_all", "categories_used").repartition("account_id")
    rows = days.select("*", F.explode(reached).alias("snapshot"))
    features = [F.max("date").alias("_last")]
    names = []
    for n in windows:
        inside = day >= F.date_sub(snapshot, n)
        names += [f"events_{n}d", f"active_days_{n}d", f"breadth_max_{n}d"]
        features += [
            F.sum(F.when(inside, F.col("events_all"))).alias(names[-3]),
            F.count(F.when(inside, day)).alias(names[-2]),
            F.max(F.when(inside, F.col("categories_used"))).alias(names[-1]),
        ]
    known = rows.groupBy("account_id", "snapshot").agg(*features)
    in_order = Window.partitionBy("account_id").orderBy("snapshot")
    known = known.withColumns({"_next": F.lead("snapshot").over(in_order), "last_active_dt": F.max("_last").over(in_order)})
    until_next = F.filter(dates, lambda s: (s >= snapshot) & (F.col("_next").isNull() | (s < F.col("_next"))))
    filled = known.withColumn("_at", F.explode(until_next))

    def own(name: str) -> Column:
        kind = "int" if name.startswith("breadth") else "long"
        return F.coalesce(F.when(F.col("_at") == snapshot, F.col(name)), F.lit(0)).cast(kind).alias(name)

    return filled.select(F.col("_at").alias("snapshot"), "account_id", "last_active_dt", *map(own, names))


def training_panel(
    requests: DataFrame, daily: DataFrame, snapshots: list[dt.date], windows: tuple[int, ...] = WINDOWS, outcome_days: int = 30
) -> DataFrame:
    """Features of every live account at every snapshot, and whether it asked to cancel in the days from then on.

    An account is live if it was active before the snapshot and has not asked
    to cancel before it. Accounts with an undated request are left out, as
    their outcome is unknown.
    """
    dated = requests.select(F.col("account_id").cast("string").alias("account_id"), parse_date(churn_date_column(requests)).alias("_dt"))
    asked = dated.where("account_id IS NOT NULL").groupBy("account_id").agg(F.min("_dt").alias("_first"), F.count_if(F.col("_dt").isNull()).alias("_undated"))
    features = snapshot_features(daily, snapshots, windows)
    live = F.coalesce(F.col("_undated"), F.lit(0)) == 0
    rows = features.join(asked, "account_id", "left").where(live & (F.col("_first").isNull() | (F.col("_first") >= F.col("snapshot"))))
    churned = F.coalesce(F.col("_first") < F.date_add("snapshot", outcome_days), F.lit(False)).cast("int")
    names = [c for c in features.columns if c not in ("snapshot", "account_id", "last_active_dt")]
    recency = F.datediff("snapshot", "last_active_dt").alias("days_since_last_use")
    return rows.select("snapshot", "account_id", churned.alias("churned"), "last_active_dt", *names, recency)
