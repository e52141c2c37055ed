"""How accounts compare with others: by the products they use, with peers that stayed, and with accounts that used the product alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.usage import PRODUCTS
from churnkit.operators.cohort import breadth_bucket, inactivity_flag
from churnkit.operators.features import churned_features, lookback_pairs, request_anchors
from churnkit.operators.joins import left_join_known
from churnkit.operators.retention import request_dates

BY_NAME = sorted(PRODUCTS)


def churn_by_product_set(requests: DataFrame, daily: DataFrame, latest_dt: Column, days: int = 30, largest: int = 3) -> DataFrame:
    """Churn rate of accounts by the products they used in their last ``days`` days, for every set of up to ``largest`` products.

    Each request row and each retained account carries its products as bits.
    Rows are counted by those bits first, so sets are only made for the few
    combinations that occur, however many accounts there are.
    """
    bits = sum((F.when(F.col(f"{p}_usage") > 0, 1 << i).otherwise(0) for i, p in enumerate(BY_NAME)), F.lit(0))
    used = daily.select("account_id", "date", bits.alias("used"))
    asked = request_anchors(requests).groupBy(F.col("account_id").cast("string").alias("account_id"), "churn_dt").agg(F.count("*").alias("n"))
    dated = asked.where("account_id IS NOT NULL AND churn_dt IS NOT NULL")
    found = lookback_pairs(dated.select("account_id", "churn_dt"), used.where("used > 0"), days, how="inner")
    masks = found.groupBy("account_id", "churn_dt").agg(F.bit_or("used").alias("used"))
    churned = dated.join(masks, ["account_id", "churn_dt"], "left").select("used", "n").unionByName(asked.where("account_id IS NULL OR churn_dt IS NULL").select(F.lit(None).cast("int").alias("used"), "n"))
    recent = F.when(F.col("date") > F.date_sub(F.col("_latest"), days), F.col("used"))
    stayed = used.withColumn("_latest", latest_dt).groupBy("account_id").agg(F.bit_or(recent).alias("used"))
    stayed = stayed.join(asked.where("account_id IS NOT NULL").select("account_id"), "account_id", "left_anti")
    rows = churned.select("used", "n", F.col("n").alias("churned")).unionByName(stayed.select("used", F.lit(1).cast("long").alias("n"), F.lit(0).cast("long").alias("churned")))
    by_bits = rows.groupBy(F.coalesce("used", F.lit(0)).alias("used")).agg(F.sum("n").alias("n"), F.sum("churned").alias("churned"))

    # From here on there is at most one row for each combination of products.
    everyone = Window.partitionBy()
    overall = F.sum("churned").over(everyone) / F.sum("n").over(everyone)
    within = F.filter(F.sequence(F.lit(1), F.lit((1 << len(BY_NAME)) - 1)), lambda s: (F.bit_count(s) <= largest) & (s.bitwiseAND(F.col("used")) == s))
    sets = by_bits.withColumn("overall", overall).select(F.explode(within).alias("set"), "n", "churned", "overall")
    totals = sets.groupBy("set").agg(F.sum("n").alias("n"), F.sum("churned").alias("churned"), F.max("overall").alias("overall"))
    names = F.concat_ws("+", *[F.when(F.col("set").bitwiseAND(1 << i) != 0, p) for i, p in enumerate(BY_NAME)])
    rate = F.col("churned") / F.col("n")
    return totals.select(names.alias("products"), "n", "churned", rate.alias("churn_rate"), F.when(F.col("overall") > 0, rate / F.col("overall")).alias("lift"))


def usage_against_peers(requests: DataFrame, accounts: DataFrame, daily: DataFrame, days: int = 30) -> DataFrame:
    """Usage before each cancellation next to the mean usage of the accounts of its segment that stayed through the same days.

    ``accounts`` has one row per account with ``segment`` and ``created_date``.
    An account is a peer from ``days`` days after its start until its first
    request; one with an undated request never is. Each of its active days
    counts for the ``days`` dates after it. Peers and their usage enter and
    leave the totals of their segment on such dates, so running totals answer
    every request and no request is paired with its peers.
    """
    asked = request_dates(requests)
    firsts = asked.groupBy("account_id").agg(F.min("dt").alias("_first"), F.count_if(F.col("dt").isNull()).alias("_undated"))
    known = accounts.where("account_id IS NOT NULL").select("account_id", "segment", "created_date")
    peers = known.where("created_date IS NOT NULL").join(firsts, "account_id", "left").where("coalesce(_undated, 0) = 0")
    peers = peers.select("account_id", "segment", F.date_add("created_date", days).alias("_from"), F.coalesce("_first", F.lit("9999-01-01").cast("date")).alias("_until"))

    none = F.lit(0).cast("long")

    def steps(start: Column, end: Column, **amounts: Column) -> Column:
        return F.inline(F.array(*[
            F.struct(day.alias("day"), *[(sign * amounts.get(name, none)).alias(name) for name in ("peers", "events", "active_days")])
            for day, sign in ((start, 1), (end, -1))
        ]))

    counted = peers.where("_from < _until").select("segment", steps(F.col("_from"), F.col("_until"), peers=F.lit(1).cast("long")))
    start, end = F.greatest(F.date_add("date", 1), "_from"), F.least(F.date_add("date", days + 1), "_until")
    usage = daily.select("account_id", "date", "events_all").join(peers, "account_id").where(start < end)
    usage = usage.select("segment", steps(start, end, events=F.col("events_all"), active_days=F.lit(1).cast("long")))

    own = churned_features(requests, daily, (days,)).where("account_id IS NOT NULL AND churn_dt IS NOT NULL").dropDuplicates(["account_id", "churn_dt"])
    own = own.join(known.select("account_id", "segment"), "account_id")
    questions = own.select("segment", F.col("churn_dt").alias("day"), none.alias("peers"), none.alias("events"), none.alias("active_days")).distinct()
    per_day = counted.unionByName(usage).unionByName(questions).groupBy("segment", "day").agg(*[F.sum(c).alias(c) for c in ("peers", "events", "active_days")])
    so_far = Window.partitionBy("segment").orderBy("day")
    totals = per_day.select(F.col("segment").alias("_segment"), "day", *[F.sum(c).over(so_far).alias(f"_{c}") for c in ("peers", "events", "active_days")])
    found = own.join(totals, F.col("segment").eqNullSafe(F.col("_segment")) & (F.col("churn_dt") == F.col("day")))
    mean = lambda total: F.when(F.col("_peers") > 0, F.col(total) / F.col("_peers"))
    return found.select(
        "account_id", "churn_dt", "segment", F.col("_peers").alias("peers"), f"events_{days}d", f"active_days_{days}d",
        mean("_events").alias(f"peer_events_{days}d"), mean("_active_days").alias(f"peer_active_days_{days}d"),
    )


def retention_watchlist(retained: DataFrame, cohort: DataFrame, accounts: DataFrame) -> DataFrame:
    """Retained accounts with their latest usage and the churn rate of all cohort rows that used the product alike.

    Alike means the same breadth bucket and the same inactivity flag, so the
    rates are at most ten rows.
    """
    alike = [breadth_bucket().alias("breadth_30d_bucket"), inactivity_flag().alias("no_use_14d")]
    rates = cohort.select(*alike, "churned").where("breadth_30d_bucket IS NOT NULL").groupBy("breadth_30d_bucket", "no_use_14d").agg(
        F.count("*").alias("peers"), F.avg("churned").alias("peer_churn_rate")
    )
    usage = ["events_30d", "active_days_30d", "breadth_max_30d", "days_since_last_use"]
    rows = retained.select("account_id", *usage, *alike).join(F.broadcast(rates), ["breadth_30d_bucket", "no_use_14d"], "left")
    segments = accounts.select(F.col("account_id").alias("_account"), "segment")
    return left_join_known(rows, segments, "account_id", "_account").select(
        "account_id", "segment", *usage, "breadth_30d_bucket", "no_use_14d", F.coalesce("peers", F.lit(0).cast("long")).alias("peers"), "peer_churn_rate"
    )
