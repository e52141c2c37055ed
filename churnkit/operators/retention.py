"""How silences and accounts end, and how cancellations follow each other within a group of accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.dates import parse_date
from churnkit.operators.normalize import churn_date_column


def request_dates(requests: DataFrame) -> DataFrame:
    """``account_id`` and the parsed date ``dt`` of every request that names an account."""
    found = requests.select(F.col("account_id").cast("string").alias("account_id"), parse_date(churn_date_column(requests)).alias("dt"))
    return found.where(F.col("account_id").isNotNull())


def silence_outcomes(requests: DataFrame, activity: DataFrame, latest_dt: Column, least_days: int = 14) -> DataFrame:
    """Silences of at least ``least_days`` by their length in weeks, and how they ended.

    Every active day starts a silence. It ends with the next cancellation
    request, the next active day, or the day after the last one on record, in
    this order if they fall together. Days and requests are sorted backwards,
    so running minima hold what comes next.
    """
    active = activity.select(F.col("account_id").cast("string").alias("account_id"), parse_date("date").alias("dt"))
    active = active.where(F.col("account_id").isNotNull() & F.col("dt").isNotNull()).distinct()
    asked = request_dates(requests).where(F.col("dt").isNotNull()).distinct()
    day = F.unix_date("dt")
    none = F.lit(None).cast("int")
    both = active.select("account_id", (-day).alias("_back"), day.alias("_active"), none.alias("_asked"))
    both = both.unionByName(asked.select("account_id", (-day).alias("_back"), none.alias("_active"), day.alias("_asked")))
    later = Window.partitionBy("account_id").orderBy("_back").rangeBetween(Window.unboundedPreceding, -1)
    ends = both.select("_active", F.min("_asked").over(later).alias("asked"), F.min("_active").over(later).alias("next")).where("_active IS NOT NULL")
    ends = ends.withColumn("over", F.unix_date(F.date_add(latest_dt, 1)))
    end = F.least("asked", "next", "over")
    outcome = F.when(F.col("asked") == end, "requested").when(F.col("next") == end, "returned").otherwise("still_open")
    silent = ends.select((end - F.col("_active")).alias("days"), outcome.alias("outcome")).where(F.col("days") >= least_days)
    return silent.groupBy(F.floor(F.col("days") / 7).cast("int").alias("weeks_silent")).agg(
        F.count("*").alias("silences"), *[F.count_if(F.col("outcome") == o).alias(o) for o in ("requested", "returned", "still_open")]
    )


def _tenures(requests: DataFrame, accounts: DataFrame, latest_dt: Column) -> DataFrame:
    """Per segment and tenure in days, the accounts followed that long (``followed``) and those of them that left then (``churned``).

    ``accounts`` has one row per account with ``segment`` and ``created_date``.
    Accounts that start after the end, have an undated request, or asked to
    cancel before they started are left out.
    """
    asked = request_dates(requests).groupBy("account_id").agg(F.min("dt").alias("_first"), F.count_if(F.col("dt").isNull()).alias("_undated"))
    known = accounts.where(F.col("account_id").isNotNull() & F.col("created_date").isNotNull())
    rows = known.join(asked, "account_id", "left").withColumn("_end", latest_dt)
    rows = rows.where(
        (F.col("created_date") <= F.col("_end"))
        & (F.coalesce("_undated", F.lit(0)) == 0)
        & (F.col("_first").isNull() | (F.col("_first") >= F.col("created_date")))
    )
    left = F.coalesce(F.col("_first") <= F.col("_end"), F.lit(False))
    tenure = F.datediff(F.when(left, F.col("_first")).otherwise(F.col("_end")), "created_date")
    return rows.groupBy("segment", tenure.alias("tenure_days")).agg(F.count("*").alias("followed"), F.count_if(left).alias("churned"))


def _survival(tenures: DataFrame) -> DataFrame:
    longest_first = Window.partitionBy("segment").orderBy(F.desc("tenure_days"))
    at_risk = tenures.withColumn("at_risk", F.sum("followed").over(longest_first)).where("churned > 0")
    so_far = Window.partitionBy("segment").orderBy("tenure_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far)
    return at_risk.select("segment", "tenure_days", "at_risk", "churned", survival.alias("survival"))


def survival_by_segment(requests: DataFrame, accounts: DataFrame, latest_dt: Column) -> DataFrame:
    """The share of accounts that have not asked to cancel, by days since their start, per segment.

    This is the Kaplan-Meier estimate: an account that still stays counts as
    being at risk up to the end of the record and never as leaving.
    """
    return _survival(_tenures(requests, accounts, latest_dt))


def cancellation_outlook(requests: DataFrame, accounts: DataFrame, latest_dt: Column, horizons: tuple[int, ...] = (30, 90, 180)) -> DataFrame:
    """Per segment, how many of the current accounts are expected to ask to cancel within each number of days.

    An account's chance follows from its age and the survival of its segment,
    which stays level after the last account that left.
    """
    tenures = _tenures(requests, accounts, latest_dt)
    staying = tenures.select("segment", F.col("tenure_days").alias("age"), (F.col("followed") - F.col("churned")).alias("staying")).where("staying > 0")
    ahead = staying.select("*", F.explode(F.array(*[F.lit(n) for n in (0, *horizons)])).alias("ahead")).withColumn("at", F.col("age") + F.col("ahead"))
    known = _survival(tenures).select("segment", F.col("tenure_days").alias("at"), "survival")
    up_to = Window.partitionBy("segment").orderBy("at")
    reached = F.coalesce(F.min("survival").over(up_to), F.lit(1.0)).alias("s")
    read = ahead.unionByName(known, allowMissingColumns=True).select("segment", "age", "staying", "ahead", reached).where("age IS NOT NULL")
    by_age = read.groupBy("segment", "age", "staying").agg(*[F.max(F.when(F.col("ahead") == n, F.col("s"))).alias(f"s{n}") for n in (0, *horizons)])
    expected = [F.sum(F.col("staying") * (1 - F.col(f"s{n}") / F.col("s0"))).alias(f"expected_{n}d") for n in horizons]
    return by_age.groupBy("segment").agg(F.sum("staying").alias("current_accounts"), *expected)


def related_requests_before_churn(requests: DataFrame, accounts: DataFrame, days: int = 30) -> DataFrame:
    """Per dated request, how many related accounts exist and had asked to cancel in the ``days`` before, or ever before.

    ``accounts`` has one row per account with ``parent_account_id``. A family is
    a parent and the accounts under it. Each member's requests turn into the
    days on which the member starts or stops to count; summed per family and
    day, their running totals answer every request. Members are never paired,
    and of a very large family only its days meet in a task.
    """
    asked = requests.select("request_id", F.col("account_id").cast("string").alias("account_id"), parse_date(churn_date_column(requests)).alias("churn_dt"))
    asked = asked.where(F.col("account_id").isNotNull() & F.col("churn_dt").isNotNull()).dropDuplicates(["request_id"])
    known = accounts.where(F.col("account_id").isNotNull()).select("account_id", F.col("parent_account_id").alias("family"))
    children = known.where(F.col("family").isNotNull())
    parents = children.select("family").distinct().join(known.select(F.col("account_id").alias("family")), "family", "left_semi")
    members = children.unionByName(parents.select(F.col("family").alias("account_id"), "family")).distinct()
    sizes = members.groupBy("family").agg(F.count("*").alias("_size"))

    # An account's own request days, with the one before.
    in_order = Window.partitionBy("account_id").orderBy("churn_dt")
    own = asked.select("account_id", "churn_dt").distinct()
    own = own.withColumns({"_before": F.lag("churn_dt").over(in_order), "_after": F.lead("churn_dt").over(in_order)})
    # A request counts from the day after it until it is too old, or until the next one counts in its place.
    old = F.date_add("churn_dt", days + 1)
    replaced = F.date_add("_after", 1)
    changes = F.array(
        F.struct(F.date_add("churn_dt", 1).alias("day"), F.lit(1).alias("recent"), F.col("_before").isNull().cast("int").alias("ever")),
        F.struct(F.least(old, replaced).alias("day"), F.lit(-1).alias("recent"), F.lit(0).alias("ever")),
    )
    steps = own.select("account_id", F.explode(changes).alias("c")).join(members, "account_id").select("family", "c.*")
    related = asked.join(children, "account_id", "left").withColumnRenamed("family", "parent_account_id")
    questions = related.where(F.col("parent_account_id").isNotNull()).select(F.col("parent_account_id").alias("family"), F.col("churn_dt").alias("day"))
    per_day = steps.unionByName(questions.distinct().withColumns({"recent": F.lit(0), "ever": F.lit(0)})).groupBy("family", "day").agg(
        F.sum("recent").alias("recent"), F.sum("ever").alias("ever")
    )
    so_far = Window.partitionBy("family").orderBy("day")
    totals = per_day.select("family", "day", F.sum("recent").over(so_far).alias("_recent"), F.sum("ever").over(so_far).alias("_ever"))
    totals = totals.join(sizes, "family")

    with_own = related.where(F.col("parent_account_id").isNotNull()).join(own.select("account_id", "churn_dt", "_before"), ["account_id", "churn_dt"])
    found = with_own.join(totals, (F.col("parent_account_id") == F.col("family")) & (F.col("churn_dt") == F.col("day")))
    own_recent = F.coalesce(F.col("_before") >= F.date_sub("churn_dt", days), F.lit(False)).cast("long")
    columns = ["request_id", "account_id", "churn_dt", "parent_account_id"]
    counted = found.select(
        *columns,
        (F.col("_size") - 1).alias("relatives"),
        (F.col("_recent") - own_recent).alias(f"requested_{days}d"),
        (F.col("_ever") - F.col("_before").isNotNull().cast("long")).alias("requested_before"),
    )
    none = F.lit(0).cast("long")
    alone = related.where(F.col("parent_account_id").isNull())
    return counted.unionByName(alone.select(*columns, none.alias("relatives"), none.alias(f"requested_{days}d"), none.alias("requested_before")))
