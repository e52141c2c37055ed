"""What changes from month to month: which accounts are active, and which words cancellations use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.dates import parse_date
from churnkit.operators.normalize import with_churn_date
from churnkit.operators.text import cleaned_requests, terms


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _first_day(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), number % 12 + 1, F.lit(1))


def monthly_account_movements(requests: DataFrame, activity: DataFrame) -> DataFrame:
    """Per calendar month, the accounts active in it by where they come from, and those lost since the month before.

    Active accounts are new, continued from the month before, or returned after
    a longer pause. ``lost_requested`` counts the lost ones that had asked to
    cancel by the end of the month. The last month is the last one that the
    activity covers to its end.
    """
    days = activity.select(F.col("account_id").cast("string").alias("account_id"), parse_date("date").alias("dt")).dropna()
    span = days.agg(_month_number(F.min("dt")).alias("first"), _month_number(F.date_add(F.max("dt"), 1)).alias("end")).where("first < end")
    months = span.select(F.explode(F.sequence("first", F.col("end") - 1)).alias("m"))
    by_month = Window.partitionBy("account_id").orderBy("m")
    active = days.select("account_id", _month_number(F.col("dt")).alias("m")).distinct()
    active = active.withColumn("before", F.lag("m").over(by_month)).withColumn("after", F.lead("m").over(by_month))
    asked = with_churn_date(requests).where("churn_date IS NOT NULL").groupBy(F.col("account_id").cast("string").alias("account_id")).agg(_month_number(F.min("churn_date")).alias("asked"))
    came = F.when(F.col("before").isNull(), "new").when(F.col("before") == F.col("m") - 1, "continued").otherwise("returned")
    went = F.when(F.coalesce(F.col("asked") <= F.col("m") + 1, F.lit(False)), "lost_requested").otherwise("lost")
    leaves = F.col("after").isNull() | (F.col("after") > F.col("m") + 1)
    moves = F.array_compact(F.array(F.struct("m", came.alias("kind")), F.when(leaves, F.struct((F.col("m") + 1).alias("m"), went.alias("kind")))))
    counts = active.join(asked, "account_id", "left").select(F.inline(moves)).groupBy("m").agg(
        *[F.count_if(F.col("kind").isin(*kinds)).alias(name) for name, kinds in {
            "active": ["new", "continued", "returned"],
            "new": ["new"],
            "continued": ["continued"],
            "returned": ["returned"],
            "lost": ["lost", "lost_requested"],
            "lost_requested": ["lost_requested"],
        }.items()]
    )
    return months.join(counts, "m", "left").select(_first_day(F.col("m")).alias("month"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns[1:]])


def emerging_terms(requests: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per month and term, how far the term's share of requests has risen above the three months before.

    ``rise`` is in standard errors of the difference between the two shares. It
    is null without requests in those months, or if every request has the term.
    """
    once = with_churn_date(requests).where("churn_date IS NOT NULL").dropDuplicates(["request_id"])
    dated = once.withColumn("m", _month_number(F.col("churn_date")))
    totals = dated.groupBy("m").agg(F.count("*").alias("n"))
    earlier = totals.select(F.explode(F.sequence(F.col("m") + 1, F.col("m") + 3)).alias("m"), "n").groupBy("m").agg(F.sum("n").alias("n_before"))
    found = terms(cleaned_requests(dated, stop_words), ["request_id", "m"]).distinct()
    before = Window.partitionBy("term").orderBy("m").rangeBetween(-3, -1)
    counts = found.groupBy("m", "term").agg(F.count("*").alias("mentions")).withColumn("mentions_before", F.coalesce(F.sum("mentions").over(before), F.lit(0)))
    rows = counts.join(totals, "m").join(earlier, "m", "left")
    rows = rows.withColumn("share", F.col("mentions") / F.col("n")).withColumn("prior_share", F.col("mentions_before") / F.col("n_before"))
    both = (F.col("mentions") + F.col("mentions_before")) / (F.col("n") + F.col("n_before"))
    error = F.sqrt(both * (1 - both) * (1 / F.col("n") + 1 / F.col("n_before")))
    rise = F.when(both < 1, (F.col("share") - F.col("prior_share")) / error)
    return rows.select(_first_day(F.col("m")).alias("month"), "term", "mentions", "share", "prior_share", rise.alias("rise"))
