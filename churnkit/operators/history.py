"""Requests and the usage of their accounts: whole histories, and what was known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.dates import parse_date
from churnkit.functions.usage import USAGE_COLUMNS, total_events
from churnkit.operators.normalize import churn_date_column, fct_activity, typed_activity

#: An account with more than this share of all activity rows is spread over several tasks; there are fewer of them than its inverse.
HOT_SHARE = 0.001
#: Tasks for the account with all rows; others get their share.
MOST_PARTS = 1000


def request_activity_join(requests: DataFrame, activity: DataFrame, hot_share: float = HOT_SHARE, most_parts: int = MOST_PARTS) -> DataFrame:
    """Every request row with every activity row of its account, whatever the dates; one row with NULLs if there is none.

    Repeated rows stay on both sides. The rows of a very active account are
    dealt over several parts, each of which meets a copy of the account's
    requests, so no task has to hold its whole history.
    """
    asked = requests.select("request_id", F.col("account_id").cast("string").alias("account_id"), parse_date(churn_date_column(requests)).alias("churn_dt"))
    facts = fct_activity(activity).where(F.col("account_id").isNotNull())
    counts = facts.groupBy("account_id").agg(F.count("*").alias("_n"))
    total = counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n")).scalar()
    hot = counts.withColumn("_total", total).where(F.col("_n") > hot_share * F.col("_total"))
    hot = F.broadcast(hot.select("account_id", F.ceil(most_parts * F.col("_n") / F.col("_total")).cast("int").alias("_parts")))

    parted = facts.join(hot, "account_id", "left").withColumn("_part", F.coalesce(F.monotonically_increasing_id() % F.col("_parts"), F.lit(0)))
    keyed = asked.where(F.col("account_id").isNotNull()).join(hot, "account_id", "left")
    copies = keyed.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("_parts"), F.lit(1)).cast("long") - 1)))
    joined = copies.join(parted.drop("_parts"), ["account_id", "_part"], "left")
    # A part of a very active account can be empty by chance; only requests of other accounts can have no activity at all.
    joined = joined.where(F.col("dt").isNotNull() | F.col("_parts").isNull())
    columns = ["request_id", "account_id", "churn_dt", "dt", "events_all", "categories_used"]
    unknown = asked.where(F.col("account_id").isNull())
    return joined.select(*columns).unionByName(unknown, allowMissingColumns=True)


def usage_known_at_request(requests: DataFrame, activity: DataFrame, days: int = 30) -> DataFrame:
    """Usage in the ``days`` before each distinct request: as known when the request was loaded, and as known now.

    Each request stands for a question about every day of its lookback. The
    questions and the activity rows of an account and day are put in the order
    in which they were loaded, and running totals answer each question with the
    rows before it. No request is paired with activity rows, and an account's
    rows are spread over its days.
    """
    asked = requests.select(
        "request_id", F.col("account_id").cast("string").alias("account_id"), parse_date(churn_date_column(requests)).alias("churn_dt"), "loaded_at"
    ).dropDuplicates(["request_id"])
    keyed = asked.where(F.col("account_id").isNotNull() & F.col("churn_dt").isNotNull())
    loaded = F.unix_micros("loaded_at")
    questions = keyed.select(
        "account_id",
        F.explode(F.sequence(F.date_sub("churn_dt", days), F.date_sub("churn_dt", 1))).alias("dt"),
        F.coalesce(loaded, F.lit(-(1 << 63))).alias("_loaded"),
        "request_id",
        F.lit(None).cast("long").alias("events"),
    )
    typed = typed_activity(activity.select("account_id", "date", *USAGE_COLUMNS, "loaded_at"), keep=["loaded_at"])
    # Only days that a request asks about; joined by account and day, so that a very active account is spread over its days.
    rows = typed.where(F.col("dt").isNotNull()).join(questions.select("account_id", "dt").distinct(), ["account_id", "dt"], "left_semi")
    # Rows loaded at the same moment count as one; a row without a load time was not known to any request.
    facts = rows.groupBy("account_id", "dt", F.coalesce(loaded, F.lit((1 << 63) - 1)).alias("_loaded")).agg(F.sum(total_events()).alias("events"))
    day = Window.partitionBy("account_id", "dt")
    then = day.orderBy("_loaded").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    answered = questions.unionByName(facts.withColumn("request_id", F.lit(None).cast(questions.schema["request_id"].dataType))).select(
        "request_id",
        F.sum("events").over(then).alias("events_then"),
        F.sum("events").over(day).alias("events_now"),
    )
    totals = answered.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        *[F.coalesce(F.sum(f"events_{w}"), F.lit(0)).alias(f"events_{days}d_{w}") for w in ("then", "now")],
        *[F.count(f"events_{w}").alias(f"active_days_{days}d_{w}") for w in ("then", "now")],
    )
    names = [f"{measure}_{days}d_{when}" for measure in ("events", "active_days") for when in ("then", "now")]
    joined = asked.join(totals, "request_id", "left").select("request_id", "account_id", "churn_dt", *[F.coalesce(n, F.lit(0)).alias(n) for n in names])
    changed = (F.col(names[0]) != F.col(names[1])) | (F.col(names[2]) != F.col(names[3]))
    return joined.withColumn("restated", changed)
