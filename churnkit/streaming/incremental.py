"""Restart-safe loads and merges into stored tables.

``load_fct_activity`` appends activity facts in batches of load time. A batch
is a fixed window of ``loaded_at``, so rows with equal load times always fall
into the same batch. Each batch lands in its own folder (overwritten on retry)
and is recorded in a progress table only after it landed; a restart skips
recorded batches and redoes at most the one that was interrupted.

The merges insert only rows that change the stored table (a new key, or for
accounts a newer export position), append them as a batch, and read the table
as the newest row per key. Re-merging rows already merged appends nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.dates import month_start, parse_date
from churnkit.functions.usage import USAGE_COLUMNS
from churnkit.operators.normalize import fct_activity
from churnkit.streaming import logs

WINDOW_SECONDS = 30 * 86400

PROGRESS_SCHEMA = "window long, window_seconds long, source_rows long, source_checksum string"

# What the merged tables look like before anything was merged.
CHURN_EVENT_SCHEMA = (
    "request_id long, account_id string, request_date date, request_month date, reason string, notes string, loaded_at timestamp"
)
ACCOUNT_SCHEMA = "account_id string, segment string, market string, onboarding_type string, created_date date, src_order long"


def _progress_path(table: str) -> str:
    return f"{table.rstrip('/')}/_progress"


def _data_path(table: str) -> str:
    return f"{table.rstrip('/')}/data"


def loaded_batches(spark: SparkSession, table: str, window_seconds: int) -> dict[int, tuple[int, str | None]]:
    """Count and checksum of the source rows of each window recorded as loaded; fails if they were cut with another window length.

    Windows recorded without a checksum have None.
    """
    done = logs.read_batches(spark, _progress_path(table))
    if done is None:
        return {}
    # The schema is given, since only some of the files may have the checksum.
    rows = spark.read.schema(PROGRESS_SCHEMA).parquet(_progress_path(table)).collect()
    lengths = {int(r["window_seconds"]) for r in rows}
    if lengths - {int(window_seconds)}:
        raise ValueError(f"{table} was loaded with windows of {sorted(lengths)} seconds, not {window_seconds}")
    return {int(r["window"]): (int(r["source_rows"]), r["source_checksum"]) for r in rows}


def _row_hash(rows: DataFrame) -> Column:
    """A hash of all values; where the nulls are counts too, since hashing skips them."""
    values = [F.col(c) for c in rows.columns]
    return F.xxhash64(*values, *[v.isNull() for v in values])


def load_windows(activity: DataFrame, window_seconds: int = WINDOW_SECONDS) -> dict[int, tuple[int, str]]:
    """Load-time windows present in the source with the count and checksum of their rows, oldest first.

    The checksum is the sum of the rows' hashes, so their order does not matter and repeated rows count.
    """
    w = F.floor(F.unix_seconds("loaded_at") / F.lit(window_seconds)).cast("long")
    hashed = activity.select(w.alias("w"), _row_hash(activity).cast("decimal(38,0)").alias("h"))
    found = hashed.groupBy("w").agg(F.count("*").alias("n"), F.sum("h").cast("string").alias("checksum")).orderBy("w")
    return {int(r["w"]): (int(r["n"]), r["checksum"]) for r in found.collect()}


def load_fct_activity(
    spark: SparkSession,
    activity: DataFrame,
    table: str,
    window_seconds: int = WINDOW_SECONDS,
    max_batches: int | None = None,
) -> int:
    """Append activity facts to ``table`` window by window, oldest load time first.

    Returns the number of windows loaded by this call. ``max_batches`` stops
    early, as a scheduled run would; the next call resumes where it stopped.
    A window whose source has other rows than when it was loaded, such as the
    one still filling up, is written again and replaces its earlier rows.
    """
    done = loaded_batches(spark, table, window_seconds)
    loaded = 0
    for window, source in load_windows(activity, window_seconds).items():
        if done.get(window) == source:
            continue
        if max_batches is not None and loaded >= max_batches:
            break
        start = F.timestamp_seconds(F.lit(window * window_seconds))
        end = F.timestamp_seconds(F.lit((window + 1) * window_seconds))
        batch = activity.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))
        logs.write_batch(fct_activity(batch), _data_path(table), window)
        marker = spark.range(1).select(
            F.lit(window).cast("long").alias("window"), F.lit(window_seconds).cast("long").alias("window_seconds"),
            F.lit(source[0]).cast("long").alias("source_rows"), F.lit(source[1]).alias("source_checksum"),
        )
        logs.write_batch(marker, _progress_path(table), window)
        loaded += 1
    return loaded


def stored_fct_activity(spark: SparkSession, table: str) -> DataFrame:
    """The facts loaded so far: only windows recorded as complete are visible."""
    rows = logs.read_batches(spark, _data_path(table))
    done = logs.read_batches(spark, _progress_path(table))
    if rows is None or done is None:
        return fct_activity(spark.createDataFrame([], "account_id string, date string, " + _usage_ddl()))
    complete = done.select(F.col("window").alias(logs.BATCH_COL))
    return rows.join(F.broadcast(complete), logs.BATCH_COL, "left_semi").drop(logs.BATCH_COL)


def _usage_ddl() -> str:
    return ", ".join(f"{c} int" for c in USAGE_COLUMNS)


def churn_event_rows(requests: DataFrame) -> DataFrame:
    """Requests shaped as churn events keyed by request id, one row per id."""
    once = requests.dropDuplicates(["request_id"])
    return once.select(
        "request_id",
        F.col("account_id").cast("string").alias("account_id"),
        parse_date("churn_date").alias("request_date"),
        month_start(parse_date("churn_date")).alias("request_month"),
        F.coalesce("churn_primary_reason", "churn_secondary_reason").alias("reason"),
        F.col("churn_notes").alias("notes"),
        "loaded_at",
    )


def merge_churn_events(spark: SparkSession, requests: DataFrame, table: str) -> int:
    """Upsert requests into the churn events table by request id; returns rows inserted.

    Rows sharing a request id are identical, so replacing a stored row changes
    nothing: only ids not stored yet are appended.
    """
    incoming = churn_event_rows(requests)
    stored = logs.read_batches(spark, table)
    if stored is not None:
        incoming = incoming.join(stored.select("request_id"), "request_id", "left_anti")
    batch_id = logs.next_batch_id(spark, table)
    staged = f"{table.rstrip('/')}/_staging/{logs.BATCH_COL}={batch_id}"
    incoming.write.mode("overwrite").parquet(staged)
    new_rows = spark.read.parquet(staged)
    count = new_rows.count()
    if count:
        logs.write_batch(new_rows, table, batch_id)
    return count


def churn_events_table(spark: SparkSession, table: str) -> DataFrame:
    rows = logs.read_batches(spark, table)
    if rows is None:
        return spark.createDataFrame([], CHURN_EVENT_SCHEMA)
    return logs.latest_per_key(rows, ["request_id"]).select(
        "request_id", "account_id", "request_date", "request_month", "reason", "notes", "loaded_at"
    )


def account_rows(accounts: DataFrame) -> DataFrame:
    """Account records shaped as the current dimension, newest export position per account."""
    typed = accounts.where(F.col("account_id").isNotNull()).select(
        F.col("account_id").cast("string").alias("account_id"),
        F.col("customer_segment").alias("segment"),
        F.col("channel_category").alias("market"),
        F.col("csm_status").alias("onboarding_type"),
        parse_date("created_date").alias("created_date"),
        "src_order",
    )
    return logs.latest_per_key(typed.withColumn(logs.BATCH_COL, F.col("src_order")), ["account_id"]).select(
        "account_id", "segment", "market", "onboarding_type", "created_date", "src_order"
    )


def merge_account_dimension(spark: SparkSession, accounts: DataFrame, table: str) -> int:
    """Merge account records, a larger ``src_order`` winning; returns rows appended.

    A record with a smaller or equal ``src_order`` than the stored one changes
    nothing, so the order and batching of merges do not matter.
    """
    incoming = account_rows(accounts)
    stored = logs.read_batches(spark, table)
    if stored is not None:
        current = logs.latest_per_key(stored, ["account_id"], F.col("src_order")).select(
            "account_id", F.col("src_order").alias("_stored")
        )
        incoming = incoming.join(current, "account_id", "left").where(
            F.col("_stored").isNull() | (F.col("src_order") > F.col("_stored"))
        ).drop("_stored")
    batch_id = logs.next_batch_id(spark, table)
    staged = f"{table.rstrip('/')}/_staging/{logs.BATCH_COL}={batch_id}"
    incoming.write.mode("overwrite").parquet(staged)
    new_rows = spark.read.parquet(staged)
    count = new_rows.count()
    if count:
        logs.write_batch(new_rows, table, batch_id)
    return count


def account_dimension_table(spark: SparkSession, table: str) -> DataFrame:
    rows = logs.read_batches(spark, table)
    if rows is None:
        return spark.createDataFrame([], ACCOUNT_SCHEMA)
    return logs.latest_per_key(rows, ["account_id"], F.col("src_order")).select(
        "account_id", "segment", "market", "onboarding_type", "created_date", "src_order"
    )
