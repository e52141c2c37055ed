"""Structured Streaming jobs over the request and activity feeds.

Every job checkpoints its offsets and state to a folder under the shared
checkpoint directory and writes each micro-batch through ``foreachBatch`` into
its own batch folder (overwritten if the batch is retried), so a stop and
restart neither loses nor repeats a row. Results are read back as the newest
row per key over the batch folders, day totals as their sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from churnkit.functions.dates import month_start, parse_date
from churnkit.functions.usage import USAGE_COLUMNS, breadth, total_events
from churnkit.operators import sentiment, text
from churnkit.operators.features import request_features
from churnkit.operators.normalize import daily_usage
from churnkit.streaming import logs


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """A file stream over the parquet files at ``path`` (a folder, a file or a glob).

    A micro-batch takes up to ``max_files`` files, or files of up to
    ``max_bytes`` together. Every micro-batch has a fixed cost, so a feed of
    many small files is best cut by bytes.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(path)


def _start(stream: DataFrame, writer: DataStreamWriter, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start a query whose shuffles have one task per core.

    Each task of a stateful step opens, commits and uploads a state store in
    every micro-batch, whether it has rows or not. A query keeps the number
    of its first start.
    """
    conf = stream.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", stream.sparkSession.sparkContext.defaultParallelism)
    try:
        writer = writer.option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if once else writer).start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def _run(stream: DataFrame, batch_fn, checkpoint: str, once: bool = True) -> StreamingQuery:
    return _start(stream, stream.writeStream.foreachBatch(batch_fn).outputMode("append"), checkpoint, once)


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# Daily usage kept current -------------------------------------------------------------


def start_daily_usage(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Upsert the day totals of every micro-batch into ``out``, keyed by account and date.

    Totals of a day that is stored already are added to it when ``out`` is
    read, so no running totals are held in memory and a row arriving weeks
    late still updates its day.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        logs.write_batch(daily_usage(batch).select("account_id", "date", *USAGE_COLUMNS), out, batch_id)

    return _run(stream, land, checkpoint, once=once)


def daily_usage_view(spark: SparkSession, out: str) -> DataFrame:
    current = logs.read_batches(spark, out).groupBy("account_id", "date").agg(*[F.sum(c).alias(c) for c in USAGE_COLUMNS])
    return current.select(
        "account_id", "date", *USAGE_COLUMNS, total_events().alias("events_all"), breadth().alias("categories_used")
    )


# Monthly request counts --------------------------------------------------------------


def start_request_counts(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """First sightings of each request id with a valid date; repeats are dropped in state."""
    firsts = stream.dropDuplicates(["request_id"]).select(
        "request_id", F.col("account_id").cast("string").alias("account_id"), parse_date("churn_date").alias("dt")
    )

    def land(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where(F.col("dt").isNotNull()).select("request_id", "account_id", month_start("dt").alias("month"))
        logs.write_batch(dated, out, batch_id)

    return _run(firsts, land, checkpoint, once=once)


def request_counts_view(spark: SparkSession, out: str) -> DataFrame:
    rows = logs.read_batches(spark, out)
    once = logs.latest_per_key(rows, ["request_id"])
    return (
        once.groupBy("month")
        .agg(F.count("*").alias("requests"), F.count_distinct("account_id").alias("accounts"))
        .orderBy("month")
    )


# Note sentiment ----------------------------------------------------------------------


def start_note_sentiment(
    stream: DataFrame, stop_words: DataFrame, lexicon: DataFrame, out: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Clean and score each request id once as requests arrive."""
    firsts = stream.dropDuplicates(["request_id"])

    def land(batch: DataFrame, batch_id: int) -> None:
        scored = sentiment.with_sentiment(text.cleaned_requests(batch, stop_words), lexicon)
        logs.write_batch(
            scored.select("request_id", "account_id", "weighted_text", "sentiment", "sentiment_label"), out, batch_id
        )

    return _run(firsts, land, checkpoint, once=once)


def note_sentiment_view(spark: SparkSession, out: str) -> DataFrame:
    rows = logs.read_batches(spark, out)
    return logs.latest_per_key(rows, ["request_id"]).select(
        "request_id", "account_id", "weighted_text", "sentiment", "sentiment_label"
    )


# Daily active accounts with a lateness allowance ------------------------------------


def start_active_accounts(stream: DataFrame, sink: str, checkpoint: str, lateness: str = "3 days") -> StreamingQuery:
    """Daily active accounts, each day final once the watermark passes it; later rows are dropped.

    Event time is the usage day. Deduplication and counting are both
    watermarked, so their state is purged as days are finalized, and the
    parquet file sink commits each finalized day exactly once.
    """
    events = (
        stream.select(F.col("account_id").cast("string").alias("account_id"), parse_date("date").alias("date"))
        .where(F.col("account_id").isNotNull() & F.col("date").isNotNull())
        .withColumn("event_time", F.col("date").cast("timestamp"))
        .withWatermark("event_time", lateness)
    )
    firsts = events.dropDuplicatesWithinWatermark(["account_id", "date"])
    per_day = firsts.groupBy(F.window("event_time", "1 day")).agg(F.count("*").alias("active_accounts"))
    result = per_day.select(F.col("window.start").cast("date").alias("date"), "active_accounts")
    return _start(result, result.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


# Churn features kept current ---------------------------------------------------------


def start_risk_requests(stream: DataFrame, requests_log: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    firsts = stream.dropDuplicates(["request_id"]).select("request_id", "account_id", "churn_date")

    def land(batch: DataFrame, batch_id: int) -> None:
        logs.write_batch(batch, requests_log, batch_id)

    return _run(firsts, land, checkpoint, once=once)


def start_risk_activity(stream: DataFrame, activity_log: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    raw = stream.select("account_id", "date", *USAGE_COLUMNS)

    def land(batch: DataFrame, batch_id: int) -> None:
        logs.write_batch(batch, activity_log, batch_id)

    return _run(raw, land, checkpoint, once=once)


def refresh_risk_features(
    spark: SparkSession, requests_log: str, activity_log: str, features_log: str, refresh_id: int
) -> None:
    """Recompute the features of requests whose inputs changed since the last refresh.

    A request is affected when it is new, or when activity of its account
    dated before its churn date landed after the last refresh.
    """
    reqs = logs.read_batches(spark, requests_log)
    acts = logs.read_batches(spark, activity_log)
    if reqs is None:
        return
    requests = logs.latest_per_key(reqs, ["request_id"])
    daily = daily_usage(acts.drop(logs.BATCH_COL)) if acts is not None else None
    done = logs.read_batches(spark, features_log)
    if daily is None:
        daily = daily_usage(spark.createDataFrame([], "account_id string, date string, " + ", ".join(f"{c} int" for c in USAGE_COLUMNS)))
    if done is not None:
        seen = done.agg(F.max("_req_batch"), F.max("_act_batch")).first()
        last_req, last_act = seen[0], seen[1]
        new_reqs = reqs.where(F.col(logs.BATCH_COL) > F.lit(last_req if last_req is not None else -1)).select("request_id")
        touched = (
            acts.where(F.col(logs.BATCH_COL) > F.lit(last_act if last_act is not None else -1))
            .select("account_id", parse_date("date").alias("d"))
            .where(F.col("d").isNotNull())
            .groupBy("account_id")
            .agg(F.min("d").alias("d"))
            if acts is not None
            else None
        )
        affected = requests.join(new_reqs, "request_id", "left_semi")
        if touched is not None:
            late = requests.join(touched, "account_id").where(parse_date("churn_date") > F.col("d")).select(*requests.columns)
            affected = affected.unionByName(late).dropDuplicates(["request_id"])
        requests = affected
    feats = request_features(requests, daily, keep=["request_id"])
    req_batch = reqs.agg(F.max(logs.BATCH_COL)).first()[0]
    act_batch = acts.agg(F.max(logs.BATCH_COL)).first()[0] if acts is not None else None
    logs.write_batch(
        feats.withColumn("_req_batch", F.lit(req_batch).cast("long")).withColumn("_act_batch", F.lit(act_batch).cast("long")),
        features_log,
        refresh_id,
    )


def risk_features_view(spark: SparkSession, features_log: str) -> DataFrame:
    rows = logs.read_batches(spark, features_log).drop("_req_batch", "_act_batch")
    return logs.latest_per_key(rows, ["request_id"])
