"""Incremental, merge and streaming queries over the tables of one folder.

State lives below the shared checkpoint directory, in a folder per query and
source folder. Calling a query again resumes from its stored progress: rows
already processed are neither lost nor counted twice, so a rerun returns the
same result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from churnkit.sources.tables import ACCOUNTS, ACTIVITY, LEXICON, REQUESTS, STOP_WORDS, read_table, shared_dir, table_path
from churnkit.streaming import incremental, logs, streams

# Bumped whenever the layout of stored state changes.
STATE_LAYOUT = "v4"

# Files a micro-batch takes together, so that the number of micro-batches follows the size of a feed and not its number of files.
BATCH_BYTES = 256 << 20


def state_dir(spark: SparkSession, query: str, data_dir: str) -> str:
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/churnkit/state/{STATE_LAYOUT}/{query}-{digest}"


def stream_path(data_dir: str, name: str) -> str:
    """A path pattern matching the table whether it is one parquet file or a folder of them."""
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, data_dir, name).schema
    return streams.read_stream(spark, stream_path(data_dir, name), schema, max_bytes=BATCH_BYTES)


def incremental_fct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load activity facts batch by batch in load-time order into a stored table."""
    table = state_dir(spark, "incremental_fct_activity", data_dir)
    incremental.load_fct_activity(spark, read_table(spark, data_dir, ACTIVITY), table)
    return incremental.stored_fct_activity(spark, table)


def merge_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert requests into a churn events table keyed by request id."""
    table = state_dir(spark, "merge_churn_events", data_dir)
    incremental.merge_churn_events(spark, read_table(spark, data_dir, REQUESTS), table)
    return incremental.churn_events_table(spark, table)


def merge_account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge account records into the current account dimension, newest export position winning."""
    table = state_dir(spark, "merge_account_dimension", data_dir)
    incremental.merge_account_dimension(spark, read_table(spark, data_dir, ACCOUNTS), table)
    return incremental.account_dimension_table(spark, table)


def stream_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily usage rollup maintained from the activity stream."""
    base = state_dir(spark, "stream_daily_usage", data_dir)
    streams.run_to_end(streams.start_daily_usage(_stream(spark, data_dir, ACTIVITY), f"{base}/out", f"{base}/checkpoint"))
    return streams.daily_usage_view(spark, f"{base}/out")


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distinct requests and accounts maintained from the request stream."""
    base = state_dir(spark, "stream_request_counts", data_dir)
    streams.run_to_end(
        streams.start_request_counts(_stream(spark, data_dir, REQUESTS), f"{base}/out", f"{base}/checkpoint")
    )
    return streams.request_counts_view(spark, f"{base}/out")


def stream_note_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned and scored notes appended once per request id as requests stream in."""
    base = state_dir(spark, "stream_note_sentiment", data_dir)
    streams.run_to_end(
        streams.start_note_sentiment(
            _stream(spark, data_dir, REQUESTS),
            read_table(spark, data_dir, STOP_WORDS),
            read_table(spark, data_dir, LEXICON),
            f"{base}/out",
            f"{base}/checkpoint",
        )
    )
    return streams.note_sentiment_view(spark, f"{base}/out")


def stream_active_accounts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active accounts from the activity stream, finalized after a lateness allowance."""
    base = state_dir(spark, "stream_active_accounts_watermarked", data_dir)
    streams.run_to_end(streams.start_active_accounts(_stream(spark, data_dir, ACTIVITY), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").orderBy("date")


def stream_risk_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-request churn features kept current as requests and late activity arrive."""
    base = state_dir(spark, "stream_risk_refresh", data_dir)
    streams.run_to_end(
        streams.start_risk_requests(_stream(spark, data_dir, REQUESTS), f"{base}/requests", f"{base}/ck_requests")
    )
    streams.run_to_end(
        streams.start_risk_activity(_stream(spark, data_dir, ACTIVITY), f"{base}/activity", f"{base}/ck_activity")
    )
    features_log = f"{base}/features"
    streams.refresh_risk_features(
        spark, f"{base}/requests", f"{base}/activity", features_log, logs.next_batch_id(spark, features_log)
    )
    return streams.risk_features_view(spark, features_log)
