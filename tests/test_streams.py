from collections import Counter

import pytest

from churnkit.operators.features import churned_features
from churnkit.operators.normalize import daily_usage
from churnkit.plans import incremental
from churnkit.streaming import logs
from tables import ACTIVITY_DDL, REQUEST_DDL, activity_row, request_row

FILES = 5


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _micro_batches(spark, data_dir, query, folder="out"):
    """Ids of the micro-batches a query has written for a source folder."""
    stored = logs.read_batches(spark, f"{incremental.state_dir(spark, query, data_dir)}/{folder}")
    return {r[0] for r in stored.select(logs.BATCH_COL).distinct().collect()}


@pytest.fixture()
def feeds(spark, scratch):
    """A folder whose feeds arrived in several small files; the first request is repeated in each."""
    for i in range(FILES):
        usage = [activity_row(f"a{i}", "2023-03-01", i + 1), activity_row("a0", f"2023-03-{10 + i}", 2), activity_row("a0", "2023-02-01", 1)]
        spark.createDataFrame(usage, ACTIVITY_DDL).coalesce(1).write.mode("append").parquet(f"{scratch}/product_activity.parquet")
        asked = [request_row(100, "a0", "2023-03-31"), request_row(i, f"a{i}", "2023-04-02", notes="too slow, not good")]
        spark.createDataFrame(asked, REQUEST_DDL).coalesce(1).write.mode("append").parquet(f"{scratch}/cancel_requests.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{scratch}/stop_words.parquet")
    lexicon = [("good", 0.5, 1.0, False)]
    spark.createDataFrame(lexicon, "word string, polarity double, intensity double, is_modifier boolean").write.parquet(f"{scratch}/polarity_lexicon.parquet")
    return scratch


def test_active_accounts_take_small_files_together(spark, feeds):
    days = {str(r.date): r.active_accounts for r in incremental.stream_active_accounts_watermarked(spark, feeds).collect()}
    # Days within the allowance of the latest one are not final yet.
    assert days == {"2023-02-01": 1, "2023-03-01": FILES, "2023-03-10": 1}
    checkpoint = f"{incremental.state_dir(spark, 'stream_active_accounts_watermarked', feeds)}/checkpoint"
    stores = spark.read.format("state-metadata").load(checkpoint).select("numPartitions").distinct().collect()
    assert [r[0] for r in stores] == [spark.sparkContext.defaultParallelism]


def test_daily_usage_adds_totals_without_state_stores(spark, feeds):
    activity = spark.read.parquet(f"{feeds}/product_activity.parquet")
    assert _rows(incremental.stream_daily_usage(spark, feeds)) == _rows(daily_usage(activity))
    late = spark.createDataFrame([activity_row("a0", "2023-02-01", 7)], ACTIVITY_DDL)
    late.write.mode("append").parquet(f"{feeds}/product_activity.parquet")
    activity = spark.read.parquet(f"{feeds}/product_activity.parquet")
    assert _rows(incremental.stream_daily_usage(spark, feeds)) == _rows(daily_usage(activity))
    assert _micro_batches(spark, feeds, "stream_daily_usage") == {0, 1}
    checkpoint = f"{incremental.state_dir(spark, 'stream_daily_usage', feeds)}/checkpoint"
    state = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/state")
    assert not state.getFileSystem(spark._jsc.hadoopConfiguration()).exists(state)


def test_request_counts_take_small_files_together(spark, feeds):
    counts = {str(r.month): (r.requests, r.accounts) for r in incremental.stream_request_counts(spark, feeds).collect()}
    assert counts == {"2023-03-01": (1, 1), "2023-04-01": (FILES, FILES)}
    assert _micro_batches(spark, feeds, "stream_request_counts") == {0}


def test_notes_are_scored_together(spark, feeds):
    scored = incremental.stream_note_sentiment(spark, feeds).collect()
    assert {r.request_id: r.sentiment for r in scored} == {i: -0.25 for i in range(FILES)} | {100: 0.0}
    assert _micro_batches(spark, feeds, "stream_note_sentiment") == {0}


def test_risk_features_take_small_files_together(spark, feeds):
    got = incremental.stream_risk_refresh(spark, feeds).drop("request_id")
    requests = spark.read.parquet(f"{feeds}/cancel_requests.parquet").dropDuplicates(["request_id"])
    assert _rows(got) == _rows(churned_features(requests, daily_usage(spark.read.parquet(f"{feeds}/product_activity.parquet"))))
    for folder in ("requests", "activity"):
        assert _micro_batches(spark, feeds, "stream_risk_refresh", folder) == {0}
