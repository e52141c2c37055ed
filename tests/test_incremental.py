from collections import Counter

from pyspark.sql import functions as F

from churnkit.operators.features import churned_features
from churnkit.operators.normalize import current_accounts, daily_usage, fct_activity
from churnkit.sources.tables import read_table
from churnkit.streaming import incremental, streams


def _as_counter(df):
    return Counter(tuple(r) for r in df.collect())


def _split_by_load_time(activity, folder, parts):
    """Write the rows as ``parts`` files, oldest load time first, and return their paths."""
    bounds = activity.approxQuantile("_ts", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    paths = []
    for i in range(parts):
        chunk = activity.where((F.col("_ts") > edges[i]) & (F.col("_ts") <= edges[i + 1])).drop("_ts")
        path = f"{folder}/part-{i:03d}"
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_incremental_load_resumes_without_gaps_or_repeats(spark, sf001, scratch):
    activity = read_table(spark, sf001, "product_activity")
    table = f"{scratch}/fct"
    first = incremental.load_fct_activity(spark, activity, table, max_batches=3)
    assert first == 3
    incremental.load_fct_activity(spark, activity, table)
    incremental.load_fct_activity(spark, activity, table)
    assert _as_counter(incremental.stored_fct_activity(spark, table)) == _as_counter(fct_activity(activity))


def test_merges_are_order_free_and_repeatable(spark, sf001, scratch):
    requests = read_table(spark, sf001, "cancel_requests")
    table = f"{scratch}/events"
    late, early = requests.randomSplit([0.5, 0.5], seed=7)
    incremental.merge_churn_events(spark, late, table)
    incremental.merge_churn_events(spark, early, table)
    assert incremental.merge_churn_events(spark, requests, table) == 0
    stored = incremental.churn_events_table(spark, table)
    assert stored.count() == requests.select("request_id").distinct().count()

    accounts = read_table(spark, sf001, "account_dims")
    dim = f"{scratch}/dim"
    newer = accounts.where(F.col("src_order") % 2 == 0)
    older = accounts.where(F.col("src_order") % 2 == 1)
    incremental.merge_account_dimension(spark, newer, dim)
    incremental.merge_account_dimension(spark, older, dim)
    assert incremental.merge_account_dimension(spark, accounts, dim) == 0
    expected = current_accounts(accounts).join(
        accounts.groupBy("account_id").agg(F.max("src_order").alias("src_order")), "account_id"
    )
    got = incremental.account_dimension_table(spark, dim)
    assert _as_counter(got) == _as_counter(expected.select(*got.columns))


def test_stream_daily_usage_survives_restarts(spark, sf001, scratch):
    activity = read_table(spark, sf001, "product_activity")
    staged = activity.withColumn("_ts", F.unix_micros("loaded_at").cast("double"))
    source = f"{scratch}/source"
    paths = _split_by_load_time(staged, f"{scratch}/parts", 4)
    schema = activity.schema
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for i, path in enumerate(paths):
        spark.read.parquet(path).write.mode("append").parquet(source)
        stream = streams.read_stream(spark, source, schema, max_files=1)
        streams.run_to_end(streams.start_daily_usage(stream, out, ck))
        if i == 1:
            # A second run with nothing new must change nothing.
            streams.run_to_end(streams.start_daily_usage(streams.read_stream(spark, source, schema), out, ck))
    assert _as_counter(streams.daily_usage_view(spark, out)) == _as_counter(daily_usage(activity))


def test_stream_request_counts_drop_repeats(spark, sf001, scratch):
    requests = read_table(spark, sf001, "cancel_requests")
    source = f"{scratch}/requests"
    requests.write.parquet(source)
    requests.write.mode("append").parquet(source)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    streams.run_to_end(streams.start_request_counts(streams.read_stream(spark, source, requests.schema, 1), out, ck))
    got = {r.month: (r.requests, r.accounts) for r in streams.request_counts_view(spark, out).collect()}
    from churnkit.functions.dates import month_start, parse_date

    dated = requests.select("request_id", "account_id", month_start(parse_date("churn_date")).alias("m")).where("m is not null")
    want = {
        r.m: (r.a, r.b)
        for r in dated.groupBy("m").agg(F.count_distinct("request_id").alias("a"), F.count_distinct("account_id").alias("b")).collect()
    }
    assert got == want


def test_risk_refresh_applies_late_activity(spark, sf001, scratch):
    requests = read_table(spark, sf001, "cancel_requests")
    activity = read_table(spark, sf001, "product_activity")
    cutoff = activity.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.6)).first()[0]
    early = activity.where(F.unix_micros("loaded_at") <= cutoff)
    late = activity.where(F.unix_micros("loaded_at") > cutoff)
    req_src, act_src = f"{scratch}/req", f"{scratch}/act"
    requests.write.parquet(req_src)
    early.write.parquet(act_src)
    logs_base = f"{scratch}/risk"
    for step in range(2):
        streams.run_to_end(streams.start_risk_requests(streams.read_stream(spark, req_src, requests.schema), f"{logs_base}/r", f"{logs_base}/ckr"))
        streams.run_to_end(streams.start_risk_activity(streams.read_stream(spark, act_src, activity.schema), f"{logs_base}/a", f"{logs_base}/cka"))
        streams.refresh_risk_features(spark, f"{logs_base}/r", f"{logs_base}/a", f"{logs_base}/f", step)
        if step == 0:
            late.write.mode("append").parquet(act_src)
    got = streams.risk_features_view(spark, f"{logs_base}/f")
    want = churned_features(requests.dropDuplicates(["request_id"]), daily_usage(activity))
    assert got.count() == requests.select("request_id").distinct().count()
    assert _as_counter(got.drop("request_id")) == _as_counter(want)


def test_rows_that_arrive_later_in_a_loaded_window_are_not_lost(spark, sf001, scratch):
    activity = read_table(spark, sf001, "product_activity")
    middle = activity.selectExpr("percentile_approx(unix_seconds(loaded_at), 0.5)").first()[0]
    table = f"{scratch}/fct"
    incremental.load_fct_activity(spark, activity.where(F.unix_seconds("loaded_at") <= middle), table)
    assert incremental.load_fct_activity(spark, activity, table) > 0
    assert _as_counter(incremental.stored_fct_activity(spark, table)) == _as_counter(fct_activity(activity))
    assert incremental.load_fct_activity(spark, activity, table) == 0


def test_rows_replaced_in_a_loaded_window_are_loaded_again(spark, sf001, scratch):
    activity = read_table(spark, sf001, "product_activity")
    last = activity.agg(F.max("loaded_at")).first()[0]
    corrected = activity.withColumn("account_id", F.when(F.col("loaded_at") == last, F.lit("corrected")).otherwise(F.col("account_id").cast("string")))
    table = f"{scratch}/fct"
    incremental.load_fct_activity(spark, activity, table)
    assert incremental.load_fct_activity(spark, corrected.repartition(3), table) == 1
    assert _as_counter(incremental.stored_fct_activity(spark, table)) == _as_counter(fct_activity(corrected))
    assert incremental.load_fct_activity(spark, corrected, table) == 0


def test_merging_an_empty_source_gives_empty_tables(spark, sf001, scratch):
    for name, merge, stored in (
        ("cancel_requests", incremental.merge_churn_events, incremental.churn_events_table),
        ("account_dims", incremental.merge_account_dimension, incremental.account_dimension_table),
    ):
        source = read_table(spark, sf001, name)
        assert merge(spark, source.limit(0), f"{scratch}/{name}") == 0
        empty = stored(spark, f"{scratch}/{name}")
        assert empty.collect() == []
        merge(spark, source, f"{scratch}/{name}")
        assert empty.dtypes == stored(spark, f"{scratch}/{name}").dtypes
