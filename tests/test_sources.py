import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.operators.normalize import with_churn_date
from churnkit.plans import io
from churnkit.sources import files
from churnkit.sources.tables import check_sources, require_columns, require_request_columns
from tables import REQUEST_DDL, request_row

# Made-up free-text notes for the test, with the characters exports mangle.
AWKWARD_NOTES = [
    'Said "no", then yes, then no',
    "line one\nline two\r\nline three",
    "\ttabbed\tand padded  ",
    "  leading spaces",
    "emoji 😀 and café, naïve, İzmir, ğüşöç",
    "",
    None,
    "x" * 6000,
]


def test_csv_roundtrip_keeps_free_text(spark, scratch):
    rows = [request_row(i, f"acct-{i}", "2023-01-01", notes=n) for i, n in enumerate(AWKWARD_NOTES)]
    df = spark.createDataFrame(rows, REQUEST_DDL).withColumn(
        "loaded_at", F.lit(dt.datetime(2023, 1, 2, 3, 4, 5, 123456, tzinfo=dt.timezone.utc))
    )
    path = f"{scratch}/requests_csv"
    files.export_csv(df, path)
    files.export_csv(df, path)
    back = files.read_csv(spark, path, df.schema).collect()
    expected = {r.request_id: r.asDict() for r in df.collect()}
    assert len(back) == len(expected)
    for r in back:
        want = dict(expected[r.request_id])
        if want["churn_notes"] == "":
            want["churn_notes"] = None
        assert r.asDict() == want


def test_source_check_reports_missing(spark, scratch):
    spark.createDataFrame([("a", "2023-01-01")], "account_id string, request_date string").write.parquet(
        f"{scratch}/cancel_requests.parquet"
    )
    spark.createDataFrame([("x",)], "facility_id string").write.parquet(f"{scratch}/account_dims.parquet")
    status = {s.source: (s.present, s.missing_columns) for s in check_sources(spark, scratch)}
    assert status == {
        "churn": (True, []),
        "accounts": (True, ["account_id"]),
        "activity": (False, ["account_id", "date"]),
    }


def test_optional_accounts_missing_or_empty(spark, scratch):
    assert io.optional_accounts(spark, scratch).count() == 0
    spark.createDataFrame([], "account_id string, src_order bigint").write.parquet(f"{scratch}/account_dims.parquet")
    assert io.optional_accounts(spark, scratch).columns[:2] == ["account_id", "facility_id"]
    assert io.optional_accounts(spark, scratch).count() == 0


def test_missing_columns_fail_before_any_job(spark):
    df = spark.createDataFrame([("a",)], "x string")
    with pytest.raises(ValueError, match="account_id, churn_date"):
        require_columns(df, ["churn_date", "account_id"], "requests")
    with pytest.raises(ValueError, match="churn_date or request_date"):
        require_request_columns(spark.createDataFrame([("a",)], "account_id string"))


def test_churn_date_falls_back_to_request_date(spark):
    df = spark.createDataFrame([(1, "a", "3/5/2023")], "request_id bigint, account_id string, request_date string")
    assert with_churn_date(df).first().churn_date == dt.date(2023, 3, 5)
    both = spark.createDataFrame([(1, "a", "2023-01-02", "3/5/2023")], "request_id bigint, account_id string, churn_date string, request_date string")
    assert with_churn_date(both).first().churn_date == dt.date(2023, 1, 2)
    with pytest.raises(ValueError):
        with_churn_date(spark.createDataFrame([(1,)], "request_id bigint"))


def test_inferred_csv_scan_keeps_every_row(spark, sf001, scratch):
    from churnkit.sources.tables import read_table

    requests = read_table(spark, sf001, "cancel_requests").drop("loaded_at")
    path = f"{scratch}/inferred"
    files.export_csv(requests, path)
    back = files.read_csv_inferred(spark, path)
    assert back.columns == requests.columns
    assert back.count() == requests.count()
    assert dict(back.dtypes)["request_id"] in ("int", "bigint")


def test_every_null_token_reads_as_null(spark, scratch):
    rows = [("a", "1", "2024-01-01T00:00:00.000000Z"), ("NA", "n/a", "NA"), ("n/a", "NA", "n/a")]
    files.export_csv(spark.createDataFrame(rows, "name string, n string, at string"), f"{scratch}/tokens")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.IntegerType()), T.StructField("at", T.TimestampType())])
    got = files.read_csv(spark, f"{scratch}/tokens", schema, ["NA", "n/a"])
    assert got.where("name IS NULL AND n IS NULL AND at IS NULL").count() == 2
    assert got.where("name = 'a' AND n = 1 AND at IS NOT NULL").count() == 1
