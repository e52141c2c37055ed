import os
from collections import Counter

import pytest

from churnkit.plans import jobs, report


def _counter(df):
    return Counter(tuple(r) for r in df.collect())


def test_report_job_writes_reports_and_reruns_identically(spark, sf001, scratch):
    out = f"{scratch}/report"
    first = _counter(jobs.churn_report_job(spark, sf001, out))
    tables = {n: _counter(spark.read.parquet(f"{out}/{n}")) for n in ("monthly_churn", "top_reasons", "reasons_by_segment", "risk_indicators")}
    second = _counter(jobs.churn_report_job(spark, sf001, out))
    assert first == second == _counter(report.churn_enriched(spark, sf001))
    for name, rows in tables.items():
        assert _counter(spark.read.parquet(f"{out}/{name}")) == rows


def test_report_job_validates_before_writing(spark, scratch):
    src = f"{scratch}/src"
    spark.createDataFrame([("a",)], "account_id string").write.parquet(f"{src}/cancel_requests.parquet")
    spark.createDataFrame([("a",)], "account_id string").write.parquet(f"{src}/account_dims.parquet")
    spark.createDataFrame([("a", "2023-01-01")], "account_id string, date string").write.parquet(f"{src}/product_activity.parquet")
    with pytest.raises(ValueError, match="churn_date"):
        jobs.churn_report_job(spark, src, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_cohort_job_without_accounts(spark, sf001, scratch):
    src = f"{scratch}/src"
    for name in ("cancel_requests", "product_activity"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{src}/{name}.parquet")
    out = f"{scratch}/cohort"
    dataset = jobs.churn_cohort_job(spark, src, out)
    assert "segment" not in dataset.columns
    assert os.path.exists(f"{out}/feature_means") and not os.path.exists(f"{out}/churn_rate_by_segment")


def test_cohort_job_replaces_rates_of_a_run_with_accounts(spark, sf001, scratch):
    src, out = f"{scratch}/src", f"{scratch}/cohort"
    jobs.churn_cohort_job(spark, sf001, out)
    assert spark.read.parquet(f"{out}/churn_rate_by_segment").count() > 0
    spark.read.parquet(f"{sf001}/cancel_requests.parquet").write.parquet(f"{src}/cancel_requests.parquet")
    # An export that has two usage columns only, one of them new.
    usage = spark.read.parquet(f"{sf001}/product_activity.parquet").selectExpr("account_id", "date", "pos_usage", "boost_usage AS kiosk_usage")
    usage.write.parquet(f"{src}/product_activity.parquet")
    dataset = jobs.churn_cohort_job(spark, src, out)
    assert dataset.where("events_30d > 0").count() > 0 and dataset.agg({"breadth_max_30d": "max"}).first()[0] == 2
    assert spark.read.parquet(f"{out}/churn_rate_by_segment").count() == 0


def test_text_job_writes_summaries(spark, sf001, scratch):
    out = f"{scratch}/text"
    enriched = jobs.churn_text_job(spark, sf001, out)
    assert enriched.count() == spark.read.parquet(f"{sf001}/cancel_requests.parquet").count()
    assert spark.read.parquet(f"{out}/sentiment_distribution").count() == 3


def test_jobs_on_two_sources_keep_their_own_results(spark, sf001, data_root):
    first = jobs.churn_text_job(spark, sf001)
    rows = first.count()
    jobs.churn_text_job(spark, f"{data_root}/odd")
    assert first.count() == rows == len(first.collect())
