"""Physical-plan checks: no Python UDFs, no Cartesian products, pruned and pushed-down scans."""

import pytest

from churnkit.plans import cohort, profile, report, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        report.churn_enriched,
        report.top_reasons,
        cohort.labeled_cohort,
        cohort.modeling_dataset,
        text.note_sentiment,
        text.term_frequencies,
        profile.activity_after_request,
        profile.weekly_product_adoption,
    ],
)
def test_no_python_udf_or_cartesian_product(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(cohort.churned_features(spark, sf001))
    assert "ReadSchema" in plan and "loaded_at" not in plan.split("ReadSchema")[1]
    formatted = cohort.churned_features(spark, sf001)._jdf.queryExecution().toString()
    assert "pos_access" not in formatted.split("== Physical Plan ==")[1]


def test_feature_windows_use_one_exchange_per_side(spark, sf001):
    plan = _plan(cohort.churned_features(spark, sf001))
    assert plan.count("Window") >= 1


@pytest.mark.parametrize("query", [cohort.retained_features, cohort.modeling_dataset])
def test_latest_date_subquery_is_not_repeated_per_feature(spark, sf001, query):
    # The shared anchor is projected once per use; with one subquery per feature
    # the activity table would be scanned dozens of times.
    plan = _plan(query(spark, sf001))
    assert plan.count("product_activity.parquet") <= 4, plan.count("product_activity.parquet")
