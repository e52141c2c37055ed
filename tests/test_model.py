from pyspark.sql import functions as F

from churnkit.operators.model import split_by_account
from churnkit.operators.reports import round_half_away


def test_no_account_is_on_both_sides(spark):
    rows = [(f"a{i % 300}", i // 600) for i in range(1200)]
    train, test = split_by_account(spark.createDataFrame(rows, "account_id string, churned int"))
    left, right = ({r.account_id for r in side.collect()} for side in (train, test))
    assert left and right and not left & right
    assert train.count() + test.count() == len(set(rows))


def test_exact_half_rounds_up(spark):
    row = spark.range(1).select(round_half_away(F.lit(23) / 40, 2).alias("x")).first()
    assert row.x == 0.58
