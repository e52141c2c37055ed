"""The data-quality profile of the activity feed."""

import random
from collections import Counter

from churnkit.operators.profile import activity_quality_profile
from tables import ACCOUNT_DDL, ACTIVITY_DDL, account_row, activity_row

ACCOUNTS = [account_row("a"), account_row("a", src_order=1), account_row("b"), account_row(None)]


def _rows():
    """Days with repeats, one day spelled in two ways, rows without an account or a day, and an account with a third of all rows."""
    rng = random.Random(4)
    rows = [activity_row(rng.choice(["a", "b", "x", None]), rng.choice(["2023-01-02", "2023/1/2", "2023-01-03", "junk", None]), rng.choice([None, -1, 0, 2])) for _ in range(200)]
    return rows + [activity_row("hot", f"2023-01-{day:02d}", n % 3) for day in range(1, 11) for n in range(10)]


def test_profile_counts_repeats_days_and_odd_rows(spark):
    rows, days = _rows(), {"2023-01-02": 2, "2023/1/2": 2, "2023-01-03": 3} | {f"2023-01-{day:02d}": day for day in range(1, 11)}
    found = activity_quality_profile(spark.createDataFrame(rows, ACTIVITY_DDL), spark.createDataFrame(ACCOUNTS, ACCOUNT_DDL)).first().asDict()
    per_day = Counter((r[0], days[r[1]]) for r in rows if r[0] is not None and r[1] in days)
    assert found == {
        "rows": 300,
        "exact_repeat_rows": 300 - len(set(rows)),
        "null_account_rows": sum(r[0] is None for r in rows),
        "bad_date_rows": sum(r[1] not in days for r in rows),
        "unknown_account_rows": sum(r[0] in ("x", "hot") for r in rows),
        "multi_row_account_days": sum(n > 1 for n in per_day.values()),
        "null_usage_cells": sum(c is None for r in rows for c in r[2:]),
        "negative_usage_cells": sum(c is not None and c < 0 for r in rows for c in r[2:]),
    }


def test_profile_of_an_empty_feed_is_all_zeros(spark):
    found = activity_quality_profile(spark.createDataFrame([], ACTIVITY_DDL), spark.createDataFrame(ACCOUNTS, ACCOUNT_DDL)).collect()
    assert [tuple(r) for r in found] == [(0,) * 8]


def test_profile_reads_the_feed_once_and_groups_nothing_before_its_shuffle(spark, scratch):
    spark.createDataFrame(_rows(), ACTIVITY_DDL).write.parquet(f"{scratch}/activity")
    profile = activity_quality_profile(spark.read.parquet(f"{scratch}/activity"), spark.createDataFrame(ACCOUNTS, ACCOUNT_DDL))
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    before_shuffle = plan[: plan.index("FileScan parquet")].rpartition("Exchange")[2]
    assert "Aggregate" not in before_shuffle
