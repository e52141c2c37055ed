"""Approximate results stay within their stated error of exact ones, on made-up tables of known content."""

import datetime as dt
from collections import Counter, defaultdict

from churnkit.operators import cohort, profile, text
from churnkit.operators.normalize import daily_usage
from churnkit.streaming import streams
from tables import ACTIVITY_DDL, activity_row


def test_usage_quantiles_are_values_of_the_right_rank(spark):
    rows = [(label, (i * 37) % 1000 * (label + 1)) for label in (0, 1) for i in range(1000)]
    found = {r.churned: tuple(r)[1:] for r in cohort.usage_quantiles(spark.createDataFrame(rows, "churned int, events_30d long")).collect()}
    for label, (n, *quantiles) in found.items():
        assert n == 1000
        for got, share in zip(quantiles, (0.5, 0.9, 0.99)):
            assert abs(got / (label + 1) - 1000 * share) <= 1.5


def test_monthly_active_accounts_are_within_five_percent(spark):
    rows = [activity_row(f"a{i % n}", f"2023-0{month}-{1 + i % 28:02}", i % 2, 1) for month, n in ((1, 1500), (2, 40)) for i in range(3000)]
    exact = defaultdict(set)
    for account, day, printed, *_ in rows:
        month = dt.date.fromisoformat(day).replace(day=1)
        for product in ("pos", "any", *(["print"] if printed else [])):
            exact[month, product].add(account)
    found = {(r.month, r.product): r.active_accounts for r in profile.approx_monthly_active_accounts(daily_usage(spark.createDataFrame(rows, ACTIVITY_DDL))).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - len(accounts)) <= 0.05 * len(accounts) for key, accounts in exact.items())


def test_top_terms_equal_a_plain_count(spark):
    notes = [" ".join(f"word{chr(97 + j)}" for j in range(26) if i % (j + 1) == 0) for i in range(200)]
    counts = Counter(w for note in notes for w in note.split())
    found = text.approx_top_terms(spark.createDataFrame([(n,) for n in notes], "weighted_text string").repartition(5), 10).collect()
    assert [tuple(r) for r in found] == sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10]


def test_streamed_active_accounts_are_final_once_the_watermark_has_passed(spark, scratch):
    rows = [activity_row(f"a{i}", f"2023-01-{day:02}", 1) for day in range(1, 21) for i in range(day)]
    spark.createDataFrame(rows + rows[:50] + [activity_row(None, "2023-01-05", 1), activity_row("a", "junk", 1)], ACTIVITY_DDL).coalesce(1).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(ACTIVITY_DDL).parquet(f"{scratch}/in")
    streams.run_to_end(streams.start_active_accounts(stream, f"{scratch}/out", f"{scratch}/checkpoint"))
    found = {r.date: r.active_accounts for r in spark.read.parquet(f"{scratch}/out").collect()}
    # The watermark lies three days before the latest day; a day is final once it has ended by then.
    assert found == {dt.date(2023, 1, day): day for day in range(1, 17)}
