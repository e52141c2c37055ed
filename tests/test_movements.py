"""Words on the rise, against a plain count over made-up requests."""

import datetime as dt
import math

from churnkit.operators.movements import emerging_terms
from tables import REQUEST_DDL, request_row


def test_rising_words_equal_a_plain_count(spark):
    texts = [("2024-01-05", "slow menu"), ("2024-01-09", "menu menu"), ("2024-03-02", "slow"), ("2024-04-01", "slow outage"), ("2024-04-02", "outage"), ("2024-04-03", ""), ("2024-09-01", "menu"), (None, "menu")]
    rows = [request_row(i, "a", day, None, None, text) for i, (day, text) in enumerate(texts)]
    stops = spark.createDataFrame([("the",)], "word string")
    got = {(r.month, r.term): tuple(r)[2:] for r in emerging_terms(spark.createDataFrame(rows + rows[:2], REQUEST_DDL), stops).collect()}
    by_month = {}
    for day, text in texts:
        if day:
            by_month.setdefault(int(day[5:7]), []).append(set(text.split()))
    expected = {}
    for month, now in by_month.items():
        before = [words for m in range(month - 3, month) for words in by_month.get(m, [])]
        for term in set().union(*now):
            a, b, n, m = sum(term in w for w in now), sum(term in w for w in before), len(now), len(before)
            p = (a + b) / (n + m)
            rise = (a / n - b / m) / math.sqrt(p * (1 - p) * (1 / n + 1 / m)) if m and p < 1 else None
            expected[dt.date(2024, month, 1), term] = (a, a / n, b / m if m else None, rise)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        for x, y in zip(got[key], values):
            assert (x is None) == (y is None) and (x is None or math.isclose(x, y, abs_tol=1e-12)), (key, got[key], values)
