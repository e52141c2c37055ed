"""Hot keys: one parent or one account holding a third of all rows.

Broadcast joins are switched off and AQE's skew split is made eager, so the
hot key goes through the split path a large cluster would take. Results are
compared with brute-force Python over the same small rows.
"""

from collections import Counter
from datetime import date, timedelta

import pytest

from churnkit.operators import features
from churnkit.operators.hierarchy import account_hierarchy_roots
from churnkit.operators.normalize import daily_usage, latest_account_row
from tables import ACCOUNT_DDL, ACTIVITY_DDL, REQUEST_DDL, account_row, activity_row, request_row

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture()
def skewed(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _walk(parents, node):
    """Root, depth, dangling parent and loop flag by following parents one step at a time."""
    seen, depth = set(), 0
    while True:
        if node in seen:
            return (None, None, None, True)
        seen.add(node)
        parent = parents[node]
        if parent is None:
            return (node, depth, None, False)
        if parent not in parents:
            return (node, depth, parent, False)
        node, depth = parent, depth + 1


def test_hierarchy_with_one_parent_over_a_third_of_accounts(skewed):
    rows = [account_row("org")]
    rows += [account_row(f"site{i}", parent="org") for i in range(300)]
    rows += [account_row(f"desk{i}", parent=f"site{i % 7}") for i in range(200)]
    rows += [account_row(f"chain{i}", parent=f"chain{i - 1}" if i else "gone") for i in range(60)]
    rows += [account_row("solo"), account_row("x", parent="y"), account_row("y", parent="x")]
    rows += [account_row("into_x", parent="x"), account_row("blank", parent=None)]
    parents = {r[0]: r[3] for r in rows}
    assert sum(p == "org" for p in parents.values()) * 3 >= len(parents) - 1

    got = {r.account_id: tuple(r)[1:] for r in account_hierarchy_roots(skewed.createDataFrame(rows, ACCOUNT_DDL)).collect()}
    assert got == {node: _walk(parents, node) for node in parents}


def _brute_features(activity_rows, request_rows, windows=features.WINDOWS):
    """Per request row: the daily rollup's lookbacks, recency and last active day."""
    days = {}
    for account, day, *usage in activity_rows:
        sums = days.setdefault((account, date.fromisoformat(day)), [0] * len(usage))
        for i, u in enumerate(usage):
            sums[i] += u or 0
    out = Counter()
    for _, account, churn_date, *_ in request_rows:
        anchor = date.fromisoformat(churn_date)
        before = {d: s for (a, d), s in days.items() if a == account and d < anchor}
        last = max(before) if before else None
        cells = []
        for n in windows:
            inside = [s for d, s in before.items() if d >= anchor - timedelta(days=n)]
            cells += [
                sum(sum(s) for s in inside),
                len(inside),
                max((sum(u > 0 for u in s) for s in inside), default=0),
            ]
        out[(account, anchor, last, *cells, (anchor - last).days if last else None)] += 1
    return out


def test_lookbacks_with_one_account_over_a_third_of_rows(skewed):
    start = date(2023, 1, 1)
    activity_rows = []
    for day in range(0, 120, 2):
        for location in range(12):
            activity_rows.append(
                activity_row("hot", (start + timedelta(days=day)).isoformat(), location % 3, (day + location) % 4)
            )
    for k in range(40):
        for day in range(k % 5, 120, 9):
            activity_rows.append(activity_row(f"a{k}", (start + timedelta(days=day)).isoformat(), k % 2, 1))
    assert sum(r[0] == "hot" for r in activity_rows) * 3 >= len(activity_rows)

    request_rows = [request_row(i, "hot", (start + timedelta(days=d)).isoformat()) for i, d in enumerate([1, 31, 31, 64, 119])]
    request_rows += [request_row(100 + k, f"a{k}", (start + timedelta(days=30 + k)).isoformat()) for k in range(0, 40, 3)]
    request_rows += [request_row(200, "nobody", "2023-03-01")]

    activity = skewed.createDataFrame(activity_rows, ACTIVITY_DDL)
    requests = skewed.createDataFrame(request_rows, REQUEST_DDL)
    got = Counter(tuple(r) for r in features.churned_features(requests, daily_usage(activity)).collect())
    assert got == _brute_features(activity_rows, request_rows)


def test_newest_record_with_one_account_over_a_third_of_records(skewed):
    rows = [account_row("hot", segment=f"S{o % 5}", src_order=o) for o in range(0, 900, 3)]
    rows += [account_row(f"a{k}", segment=f"T{o}", src_order=o) for k in range(100) for o in range(k % 4 + 1)]
    rows += [account_row(None, src_order=10_000)]
    assert sum(r[0] == "hot" for r in rows) * 3 >= len(rows)

    newest = {}
    for r in rows:
        if r[0] is not None and (r[0] not in newest or r[-1] > newest[r[0]][-1]):
            newest[r[0]] = r
    expected = {a: (r[5], r[-1]) for a, r in newest.items()}

    frame = skewed.createDataFrame(rows, ACCOUNT_DDL).repartition(8)
    got = {r.account_id: (r.segment, r.src_order) for r in latest_account_row(frame).collect()}
    assert got == expected
