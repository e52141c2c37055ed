"""What precedes and follows requests, against plain loops, with one account or family holding much of the data."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from churnkit.operators import history, retention, snapshots, themes
from churnkit.operators.features import fixed_anchor_features, latest_activity_date
from churnkit.operators.normalize import daily_usage, latest_account_row
from tables import ACCOUNT_DDL, ACTIVITY_DDL, REQUEST_DDL, account_row, activity_row, request_row

START = dt.date(2023, 1, 1)


def _day(n):
    return str(START + dt.timedelta(days=n))


def _activity(spark, seed=1, rows=900):
    """Made-up usage; a third of it is one account's."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        [activity_row("hot" if i % 3 == 0 else f"a{rng.randrange(20)}", _day(rng.randrange(0, 200, 3)), rng.randrange(3), 1) for i in range(rows)], ACTIVITY_DDL
    )


def _requests(spark, seed=2, count=60):
    rng = random.Random(seed)
    accounts = ["hot", "nobody", None, *(f"a{i}" for i in range(20))]
    rows = [request_row(i, rng.choice(accounts), _day(rng.randrange(220)) if rng.random() < 0.95 else "junk") for i in range(count)]
    return spark.createDataFrame(rows + rows[:5], REQUEST_DDL)


def test_whole_history_of_a_hot_account_is_spread_and_complete(spark):
    requests, activity = _requests(spark), _activity(spark).repartition(7)
    wanted = Counter()
    facts = [(r.account_id, str(r.dt)) for r in history.fct_activity(activity).collect()]
    for r in requests.collect():
        days = [d for account, d in facts if account == r.account_id]
        wanted.update([(r.request_id, d) for d in days] or [(r.request_id, "None")])
    for share, parts in ((0.1, 50), (0.0, 5000), (1.0, 10)):
        joined = history.request_activity_join(requests, activity, share, parts)
        assert Counter((r.request_id, str(r.dt)) for r in joined.collect()) == wanted


def test_usage_loaded_later_never_changes_what_was_known(spark):
    stamp = lambda n: dt.datetime(2023, 3, 1) + dt.timedelta(hours=n)
    requests = spark.createDataFrame([(1, "a", "2023-03-01", stamp(0)), (2, "a", "2023-03-01", stamp(48)), (3, None, "2023-03-01", stamp(0))], "request_id long, account_id string, churn_date string, loaded_at timestamp")
    usage = lambda rows: spark.createDataFrame([activity_row("a", day, n) + (stamp(at),) for day, n, at in rows], ACTIVITY_DDL + ", loaded_at timestamp")
    early = [("2023-02-28", 2, -5), ("2023-02-28", 2, 0), ("2023-01-30", 4, -900), ("2023-01-29", 50, -900), ("2023-03-01", 70, -1)]
    late = [("2023-02-28", 10, 1), ("2023-02-20", 0, 48), ("2023-02-19", 100, 49)]
    names = ["events_30d_then", "events_30d_now", "active_days_30d_then", "active_days_30d_now", "restated"]
    known = lambda rows: {r.request_id: tuple(r[n] for n in names) for r in history.usage_known_at_request(requests, usage(rows)).collect()}
    assert known(early) == {1: (8, 8, 2, 2, False), 2: (8, 8, 2, 2, False), 3: (0, 0, 0, 0, False)}
    assert known(early + late) == {1: (8, 118, 2, 4, True), 2: (18, 118, 3, 4, True), 3: (0, 0, 0, 0, False)}


def test_silences_end_with_what_comes_first(spark):
    activity, requests = _activity(spark, rows=150), _requests(spark)
    latest = max(dt.date.fromisoformat(r.date) for r in activity.collect())
    days, asked = {}, {}
    for r in activity.collect():
        days.setdefault(r.account_id, set()).add(dt.date.fromisoformat(r.date))
    for r in requests.collect():
        if r.churn_date != "junk":
            asked.setdefault(r.account_id, set()).add(dt.date.fromisoformat(r.churn_date))
    wanted = Counter()
    for account, active in days.items():
        for day in active:
            ends = [(min((d for d in asked.get(account, ()) if d > day), default=dt.date.max), 0, "requested")]
            ends += [(min((d for d in active if d > day), default=dt.date.max), 1, "returned"), (latest + dt.timedelta(days=1), 2, "still_open")]
            end, _, outcome = min(ends)
            if (end - day).days >= 14:
                wanted[(end - day).days // 7, outcome] += 1
    found = retention.silence_outcomes(requests, activity, latest_activity_date(activity)).collect()
    assert Counter({(r.weeks_silent, o): r[o] for r in found for o in ("requested", "returned", "still_open") if r[o]}) == wanted
    assert all(r.silences == r.requested + r.returned + r.still_open for r in found)


def test_survival_counts_those_still_staying(spark):
    # Tenures: a and b leave after 10 days, c after 20, d stays 15 days, e leaves after the end and so stays 30.
    created = {"a": "2023-01-21", "b": "2023-01-21", "c": "2023-01-11", "d": "2023-01-16", "e": "2023-01-01", "f": "2023-02-05", "g": "2023-01-01", "h": "2023-01-10"}
    accounts = latest_account_row(spark.createDataFrame([account_row(a, created=d) for a, d in created.items()], ACCOUNT_DDL))
    leaving = {"a": "2023-01-31", "b": "2023-01-31", "c": "2023-01-31", "e": "2023-02-20", "g": "junk", "h": "2023-01-02"}
    requests = spark.createDataFrame([request_row(i, a, d) for i, (a, d) in enumerate(leaving.items())], REQUEST_DDL)
    found = retention.survival_by_segment(requests, accounts, F.lit(dt.date(2023, 1, 31))).orderBy("tenure_days").collect()
    assert [(r.segment, r.tenure_days, r.at_risk, r.churned, round(r.survival, 9)) for r in found] == [("SMB", 10, 5, 2, 0.6), ("SMB", 20, 2, 1, 0.3)]


def test_requests_of_a_very_large_family(spark):
    rng = random.Random(5)
    parents = {f"a{i}": "big" if i % 3 else rng.choice([None, "a1", f"a{i}", "gone"]) for i in range(90)} | {"big": None}
    accounts = latest_account_row(spark.createDataFrame([account_row(a, parent=p) for a, p in parents.items()], ACCOUNT_DDL))
    rows = [request_row(i, rng.choice([*parents, "unknown"]), _day(rng.randrange(0, 120))) for i in range(150)]
    found = retention.related_requests_before_churn(spark.createDataFrame(rows + rows[:9], REQUEST_DDL), accounts).collect()
    dates = [(r[1], dt.date.fromisoformat(r[2])) for r in rows]
    assert len(found) == len(rows)
    for r in found:
        parent = parents.get(r.account_id)
        relatives = {a for a, p in parents.items() if parent is not None and a != r.account_id and parent in (a, p)}
        before = {a for a, d in dates if a in relatives and d < r.churn_dt}
        recent = {a for a, d in dates if a in relatives and r.churn_dt - dt.timedelta(days=30) <= d < r.churn_dt}
        assert (r.parent_account_id, r.relatives, r.requested_30d, r.requested_before) == (parent, len(relatives), len(recent), len(before))


def test_panel_equals_one_snapshot_at_a_time_and_reads_usage_once(spark, scratch):
    _activity(spark).write.parquet(f"{scratch}/activity")
    daily = daily_usage(spark.read.parquet(f"{scratch}/activity"))
    dates = snapshots.month_starts(dt.date(2022, 12, 1), dt.date(2023, 11, 1))
    panel = snapshots.snapshot_features(daily, dates)
    assert panel._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert panel._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2  # usage into days, days to accounts
    wanted = set()
    for date in dates:
        for r in fixed_anchor_features(daily, F.lit(date)).where("last_active_dt IS NOT NULL").collect():
            wanted.add((date, r.account_id, r.last_active_dt, *(r[f"{m}_{n}d"] or 0 for n in (7, 30, 60) for m in ("events", "active_days", "breadth_max"))))
    assert {tuple(r) for r in panel.collect()} == wanted and len(dates) == 12


def test_planted_themes_are_found_again(spark):
    # Made-up notes on three subjects with a few words of each other's.
    subjects = ["price invoice discount budget expensive", "crash bug slow outage error", "support reply phone ticket waiting"]
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(subjects[i % 3].split(), k=6) + rng.choices(subjects[(i + 1) % 3].split(), k=1))) for i in range(300)] + [(300, ""), (301, None)]
    notes = spark.createDataFrame(rows, "request_id long, weighted_text string")
    found = {r.request_id: (r.theme, r.leading_terms) for r in themes.request_themes(notes, 3).collect()}
    assert len(found) == 302 and found[300] == found[301] == (None, None)
    for subject in range(3):
        theme, count = Counter(found[i][0] for i in range(subject, 300, 3)).most_common(1)[0]
        assert count > 95 and set(next(t for n, t in found.values() if n == theme)[:5]) == set(subjects[subject].split())
    assert {r.request_id: (r.theme, r.leading_terms) for r in themes.request_themes(notes.repartition(3), 3).collect()} == found
