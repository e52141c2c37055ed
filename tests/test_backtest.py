"""Scores of past snapshots: learned from the past alone, and ranked as a plain comparison of pairs says."""

import datetime as dt
import random

from churnkit.operators.backtest import backtest_scores, ranking_quality
from churnkit.operators.cohort import COHORT_FEATURES

SNAPSHOTS = [dt.date(2023, m, 1) for m in (4, 5, 6, 7)]
DDL = "snapshot date, account_id string, churned int, " + ", ".join(f"{f} int" for f in COHORT_FEATURES)


def panel(spark, seed=1, churners=True):
    """Made-up accounts; those that stopped using the product ask to cancel far more often."""
    rng = random.Random(seed)
    rows = []
    for snapshot in SNAPSHOTS:
        for i in range(200):
            silent = rng.random() < 0.3
            churned = int(churners and rng.random() < (0.6 if silent else 0.05))
            usage = [0 if silent else rng.randrange(1, 50) for _ in COHORT_FEATURES[:-1]]
            rows.append((snapshot, f"a{i}", churned, *usage, rng.randrange(10, 90) if silent else None if i == 0 else rng.randrange(1, 9)))
    return spark.createDataFrame(rows, DDL)


def by_row(scores):
    return {(r.snapshot, r.account_id): (r.churned, r.score) for r in scores.collect()}


def test_scores_rank_and_never_use_later_outcomes(spark):
    rows = panel(spark)
    found = by_row(backtest_scores(rows))
    assert set(found) == {(s, f"a{i}") for s in SNAPSHOTS[1:] for i in range(200)}
    assert all(0 < score < 1 for _, score in found.values())
    changed = rows.selectExpr("snapshot", "account_id", "IF(snapshot >= '2023-06-01', 1 - churned, churned) AS churned", *COHORT_FEATURES)
    # The outcomes of June are known on July 1 only.
    for (snapshot, account), (_, score) in by_row(backtest_scores(changed)).items():
        assert snapshot > SNAPSHOTS[2] or score == found[snapshot, account][1]

    quality = {r.snapshot: r for r in ranking_quality(backtest_scores(rows)).collect()}
    for snapshot in SNAPSHOTS[1:]:
        asked, stayed = ([score for (s, _), (churned, score) in found.items() if s == snapshot and churned == c] for c in (1, 0))
        auc = sum((a > b) + (a == b) / 2 for a in asked for b in stayed) / len(asked) / len(stayed)
        assert abs(quality[snapshot].auc - auc) < 1e-9 and auc > 0.75
        assert (quality[snapshot].accounts, quality[snapshot].churned) == (200, len(asked))


def test_one_outcome_is_the_score(spark):
    scores = backtest_scores(panel(spark, churners=False))
    assert {score for _, score in by_row(scores).values()} == {0.0}
    assert [r.auc for r in ranking_quality(scores).collect()] == [None] * 3
    assert backtest_scores(panel(spark).limit(0)).collect() == []
