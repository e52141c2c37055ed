"""Would a churn model have worked? Scores for past snapshots from what was known by then.

The model is naive Bayes over usage features in doubling steps. All it learns
are counts of accounts by feature, step and outcome, and counts add up over
snapshots: one pass over the panel and running totals give the model of every
snapshot, and the same panel always gives the same scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.operators.cohort import COHORT_FEATURES

#: The same measure in three windows repeats itself, so each window's evidence counts a third.
WEIGHTS = {name: 1.0 if name == "days_since_last_use" else 1 / 3 for name in COHORT_FEATURES}


def _step(value: Column) -> Column:
    """0 for nothing, then one step for each doubling; missing values are a step of their own."""
    return F.when(value.isNull(), -1).otherwise(F.floor(F.log2(F.greatest(value, F.lit(0)) + 1)).cast("int"))


def _known(counts: DataFrame, tested: DataFrame, keys: list[str]) -> DataFrame:
    """``n`` and ``churned`` summed for each tested snapshot over the snapshots whose outcomes were known by then."""
    earlier = counts.join(F.broadcast(tested), F.col("snapshot") <= F.col("_known"))
    return earlier.groupBy("_tested", *keys).agg(F.sum("n").alias("n"), F.sum("churned").alias("churned"))


def backtest_scores(panel: DataFrame, outcome_days: int = 30) -> DataFrame:
    """Every panel row of a snapshot with enough history, with its probability of churn.

    A snapshot is scored if the panel has snapshots at least ``outcome_days``
    before it; only those are learned from. ``panel`` is read several times, so
    pass a table. If all of them have the same outcome, that is the score.
    """
    snapshots = panel.select("snapshot").distinct()  # one row per date
    tested = snapshots.select(F.col("snapshot").alias("_tested"), F.date_sub("snapshot", outcome_days).alias("_known"))
    steps = F.array(*[F.struct(F.lit(i).alias("feature"), _step(F.col(f)).alias("step")) for i, f in enumerate(COHORT_FEATURES)])
    # Rows that use the product alike are one row from here on.
    alike = panel.groupBy("snapshot", steps.alias("steps")).agg(F.count("*").alias("n"), F.sum("churned").alias("churned"))
    totals = _known(alike.groupBy("snapshot").agg(F.sum("n").alias("n"), F.sum("churned").alias("churned")), tested, [])
    by_step = alike.select("snapshot", F.inline("steps"), "n", "churned").groupBy("snapshot", "feature", "step").agg(F.sum("n").alias("n"), F.sum("churned").alias("churned"))
    learned = _known(by_step, tested, ["feature", "step"])
    learned = learned.join(F.broadcast(totals.select("_tested", F.col("n").alias("_n"), F.col("churned").alias("_churned"))), "_tested")
    weight = F.element_at(F.array(*[F.lit(w) for w in WEIGHTS.values()]), F.col("feature") + 1)
    share = lambda part, whole: (part + 1) / (whole + 1)
    evidence = weight * F.log(share(F.col("churned"), F.col("_churned")) / share(F.col("n") - F.col("churned"), F.col("_n") - F.col("_churned")))
    # A map per snapshot from feature and step to evidence; there are a few dozen steps a feature.
    key = F.col("feature") * 100 + F.col("step")
    models = learned.groupBy("_tested").agg(F.map_from_entries(F.collect_list(F.struct(key, evidence))).alias("evidence"))
    models = models.join(totals, "_tested").select("_tested", "evidence", (F.col("churned") / F.col("n")).alias("rate"))

    rows = panel.select("snapshot", "account_id", "churned", steps.alias("steps")).join(F.broadcast(models), F.col("snapshot") == F.col("_tested"))
    each = F.transform("steps", lambda s: F.coalesce(F.element_at("evidence", s["feature"] * 100 + s["step"]), F.lit(0.0)))
    odds = F.log(F.col("rate") / (1 - F.col("rate"))) + F.aggregate(each, F.lit(0.0), lambda a, b: a + b)
    score = F.when(F.col("rate").isin(0.0, 1.0), F.col("rate")).otherwise(1 / (1 + F.exp(-odds)))
    return rows.select("snapshot", "account_id", "churned", score.alias("score"))


def ranking_quality(scores: DataFrame) -> DataFrame:
    """Per snapshot, how often an account that asked to cancel has a higher score than one that did not; ties count half.

    This is the area under the ROC curve; null if only one outcome occurs. Equal
    scores are one row before they are sorted.
    """
    by_score = scores.groupBy("snapshot", "score").agg(F.count("*").alias("_n"), F.sum("churned").alias("_churned"))
    below = Window.partitionBy("snapshot").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    others = F.col("_n") - F.col("_churned")
    won = F.col("_churned") * (F.coalesce(F.sum(others).over(below), F.lit(0)) + others / 2)
    totals = by_score.select("snapshot", "_n", "_churned", won.alias("_won")).groupBy("snapshot").agg(F.sum("_n").alias("accounts"), F.sum("_churned").alias("churned"), F.sum("_won").alias("_won"))
    pairs = F.col("churned") * (F.col("accounts") - F.col("churned"))
    return totals.select("snapshot", "accounts", "churned", F.when(pairs > 0, F.col("_won") / pairs).alias("auc"))
