"""Account hierarchies: the top-level parent of every account.

Parent chains are resolved by pointer doubling. Every account starts pointing
at its parent; each round replaces the pointer with the pointer's own pointer,
so after round k every chain of length up to 2**k is resolved. The number of
rounds is logarithmic in the deepest chain, each round is one join, and its
result is checkpointed to the shared checkpoint folder to cut the lineage.

An account whose chain runs into a loop never reaches a root. A round that
resolves no further account proves that every account still open is on or
leads into a loop (any longer finite chain would have had an ancestor resolved
in that round), so those are flagged ``in_cycle``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators.joins import left_join_known
from churnkit.operators.normalize import latest_account_row

MAX_ROUNDS = 64


def _initial_pointers(links: DataFrame) -> DataFrame:
    """(node, target, steps, done, dangling) before any doubling round."""
    known = links.select(F.col("node").alias("_has_row"))
    joined = left_join_known(links, known, "parent", "_has_row")
    stops = F.col("parent").isNull() | F.col("_has_row").isNull()
    return joined.select(
        "node",
        F.when(stops, F.col("node")).otherwise(F.col("parent")).alias("target"),
        F.when(stops, F.lit(0).cast("long")).otherwise(F.lit(1).cast("long")).alias("steps"),
        stops.alias("done"),
        F.when(F.col("parent").isNotNull() & F.col("_has_row").isNull(), F.col("parent")).alias("dangling"),
    )


def _double(state: DataFrame) -> DataFrame:
    """One round: every open pointer jumps to its target's pointer."""
    look = state.select(
        F.col("node").alias("_t"),
        F.col("target").alias("_t2"),
        F.col("steps").alias("_s2"),
        F.col("done").alias("_d2"),
        F.col("dangling").alias("_g2"),
    )
    open_ = state.where(~F.col("done"))
    moved = open_.join(look, open_["target"] == look["_t"], "inner").select(
        "node",
        F.col("_t2").alias("target"),
        (F.col("steps") + F.col("_s2")).alias("steps"),
        F.col("_d2").alias("done"),
        F.col("_g2").alias("dangling"),
    )
    return state.where(F.col("done")).unionByName(moved)


def resolve_roots(links: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Root, depth, dangling parent and loop flag for ``links`` of (node, parent).

    ``node`` must be unique. Each round's state is checkpointed (reliably, to
    the folder set as the session's checkpoint directory).
    """
    state = _initial_pointers(links).checkpoint()
    open_count = state.where(~F.col("done")).count()
    for _ in range(max_rounds):
        if open_count == 0:
            break
        state = _double(state).checkpoint()
        now_open = state.where(~F.col("done")).count()
        if now_open == open_count:
            break
        open_count = now_open
    done = F.col("done")
    return state.select(
        F.col("node").alias("account_id"),
        F.when(done, F.col("target")).alias("root_account_id"),
        F.when(done, F.col("steps").cast("int")).alias("depth"),
        F.when(done, F.col("dangling")).alias("dangling_parent"),
        (~done).alias("in_cycle"),
    )


def account_hierarchy_roots(accounts: DataFrame) -> DataFrame:
    """Top-level parent of every account, from each account's newest record."""
    links = latest_account_row(accounts).select(
        F.col("account_id").alias("node"), F.col("parent_account_id").alias("parent")
    )
    return resolve_roots(links)


def churn_by_root_account(roots: DataFrame, requests: DataFrame, min_accounts: int = 2) -> DataFrame:
    """Accounts and cancelling accounts per organisation tree of at least ``min_accounts``."""
    requesters = requests.select(F.col("account_id").alias("_r")).where(F.col("_r").isNotNull()).distinct()
    flagged = roots.where(F.col("root_account_id").isNotNull()).join(
        requesters, F.col("account_id") == F.col("_r"), "left"
    )
    return (
        flagged.groupBy("root_account_id")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(F.col("_r").isNotNull()).alias("churned_accounts"),
            F.max("depth").alias("max_depth"),
        )
        .where(F.col("accounts") >= min_accounts)
        .select(
            "root_account_id",
            "accounts",
            "churned_accounts",
            (F.col("churned_accounts") / F.col("accounts")).cast("double").alias("churn_share"),
            F.col("max_depth").cast("int").alias("max_depth"),
        )
        .orderBy(F.col("accounts").desc(), "root_account_id")
    )
