"""Append-only keyed tables: each batch writes its own folder, readers keep the newest row per key.

A batch folder is written with overwrite, so retrying a batch with the same id
replaces exactly what that batch wrote before and never duplicates it. The
current table is the newest row per key across all batch folders, reduced by
an aggregate with a map-side step, so no key is ever collected whole.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch"


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_COL}={int(batch_id)}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch's rows to its own folder, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def read_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """Every batch's rows with a ``batch`` column, or None before the first batch."""
    try:
        return spark.read.parquet(table)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def next_batch_id(spark: SparkSession, table: str) -> int:
    rows = read_batches(spark, table)
    if rows is None:
        return 0
    last = rows.agg(F.max(BATCH_COL)).first()[0]
    return 0 if last is None else int(last) + 1


def latest_per_key(rows: DataFrame, keys: list[str], order: Column | None = None) -> DataFrame:
    """The row with the largest ``order`` (default: the batch id) for each key."""
    order = F.col(BATCH_COL) if order is None else order
    values = [c for c in rows.columns if c not in keys and c != BATCH_COL]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in values]), order).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])
