"""Places of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, order: list[str], keep: list[str]) -> DataFrame:
    """The columns ``group`` and ``keep`` with ``position``, a row's place in its group from 0.

    Nulls come first. The rows are sorted over many tasks, a large group too,
    and written once; a place is that within the task's stretch of the group,
    after the stretches of the tasks before.
    """
    keys = [group, *order, "_tie"]  # equal rows are told apart, so that they too can go to several tasks
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
    placed = ordered.select(group, *keep, F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_row")).checkpoint()
    stretches = placed.groupBy(group, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select(F.col(group).alias("_group"), F.col("_task").alias("_of"), (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    found = placed.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_of")))
    return found.select(group, *keep, (F.col("_row") + F.col("_shift")).alias("position"))
