"""Joins whose key is often missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_known(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """A left join that keeps the rows with a NULL key, which match nothing, out of each other's way.

    All NULL keys would go to one task. They are dealt over all tasks instead,
    by keys of their own that begin with a character no real key has.
    """
    own = F.coalesce(F.col(left_key), F.concat(F.lit("\x00"), F.monotonically_increasing_id().cast("string")))
    return left.withColumn("_join_key", own).join(right, F.col("_join_key") == right[right_key], "left").drop("_join_key")
