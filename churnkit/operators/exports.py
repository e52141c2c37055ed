"""Daily usage from activity exports whose usage columns change over time.

Products come and go, and each export carries the usage columns of its day.
They are found by name: every column that ends in ``_usage`` counts. Exports
may differ in their columns, in column order and in the type of a column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.dates import parse_date
from churnkit.functions.usage import breadth, total_events, whole_number
from churnkit.sources.tables import ACTIVITY, require_activity_columns

USAGE_SUFFIX = "_usage"


def usage_columns(activity: DataFrame) -> list[str]:
    """The usage columns of an export, in its own order."""
    return [c for c in activity.columns if c.endswith(USAGE_SUFFIX)]


def read_exports(spark: SparkSession, paths: list[str]) -> list[DataFrame]:
    """One table per path, so that a column may have another type in each."""
    return [spark.read.parquet(path) for path in paths]


def daily_usage_of_exports(exports: list[DataFrame]) -> DataFrame:
    """Usage summed per account and day over all exports, with the day's total events and breadth.

    Cells become whole numbers (see :func:`whole_number`); a column that an
    export lacks adds nothing. Rows without an account or a valid date are left
    out. A day known only from exports without usage columns has 0 events. The
    usage columns come out in alphabetical order, whatever order the exports
    have. All exports meet in one aggregate, which combines before the shuffle.
    """
    if not exports:
        raise ValueError("no activity export was given")
    typed = []
    for export in exports:
        require_activity_columns(export, with_usage=False, source=ACTIVITY)
        kinds = dict(zip(export.columns, (f.dataType for f in export.schema)))
        typed.append(
            export.select(
                F.col("account_id").cast("string").alias("account_id"),
                parse_date(F.col("date").cast("string")).alias("date"),
                *[whole_number(F.col(c), kinds[c]).alias(c) for c in usage_columns(export)],
            ).where(F.col("account_id").isNotNull() & F.col("date").isNotNull())
        )
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), typed)
    found = sorted(usage_columns(rows))
    days = rows.groupBy("account_id", "date")
    sums = days.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in found]) if found else rows.select("account_id", "date").distinct()
    return sums.select("account_id", "date", *found, total_events(found).alias("events_all"), breadth(found).alias("categories_used"))
