"""Loading raw exports as a set: all of them are stored, or none.

Every load writes its tables to a folder of its own. One row in the list of
loads then makes them current, so readers see the earlier load until all tables
of the new one are complete.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.sources.files import read_export
from churnkit.sources.tables import is_missing_source


@dataclass(frozen=True)
class Export:
    """A comma-separated export with a header: its path (a file or a folder of files) and its columns."""

    path: str
    schema: T.StructType


def load_exports(spark: SparkSession, exports: dict[str, Export], store: str, null_tokens: list[str] | None = None) -> dict[str, DataFrame]:
    """Store every export as the table of its name, replacing the tables of an earlier load.

    Nothing is stored if an export is missing or does not fit its columns.
    """
    tables = {}
    for name, export in exports.items():
        try:
            tables[name] = read_export(spark, export.path, export.schema, null_tokens)
        except AnalysisException as error:
            if is_missing_source(error):
                raise FileNotFoundError(f"the export of {name} is missing: {export.path}") from error
            raise
    load = uuid.uuid4().hex
    for name, table in tables.items():
        table.write.parquet(f"{store}/{load}/{name}")
    entry = spark.range(1).select(F.lit(load).alias("load"), F.current_timestamp().alias("loaded_at"), F.lit(",".join(tables)).alias("tables"))
    entry.coalesce(1).write.mode("append").parquet(f"{store}/loads")
    return current_tables(spark, store)


def current_tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The tables of the latest complete load."""
    latest = spark.read.parquet(f"{store}/loads").orderBy(F.desc("loaded_at")).first()
    return {name: spark.read.parquet(f"{store}/{latest.load}/{name}") for name in latest.tables.split(",")}


def bind_tables(tables: dict[str, DataFrame]) -> None:
    """Make tables known to SQL by their names, for this session."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)


def missing_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and missing values per table (``source``) and column; each table is read once."""

    def counted(name: str, table: DataFrame) -> DataFrame:
        columns = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(f"`{c}`").isNull()).alias("missing")) for c in table.columns]
        counts = table.agg(F.count("*").alias("rows"), F.array(*columns).alias("columns"))
        return counts.select(F.lit(name).alias("source"), "rows", F.inline("columns")).select("source", "column_name", "rows", "missing")

    return reduce(DataFrame.unionByName, (counted(name, table) for name, table in tables.items()))
