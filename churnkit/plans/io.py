"""Source checks, typed reads and exports of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions.dates import parse_date
from churnkit.operators.normalize import dim_accounts, with_churn_date
from churnkit.plans.incremental import state_dir
from churnkit.sources import files
from churnkit.sources.loads import bind_tables
from churnkit.sources.tables import (
    ACCOUNTS,
    RAW_ACCOUNT_SCHEMA,
    REQUESTS,
    SOURCE_TABLES,
    check_sources,
    read_optional_accounts,
    read_table,
    table_path,
    try_read,
)

REQUEST_DATE_COLUMNS = ["churn_date", "created_date", "saved_date", "winback_date"]


def source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per source: whether it can be read and which required columns it lacks."""
    rows = [(s.source, s.present, s.missing_columns) for s in check_sources(spark, data_dir)]
    schema = "source string, present boolean, missing_columns array<string>"
    return spark.createDataFrame(rows, schema)


def bind_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the sources that exist known to SQL as ``churn``, ``accounts`` and ``activity``, and count their rows through these names."""
    found = {source: try_read(spark, table_path(data_dir, table)) for source, table in SOURCE_TABLES}
    tables = {source: table for source, table in found.items() if table is not None}
    if not tables:
        raise FileNotFoundError(f"{data_dir} holds none of the sources")
    bind_tables(tables)
    return spark.sql(" UNION ALL ".join(f"SELECT '{source}' AS source, count(*) AS rows FROM {source}" for source in tables))


def parse_request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with their four date columns parsed as dates, month first for slashed forms."""
    requests = read_table(spark, data_dir, REQUESTS)
    return parse_request_date_columns(requests)


def parse_request_date_columns(requests: DataFrame) -> DataFrame:
    parsed = requests.withColumns({c: parse_date(c) for c in REQUEST_DATE_COLUMNS if c in requests.columns})
    keep = [
        "request_id",
        "account_id",
        *REQUEST_DATE_COLUMNS,
        "churn_primary_reason",
        "churn_secondary_reason",
        "churn_notes",
    ]
    return parsed.select(*[c for c in keep if c in parsed.columns])


def churn_date_fallback(requests: DataFrame) -> DataFrame:
    """Requests keyed by id with ``churn_date`` parsed, from request_date when churn_date is absent."""
    return with_churn_date(requests).select("request_id", "account_id", "churn_date")


def optional_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized accounts, or an empty table when the source is missing or empty."""
    raw = read_optional_accounts(spark, data_dir)
    if raw is None:
        raw = spark.createDataFrame([], RAW_ACCOUNT_SCHEMA)
    return dim_accounts(raw)


def requests_csv_roundtrip(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    """Export requests as comma-separated text, replacing any earlier export, and read them back."""
    requests = read_table(spark, data_dir, REQUESTS)
    target = export_dir or f"{state_dir(spark, 'requests_export', data_dir)}/csv"
    files.export_csv(requests, target)
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in requests.schema.fields])
    back = files.read_csv(spark, target, schema)
    return back.select(*[F.col(c) for c in requests.columns])
