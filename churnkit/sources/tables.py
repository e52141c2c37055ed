"""Binding the raw sources and checking their columns.

The three raw sources are cancellation requests (``cancel_requests``), account
records (``account_dims``) and daily product usage (``product_activity``). Two
small word tables serve the text jobs: ``stop_words`` and ``polarity_lexicon``.
All are read from one folder holding ``<name>.parquet`` files or directories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnkit.functions.usage import USAGE_COLUMNS

REQUESTS = "cancel_requests"
ACCOUNTS = "account_dims"
ACTIVITY = "product_activity"
STOP_WORDS = "stop_words"
LEXICON = "polarity_lexicon"

# Columns each job needs before it runs; requests may carry request_date instead of churn_date.
REQUIRED_REQUEST_COLUMNS = ["account_id", "churn_date"]
REQUIRED_ACCOUNT_COLUMNS = ["account_id"]
REQUIRED_ACTIVITY_COLUMNS = ["account_id", "date"]
REQUIRED_TEXT_COLUMNS = ["churn_primary_reason", "churn_secondary_reason", "churn_notes"]

RAW_ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("facility_id", T.StringType()),
        T.StructField("org_id", T.StringType()),
        T.StructField("parent_account_id", T.StringType()),
        T.StructField("created_date", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("channel_category", T.StringType()),
        T.StructField("csm_status", T.StringType()),
        T.StructField("src_order", T.LongType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder. Parquet keeps scans column-pruned and filter-pushed."""
    return spark.read.parquet(table_path(data_dir, name))


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    """Required columns absent from ``df``, sorted."""
    have = set(df.columns)
    return sorted(c for c in required if c not in have)


def require_columns(df: DataFrame, required: list[str], source: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` naming the missing columns.

    Only the schema is inspected, so no Spark job runs.
    """
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"{source} is missing required columns: {', '.join(missing)}")
    return df


def require_request_columns(requests: DataFrame, source: str = REQUESTS) -> DataFrame:
    """Requests need account_id and churn_date; request_date may stand in for churn_date."""
    required = ["account_id"]
    if "churn_date" not in requests.columns and "request_date" not in requests.columns:
        raise ValueError(f"{source} is missing required columns: churn_date or request_date")
    return require_columns(requests, required, source)


def require_activity_columns(activity: DataFrame, with_usage: bool, source: str = ACTIVITY) -> DataFrame:
    required = REQUIRED_ACTIVITY_COLUMNS + (USAGE_COLUMNS if with_usage else [])
    return require_columns(activity, required, source)


def is_missing_source(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a parquet source, or None when the path does not exist.

    Any other failure (a corrupt file, a permission error) propagates.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if is_missing_source(err):
            return None
        raise


def read_optional_accounts(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Account records if the source exists and has a row, else None."""
    df = try_read(spark, table_path(data_dir, ACCOUNTS))
    if df is None or df.isEmpty():
        return None
    return df


@dataclass(frozen=True)
class SourceStatus:
    source: str
    present: bool
    missing_columns: list[str]


# Logical source names and the tables that back them.
SOURCE_TABLES = [("churn", REQUESTS), ("accounts", ACCOUNTS), ("activity", ACTIVITY)]


def check_sources(spark: SparkSession, data_dir: str) -> list[SourceStatus]:
    """Bind the three sources and report presence and missing required columns.

    Only schemas are read; no table is scanned.
    """
    required = {
        "churn": REQUIRED_REQUEST_COLUMNS,
        "accounts": REQUIRED_ACCOUNT_COLUMNS,
        "activity": REQUIRED_ACTIVITY_COLUMNS,
    }
    out = []
    for source, table in SOURCE_TABLES:
        df = try_read(spark, table_path(data_dir, table))
        need = list(required[source])
        if df is None:
            out.append(SourceStatus(source, False, sorted(need)))
            continue
        have = set(df.columns)
        if source == "churn" and "churn_date" not in have and "request_date" in have:
            need.remove("churn_date")
        out.append(SourceStatus(source, True, sorted(c for c in need if c not in have)))
    return out


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints, incremental state and written results live below it so that
    they survive the loss of any executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return path.rstrip("/")
