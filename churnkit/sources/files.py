"""Comma-separated exports and reads that keep free text intact.

Notes hold commas, quotes, line breaks, tabs and outer spaces. Writing with
the quote character as its own escape and with outer white space kept, then
reading with multi-line records, gives back every value except empty text,
which comes back NULL. Files with multi-line records cannot be split, so one
task reads each of them whole. Exports are therefore written in files of a
bounded number of rows, and a read looks first whether any record spans lines:
if none does, as in usage feeds, many tasks share a file of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps are written with microseconds and an offset so they read back exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# At most so many rows go to one file of an export.
_ROWS_PER_FILE = 500_000

_WRITE_OPTIONS = {
    "maxRecordsPerFile": str(_ROWS_PER_FILE),
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "quoteAll": "true",
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}


def _spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether a record of the export may go on over several lines.

    It then has a line with an odd number of quotes. Blank lines count too,
    since they are only kept as values when files are read whole.
    """
    line = F.col("value")
    odd = (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1
    lines = spark.read.text(path).agg(F.bool_or(odd | line.rlike(r"^[\x00-\x20]*$")))
    return bool(lines.first()[0])


def _reader(spark: SparkSession, path: str) -> DataFrameReader:
    return spark.read.options(**_READ_OPTIONS).option("multiLine", _spans_lines(spark, path))


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated text with a header, replacing any earlier export.

    The export is a folder of part files, one or more per partition, so writers
    run in parallel; a rerun overwrites the folder.
    """
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_tokens: list[str] | None = None) -> DataFrame:
    """Read an export written by :func:`export_csv` with a declared schema.

    ``null_tokens`` lists further texts that stand for a missing value, such as
    ``NA``; cells that hold one of them are NULL, whatever the column's type.
    """
    reader = _reader(spark, path)
    if not null_tokens:
        return reader.schema(schema).csv(path)
    text = reader.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema])).csv(path)

    def typed(field: T.StructField) -> Column:
        value = F.when(~F.col(f"`{field.name}`").isin(null_tokens), F.col(f"`{field.name}`"))
        if isinstance(field.dataType, T.TimestampType):
            return F.to_timestamp(value, TIMESTAMP_FORMAT).alias(field.name)
        return value.cast(field.dataType).alias(field.name)

    return text.select(*map(typed, schema))


#: Texts that stand for a missing value in exports of common tools, empty text included.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
# Given to cells without any text; no exported cell holds this character.
_NO_TEXT = "\x00"


def read_export(spark: SparkSession, path: str, schema: T.StructType, null_tokens: list[str] | None = None) -> DataFrame:
    """Read a comma-separated export in which a cell is NULL only if it holds nothing or one of ``null_tokens``.

    Tokens are compared with the whole text, outer spaces and case included.
    Unlike :func:`read_csv`, quoted empty text stays empty text unless it is a
    token. A cell that does not fit its column's type is an error.
    """
    tokens = NULL_TOKENS if null_tokens is None else null_tokens
    strings = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    text = _reader(spark, path).options(nullValue=_NO_TEXT, emptyValue="").schema(strings).csv(path)

    def typed(field: T.StructField) -> Column:
        cell = F.col(f"`{field.name}`")
        value = F.when(~cell.isin(tokens), cell) if tokens else cell
        if isinstance(field.dataType, T.TimestampType):
            return F.to_timestamp(value, TIMESTAMP_FORMAT).alias(field.name)
        return value.cast(field.dataType).alias(field.name)

    return text.select(*map(typed, schema))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a comma-separated file with a header, inferring column types (one extra pass)."""
    return _reader(spark, path).option("inferSchema", "true").csv(path)
