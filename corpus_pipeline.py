"""From raw documents to packed training sequences.

``run(spark, folder)`` reads ``documents.parquet`` in the folder and applies
the stages in order. Each stage's result is written as Parquet and read again,
so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.language import UNKNOWN, identify, train
from churnkit.llm.line_dedup import remove_repeated_lines
from churnkit.llm.packing import pack_documents
from churnkit.llm.quality import quality_verdicts
from churnkit.llm.shared import new_folder
from churnkit.llm.simhash import near_duplicates
from churnkit.llm.vocab import vocabulary_path
from churnkit.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; unlabelled ones get the predicted label."""
    found = identify(docs.select("text", _others(docs)), train(docs)).where(F.col("lang_pred") != UNKNOWN)
    return _unpacked(found.withColumn("lang", F.coalesce("row.lang", "lang_pred")), docs.columns, ["text", "lang"])


def _others(docs: DataFrame) -> Column:
    """All columns but the text as one, so that none clashes with a column that an operator adds."""
    return F.struct(*[c for c in docs.columns if c != "text"]).alias("row")


def _unpacked(rows: DataFrame, columns: list[str], own: list[str]) -> DataFrame:
    """The given ``columns``, from ``row`` but for the ``own`` ones."""
    return rows.select(*[F.col(c) if c in own else F.col("row")[c].alias(c) for c in columns])


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """``text``, ``lang``, the other columns as ``row``, and a ``doc_id`` that no other row has.

    Ids that are filled and distinct stay as they are. Otherwise all rows are
    numbered in the order of their ids, those without one last, and written
    once, so that a row keeps its number however often it is read.
    """
    rows = docs.select("doc_id", "text", "lang", _others(docs))
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return rows
    return rows.orderBy(F.col("doc_id").asc_nulls_last(), "text").withColumn("doc_id", F.monotonically_increasing_id()).checkpoint()


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rows = _with_own_ids(docs)
    rejected = quality_verdicts(rows).where(~F.col("kept")).select("doc_id")
    return _unpacked(rows.join(rejected, "doc_id", "left_anti"), docs.columns, ["text"])


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that an earlier line of the corpus repeats."""
    left = remove_repeated_lines(_with_own_ids(docs)).withColumn("n_chars", F.length("text").cast("long"))
    return _unpacked(left, docs.columns, ["text", "n_chars"])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row of each group of near duplicates."""
    rows = _with_own_ids(docs)
    first = near_duplicates(rows).where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return _unpacked(rows.join(first, "doc_id", "left_semi"), docs.columns, ["text"])


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 1,024 tokens; every piece carries its token ids."""
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = new_folder(spark, name)
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
