"""Exact duplicates of documents by recipes of content-defined chunks.

Every text is cut at places that its own content decides, so equal texts, and
equal passages of different texts, fall into equal chunks. A chunk gets a short
identifier, and a pass over the distinct chunks verifies that no two of them
share one. From then on a document is its recipe, the list of its identifiers:
documents are equal exactly if their recipes are. Long texts are moved once at
most, and copies within a task not even that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A chunk ends after the first long word that follows MIN_CHARS characters, or after MAX_CHARS. Long words are
#: rare enough for two texts to agree on the ends again soon after they differ.
MIN_CHARS, MAX_CHARS, LONG_WORD = 256, 8192, 12
CHUNK = rf"(?s).{{{MIN_CHARS},{MAX_CHARS - LONG_WORD - 1}}}?\S{{{LONG_WORD}}}[\s。]|.{{1,{MAX_CHARS}}}"
#: Groups with more than this share of all rows are joined by themselves; there are at most as many as its inverse.
HOT_SHARE = 0.001


def chunks(text: Column) -> Column:
    """The text in pieces that joined together are the text again."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_identifier(chunk: Column, attempt: int) -> Column:
    """128 bits of hash as two longs, others for every attempt."""
    return F.array(F.xxhash64(F.lit(2 * attempt), chunk), F.xxhash64(F.lit(2 * attempt + 1), chunk))


def _verified(texts: DataFrame, identifier: Callable[[Column, int], Column], attempt: int) -> bool:
    """Whether all distinct chunks have identifiers of their own."""
    pieces = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).distinct()
    return pieces.groupBy(identifier(F.col("chunk"), attempt).alias("id")).count().where("count > 1").isEmpty()


def exact_duplicates(documents: DataFrame, identifier: Callable[[Column, int], Column] = chunk_identifier) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row of ``documents``.

    Texts are equal if they are identical; null counts as empty. Of each group
    the row with the largest ``doc_id`` stays, its id being ``keep_id``; rows
    without an id stay only if the whole group has none. Of rows that repeat
    the largest id as well, one stays. ``identifier`` maps a chunk and the
    number of the attempt to an array of longs.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    attempt = 0
    while not _verified(texts, identifier, attempt):
        attempt += 1
    recipe = F.flatten(F.transform(chunks(F.col("text")), lambda c: identifier(c, attempt)))
    rows = texts.select("doc_id", F.monotonically_increasing_id().alias("row"), F.sha2("text", 256).alias("text_sha256"), recipe.alias("recipe")).checkpoint()

    rank = F.coalesce("doc_id", F.lit(-(1 << 63)))
    groups = rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.max_by("row", rank).alias("keep_row"), F.count("*").alias("group_size"))
    groups = groups.where("group_size > 1").checkpoint()
    # The few very large groups go to every task, so that their rows need not meet in one.
    is_hot = F.col("group_size") > HOT_SHARE * rows.count()
    hot, other = groups.where(is_hot), groups.where(~is_hot)
    found = rows.join(F.broadcast(hot), "recipe", "left")
    rest = found.where("keep_row IS NULL").select(*rows.columns).join(other, "recipe", "left")
    return found.where("keep_row IS NOT NULL").unionByName(rest).select(
        "doc_id",
        F.when(F.col("keep_row").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )
