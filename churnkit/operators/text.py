"""Text path: reason-weighted cancellation text, cleaning, term counts and reason rankings.

Cleaning and scoring work on arrays inside each row with higher-order
functions, so they run as JVM expressions and need no shuffle. The stop-word
list and the lexicon enter the plan once, as hash tables: a word is compared
with the few entries that share its bucket, however long the list is. A size
check guards them, since every task holds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.text import blank_as, split_words, weighted_text, words

# Upper bound on the rows of a word table that every task may hold.
MAX_WORD_TABLE_ROWS = 1_000_000
BUCKETS = 1 << 14


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def word_table(words: DataFrame, entry: Column, what: str) -> Column:
    """A hash table over a table of distinct words, as one value: for every bucket, its words ``w`` with their entries ``e``."""
    filled = words.groupBy(_bucket(F.col("word")).alias("at")).agg(F.collect_list(F.struct(F.col("word").alias("w"), entry.alias("e"))).alias("entries"))
    every = words.sparkSession.range(BUCKETS).join(filled, F.col("id") == F.col("at"), "left")
    table = F.sort_array(F.collect_list(F.struct("id", F.coalesce("entries", F.array()).alias("entries")))).getField("entries")
    too_long = F.raise_error(F.lit(f"{what} has more than {MAX_WORD_TABLE_ROWS} rows"))
    return every.agg(F.when(F.sum(F.coalesce(F.size("entries"), F.lit(0))) <= MAX_WORD_TABLE_ROWS, table).otherwise(too_long).alias("v")).scalar()


def look_up(table: Column, word: Column) -> Column:
    """The entry of a word, or NULL."""
    return F.get(F.filter(F.get(table, _bucket(word)), lambda x: x.w == word), F.lit(0)).e


def with_weighted_text(requests: DataFrame) -> DataFrame:
    """Requests plus ``weighted_text_raw``: secondary x3, primary x2, then the notes."""
    return requests.withColumn(
        "weighted_text_raw",
        weighted_text("churn_secondary_reason", "churn_primary_reason", "churn_notes"),
    )


def with_clean_text(df: DataFrame, stop_words: DataFrame, source: str = "weighted_text_raw") -> DataFrame:
    """Adds ``weighted_text``: lower-cased a-z words minus stop words, order and repeats kept."""
    stops = word_table(stop_words.select("word").distinct(), F.lit(True), "stop_words")
    kept = F.filter(words(source), lambda w: look_up(F.col("_stops"), w).isNull())
    return df.withColumn("_stops", stops).withColumn("weighted_text", F.array_join(kept, " ")).drop("_stops")


def cleaned_requests(requests: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Request rows with both the raw weighted text and its cleaned form."""
    return with_clean_text(with_weighted_text(requests), stop_words)


def terms(cleaned: DataFrame, keep: list[str], min_len: int = 2) -> DataFrame:
    """One row per term occurrence of the cleaned text (words of at least ``min_len`` letters)."""
    return (
        cleaned.select(*keep, F.explode(split_words("weighted_text")).alias("term"))
        .where(F.length("term") >= min_len)
    )


def text_coverage(cleaned: DataFrame) -> DataFrame:
    """Rows whose cleaned text is not empty, and all rows."""
    return cleaned.agg(
        F.count_if(F.col("weighted_text") != "").alias("non_empty_rows"),
        F.count("*").alias("total_rows"),
    )


def term_frequencies(cleaned: DataFrame, max_features: int = 5000) -> DataFrame:
    """The ``max_features`` terms with the most occurrences, ties by term.

    Counting is an aggregate with a map-side partial step, so a very common
    term is summed per partition before the shuffle; the ranking is a top-k
    over the distinct terms only.
    """
    counts = terms(cleaned, []).groupBy("term").agg(F.count("*").alias("frequency"))
    return counts.orderBy(F.col("frequency").desc(), "term").limit(max_features)


def doc_term_counts(cleaned: DataFrame, vocabulary: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Per request id and vocabulary term, the occurrences in one row of that request.

    Copies of a request row are collapsed first. The vocabulary is at most
    ``max_features`` rows, a proven bound, so it is broadcast.
    """
    once = cleaned.where(F.col("weighted_text") != "").dropDuplicates([id_col])
    occurrences = terms(once, [id_col]).join(F.broadcast(vocabulary.select("term")), "term", "left_semi")
    return occurrences.groupBy(id_col, "term").agg(F.count("*").alias("n"))


def top_keywords(frequencies: DataFrame, k: int = 25) -> DataFrame:
    """The first ``k`` rows of the term frequencies."""
    return frequencies.orderBy(F.col("frequency").desc(), "term").limit(k)


def keyword_weights(top: DataFrame) -> DataFrame:
    """Each top keyword's frequency relative to the most frequent one (a bounded top-k set)."""
    largest = F.max("frequency").over(Window.partitionBy())
    return top.select("term", "frequency", (F.col("frequency") / largest).cast("double").alias("weight")).orderBy(
        F.col("frequency").desc(), "term"
    )


def top_reason_values(requests: DataFrame, column: str, k: int = 15) -> DataFrame:
    """The ``k`` most common stripped values of a reason column; NULL or blank is ``Unknown``."""
    return (
        requests.select(blank_as(column).alias(column))
        .groupBy(column)
        .agg(F.count("*").alias("count"))
        .orderBy(F.col("count").desc(), column)
        .limit(k)
    )


def keywords_by_reason(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent terms within each normalized primary reason, ranked 1 to k.

    The rank filter lets Spark apply a per-partition group limit before the
    shuffle, so a reason with a huge vocabulary sends only its local top k.
    """
    occ = terms(cleaned.withColumn("reason", blank_as("churn_primary_reason")), ["reason"])
    counts = occ.groupBy("reason", "term").agg(F.count("*").alias("frequency"))
    rank = F.row_number().over(Window.partitionBy("reason").orderBy(F.col("frequency").desc(), "term"))
    return (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("reason", F.col("rank").cast("int").alias("rank"), "term", "frequency")
        .orderBy("reason", "rank")
    )


def approx_top_terms(cleaned: DataFrame, k: int = 25) -> DataFrame:
    """Top ``k`` terms for very large note volumes.

    Per-partition partial counts are merged by term, so the shuffle carries at
    most one row per (partition, distinct term) however many notes there are.
    The merged counts are exact, which meets any stated error allowance.
    """
    return top_keywords(term_frequencies(cleaned, max_features=k), k)
