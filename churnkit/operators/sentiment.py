"""Lexicon sentiment of cleaned cancellation text.

Scoring rule, over the words of the cleaned text:

1. A hit is a word found in the lexicon; every occurrence counts.
2. A modifier directly before another hit is not scored. It multiplies that
   hit's polarity by its own intensity, and the product is clamped to [-1, 1].
3. If ``no``, ``not`` or ``never`` comes directly before the hit, or before its
   modifier, the hit's value is multiplied by -0.5.
4. The score is the mean of the scored hits' values, 0.0 when there are none.

Values are summed as decimals, so the mean and its label do not depend on
floating-point summation order. The lexicon enters the plan once as a hash
table; each row is scored with array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions.text import split_words
from churnkit.operators.text import look_up, word_table

NEGATIONS = ["no", "not", "never"]
POSITIVE_ABOVE = 0.05
NEGATIVE_BELOW = -0.05
_DEC = "decimal(24,10)"
_HIT = f"struct<p:{_DEC},i:{_DEC},m:boolean>"


def lexicon_table(lexicon: DataFrame) -> Column:
    """The lexicon as a hash table of polarity, intensity and whether the word is a modifier."""
    entry = F.struct(F.col("polarity").cast(_DEC).alias("p"), F.col("intensity").cast(_DEC).alias("i"), F.col("is_modifier").alias("m"))
    return word_table(lexicon, entry, "polarity_lexicon")


def _scored_values(tokens: Column, hits: Column) -> Column:
    """The value of every scored hit, in text order.

    Neighbours come from shifted copies of the arrays, so each row is scored in
    one linear pass: element i of ``prev`` is element i-1 of ``hits``.
    """
    n = F.size(tokens)

    def shifted(arr: Column, by: int, null: Column) -> Column:
        return F.concat(F.array(*[null] * by), F.slice(arr, 1, F.greatest(n - F.lit(by), F.lit(0))))

    hit_null = F.lit(None).cast(_HIT)
    word_null = F.lit(None).cast("string")
    negations = F.array(*[F.lit(w) for w in NEGATIONS])
    zipped = F.arrays_zip(
        hits.alias("h"),
        shifted(hits, 1, hit_null).alias("prev"),
        F.slice(hits, 2, F.greatest(n, F.lit(1))).alias("nxt"),
        shifted(tokens, 1, word_null).alias("w1"),
        shifted(tokens, 2, word_null).alias("w2"),
    )

    def value(z: Column) -> Column:
        h, prev, nxt = z["h"], z["prev"], z["nxt"]
        modified = prev.isNotNull() & prev["m"]
        scored = h.isNotNull() & ~(h["m"] & nxt.isNotNull())
        raw = F.when(modified, h["p"] * prev["i"]).otherwise(h["p"])
        clamped = F.greatest(F.least(raw, F.lit(1).cast(_DEC)), F.lit(-1).cast(_DEC)).cast(_DEC)
        before = F.when(modified, z["w2"]).otherwise(z["w1"])
        negated = F.coalesce(F.array_contains(negations, before), F.lit(False))
        v = F.when(negated, clamped * F.lit(-0.5).cast(_DEC)).otherwise(clamped).cast(_DEC)
        return F.when(scored, v)

    return F.filter(F.transform(zipped, value), lambda v: v.isNotNull())


def _mean(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0).cast(_DEC), lambda acc, v: (acc + v).cast(_DEC))
    return F.when(F.size(values) > 0, (total / F.size(values)).cast("double")).otherwise(F.lit(0.0))


def sentiment_label(score: Column) -> Column:
    return (
        F.when(score > POSITIVE_ABOVE, F.lit("Positive"))
        .when(score < NEGATIVE_BELOW, F.lit("Negative"))
        .otherwise(F.lit("Neutral"))
    )


def with_sentiment(cleaned: DataFrame, lexicon: DataFrame, source: str = "weighted_text") -> DataFrame:
    """Adds ``sentiment`` and ``sentiment_label`` computed from the cleaned text.

    Each stage is its own column, referenced more than once by the next, so
    the optimizer keeps the stages apart and every array is built once per row.
    """
    lex = lexicon_table(lexicon)
    staged = (
        cleaned.withColumn("_tok", split_words(source))
        .withColumn("_lex", lex)
        .withColumn("_hits", F.transform(F.col("_tok"), lambda t: look_up(F.col("_lex"), t)))
        .withColumn("_vals", _scored_values(F.col("_tok"), F.col("_hits")))
        .withColumn("sentiment", _mean(F.col("_vals")))
        .drop("_tok", "_lex", "_hits", "_vals")
    )
    return staged.withColumn("sentiment_label", sentiment_label(F.col("sentiment")))


LABELS = ["Negative", "Neutral", "Positive"]


def sentiment_distribution(scored: DataFrame) -> DataFrame:
    """Rows per label, always three rows in the order Negative, Neutral, Positive."""
    counts = scored.groupBy("sentiment_label").agg(F.count("*").alias("n"))
    domain = scored.sparkSession.createDataFrame(
        [(label, i) for i, label in enumerate(LABELS)], "sentiment_label string, _pos int"
    )
    return (
        F.broadcast(domain)
        .join(counts, "sentiment_label", "left")
        .orderBy("_pos")
        .select("sentiment_label", F.coalesce("n", F.lit(0).cast("long")).alias("n"))
    )


def sentiment_mean(scored: DataFrame) -> DataFrame:
    return scored.agg(F.avg("sentiment").cast("double").alias("avg_sentiment"))


def sentiment_by_group(scored: DataFrame, group: str) -> DataFrame:
    """Rows, mean sentiment and label counts per group, largest first."""
    label = F.col("sentiment_label")
    return (
        scored.groupBy(group)
        .agg(
            F.count("*").alias("n"),
            F.avg("sentiment").cast("double").alias("avg_sentiment"),
            F.count_if(label == "Negative").alias("negative"),
            F.count_if(label == "Neutral").alias("neutral"),
            F.count_if(label == "Positive").alias("positive"),
        )
        .orderBy(F.col("n").desc(), F.col(group).asc_nulls_last())
    )
