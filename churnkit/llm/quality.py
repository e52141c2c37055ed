"""Quality rules: divergence of a document from the language it should be written in.

Every document has two histograms: its characters by class, and its words, with
a bin for each frequent word and one for all others. Both are compared by
Jensen-Shannon distance with those of each reference language. The languages
are those that documents are labelled with, and their frequent words and
histograms are taken over all these documents. A document that is far from
every language is rejected. Histograms of short
texts are mostly chance, so character classes count only from a minimum length
on, and the fewer words a text has, the farther its words may be.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.expressions import WHITE_SPACE, let, words

#: Frequent words that stand for a language, and the labelled documents it takes to know them.
FREQUENT_WORDS = 20
MIN_DOCUMENTS = 10
#: Distances from which a document counts as unlike a language; 0 is equal, 1 has nothing in common.
MAX_CLASS_DISTANCE = 0.3
#: Shorter texts are not judged by the histogram.
MIN_CHARS = 200
#: Limit of the squared word distance of a long text, and what chance may add to it: so much times the language's
#: share of frequent words, divided by the text's words. Where a fifth of all words are frequent words, a text
#: without any is over the limit from about 75 words on.
MAX_WORD_DIVERGENCE = 0.05
WORD_CHANCE = 20.0

WINDOW = 8


def _among(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of eight words found more than once in the text, the first occurrence included."""
    starts = F.sequence(F.lit(1), F.size(tokens) - (WINDOW - 1))
    windows = let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, WINDOW))))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            ordered,
            lambda s: F.filter(s, lambda x, i: F.coalesce((x.h == F.get(s, i - 1).h) | (F.get(s, i + 1).h == x.h), x.h == F.get(s, i + 1).h, x.h == F.get(s, i - 1).h, F.lit(False))),
        )
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        return F.aggregate(
            F.array_sort(F.transform(twice, lambda x: x.i)),
            start,
            lambda acc, i: F.struct((i + WINDOW).alias("end"), (acc.total + i + WINDOW - F.greatest(i, acc.end)).alias("total")),
            lambda acc: acc.total,
        )

    any_twice = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(tokens) > WINDOW, any_twice).otherwise(0)


def _counted(values: Column) -> Column:
    """How often each value of an array occurs, as a map."""

    def runs(s: Column) -> Column:
        starts = F.filter(F.transform(s, lambda _, i: i), lambda i: (i == 0) | (F.get(s, i) != F.get(s, i - 1)))
        return let(
            starts,
            lambda at: F.map_from_arrays(
                F.transform(at, lambda i: F.get(s, i)), F.transform(at, lambda i, k: F.coalesce(F.get(at, k + 1), F.size(s)) - i)
            ),
        )

    return let(F.array_sort(values), runs)


def frequent_words(documents: DataFrame, per_language: int = FREQUENT_WORDS, min_documents: int = MIN_DOCUMENTS) -> dict[str, list[str]]:
    """The words without capitals that most documents of each language use, for languages with enough documents.

    A document counts once for a word, so a few odd ones don't bring in words of their own.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().where(F.col("count") >= min_documents).collect()}
    used = labelled.where(F.col("lang").isin(list(sizes))).select("lang", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(r"(?<!\S)[\p{Ll}\p{Lo}]+(?!\S)"), 0))).alias("word"))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = used.groupBy("lang", "word").count().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language).collect()
    return {lang: sorted(r.word for r in top if r.lang == lang) for lang in sorted(sizes)}


def measures(documents: DataFrame, frequent: dict[str, list[str]]) -> DataFrame:
    """Counts and histograms of every whole text; a null text is an empty one."""
    listed = sorted({w for words in frequent.values() for w in words})
    text = F.col("text")
    read = documents.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", words(text))
    # Most characters are small letters and spaces; the other classes are counted in what is left without them.
    read = read.withColumn("others", F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", ""))
    others = F.col("others")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.regexp_replace(x, WHITE_SPACE, "")) > 0)
    counted = read.select(
        "doc_id",
        "lang",
        F.length(text).alias("n_chars"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _among(others, "#*$%&|<>").cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.length(others).alias("n_others"),
        (F.length(others) - F.length(F.regexp_replace(others, r"\p{Lu}+", ""))).alias("upper"),
        _among(others, "0123456789").alias("digits"),
        _among(others, ".,;:!?'\"()-").alias("marks"),
        _counted(F.filter("words", lambda w: w.isin(listed))).alias("common"),
    )
    known = [F.col(c) for c in ("upper", "digits", "marks", "n_symbols")]
    spaces = F.col("n_chars") - F.col("word_chars")
    small = F.col("n_chars") - F.col("n_others") - spaces
    rest = F.col("n_others") - reduce(lambda a, b: a + b, known)
    classes = F.array(*[c.cast("double") for c in (small, *known, spaces, rest)])
    return counted.withColumn("classes", classes).drop("n_others", "upper", "digits", "marks")


def _divergence(p: Column, q: Column) -> Column:
    """What one bin adds to the Jensen-Shannon divergence in bits."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    return (part(p, q) + part(q, p)) / 2


def references(measured: DataFrame, frequent: dict[str, list[str]]) -> dict[str, tuple[list[float], dict[str, float]]]:
    """Character-class shares of each language, and its frequent words' shares in all words; a few numbers per language."""
    own = measured.where(F.col("lang").isin(list(frequent)))
    size = 7
    sums = own.groupBy("lang").agg(*[F.sum(F.get("classes", F.lit(i))).alias(f"c{i}") for i in range(size)], F.sum("n_words").alias("n_words")).collect()
    counts = own.select("lang", F.explode("common").alias("word", "n")).groupBy("lang", "word").agg(F.sum("n").alias("n")).collect()
    found = {}
    for row in sums:
        classes = row[1 : size + 1]
        total = sum(classes) or 1.0
        found[row.lang] = [v / total for v in classes], {r.word: r.n / row.n_words for r in sorted(counts) if r.lang == row.lang and r.word in frequent[row.lang]}
    return found


def judge(measured: DataFrame, known: dict[str, tuple[list[float], dict[str, float]]]) -> DataFrame:
    """Distances to the nearest language and the verdict, from measures and references."""
    chars, n_words = F.col("n_chars"), F.greatest("n_words", F.lit(1))
    other = 1 - F.aggregate(F.map_values("common"), F.lit(0), lambda a, n: a + n) / n_words
    shares = F.transform("classes", lambda c: c / F.greatest(chars, F.lit(1)))
    alike, by_class, by_word = [], [], []
    for classes, word_shares in known.values():
        bins = F.zip_with(shares, F.array(*map(F.lit, classes)), _divergence)
        class_distance = F.sqrt(F.greatest(F.aggregate(bins, F.lit(0.0), lambda a, d: a + d), F.lit(0.0)))
        expected = F.create_map(*[F.lit(x) for pair in word_shares.items() for x in pair]) if word_shares else F.create_map(F.lit(""), F.lit(0.0))
        # Frequent words that the text lacks add half their share.
        listed = sum(word_shares.values())
        present = F.aggregate(
            F.map_entries("common"),
            F.lit(listed / 2) + _divergence(F.col("other"), F.lit(1.0 - listed)),
            lambda a, e: a + let(F.coalesce(F.element_at(expected, e.key), F.lit(0.0)), lambda q: _divergence(e.value / n_words, q) - q / 2),
        )
        word_distance = F.sqrt(F.greatest(present, F.lit(0.0)))
        by_class.append(class_distance)
        by_word.append(word_distance)
        alike.append(
            ((chars < MIN_CHARS) | (class_distance <= MAX_CLASS_DISTANCE))
            & (present <= MAX_WORD_DIVERGENCE + WORD_CHANCE * listed / n_words)
        )
    unknown = F.col("lang").isNotNull() & ~F.col("lang").isin(list(known))
    least = lambda columns: F.array_min(F.array(*columns)) if columns else F.lit(None).cast("double")
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("other", other).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & reduce(lambda a, b: a | b, alike, unknown if alike else F.lit(True))).alias("kept"),
        least(by_class).alias("class_distance"),
        least(by_word).alias("word_distance"),
    )


def quality_verdicts(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Counts, distances and the verdict (``kept``) for every document.

    Texts of fewer than 20 words, and those with over 30 % of their words in
    repeated windows, fail without a look at the histograms. Only these rules
    decide on documents of a language with fewer than ``min_documents``
    labelled documents, and on all if no language has as many. Repeated rows
    are judged alike. The measures are written once to the checkpoint folder.
    """
    frequent = frequent_words(documents, min_documents=min_documents)
    measured = measures(documents, frequent).checkpoint()
    return judge(measured, references(measured, frequent))
