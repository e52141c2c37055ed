from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnkit.operators import sentiment, text
from tables import REQUEST_DDL, request_row

STOP = ["not", "no", "very", "the", "a", "t", "didn", "and"]
LEXICON = [
    ("good", 0.6, 1.0, False),
    ("bad", -0.7, 1.0, False),
    ("great", 0.8, 1.0, False),
    ("helpful", 0.5, 1.0, False),
    ("really", 0.0, 1.4, True),
    ("extremely", 0.0, 1.6, True),
]


@pytest.fixture()
def words(spark):
    stop = spark.createDataFrame([(w,) for w in STOP], "word string")
    lex = spark.createDataFrame(LEXICON, "word string, polarity double, intensity double, is_modifier boolean")
    return stop, lex


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQUEST_DDL)


def test_weighted_and_clean_text(spark, words):
    stop, _ = words
    reqs = _requests(
        spark,
        [
            request_row(1, "a", "2023-01-01", "Sales", "Price", "Not good!"),
            request_row(2, "a", "2023-01-01", None, None, "Café didn't open 24/7"),
            request_row(3, "a", "2023-01-01", None, None, None),
            request_row(4, "a", "2023-01-01", "\tSales ", " Price\n", "  "),
        ],
    )
    out = {r.request_id: r for r in text.cleaned_requests(reqs, stop).collect()}
    assert out[1].weighted_text_raw == "Price Price Price Sales Sales Not good!"
    assert out[1].weighted_text == "price price price sales sales good"
    assert out[2].weighted_text == "caf open"
    assert out[3].weighted_text_raw == "     "
    assert out[3].weighted_text == ""
    assert out[4].weighted_text_raw == "Price Price Price Sales Sales "


def test_dotted_capital_i_splits_words(spark, words):
    stop, _ = words
    # made-up note for the test
    reqs = _requests(spark, [request_row(1, "a", "2023-01-01", None, None, "İstanbul şube")])
    assert text.cleaned_requests(reqs, stop).first().weighted_text == "i stanbul ube"


def _score(spark, words, note):
    stop, lex = words
    reqs = _requests(spark, [request_row(1, "a", "2023-01-01", None, None, note)])
    return sentiment.with_sentiment(text.cleaned_requests(reqs, stop), lex).first()


@pytest.mark.parametrize(
    "note,score",
    [
        ("good", 0.6),
        ("good bad", -0.05),
        ("really good", 0.84),
        ("extremely great", 1.0),
        ("really extremely good", 0.96),
        ("really", 0.0),
        ("never good", -0.3),
        ("never really good", -0.42),
        ("not good", 0.6),
        ("nothing here", 0.0),
        ("", 0.0),
    ],
)
def test_sentiment_rules(spark, words, note, score):
    assert _score(spark, words, note).sentiment == pytest.approx(score)


@pytest.mark.parametrize("value,label", [(0.05, "Neutral"), (-0.05, "Neutral"), (0.051, "Positive"), (-0.051, "Negative")])
def test_sentiment_labels(spark, value, label):
    df = spark.createDataFrame([(value,)], "s double")
    assert df.select(sentiment.sentiment_label(F.col("s")).alias("l")).first().l == label


def test_empty_notes_are_neutral_zero(spark, words):
    row = _score(spark, words, None)
    assert (row.weighted_text, row.sentiment, row.sentiment_label) == ("", 0.0, "Neutral")


def test_term_frequencies_ignore_one_letter_words(spark, words):
    stop, _ = words
    reqs = _requests(spark, [request_row(1, "a", "2023-01-01", "", "", "x plan plan")])
    got = [tuple(r) for r in text.term_frequencies(text.cleaned_requests(reqs, stop)).collect()]
    assert got == [("plan", 2)]


def test_top_reasons_strip_and_unknown(spark):
    reqs = _requests(
        spark,
        [
            request_row(1, "a", None, None),
            request_row(2, "a", None, " "),
            request_row(3, "a", None, " Sales\t"),
            request_row(4, "a", None, "Sales"),
            request_row(5, "a", None, "SALES"),
        ],
    )
    got = [tuple(r) for r in text.top_reason_values(reqs, "churn_primary_reason").collect()]
    assert got == [("Sales", 2), ("Unknown", 2), ("SALES", 1)]


def test_doc_term_counts_collapse_copies(spark, words):
    stop, _ = words
    row = request_row(7, "a", "2023-01-01", "", "", "plan plan setup")
    reqs = _requests(spark, [row, row])
    cleaned = text.cleaned_requests(reqs, stop)
    got = Counter(tuple(r) for r in text.doc_term_counts(cleaned, text.term_frequencies(cleaned)).collect())
    assert got == Counter({(7, "plan", 2): 1, (7, "setup", 1): 1})


def test_keywords_by_reason_ranks(spark, words):
    stop, _ = words
    reqs = _requests(
        spark,
        [
            request_row(1, "a", None, "Sales", "", "alpha beta beta"),
            request_row(2, "a", None, " Sales", "", "gamma"),
            request_row(3, "a", None, None, "", "delta"),
        ],
    )
    got = [tuple(r) for r in text.keywords_by_reason(text.cleaned_requests(reqs, stop), k=2).collect()]
    assert got == [("Sales", 1, "sales", 4), ("Sales", 2, "beta", 2), ("Unknown", 1, "delta", 1)]
