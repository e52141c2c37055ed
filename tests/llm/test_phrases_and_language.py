import hashlib
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from churnkit.llm.language import FEATURES, UNKNOWN, identify, identify_held_out, train
from churnkit.llm.phrases import PhraseParser, fingerprint_documents, likeness


def lz78(data):
    phrases, current = set(), b""
    for i in range(len(data)):
        current += data[i : i + 1]
        if current not in phrases:
            phrases.add(current)
            current = b""
    return phrases


def parsed(data):
    parser = PhraseParser()
    parser.feed(data)
    return parser


def test_phrases_are_those_of_lz78_and_can_be_taken_back():
    rng = random.Random(1)
    for n in (0, 1, 50, 3000):
        data = bytes(rng.choices(b"abcde", k=n))
        parser = parsed(data)
        assert len(parser.keys) == len(lz78(data)) == len(set(parser.hashes)) - 1
        state = parser.state()
        parser.feed(b"xyz" * 40)
        parser.back_to(state)
        assert np.array_equal(parser.signature(), parsed(data).signature())


def test_likeness_is_near_the_overlap_of_phrases():
    rng = random.Random(2)
    a = bytes(rng.choices(b"abcdefgh ", k=20_000))
    for share in (0.2, 0.6, 1.0):
        b = a[: int(len(a) * share)] + bytes(rng.choices(b"abcdefgh ", k=int(len(a) * (1 - share))))
        x, y = lz78(a), lz78(b)
        assert abs(likeness(parsed(a).signature(), parsed(b).signature()) - len(x & y) / len(x | y)) < 0.15


def test_next_document_across_partitions(spark):
    rng = random.Random(3)
    texts = [None, "", "é", "ab"] + ["".join(rng.choices("abc dé", k=rng.randint(1, 90))) for _ in range(120)]
    rows = [(rng.randint(-(1 << 60), 1 << 60), t, "x") for t in texts]
    got = {r.doc_id: r for r in fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string, near_next string").repartition(5)).collect()}
    assert len(got) == len(rows)
    ordered = [(d, t or "") for d, t, _ in sorted(rows, key=lambda r: -r[0])]
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        cut = len(text) // 2
        edited = text[: len(text) - cut] + following[:cut]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, other = parsed(text.encode()).signature(), parsed(following.encode()).signature()
        assert row.near_next == likeness(own, other)
        assert (row.fingerprint == row.edited_fingerprint) or edited != text
    alone = fingerprint_documents(spark.createDataFrame([(5, "abcd")], "doc_id long, text string")).collect()
    assert alone[0].near_next == 1.0 and alone[0].edited_sha256 == hashlib.sha256(b"abab").hexdigest()
    assert fingerprint_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


# Made-up sentences of a few frequent words per language.
WORDS = {
    "en": "the of and to in is that it was for with this from they have", "de": "der die und das ist nicht ein mit von auf sich wurde auch über",
    "fr": "le la les des est une dans que pour avec sur sont mais été", "es": "el los las una que del por con para como más pero sus está",
    "xx": "qaq zuz wiw qoq zaz wuw",
}


def test_language_of_held_out_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(WORDS[lang].split(), k=40)), lang, "x") for i, lang in enumerate(rng.choices(sorted(WORDS), k=600))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = identify_held_out(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert got.count() > 80 and got.where("lang = lang_pred").count() > 0.98 * got.count()
    odd = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "12 !?", None), (4, "the of " * 200_000, None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify(odd, train(docs)).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == [UNKNOWN, UNKNOWN, UNKNOWN, "en"] and 0.5 < found[4].score <= 1
    assert {r.lang_pred for r in identify_held_out(odd.withColumn("lang", F.lit(None).cast("string"))).collect()} == {UNKNOWN}
    assert identify_held_out(odd.limit(0)).collect() == []


def test_learning_keeps_the_sample_off_the_driver(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(WORDS[lang].split(), k=20)), lang) for i, lang in enumerate(["en", "de"] * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tracemalloc.start()
    try:
        train(docs)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < len(rows) * FEATURES  # a quarter of the sample's features


def test_each_text_is_predicted_once_under_a_filter(spark):
    looked_at = spark.sparkContext.accumulator(0)

    class Counting:
        def predict(self, text):
            looked_at.add(1)
            return (UNKNOWN if text is None else "en"), 1.0

    docs = spark.createDataFrame([(i, None if i % 5 == 0 else "the of") for i in range(50)], "doc_id long, text string")
    found = identify(docs, Counting()).where(F.col("lang_pred") != UNKNOWN).collect()
    assert len(found) == 40 and {r.lang_pred for r in found} == {"en"}
    assert looked_at.value == 50
