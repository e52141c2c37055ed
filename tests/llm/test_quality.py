import math
import random
import re
from collections import Counter

import pytest

from churnkit.llm.quality import MAX_CLASS_DISTANCE, MAX_WORD_DIVERGENCE, WORD_CHANCE, frequent_words, measures, quality_verdicts

# The most frequent words of five languages, for made-up prose.
FUNCTION_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that it was for with as on be by this are from at",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans par au sur pas plus",
    "it": "di e il la che in un a per è una sono con non del si della le da i",
}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for i, w in enumerate(windows):
        seen.setdefault(w, []).append(i)
    covered = {i + k for places in seen.values() if len(places) > 1 for i in places for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def clean_text(rng, language, words):
    """Made-up prose: half function words, half invented ones."""
    common = FUNCTION_WORDS[language].split()
    return " ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices("aeinrst", k=6)) for _ in range(words)) + "."


def test_counts_equal_a_plain_version(spark):
    rng = random.Random(1)
    parts = ["a", "b", "c d", "\n", "\t", "x#y", "é", "a b c d e f g h", "\x1c", "| |", "  "]
    texts = [None, "", " \n ", "a a a a a a a a a", *(" ".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)), "one two " * 30_000]
    rows = [(i, t, None, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in measures(spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string"), {"en": ["a"]}).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(t), t
        assert sum(r.classes) == len(t or "")


def test_clean_prose_stays_and_junk_goes(spark):
    rng = random.Random(2)
    rows = [(i, clean_text(rng, lang, rng.randint(30, 400)), lang) for i, lang in enumerate(rng.choices(sorted(FUNCTION_WORDS), k=400))]
    junk = [(1000, " ".join("%06X" % rng.getrandbits(24) for _ in range(300)), "en"), (1001, clean_text(rng, "en", 300).upper(), "en"), (1002, "too short", "en"), (1003, "same words again " * 40, "en"), (1004, None, None)]
    docs = spark.createDataFrame(rows + junk, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert all(got[i].kept for i, _, _ in rows)
    assert not any(got[i].kept for i, _, _ in junk)
    assert [got[i].base_failed for i in range(1000, 1005)] == [False, False, True, True, True]
    unlabelled = quality_verdicts(docs.select("doc_id", "text").selectExpr("*", "string(null) AS lang"))
    assert {r.kept for r in unlabelled.where("doc_id < 1002").collect()} == {True}
    assert quality_verdicts(docs.limit(0)).collect() == []


def test_long_texts_without_function_words_go(spark):
    """Made-up fragments: their characters are those of prose, but hardly any word is a function word."""
    rng = random.Random(3)
    rows = [(i, clean_text(rng, lang, rng.randint(30, 400)), lang) for i, lang in enumerate(rng.choices(sorted(FUNCTION_WORDS), k=200))]
    fragment = lambda: "".join(rng.choices("aeinrst", k=6))
    junk = [(1000 + n, " | ".join(fragment() for _ in range(n)), "en") for n in (100, 300, 3000)]
    junk.append((5000, " ".join("the" if i % 50 == 0 else fragment() for i in range(900)), "en"))
    got = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows + junk, "doc_id long, text string, lang string")).collect()}
    assert all(got[i].kept for i, _, _ in rows)
    assert [(got[i].base_failed, got[i].kept) for i, _, _ in junk] == [(False, False)] * len(junk)


def test_a_language_with_few_documents_is_not_judged_by_others(spark):
    rng = random.Random(6)
    rows = [(i, clean_text(rng, "en", 200), "en") for i in range(60)]
    rows += [(100 + i, clean_text(rng, "it", 400), "it") for i in range(9)] + [(200, " ".join("%06X" % rng.getrandbits(24) for _ in range(300)), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(frequent_words(docs)) == {"en"} and set(frequent_words(docs, min_documents=9)) == {"en", "it"}
    assert {r.doc_id for r in quality_verdicts(docs).where("NOT kept").collect()} == {200}


def test_verdict_equals_a_plain_version(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        lang = rng.choice(sorted(FUNCTION_WORDS))
        words = clean_text(rng, lang, rng.randint(25, 300)).split()
        for _ in range(rng.choice((0, 0, 0, len(words) // 3, 3 * len(words)))):  # deliberately spoiled texts
            words[rng.randrange(len(words))] = rng.choice(("#|#", "42", "XQ"))
        rows.append((i, " ".join(words), rng.choice((lang, None))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    frequent = frequent_words(docs)

    def shares(texts):
        classes, words = Counter(), Counter()
        for text in texts:
            for c in text:
                kind = 0 if c.islower() else 1 if c.isupper() else 2 if c in "0123456789" else 3 if c in ".,;:!?'\"()-" else 4 if c in "#*$%&|<>" else 5 if c.isspace() else 6
                classes[kind] += 1
            words.update(text.split())
        return {k: n / sum(classes.values()) for k, n in classes.items()}, {w: n / sum(words.values()) for w, n in words.items()}

    def divergence(p, q):
        total = 0.0
        for k in {*p, *q}:
            a, b = p.get(k, 0.0), q.get(k, 0.0)
            total += sum(x * math.log2(2 * x / (a + b)) for x in (a, b) if x > 0) / 2
        return total

    listed = {w for words in frequent.values() for w in words}
    known = {lang: shares([t for _, t, name in rows if name == lang]) for lang in frequent}
    known = {lang: (c, {x: s for x, s in w.items() if x in frequent[lang]}) for lang, (c, w) in known.items()}
    got = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert 150 < sum(r.kept for r in got.values()) < 280
    for i, text, _ in rows:
        classes, words = shares([text])
        common = {w: s for w, s in words.items() if w in listed}
        distances = {}
        for lang, (c, w) in known.items():
            all_bins = [{**x, "": 1 - sum(x.values())} for x in (common, w)]
            distances[lang] = math.sqrt(max(divergence(classes, c), 0)), divergence(*all_bins), sum(w.values())
        alike = any((len(text) < 200 or c <= MAX_CLASS_DISTANCE) and w <= MAX_WORD_DIVERGENCE + WORD_CHANCE * s / len(text.split()) for c, w, s in distances.values())
        assert got[i].kept == (alike and not got[i].base_failed), i
        assert got[i].class_distance == pytest.approx(min(c for c, _, _ in distances.values()), abs=1e-6)
        assert got[i].word_distance == pytest.approx(math.sqrt(max(min(w for _, w, _ in distances.values()), 0)), abs=1e-6)
