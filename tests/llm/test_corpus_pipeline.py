import random

import pytest

import corpus_pipeline

FUNCTION_WORDS = "the of and to in a is that it was for with as on be by this are from at".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def prose():
    """Made-up prose: half function words, half invented ones."""
    rng = random.Random(5)
    return [" ".join(rng.choice(FUNCTION_WORDS) if rng.random() < 0.5 else "".join(rng.choices("aeinrst", k=6)) for _ in range(200)) for _ in range(12)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)


def result(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_quality_is_judged_by_row(spark, prose):
    good = [(None, prose[0]), (None, prose[1]), (7, prose[2]), *enumerate(prose[3:], 20)]
    got = corpus_pipeline.good_quality(spark, table(spark, [*good, (None, "too short"), (7, "too short"), (8, "too short")]), "")
    assert result(got) == sorted(good, key=str)


def test_lines_go_by_row(spark, prose):
    rows = [(None, prose[0] + "\n" + prose[1]), (None, prose[2] + "\n" + prose[3]), (3, prose[4] + "\n" + prose[1]), (3, prose[5] + "\n" + prose[6])]
    got = corpus_pipeline.without_repeated_lines(spark, table(spark, rows), "")
    assert result(got) == sorted([(None, prose[0]), *rows[1:]], key=str)


def test_one_row_stays_of_each_group_of_near_duplicates(spark, prose):
    rows = [(None, prose[0]), (None, prose[1]), (None, prose[1]), (7, prose[2]), (7, prose[3]), (7, prose[3]), (8, prose[4]), (9, prose[4]), (None, prose[4])]
    got = corpus_pipeline.without_near_duplicates(spark, table(spark, rows), "")
    assert result(got) == sorted([(None, prose[0]), (None, prose[1]), (7, prose[2]), (7, prose[3]), (8, prose[4])], key=str)


def test_columns_of_any_name_stay(spark, prose):
    docs = table(spark, enumerate([*prose, "12 34"])).selectExpr("*", "doc_id * 2 AS score", "'mine' AS given_id", "'x' AS row", "7 AS n_removed_lines", "'y' AS lang_pred")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, "")
        assert left.columns == docs.columns, name
        rows = left.collect()
        assert len(rows) >= len(prose) and {(r.score - 2 * r.doc_id, r.given_id, r.row, r.n_removed_lines, r.lang_pred) for r in rows} == {(0, "mine", "x", 7, "y")}, name
