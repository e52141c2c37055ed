import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from churnkit.llm.exact_dedup import MAX_CHARS, chunks, exact_duplicates

SCHEMA = "doc_id long, text string, keep_id string"


def _by_hand(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[text or ""].append(doc_id)
    return {
        (i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t, _ in rows
    }


def _long_text(seed, words=4000):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeinrst\N{SNOWMAN}", k=rng.randint(1, 13))) for _ in range(words))


def test_equals_grouping_whole_texts(spark):
    texts = [None, "", " ", "a", "a", "a ", "\n", "x" * (3 * MAX_CHARS), "x" * (3 * MAX_CHARS), "x" * (3 * MAX_CHARS + 1)]
    texts += [_long_text(1), _long_text(1), _long_text(2), _long_text(1) + "!", "\N{GRINNING FACE}" * (MAX_CHARS + 5)] + ["copy"] * 500
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == _by_hand(rows)


def test_chunks_hold_the_whole_text_and_find_their_places_again(spark):
    base = _long_text(3)
    text = spark.createDataFrame([(base,), ("New start. " + base,), ("y" * 20_000,), ("",)], "text string")
    first, moved, plain, empty = (r.c for r in text.select(chunks(F.col("text")).alias("c")).collect())
    assert "".join(first) == base and "".join(moved) == "New start. " + base and "".join(plain) == "y" * 20_000 and empty == []
    assert max(map(len, first + plain)) <= MAX_CHARS
    assert len(set(first) & set(moved)) > len(first) / 2


def test_chunks_that_share_an_identifier_get_new_ones(spark):
    def weak(chunk, attempt):
        return F.array(F.length(chunk).cast("long")) if attempt < 2 else F.array(F.xxhash64(chunk))

    rows = [(1, "aa", None), (2, "bb", None), (3, "aa", None)]
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA), weak).collect()
    assert {tuple(r) for r in found} == _by_hand(rows)


def test_missing_and_repeated_ids_leave_one_row_of_each_text(spark):
    rows = [(None, "a", None), (None, "a", None), (5, "b", None), (5, "b", None), (None, "b", None), (7, "c", None)]
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = sorted((r.text_sha256, r.doc_id) for r in found if r.kept)
    assert kept == sorted((hashlib.sha256(t.encode()).hexdigest(), i) for t, i in [("a", None), ("b", 5), ("c", 7)])
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
