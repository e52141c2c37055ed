import random

from churnkit.llm import line_dedup
from churnkit.llm.line_dedup import remove_repeated_lines


def plain(rows, threshold=0.8):
    """Compare every line with all earlier ones."""
    before, texts = [], {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            words = set(line.replace("\t", " ").split(" ")) - {""}
            if not words or not any(len(words & w) >= threshold * len(words | w) - 1e-9 for w in before):
                kept.append(line)
            if words:
                before.append(words)
        texts[doc_id] = None if text is None else "\n".join(kept)
    return texts


def check(spark, rows):
    docs = spark.createDataFrame([(d, t, "x", 9) for d, t in rows], "doc_id long, text string, at string, n_removed_lines int")
    got = remove_repeated_lines(docs).collect()
    assert len(got) == len(rows) and got[0].at == "x"
    assert {r.doc_id: r.text for r in got} == plain(rows)
    return got


def test_equals_brute_force(spark):
    rng = random.Random(1)
    vocabulary = [f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(3000)]
    seeds = [rng.choices(vocabulary, k=rng.randint(1, 25)) for _ in range(60)]
    rows = [(-5, None), (-4, ""), (-3, "\n \n"), (-2, "one"), (-1, "one\none\ttwo")]
    for i in range(150):
        lines = []
        for _ in range(rng.randint(1, 6)):
            line = list(rng.choice(seeds)) if rng.random() < 0.6 else rng.choices(vocabulary, k=rng.randint(1, 25))
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                line[rng.randrange(len(line))] = rng.choice(vocabulary)
            lines.append(" ".join(line))
        rows.append((i * 3, "\n".join(lines)))
    check(spark, rows)


def test_many_variants_of_one_line(spark):
    rng = random.Random(2)
    line = [f"w{i}" for i in range(12)]
    rows = []
    for i in range(400):
        words = list(line)
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(12)] = f"x{rng.randint(0, 500)}"
        rows.append((i, " ".join(words)))
    rows.append((1000, "\n".join(f"long text line number {i} of many others" for i in range(2000))))
    check(spark, rows)


def test_variants_of_lines_of_all_lengths(spark):
    rng = random.Random(3)
    rows = []
    for i in range(120):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([50, 64, 65, 70, 80, 150, 300]))]
        rows.append((2 * i, " ".join(words)))
        for _ in range(rng.randint(0, len(words) // 6)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(3000)}"
        rows.append((2 * i + 1, " ".join(words[rng.randint(0, len(words) // 10) :])))
    check(spark, rows)


def test_long_lines_with_little_in_common_are_not_candidates(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{rng.randrange(2000)}" for _ in range(150))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    entries = line_dedup._entries(line_dedup._lines(docs), line_dedup._word_levels(docs), 0.8).checkpoint()
    assert line_dedup._pairs(entries, entries, 0.8).count() == 0


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
