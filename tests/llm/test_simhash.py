import random

import xxhash

from churnkit.llm.components import components
from churnkit.llm.simhash import near_duplicates, similar_fingerprints


def plain_fingerprint(text):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)})
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    group = {n: n for n in nodes}

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        group[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 700)] + [(3, 3), (9, 8), (8, 9)]
    links += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(120)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == plain_components(nodes, [x for x in links if x[0] != x[1]])
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_filter_loses_no_pair(spark):
    rng = random.Random(2)
    values = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        values |= {base} | {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(6)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "bits long")
    for distance in (1, 2, 3):
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
        rows = similar_fingerprints(table, distance).collect()
        assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n", "One", "one", "one two", "É é", "x\x1cy\x85z"]
    for _ in range(25):
        long = rng.choices(words, k=400)
        texts += [" ".join(long), " ".join(long).upper(), " ".join([*long[:-1], "other"])]
    rows = [(7 * i + 3, t, "kept out") for i, t in enumerate(texts)] + [(3, None, "kept out")]
    prints = {d: plain_fingerprint(t) for d, t, _ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = plain_components(prints, links)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {d: (f"{prints[d]:016x}", want[d]) for d in prints}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
