import numpy as np
from pyspark.sql import functions as F

from churnkit.llm.hard_negatives import _Anchors, index_vectors, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string"


def _by_hand(rows, every):
    usable = [(i, np.floor(256 * np.array(v, dtype=float)), k) for i, v, k, _ in rows if v is not None and k is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for at, (anchor, vector, label) in enumerate(usable):
        if anchor % every:
            continue
        scored = sorted((-int(v @ vector), i, k) for j, (i, v, k) in enumerate(usable) if j != at)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -minus <= 100 * -s[0] <= 90 * -minus][:10]
            found |= {(anchor, positive, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(fits, 1)}
    return found


def _vectors(count, size, spread, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, size))
    return [(i, (centres[i % 5] + spread * rng.normal(size=size)).astype("float32").tolist(), int(i % 3), "x") for i in range(count)]


def test_equals_scoring_every_pair(spark):
    for size, spread in ((20, 0.3), (70, 2.0), (1, 1.0)):
        rows = _vectors(300, size, spread)
        rows += [(1000, None, 1, "x"), (1001, [None] * size, 1, "x"), (1002, [float("nan")] * size, 1, "x"), (1003, rows[3][1], None, "x")]
        rows += [(1010 + i, rows[10][1], i % 2, "x") for i in range(30)]  # ties
        found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
        assert {tuple(r) for r in found} == _by_hand(rows, 10)
        assert found


def test_intervals_hold_the_true_products_and_rule_out_distant_vectors(spark):
    rows = _vectors(200, 96, 0.2)
    index, size = index_vectors(spark.createDataFrame(rows, SCHEMA))
    coded = index.orderBy("vec_id").collect()
    vectors = np.array([r.vector for r in coded])
    codes = np.array([np.frombuffer(r.code, np.uint64) for r in coded])
    low, high = _Anchors(vectors[:10]).intervals(codes, np.array([r.along for r in coded]), np.array([r.beside for r in coded]))
    products = vectors[:10] @ vectors.T
    assert (low <= products).all() and (products <= high).all()
    same = np.array([i % 5 for i in range(10)])[:, None] == np.array([i % 5 for i in range(200)])
    assert (high[~same] < np.median(products[same])).mean() > 0.5


def test_odd_tables(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    huge = [(i, [3e38 * (-1) ** i, 1.0], i % 2, "x") for i in range(4)]
    assert mine_hard_negatives(spark.createDataFrame(huge, SCHEMA), F.lit(True)).count() == 0
    uneven = [(0, [1.0, 1.0], 0, "x"), (1, [1.0], 0, "x"), (2, [0.5, 0.0, 9.0], 1, "x")]
    assert [tuple(r) for r in mine_hard_negatives(spark.createDataFrame(uneven, SCHEMA), F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]
