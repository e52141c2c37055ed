"""Hard negatives for contrastive training, found through one-bit codes.

A vector is rotated at random and kept as the signs of its coordinates, with
its length along that code and the length of what is left. The bits an anchor
shares with a code, counted plane by plane, say how far the anchor points along
it. The inner product then lies in an interval: by the Cauchy-Schwarz
inequality, the parts beside the code add no more than the product of their
lengths. Only vectors whose interval reaches the wanted scores, and the best of
them so far, are scored, with whole numbers. The filter never loses a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.shared import new_folder

#: Anchors compared with all vectors in one pass; a block of them is held in memory.
ANCHORS_PER_BLOCK = 4096
#: Anchors by vectors whose intervals are held at a time.
PAIRS_AT_ONCE = 1 << 20
#: Bits kept of each coordinate of a rotated anchor.
ANCHOR_BITS = 6
LARGEST_LONG = (1 << 63) - 1


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    width = -(-bits.shape[1] // 64) * 64
    return np.packbits(np.pad(bits, ((0, 0), (0, width - bits.shape[1]))), axis=1).view(np.uint64)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def index_vectors(embeddings: DataFrame, scale: int = 256) -> tuple[DataFrame, int]:
    """The usable rows with whole-number vectors and their codes, written once, and the longest vector's size.

    Rows with a null label or vector, or with a null or non-finite component,
    are left out. A component x becomes floor(scale * x).
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = embeddings.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    size = max(usable.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    rotation = _rotation(size)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.floor(scale * _matrix(batch.column("embedding"), size))
            rotated = vectors @ rotation
            along = np.abs(rotated).sum(axis=1) / np.sqrt(size)
            beside = np.sqrt(np.maximum((vectors**2).sum(axis=1) - along**2, 0))
            codes = pa.array([row.tobytes() for row in _packed(rotated > 0)], pa.binary())
            whole = pa.array(list(vectors), pa.list_(pa.float64()))
            fields = [*(batch.column(c) for c in ("row", "vec_id", "label")), whole, codes, pa.array(along), pa.array(beside)]
            yield pa.RecordBatch.from_arrays(fields, names=["row", "vec_id", "label", "vector", "code", "along", "beside"])

    rows = usable.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")
    )
    schema = "row long, vec_id long, label long, vector array<double>, code binary, along double, beside double"
    return rows.mapInArrow(encode, schema).checkpoint(), size


class _Anchors:
    """A block of anchors, ready to be compared with coded vectors."""

    def __init__(self, vectors: np.ndarray):
        size = vectors.shape[1]
        rotated = vectors @ _rotation(size)
        self.vectors, self.root = vectors, np.sqrt(size)
        self.least = rotated.min(axis=1)
        self.step = np.maximum((rotated.max(axis=1) - self.least) / ((1 << ANCHOR_BITS) - 1), 1e-12)
        levels = np.rint((rotated - self.least[:, None]) / self.step[:, None])
        kept = self.least[:, None] + self.step[:, None] * levels
        self.lost = np.abs(rotated - kept).sum(axis=1) / self.root
        self.total = kept.sum(axis=1)
        self.square = (vectors**2).sum(axis=1)
        self.planes = [_packed((levels.astype(np.int64) >> bit) & 1 == 1) for bit in range(ANCHOR_BITS)]

    def intervals(self, codes: np.ndarray, along: np.ndarray, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of every anchor with every coded vector."""
        shared = np.zeros((len(self.vectors), len(codes)))
        ones = np.zeros((len(self.vectors), len(codes)))
        for word in range(codes.shape[1]):
            ones += np.bitwise_count(codes[:, word])
            for bit, plane in enumerate(self.planes):
                shared += np.bitwise_count(plane[:, word, None] & codes[None, :, word]).astype(float) * (1 << bit)
        positive = self.least[:, None] * ones + self.step[:, None] * shared
        toward = (2 * positive - self.total[:, None]) / self.root
        middle = toward * along
        nearest = np.maximum(np.abs(toward) - self.lost[:, None], 0)
        aside = np.sqrt(np.maximum(self.square[:, None] - nearest**2, 0))
        # The last term covers the rounding of the arithmetic itself.
        reach = self.lost[:, None] * along + aside * beside + 1e-9 * (1 + np.sqrt(self.square)[:, None] * (along + beside))
        return middle - reach, middle + reach


def _whole_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers; beyond a long, the nearest long."""
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1] < 1 << 53:
        return (left @ right.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(left) @ exact(right).T, -LARGEST_LONG - 1, LARGEST_LONG).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((rows, ids, -scores))[:count]
    return scores[order], ids[order], rows[order]


def _search(index: DataFrame, anchors: dict[str, np.ndarray], wanted: dict[str, np.ndarray], same_label: bool, count: int) -> DataFrame:
    """``wish``, ``rank``, ``row``, ``vec_id`` and ``score`` of the first ``count`` vectors for every wish.

    A wish names an anchor of the block and the scores it may have, and takes
    vectors of the anchor's label, or of all others.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Anchors(anchors["vector"])
        at, low, high = wanted["anchor"], wanted["low"], wanted["high"]
        found = [(np.empty(0, np.int64),) * 3 for _ in at]
        step = max(1, PAIRS_AT_ONCE // max(len(anchors["row"]), 1))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                row, vec_id, label = (batch.column(c).to_numpy() for c in ("row", "vec_id", "label"))
                codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint64).reshape(len(row), -1)
                least, most = block.intervals(codes, batch.column("along").to_numpy(), batch.column("beside").to_numpy())
                fits = (anchors["label"][:, None] == label) == same_label
                fits &= anchors["row"][:, None] != row
                chosen = []
                for wish, anchor in enumerate(at):
                    near = np.flatnonzero(fits[anchor] & (most[anchor] >= low[wish]) & (least[anchor] <= high[wish]))
                    # Vectors sure to have a wanted score set the mark that all others must be able to reach.
                    sure = least[anchor][near][(least[anchor][near] >= low[wish]) & (most[anchor][near] <= high[wish])]
                    marks = np.concatenate([sure, found[wish][0]])
                    if len(marks) >= count:
                        near = near[most[anchor][near] >= np.partition(marks, -count)[-count]]
                    chosen.append(near)
                used = np.unique(np.concatenate(chosen)) if chosen else np.empty(0, np.int64)
                if not len(used):
                    continue
                scores = _whole_products(anchors["vector"], _matrix(batch.column("vector"), anchors["vector"].shape[1])[used])
                for wish, near in enumerate(chosen):
                    score = scores[at[wish], np.searchsorted(used, near)]
                    right = (score >= low[wish]) & (score <= high[wish])
                    joined = (score[right], vec_id[near[right]], row[near[right]])
                    found[wish] = _best(*map(np.concatenate, zip(found[wish], joined)), count)
        sizes = [len(f[0]) for f in found]
        if sum(sizes):
            columns = [np.repeat(np.arange(len(at)), sizes), *(np.concatenate(c) for c in zip(*found))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["wish", "score", "vec_id", "row"])

    order = Window.partitionBy("wish").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row")
    found = index.mapInArrow(scan, "wish long, score long, vec_id long, row long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """For every anchor and each of its best ``positives``, the best ``negatives`` that are similar, but not too similar.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor``
    is a condition on ``vec_id`` and ``label``. Positives are other rows of the
    anchor's label. A negative has another label and a score from
    ``least_percent`` to ``most_percent`` of the positive's score. Higher
    scores come first, then smaller ids. Unusable rows (see
    :func:`index_vectors`) take no part, an empty table gives no rows, shorter
    vectors count as ending in zeros, and rows that repeat an id are rows of
    their own. Each block of anchors is compared with the whole index.
    """
    spark = embeddings.sparkSession
    index, size = index_vectors(embeddings)
    chosen = index.where(is_anchor)
    blocks = -(-chosen.count() // ANCHORS_PER_BLOCK)
    folder = new_folder(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(folder)
    for number in range(blocks):
        block = chosen.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == number).select("row", "vec_id", "label", "vector").toArrow().combine_chunks()
        if not block.num_rows:
            continue
        anchors = {c: block[c].to_numpy() for c in ("row", "vec_id", "label")}
        anchors["vector"] = _matrix(block["vector"].combine_chunks(), size)
        everyone = {"anchor": np.arange(block.num_rows), "low": np.full(block.num_rows, -np.inf), "high": np.full(block.num_rows, np.inf)}
        pairs = _search(index, anchors, everyone, True, positives).orderBy("wish", "rank").toArrow()
        anchor, positive, score = (pairs[c].to_numpy() for c in ("wish", "vec_id", "score"))
        # Whole-number bounds: least_percent * positive <= 100 * negative <= most_percent * positive.
        low = np.array([-(-least_percent * int(s) // 100) for s in score], dtype=np.int64)
        high = np.array([most_percent * int(s) // 100 for s in score], dtype=np.int64)
        found = _search(index, anchors, {"anchor": anchor, "low": low, "high": high}, False, negatives)
        names = spark.createDataFrame(
            pa.table({"wish": np.arange(len(anchor)), "anchor_id": anchors["vec_id"][anchor], "positive_id": positive, "positive_score": score})
        )
        result = found.join(F.broadcast(names), "wish").withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        result.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(folder)
    return spark.read.parquet(folder)
