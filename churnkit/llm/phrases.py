"""Document likeness by Lempel-Ziv phrases.

A text is parsed into the phrases that LZ78 compression would put into its
dictionary. Two texts that compress well together have many phrases in common,
so the overlap of their phrase sets, estimated from minimum hashes, stands for
their likeness without compressing every pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Minimum hashes in a fingerprint; the likeness has a standard error of at most 0.045.
BINS = 128


class PhraseParser:
    """The phrases of a growing text, with the way back to an earlier state."""

    def __init__(self) -> None:
        self.children: dict[int, int] = {}
        self.keys: list[int] = []
        self.hashes: list[int] = [0]
        self.node = 0

    def feed(self, data: bytes) -> None:
        """Parse on: each phrase is a known one and the byte that follows it."""
        children, keys, hashes, node = self.children, self.keys, self.hashes, self.node
        find = children.get
        for byte in data:
            key = node << 8 | byte
            node = find(key, 0)
            if not node:
                hashes.append((hashes[key >> 8] * 0x100000001B3 + byte + 1) & 0xFFFFFFFFFFFFFFF)
                keys.append(key)
                children[key] = len(keys)
        self.node = node

    def state(self) -> tuple[int, int]:
        return len(self.keys), self.node

    def back_to(self, state: tuple[int, int]) -> None:
        count, self.node = state
        for key in self.keys[count:]:
            del self.children[key]
        del self.keys[count:], self.hashes[count + 1 :]

    def signature(self) -> np.ndarray:
        """The least hash in each of ``BINS`` equal ranges, as 16 bits; 0 where a range has none."""
        mixed = np.array(self.hashes[1:], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed = np.sort((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9))
        bins = (mixed >> np.uint64(57)).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        out = np.zeros(BINS, dtype=np.uint16)
        out[bins[first]] = 1 + ((mixed[first] >> np.uint64(20)) & np.uint64(0xFFFF)) % np.uint64(0xFFFF)
        return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the phrases of two texts that both have, from 0 to 1; two texts without phrases are alike."""
    filled = (a != 0) | (b != 0)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def hexadecimal(signature: np.ndarray) -> str:
    return signature.astype(">u2").tobytes().hex()


def _followed(documents: DataFrame) -> DataFrame:
    """Rows dealt into ranges of ``doc_id``, descending in each; every range ends with a copy of the next one's first row.

    The ends of the ranges are the only rows that reach the Spark driver, one
    id per partition.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_key"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    ends = keyed.agg(F.percentile_approx("_key", shares, 20 * parts)).first()[0] or [0]
    splits = [-float("inf"), *sorted({float(e) for e in ends}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_double", outputCol="_range").transform(keyed.withColumn("_double", F.col("_key").cast("double")))
    heads = [tuple(r) for r in ranged.groupBy("_range").agg(F.max("_key")).orderBy(F.desc("_range")).collect()]
    copies = [(head, int(at)) for (at, _), (_, head) in zip(heads, heads[1:] + heads[:1])]
    copied = spark.createDataFrame(copies, "_head long, _also int")
    places = F.array(F.struct(F.col("_range").cast("int").alias("at"), F.lit(False).alias("copy")), F.struct(F.col("_also").alias("at"), F.lit(True).alias("copy")))
    dealt = ranged.join(F.broadcast(copied), F.col("_key") == F.col("_head"), "left").withColumn("_place", F.explode(F.filter(places, lambda p: p.at.isNotNull())))
    return (
        dealt.select("doc_id", "text", "_key", F.col("_place.at").alias("_at"), F.col("_place.copy").alias("_copy"))
        .repartitionById(len(splits) - 1, F.col("_at"))
        .sortWithinPartitions("_copy", F.desc("_key"), "text")
        .select("doc_id", "text", "_copy")
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of an edited version, with the likeness of both and of the next text.

    The next document is the one with the next smaller ``doc_id``; the first
    follows the last. The edited text has the last half of the text's
    characters (rounded down) replaced by as many from the start of the next
    text, or by all of it. A null text is an empty one. Rows without an id come
    last, and rows that share an id are ordered by text.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for doc_id, text, copy in zip(*(c.to_pylist() for c in batch.columns)):
                if held and held[-1]:
                    break  # further rows with the id of the copy
                text = text or ""
                parser = PhraseParser()
                half = len(text) - len(text) // 2
                parser.feed(text[:half].encode())
                middle = parser.state()
                parser.feed(text[half:].encode())
                own = parser.signature()
                if held:
                    before, before_text, before_parser, before_middle, before_own, _ = held
                    cut = len(before_text) // 2
                    tail = text[:cut]
                    before_parser.back_to(before_middle)
                    before_parser.feed(tail.encode())
                    edited = before_parser.signature()
                    digest = hashlib.sha256((before_text[: len(before_text) - cut] + tail).encode()).hexdigest()
                    rows.append((before, len(before_text), digest, hexadecimal(before_own), hexadecimal(edited), likeness(before_own, edited), likeness(before_own, own)))
                held = (doc_id, text, parser, middle, own, copy)
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _followed(documents).mapInArrow(compute, schema)
