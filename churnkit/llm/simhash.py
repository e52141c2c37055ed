"""Near-duplicate documents by SimHash fingerprints, found by a pigeonring filter.

A fingerprint has 64 bits. Cut into ``m`` segments on a ring, two fingerprints
with at most ``d`` differing bits have a segment from which every chain of
``l`` segments differs in at most ``l * d / m`` bits. While ``l * d < m`` that
allows no difference at all, so such a chain is an exact join key, much longer
and rarer than the single equal segment of a pigeonhole filter. Candidates
must then keep the budget for all longer chains before their bits are counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.components import components

BITS = 64
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """A bit is set if it is set in over half of the hashes of the text's shingles, repeats included.

    Words are what white space separates, with A-Z lower-cased. A text with
    fewer words than a shingle is one shingle; without any word it is 0.
    """
    words = WORD.findall((text or "").encode().translate(ASCII_LOWER))
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, seed) for s in shingles), dtype="<u8", count=len(words) - n + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):  # whole text, in blocks of bounded memory
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, bits long")


def _segments(count: int) -> list[int]:
    """Bit masks of ``count`` neighbouring segments that cover all bits."""
    cuts = [BITS * i // count for i in range(count + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask)


def similar_fingerprints(bits: DataFrame, distance: int, segments: int | None = None) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints (column ``bits``) that differ in at most ``distance`` bits."""
    count = segments or 2 * distance + 1
    masks = _segments(count)
    exact = next((length for length in range(count, 0, -1) if length * distance < count), 0)
    if not exact:
        raise ValueError("use more segments than differing bits")

    def chain(start: int, length: int) -> int:
        return sum(masks[(start + i) % count] for i in range(length))

    keys = F.array(*[F.struct(F.lit(i).alias("at"), F.col("bits").bitwiseAND(_signed(chain(i, exact))).alias("key")) for i in range(count)])
    rows = bits.select("bits", F.explode(keys).alias("k")).select("bits", "k.at", "k.key")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    within = F.bit_count(difference) <= distance
    for length in range(exact + 1, count):
        budget = length * distance // count
        by_start = F.element_at(F.array(*[_signed(chain(i, length)) for i in range(count)]), F.col("at") + 1)
        within = (F.bit_count(difference.bitwiseAND(by_start)) <= budget) & within
    left = rows.withColumnRenamed("bits", "a")
    right = rows.select(F.col("bits").alias("b"), F.col("at").alias("at_b"), F.col("key").alias("key_b"))
    same = (F.col("at") == F.col("at_b")) & (F.col("key") == F.col("key_b")) & (F.col("a") < F.col("b"))
    return left.join(right, same & within).select("a", "b").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id``, the smallest ``doc_id`` linked to it.

    Documents link if their fingerprints differ in at most ``distance`` bits,
    and links carry on from document to document. Documents with equal
    fingerprints are one node of the graph, so copies are never paired. Null
    and empty texts have the fingerprint 0 and link like any other; a repeated
    ``doc_id`` keeps its rows; one without an id takes part, and its group's
    id is that of its other members, or null.
    """
    marked = with_fingerprints(documents, shingle_words).checkpoint()
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    linked = components(similar_fingerprints(nodes.select("bits"), distance))
    # A node's component is named by a fingerprint; its documents want the smallest doc_id in it.
    grouped = nodes.join(linked, F.col("bits") == F.col("node"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    renamed = grouped.join(names, "component").select("bits", "component_id")
    named = nodes.join(renamed, "bits", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id"))
    return marked.join(named, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
