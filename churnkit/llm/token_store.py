"""Token files compressed by a grammar, with random access.

Documents are tokenized in ascending ``doc_id`` order and written in shards.
In each shard the frequent pairs of neighbouring ids are replaced by a new
symbol again and again (Re-Pair); the shard stores the rules, the remaining
symbols and how many ids each symbol expands to, so any range of ids can be
decoded without the ids before it.

A token file is a Parquet folder with one row per shard:

================  ==========================================================
``part``          range partition the shard belongs to, ascending in doc_id
``shard``         number of the shard in its part
``n_tokens``      ids in the shard
``base``          first symbol that stands for a rule
``doc_ids``       documents in order
``doc_tokens``    ids of each document, end id included
``rules``         pairs of symbols, unsigned 32-bit, little-endian
``symbols``       the remaining sequence, unsigned 32-bit, little-endian
``expansions``    ids that each rule stands for, unsigned 32-bit
================  ==========================================================
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.vocab import word_encoder

#: A shard is closed once it holds this many ids; a longer document has one of its own.
SHARD_TOKENS = 1 << 20
#: A pair becomes a rule if it occurs at least this often in its shard.
LEAST_COUNT = 32

STORE_SCHEMA = (
    "part int, shard int, n_tokens long, base long, doc_ids array<long>, doc_tokens array<long>,"
    " rules binary, symbols binary, expansions binary"
)


def _frequent_pairs(pairs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs that occur at least ``least`` times, where they are, and which of them is there.

    Hashed counts rule most places out before anything is sorted.
    """
    slots = ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).view(np.int64)
    at = np.flatnonzero((np.bincount(slots, minlength=1 << 18) >= least)[slots])
    values, which, counts = np.unique(pairs[at], return_inverse=True, return_counts=True)
    enough = counts >= least
    kept = enough[which]
    return values[enough], at[kept], (np.cumsum(enough) - 1)[which[kept]]


def compress(ids: np.ndarray, least: int = LEAST_COUNT) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """(base, rules, symbols, expansions) of a sequence of ids.

    The most frequent pairs go first: the count that makes a pair a rule falls
    to a quarter after every round, down to ``least``, where rounds go on until
    no pair reaches it.
    """
    base = int(ids.max()) + 1 if len(ids) else 0
    symbols = ids.astype(np.int64)
    rules: list[np.ndarray] = []
    sizes = np.ones(base, dtype=np.int64)
    limit = max(least, len(ids) // 64)
    while len(symbols) > 1:
        pairs = (symbols[:-1] << 32) | symbols[1:]
        frequent, at, rule = _frequent_pairs(pairs, limit)
        if len(frequent):
            # Of pairs that overlap, every second one is replaced.
            first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            apart = (at - np.repeat(at[first], np.diff(first, append=len(at)))) % 2 == 0
            at = at[apart]
            used, new = np.unique(rule[apart], return_inverse=True)
            left, right = frequent[used] >> 32, frequent[used] & 0xFFFFFFFF
            rules.append(np.stack([left, right], axis=1))
            symbols[at] = len(sizes) + new
            sizes = np.append(sizes, sizes[left] + sizes[right])
            symbols = np.delete(symbols, at + 1)
        elif limit <= least:
            break
        limit = max(least, limit // 4)
    made = np.concatenate(rules) if rules else np.zeros((0, 2), np.int64)
    return base, made.astype("<u4"), symbols.astype("<u4"), sizes[base:].astype("<u4")


def expand(base: int, rules: np.ndarray, expansions: np.ndarray, symbols: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard; only the symbols that cover them are expanded."""
    sizes = np.ones(len(symbols), dtype=np.int64)
    made = symbols >= base
    sizes[made] = expansions[symbols[made] - base]
    ends = np.cumsum(sizes)
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    if start >= stop:
        return np.zeros(0, dtype=np.uint32)
    a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop - 1, side="right") + 1
    skipped = start - int(ends[a] - sizes[a])
    out = symbols[a:b].astype(np.int64)
    while (made := out >= base).any():
        at = np.arange(len(out)) + np.cumsum(made) - made
        longer = np.empty(len(out) + int(made.sum()), dtype=np.int64)
        pairs = rules[out[made] - base]
        longer[at] = np.where(made, 0, out)
        longer[at[made]], longer[at[made] + 1] = pairs[:, 0], pairs[:, 1]
        out = longer
    return out[skipped : skipped + stop - start].astype(np.uint32)


def _shard(part: int, shard: int, docs: list[int | None], ids: list[np.ndarray], least: int) -> pa.RecordBatch:
    base, rules, symbols, expansions = compress(np.concatenate(ids), least)
    sizes = [len(x) for x in ids]
    columns = [
        pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([sum(sizes)], pa.int64()), pa.array([base], pa.int64()),
        pa.array([docs], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
        *(pa.array([x.tobytes()], pa.binary()) for x in (rules, symbols, expansions)),
    ]
    return pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in STORE_SCHEMA.split(",")])


def write_tokens(documents: DataFrame, folder: str, vocabulary: str, end_id: int = 2, shard_tokens: int = SHARD_TOKENS, least: int = LEAST_COUNT) -> None:
    """Tokenize every whole text (a null one is empty), append the end id, and write the token file.

    Documents are sorted by ``doc_id``, nulls first, and by text where an id
    repeats. An empty table makes an empty token file.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = word_encoder(vocabulary), TaskContext.get().partitionId(), 0
        docs: list[int | None] = []
        ids: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc_id)
                ids.append(np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)))
                held += len(ids[-1])
                if held >= shard_tokens:
                    yield _shard(part, shard, docs, ids, least)
                    docs, ids, held, shard = [], [], 0, shard + 1
        if docs:
            yield _shard(part, shard, docs, ids, least)

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, STORE_SCHEMA).write.option("compression", "zstd").parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (unsigned 32-bit, little-endian) of a token file."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules, symbols, expansions = (np.frombuffer(row[c], dtype="<u4") for c in ("rules", "symbols", "expansions"))
                ids = expand(row["base"], rules.reshape(-1, 2), expansions, symbols).astype("<u4")
                ends = np.cumsum([0, *row["doc_tokens"]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["before"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    shards = spark.read.schema(STORE_SCHEMA).parquet(folder)
    # Ids before a shard: those of the parts before its own (one row a part), and of the shards before it in its part.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("parts_before")
    )
    in_part = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0)).alias("shards_before")).join(parts, "part")
    starts = starts.select("part", "shard", (F.col("parts_before") + F.col("shards_before")).alias("before"))
    return shards.join(starts, ["part", "shard"]).mapInArrow(decode, "doc_id long, start long, ids binary")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Per document where its ids start, how many there are, and their CRC-32."""
    return tokens.select("doc_id", "start", F.floor(F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
