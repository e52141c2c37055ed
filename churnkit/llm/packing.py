"""Packing of token sequences into as few fixed-size sequences as possible.

Items are counted by length, and a configuration linear program chooses how
often each combination of lengths (a configuration) fills a sequence. It is
solved by multiplicative weights: lengths whose demand is covered least so far
weigh most, and a knapsack over the capacity finds the configuration worth
most at these weights. The fractional solution is rounded down, and what is
left over is packed best fit first. All this works on the histogram, whose
size is the capacity, never on the items; Spark numbers the items of each
length and looks their places up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.shared import new_folder
from churnkit.llm.tree_bpe import encode_text
from churnkit.llm.vocab import byte_encoding

#: Rounds of the multiplicative-weights solver; more rounds come closer to the optimum.
ROUNDS = 60
#: How fast a length's price falls with each share of its demand that is covered too early.
STEP = 0.01


class Knapsack:
    """The best way to fill any room with items of given worth, each length usable any number of times."""

    def __init__(self, worth: np.ndarray, lengths: np.ndarray, capacity: int):
        self.lengths = lengths
        self.took = [-1] * (capacity + 1)
        best = np.zeros(capacity + 1)
        fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
        for room in range(int(lengths[0]), capacity + 1):
            values = best[room - lengths[: fits[room]]] + worth[: fits[room]]
            i = int(values.argmax())
            best[room] = max(values[i], best[room - 1])
            self.took[room] = i if values[i] > best[room - 1] else -1

    def fill(self, room: int) -> list[int]:
        """Positions of the lengths that fill ``room`` best."""
        items = []
        while room > 0:
            i = self.took[room]
            if i >= 0:
                items.append(i)
            room -= int(self.lengths[i]) if i >= 0 else 1
        return items


def fractional_configurations(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = ROUNDS
) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often to use each, together covering ``demand`` nearly and nowhere exceeding it.

    Every round covers an equal share of the demand, longest items first, each
    by the configuration worth most that holds it. A length's price starts as
    the room it takes and shrinks by a factor for each share of its demand
    covered ahead of the rounds, so that the next round leaves it alone.
    """
    covered = np.zeros(len(lengths))
    used: dict[tuple[int, ...], float] = {}
    for done in range(rounds):
        prices = lengths * np.exp(np.clip(STEP * (done - covered * rounds), -50, 1))
        knapsack = Knapsack(prices, lengths, capacity)
        for i in range(len(lengths) - 1, -1, -1):
            short = (done + 1) / rounds - covered[i]
            if short <= 0:
                continue
            items = [i, *knapsack.fill(capacity - int(lengths[i]))]
            times = short * demand[i] / items.count(i)
            for j in items:
                covered[j] += times / demand[j]
            key = tuple(sorted(items))
            used[key] = used.get(key, 0.0) + times
    return [(np.bincount(items, minlength=len(lengths)), times / covered[list(items)].max()) for items, times in used.items()]


def plan(histogram: dict[int, int], capacity: int, rounds: int = ROUNDS) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """(lengths, count of each, times) of every configuration used; together they hold each item once."""
    lengths = np.array(sorted(histogram), dtype=np.int64)
    left = np.array([histogram[int(x)] for x in lengths], dtype=np.int64)
    plans = []

    def use(counts: np.ndarray, times: int) -> None:
        if times > 0:
            left[:] -= counts * times
            plans.append((lengths[counts > 0], counts[counts > 0], int(times)))

    if not len(lengths):
        return plans
    configurations = fractional_configurations(lengths, left.astype(float), capacity, rounds)
    for counts, times in sorted(configurations, key=lambda c: -int(c[0] @ lengths)):
        use(counts, min(int(times), int((left[counts > 0] // counts[counts > 0]).min())))
    while left.any():  # best fit: the longest item left, then always the longest that fits
        counts, room = np.zeros_like(left), capacity
        for i in np.flatnonzero(left)[::-1]:
            counts[i] = min(left[i], room // lengths[i])
            room -= int(counts[i] * lengths[i])
        use(counts, int((left[counts > 0] // counts[counts > 0]).min()))
    return plans


def _places(plans: list[tuple[np.ndarray, np.ndarray, int]]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """For runs of the items of one length: first and last number, first sequence, sequences, offset, length."""
    numbered: dict[int, int] = {}
    sequence = 0
    for lengths, counts, times in plans:
        offset = 0
        for length, count in zip(lengths.tolist(), counts.tolist()):
            first = numbered.get(length, 0)
            numbered[length] = first + count * times
            yield length, first, first + count * times - 1, sequence, times, offset
            offset += count * length
        sequence += times


def pack(items: DataFrame, capacity: int, keys: list[str], length: str = "length", rounds: int = ROUNDS) -> DataFrame:
    """``items`` with the sequence (``sequence_id``) and the place in it (``offset``) of each.

    Lengths lie between 1 and ``capacity``. ``keys`` tell items of one length
    apart; repeated rows are packed as separate items. ``items`` is read three
    times, so pass a table or a checkpoint. An empty table packs as no rows.
    Only the histogram of lengths reaches the Spark driver, at most
    ``capacity`` rows.
    """
    spark = items.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = items.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(parts)))
    counts = spread.groupBy(F.col(length).alias("_length"), "_part").agg(F.count("*").alias("_n"))
    histogram = {r[0]: r[1] for r in items.groupBy(length).count().collect()}
    if any(x is None or not 1 <= x <= capacity for x in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    places = spark.createDataFrame(
        list(_places(plan(histogram, capacity, rounds))),
        "_length long, _first long, _last long, _sequence long, _times long, _offset long",
    )
    # The items of one length are numbered part by part, so a frequent length does not meet in one task.
    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).withColumnRenamed("_part", "_of")
    local = Window.partitionBy(length, "_part").orderBy(*keys)
    numbered = (
        spread.withColumn("_number", F.row_number().over(local) - 1)
        .join(before.withColumnRenamed("_length", "_size"), (F.col(length) == F.col("_size")) & (F.col("_part") == F.col("_of")))
        .withColumn("_number", F.col("_number") + F.col("_before"))
    )
    # One row per run of a configuration: bounded by the capacity and the solver's rounds, not by the items.
    found = numbered.join(
        F.broadcast(places), (F.col(length) == F.col("_length")) & F.col("_number").between(F.col("_first"), F.col("_last"))
    )
    at = F.col("_number") - F.col("_first")
    return found.select(
        *[F.col(c) for c in items.columns],
        (F.col("_sequence") + at % F.col("_times")).alias("sequence_id"),
        (F.col("_offset") + F.floor(at / F.col("_times")) * F.col(length)).cast("long").alias("offset"),
    )


def token_pieces(documents: DataFrame, path: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Every document's tokens and its end id, cut into pieces of at most ``capacity`` tokens.

    Only longer documents are cut; then the first piece takes what does not
    fill a whole one. A null text is an empty one: its only token is the end
    id. ``ids_crc32`` is the checksum of the piece's ids as little-endian
    unsigned 32-bit integers, by which a reader can verify them. With
    ``keep_ids`` the ids themselves are there as well.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(path)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            tokens: list[np.ndarray] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode_text(encoding, text.as_py()), np.uint32(end_id)).astype("<u4")
                if keep_ids:
                    tokens.append(ids)
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            columns = list(zip(*rows)) or [[]] * 5
            arrays = [pa.array(c, pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(columns)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                ends = np.cumsum([0, *columns[3]]).astype(np.int32)
                values = np.concatenate(tokens) if tokens else np.zeros(0)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if keep_ids else "")
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(documents: DataFrame, path: str, end_id: int = 2, capacity: int = 1024, keep_ids: bool = False) -> DataFrame:
    """Tokenize once, keep the pieces in the checkpoint folder, and pack them by their lengths.

    With ``keep_ids`` every piece comes with its token ids (``ids``), which
    are ready for training; they join the packed pieces at the end.
    """
    keys = ["doc_id", "piece"]
    pieces = token_pieces(documents, path, end_id, capacity, keep_ids)
    if not keep_ids:
        return pack(pieces.checkpoint(), capacity, keys)
    folder = new_folder(documents.sparkSession, "token-pieces")
    pieces.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    pieces = documents.sparkSession.read.parquet(folder)
    return pack(pieces.drop("ids"), capacity, keys).join(pieces.select("_row", "ids"), "_row").drop("_row")
