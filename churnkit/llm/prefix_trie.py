"""Conversations that begin alike, as a burst trie of their turns.

Every node of the trie is a distinct beginning. Suffixes of conversations lie
in containers under trie heads. A container with too many different suffixes
bursts: its first turns become nodes of the trie, each the head of a smaller
container. What is left is small enough for a task to sort and sweep into
nodes. Equal suffixes are one row of a container, so copies never burst it, and
very long conversations are cut into runs of turns, each under a head of its own.

Totals below a node, such as the tokens saved by computing a shared beginning
once, are added up from the deepest containers to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.ordering import numbered

#: A container with more distinct suffixes bursts.
SUFFIXES_PER_CONTAINER = 10_000
#: Turns of a conversation held in one row.
TURNS_PER_RUN = 512
#: Ids written into one piece of text before hashing.
IDS_PER_PIECE = 1000
WORD = r"[^\x20\x09-\x0D]+"
ROOT = ""
NODE = "head string, top boolean, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, sequence string"


def _runs(turns: DataFrame, turns_per_run: int) -> DataFrame:
    """Runs of turns: the beginning they continue (``head``), the one they complete (``sequence``), and if more follows."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        F.struct(
            F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("id"), F.regexp_count(text, F.lit(WORD)).alias("words")
        ).alias("said"),
    )
    placed = numbered(said, "conv_id", ["turn", "role", "text"], ["said"])
    runs = placed.groupBy("conv_id", F.floor(F.col("position") / turns_per_run).alias("run")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "said"))), lambda t: t.said).alias("turns")
    )
    runs = runs.select("*", *[F.xxhash64(F.lit(seed), "run", "turns").alias(f"hash{seed}") for seed in (0, 1)]).checkpoint()

    def name(high: Column, low: Column) -> Column:
        return F.concat_ws("-", F.hex(high), F.hex(low))

    is_whole = (F.col("run") == 0) & (F.size("turns") < turns_per_run)
    whole = runs.where(is_whole).select(
        "conv_id", F.lit(ROOT).alias("head"), F.lit(0).cast("long").alias("depth"), name(F.col("hash0"), F.col("hash1")).alias("sequence"), "turns", F.lit(False).alias("goes_on")
    )
    # Only the hashes of long conversations are put in order; a beginning is named by all hashes so far.
    in_order = Window.partitionBy("conv_id").orderBy("run")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = (
        runs.where(~is_whole)
        .select("conv_id", "run", name(F.bit_xor("hash0").over(so_far), F.bit_xor("hash1").over(so_far)).alias("sequence"))
        .select("*", F.lag("sequence", 1, ROOT).over(in_order).alias("head"), F.lead("run").over(in_order).isNotNull().alias("goes_on"))
    )
    cut = runs.where(~is_whole).join(names, ["conv_id", "run"])
    return whole.unionByName(cut.select("conv_id", "head", (F.col("run") * turns_per_run).alias("depth"), "sequence", "turns", "goes_on"))


def _id_digests(ends: DataFrame) -> DataFrame:
    """``sequence`` and the SHA-256 of the ids of the conversations that end with it, ascending, joined by commas."""
    placed = numbered(ends, "sequence", ["conv_id"], ["conv_id"])
    pieces = placed.groupBy("sequence", F.floor(F.col("position") / IDS_PER_PIECE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for sequence, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if sequence != current:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = sequence, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pydict({"sequence": [d[0] for d in done], "ends_sha256": [d[1] for d in done]}, schema)
        if state:
            yield pa.RecordBatch.from_pydict({"sequence": [current], "ends_sha256": [state.hexdigest()]}, schema)

    schema = pa.schema([("sequence", pa.string()), ("ends_sha256", pa.string())])
    ordered = pieces.repartition("sequence").sortWithinPartitions("sequence", "piece").select("sequence", "ids")
    return ordered.mapInArrow(digest, "sequence string, ends_sha256 string")


class _Node:
    """A node on the path to the suffix in hand; its children wait until its smallest member is known."""

    __slots__ = ("turn", "words", "n", "conv", "children", "leaves", "saved", "sequence", "waiting")

    def __init__(self, turn: bytes, words: int):
        self.turn, self.words = turn, words
        self.n = self.children = self.leaves = self.saved = 0
        self.conv, self.sequence, self.waiting = None, None, []


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn sorted suffixes into nodes, holding the path to the current one."""
    names = [field.split()[0] for field in NODE.split(", ")]
    kinds = {"string": pa.string(), "boolean": pa.bool_(), "long": pa.int64()}
    schema = pa.schema([(name, kinds[field.split()[1]]) for name, field in zip(names, NODE.split(", "))])
    out: list[tuple] = []
    path: list[_Node] = []
    head, above = None, 0

    def close(length: int) -> None:
        while len(path) > length:
            node = path.pop()
            node.saved += (node.n - 1) * node.words
            node.leaves = node.leaves or 1
            out.extend(row[:4] + (node.conv,) + row[5:] for row in node.waiting)
            row = (head, not path, node.conv, above + len(path) + 1, None, node.n, node.children, node.leaves, node.saved, node.sequence)
            if not path:
                out.append(row)
                continue
            parent = path[-1]
            parent.waiting.append(row)
            parent.n += node.n
            parent.conv = node.conv if parent.conv is None else min(parent.conv, node.conv)
            parent.children += 1
            parent.leaves += node.leaves
            parent.saved += node.saved

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
        out.clear()
        return batch

    for batch in batches:
        for row in batch.to_pylist():
            if row["head"] != head:
                close(0)
                head, above = row["head"], row["depth"]
            turns = row["turns"]
            same = 0
            while same < min(len(path), len(turns)) and path[same].turn == turns[same]["id"]:
                same += 1
            close(same)
            path.extend(_Node(t["id"], t["words"]) for t in turns[same:])
            last = path[-1]
            last.n += row["n"]
            last.conv = row["conv_id"] if last.conv is None else min(last.conv, row["conv_id"])
            last.sequence = row["sequence"]
            last.children, last.leaves, last.saved = row["children"], row["leaves"], row["saved"]
            if len(out) >= 10_000:
                yield flush()
    close(0)
    if out:
        yield flush()


def prefix_nodes(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    suffixes_per_container: int = SUFFIXES_PER_CONTAINER,
    turns_per_run: int = TURNS_PER_RUN,
) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are
    ordered by ``turn``, null first, then by role and text, and a null role or
    text counts as empty. ``conversations`` may name all ``conv_id``, those
    without any turn too. A node has its smallest member (``conv_id``),
    ``depth`` in turns, its parent's smallest member, the members
    (``n_convs``), children and leaves below it. ``saved_tokens`` are the words
    not computed again if every node below and at this one is computed once for
    all members. ``ends_sha256`` is the hash of the ids of the members that end
    here. No conversations give no rows.
    """
    turns = turns.where("conv_id IS NOT NULL")
    ids = turns.select(F.col("conv_id").cast("long"))
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    ids = ids.distinct().checkpoint()
    runs = _runs(turns, turns_per_run).checkpoint()
    silent = ids.join(runs.select("conv_id"), "conv_id", "left_anti").select("conv_id", F.lit(ROOT).alias("sequence"))
    ends = _id_digests(runs.where(~F.col("goes_on")).select("conv_id", "sequence").unionByName(silent)).checkpoint()

    rows = runs.groupBy("head", "depth", "sequence", "turns").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.max("goes_on").alias("goes_on"))
    contained = burst = None
    while True:
        sizes = rows.groupBy("head").agg(F.count("*").alias("suffixes"), F.sum("n").alias("members"))
        sized = rows.join(sizes, "head").checkpoint()
        small = sized.where(F.col("suffixes") <= suffixes_per_container)
        contained = small if contained is None else contained.unionByName(small)
        large = sized.where(F.col("suffixes") > suffixes_per_container).withColumn("turn", F.element_at("turns", 1))
        is_last = F.size("turns") == 1
        inner = F.concat("head", F.lit(">"), F.hex("turn.id"))
        nodes = large.groupBy("head", "depth", "turn").agg(
            F.sum("n").alias("n"),
            F.min("conv_id").alias("conv_id"),
            F.max(F.when(~is_last, inner).when(F.col("goes_on"), F.col("sequence"))).alias("below"),
            F.max(F.when(is_last, F.col("sequence"))).alias("sequence"),
        )
        burst = nodes if burst is None else burst.unionByName(nodes)
        if large.isEmpty():
            break
        rows = large.where(~is_last).select(
            inner.alias("head"), (F.col("depth") + 1).alias("depth"), "sequence", F.expr("slice(turns, 2, size(turns) - 1)").alias("turns"), "n", "conv_id", "goes_on"
        )
    burst = burst.checkpoint()

    # A container with one conversation is a plain chain, however long the conversation goes on.
    alone = contained.where("members = 1")
    chain = alone.select("*", F.posexplode("turns").alias("at", "said"))
    at_end = F.col("at") == F.size("turns") - 1
    stops = at_end & ~F.col("goes_on")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    found = chain.select(
        "head",
        (F.col("at") == 0).alias("top"),
        "conv_id",
        (F.col("depth") + F.col("at") + 1).alias("depth"),
        F.when(F.col("at") > 0, F.col("conv_id")).alias("parent_conv_id"),
        one.alias("n_convs"),
        F.when(stops, none).otherwise(one).alias("n_children"),
        one.alias("n_leaves"),
        none.alias("saved_tokens"),
        F.when(stops, F.col("sequence")).alias("sequence"),
    )
    totals = alone.select("head", one.alias("children"), one.alias("leaves"), none.alias("saved")).checkpoint()
    shared = contained.where("members > 1")
    depths = [r.depth for r in shared.select("depth").unionByName(burst.select("depth")).distinct().collect()]
    for depth in sorted(depths, reverse=True):
        below = totals.withColumnRenamed("head", "below")
        filled = [F.coalesce(c, none).alias(c) for c in ("children", "leaves", "saved")]
        suffixes = shared.where(F.col("depth") == depth).withColumn("below", F.when(F.col("goes_on"), F.col("sequence"))).join(below, "below", "left")
        suffixes = suffixes.select("head", "depth", "turns", "n", "conv_id", "sequence", *filled)
        swept = suffixes.repartition("head").sortWithinPartitions("head", "turns").mapInArrow(_sweep, NODE)
        opened = burst.where(F.col("depth") == depth).join(below, "below", "left").select("head", "depth", "turn", "n", "conv_id", "sequence", *filled)
        opened = opened.select(
            "head",
            F.lit(True).alias("top"),
            "conv_id",
            (F.col("depth") + 1).alias("depth"),
            F.lit(None).cast("long").alias("parent_conv_id"),
            F.col("n").alias("n_convs"),
            F.col("children").alias("n_children"),
            F.greatest("leaves", one).alias("n_leaves"),
            (F.col("saved") + (F.col("n") - 1) * F.col("turn.words")).alias("saved_tokens"),
            "sequence",
        )
        level = swept.unionByName(opened).checkpoint()
        found = found.unionByName(level)
        sums = level.where("top").groupBy("head").agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
        totals = totals.unionByName(sums).checkpoint()

    everyone = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = everyone.withColumn("head", F.lit(ROOT)).join(totals, "head", "left").select(
        F.lit(None).cast("string").alias("head"),
        F.lit(False).alias("top"),
        "conv_id",
        none.alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        "n_convs",
        F.coalesce("children", none).alias("n_children"),
        F.coalesce("leaves", one).alias("n_leaves"),
        F.coalesce("saved", none).alias("saved_tokens"),
        F.lit(ROOT).alias("sequence"),
    )
    # The first node of a container has the container's head as its parent.
    first = ids.agg(F.min("conv_id")).first()[0]
    heads = contained.where("goes_on").select(F.col("sequence").alias("head"), F.col("conv_id").alias("head_conv"))
    heads = heads.unionByName(burst.where("below IS NOT NULL").select(F.col("below").alias("head"), F.col("conv_id").alias("head_conv")))
    needs_head = F.col("top") & (F.col("head") != ROOT)
    placed = found.where(needs_head).join(heads, "head").withColumn("parent_conv_id", F.col("head_conv")).drop("head_conv")
    others = found.where(~needs_head).withColumn("parent_conv_id", F.when(F.col("top"), F.lit(first)).otherwise(F.col("parent_conv_id")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = placed.unionByName(others).unionByName(root)
    return nodes.join(ends, "sequence", "left").select(*columns, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
