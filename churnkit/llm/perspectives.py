"""Training dialogues from every participant's point of view.

A conversation between several people teaches as many lessons as it has
speakers. For each of them the dialogue is rendered with that speaker as the
assistant and all others as named users, and the loss mask covers what that
speaker says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Roles that set the scene; they speak in every rendering and are nobody's perspective.
SCENE_ROLES = ("system",)
#: Consecutive turn numbers, and turns at most, rendered as one row, so that a very long conversation is spread over many.
TURNS_PER_PART = 256


def _rendered(turn: Column, speaker: Column) -> Column:
    """Header and body of one message as this speaker sees it."""
    own = turn.role == speaker
    label = F.when(own, "assistant").when(turn.role.isin(*SCENE_ROLES), turn.role).otherwise(F.concat(F.lit("user name="), turn.role))
    return F.struct(
        own.alias("own"),
        F.concat(F.lit("<|start|>"), label, F.lit("\n")).alias("head"),
        F.concat(turn.text, F.lit("<|end|>\n")).alias("body"),
    )


def _cut_by_position(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """``turns`` with no more than ``turns_per_part`` rows in a part.

    Conversations with a fuller part are sorted over many tasks and written
    once. A turn's position is its place in its task's stretch of the
    conversation, after the turns in the stretches before.
    """
    counts = turns.groupBy("conv_id", "part").count().where(F.col("count") > turns_per_part)
    full = counts.select(F.col("conv_id").alias("_full")).distinct().checkpoint()
    if full.isEmpty():
        return turns
    is_full = F.col("conv_id").eqNullSafe(F.col("_full"))
    # Equal turns are told apart by a number, so that they too can go to several tasks.
    order = ["conv_id", "said", "tie"]
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = turns.join(full, is_full, "left_semi").withColumn("tie", F.monotonically_increasing_id())
    ordered = numbered.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    placed = ordered.select("conv_id", "said", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")).checkpoint()
    stretches = placed.groupBy("conv_id", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select(
        F.col("conv_id").alias("_conv"), F.col("task").alias("_task"), "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    position = F.col("before") + F.col("row") - F.col("first")
    cut = placed.join(starts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("task") == F.col("_task")))
    cut = cut.select("conv_id", F.floor(position / turns_per_part).cast("long").alias("part"), "said")
    return turns.join(full, is_full, "left_anti").unionByName(cut)


def rotate_perspectives(conversations: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per conversation, speaker and part: the rendered ``text`` and its ``loss_spans``.

    A part holds ``turns_per_part`` consecutive turn numbers; the parts of a
    speaker in order are the whole dialogue. ``loss_spans`` are the character
    ranges (start, end) to learn from: the speaker's own messages with their
    end mark. Parts in which the speaker is silent have none and serve as
    context. A null role is the speaker ``unknown`` and a null text an empty
    message. Turns without a number form part -1. Ties and repeated rows are
    ordered by role and text and all stay. Where missing or repeated numbers
    would put more than ``turns_per_part`` turns into a part, the conversation
    is cut after every ``turns_per_part`` turns instead, those without a number
    first. A conversation of scene roles only has no perspective and no row.
    """
    turns = conversations.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(-1)).cast("long").alias("part"),
        F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"),
    )
    parts = _cut_by_position(turns, turns_per_part).groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("said")).alias("turns"))
    speakers = (
        turns.select(F.col("conv_id").alias("_conv"), F.col("said.role").alias("speaker")).where(~F.col("speaker").isin(*SCENE_ROLES)).distinct()
    )
    seen = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv"))).withColumn(
        "messages", F.transform("turns", lambda t: _rendered(t, F.col("speaker")))
    )
    span = "struct<start: int, end: int>"
    spans = F.aggregate(
        "messages",
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans")),
        lambda a, m: F.struct(
            (a.at + F.length(m.head) + F.length(m.body)).alias("at"),
            F.when(
                m.own,
                F.concat(a.spans, F.array(F.struct((a.at + F.length(m.head)).alias("start"), (a.at + F.length(m.head) + F.length(m.body)).alias("end")))),
            )
            .otherwise(a.spans)
            .alias("spans"),
        ),
        lambda a: a.spans,
    )
    text = F.array_join(F.transform("messages", lambda m: F.concat(m.head, m.body)), "")
    return seen.select("conv_id", "speaker", "part", F.size("turns").alias("n_turns"), text.alias("text"), spans.alias("loss_spans"))
