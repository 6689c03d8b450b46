"""Turn logged chat snapshots into one rendered training text per conversation.

Logs often hold a conversation several times, each time with more turns. A
rolling hash over the first turns tells which conversations begin a longer one;
an anti-join drops those, and only maximal conversations are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.distributed import ROWS_PER_BUCKET
from keelson.session import reliable_checkpoint

TURNS_PER_PART = 1_000
TEMPLATE = "<|{role}|>\n{text}\n<|end|>\n"


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """Number the turns of each conversation from 1 and hash all turns up to each one.

    The hash of a prefix is the exclusive or of hashes of (place, role, text),
    two of 64 bits each. Turns of one conversation are cut into stretches of
    neighbouring turn numbers, so a conversation of any length is summed up by
    many tasks: first within a stretch, then over the totals of the stretches.
    """
    stretch = F.floor(F.coalesce("turn", F.lit(-1)) / ROWS_PER_BUCKET)
    turns = reliable_checkpoint(conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).distinct().withColumn("stretch", stretch))
    inside = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = turns.groupBy("conv_id", "stretch").agg(F.count("*").alias("n"))
    counts = counts.select("conv_id", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = (turns.withColumn("place", F.row_number().over(inside)).join(counts, ["conv_id", "stretch"])
              .withColumn("place", F.col("place") + F.col("before")))
    hashed = reliable_checkpoint(placed.select(
        "conv_id", "stretch", "place", "role", "text",
        F.xxhash64("place", "role", "text").alias("a"), F.xxhash64("text", "place", "role", F.lit(1)).alias("b")))
    totals = hashed.groupBy("conv_id", "stretch").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    totals = totals.select("conv_id", "stretch", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"])
    running = Window.partitionBy("conv_id", "stretch").orderBy("place")
    return (hashed.select("conv_id", "stretch", "place", *[F.bit_xor(c).over(running).alias(c) for c in "ab"])
            .join(totals, ["conv_id", "stretch"])
            .select("conv_id", "place", *[F.col(c).bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in "ab"])
            .join(hashed.select("conv_id", "place", "role", "text"), ["conv_id", "place"]))


def render_conversations(conversations: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render each maximal conversation.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. A conversation goes if its turns are the first turns
    of a longer one, or all turns of one with a smaller id. Repeated rows count
    once; turns that share a number are ordered by role and text; a null role
    or text counts as empty, and a null turn number comes first. Returns
    ``conv_id``, ``part``, ``n_turns`` and ``rendered``; a conversation of more
    than ``turns_per_part`` turns continues in further parts.
    """
    turns = reliable_checkpoint(turn_prefixes(conversations.where("conv_id is not null")))
    lengths = turns.groupBy("conv_id").agg(F.max(F.struct("place", "a", "b")).alias("whole")).select("conv_id", "whole.*")
    lengths = reliable_checkpoint(lengths.groupBy("place", "a", "b").agg(F.min("conv_id").alias("conv_id")))
    longer = turns.join(lengths.select("conv_id", F.col("place").alias("n_turns")), "conv_id").where("place < n_turns")
    maximal = reliable_checkpoint(lengths.join(longer.select("place", "a", "b").distinct(), ["place", "a", "b"], "left_anti").select("conv_id"))
    before, middle, after = TEMPLATE.replace("{text}", "{role}").split("{role}")
    turn = F.concat(F.lit(before), F.col("role"), F.lit(middle), F.col("text"), F.lit(after))
    return (turns.join(maximal, "conv_id")
            .groupBy("conv_id", F.floor((F.col("place") - 1) / turns_per_part).cast("int").alias("part"))
            .agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("place", turn.alias("turn")))).alias("turns"))
            .select("conv_id", "part", "n_turns", F.array_join(F.col("turns.turn"), "").alias("rendered")))
