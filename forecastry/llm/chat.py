"""Logged conversations as training text, each dialogue once.

Chat logs often hold a snapshot after every reply, so one dialogue appears many
times, each time a little longer. Every turn prefix has a rolling hash. A
conversation whose whole hash is the hash of a shorter prefix of another one is
a snapshot of it, and an anti-join leaves it out. What remains is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecastry.storage import shared_root

#: Turn numbers per part. Hashing and rendering split long conversations at its multiples.
PART_TURNS = 1024
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """The rolling hash up to each turn: conv_id, turn, h1, h2, and ``final`` for the last turn.

    A prefix is the set of its turns' numbers, roles and texts, so its hash is
    the exclusive-or of theirs. Parts are summed up on their own and then
    joined to the sum of the parts before, so no task walks a whole long
    conversation.
    """
    content = ["turn", F.col("turn").isNull(), "role", F.col("role").isNull(), "text", F.col("text").isNull()]
    hashed = turns.select("conv_id", F.coalesce("turn", F.lit(-1)).alias("turn"), *[
        F.xxhash64(F.lit(seed), *content).alias(f"h{seed}") for seed in (1, 2)]).distinct()
    each = hashed.groupBy("conv_id", "turn").agg(*[F.bit_xor(h).alias(h) for h in ("h1", "h2")]) \
        .withColumn("part", F.floor(F.col("turn") / PART_TURNS))
    inside = Window.partitionBy("conv_id", "part").orderBy("turn")
    parts = each.groupBy("conv_id", "part").agg(
        F.max("turn").alias("end"), *[F.bit_xor(h).alias(f"all_{h}") for h in ("h1", "h2")])
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv_id", "part", F.max("end").over(Window.partitionBy("conv_id")).alias("end"), *[
        F.coalesce(F.bit_xor(f"all_{h}").over(earlier), F.lit(0)).alias(f"before_{h}") for h in ("h1", "h2")])
    return each.join(parts, ["conv_id", "part"]).select("conv_id", "turn", *[
        F.bit_xor(h).over(inside).bitwiseXOR(F.col(f"before_{h}")).alias(h) for h in ("h1", "h2")],
        (F.col("turn") == F.col("end")).alias("final"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conv_id of each conversation that no other one continues; of equal ones the smallest."""
    shared_root(turns.sparkSession)
    prefixes = turn_prefixes(turns.where("conv_id IS NOT NULL")).checkpoint()
    whole = prefixes.where("final").groupBy("h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    return whole.join(prefixes.where("NOT final").select("h1", "h2").distinct(), ["h1", "h2"], "left_anti") \
        .select("conv_id")


def render_turn(role: Column | str, text: Column | str) -> Column:
    """One turn in chat markup. Markup inside a text loses its bars, so it can't open or close a turn."""
    def plain(column: Column | str) -> Column:
        return F.regexp_replace(F.coalesce(column, F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")

    return F.concat(F.lit(OPEN), plain(role), F.lit("\n"), plain(text), F.lit(f"{CLOSE}\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Every dialogue once, rendered: conv_id, n_turns, text.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Repeated rows count once; several rows of one turn number stand in order of
    role and text. A null turn number comes first, a null role or text is
    empty, and rows without conv_id belong to no conversation. Long
    conversations are rendered in parts, which are then joined. An empty table
    gives an empty result.
    """
    kept = turns.join(maximal_conversations(turns), "conv_id", "left_semi").select("conv_id", "turn", "role", "text")
    part = F.floor(F.col("turn") / PART_TURNS)
    said = kept.select("conv_id", part.alias("part"), F.struct("turn", "role", "text").alias("said")).groupBy(
        "conv_id", "part").agg(F.sort_array(F.collect_set("said")).alias("said"))
    rendered = said.select("conv_id", F.size("said").alias("n_turns"), F.struct("part", F.array_join(
        F.transform("said", lambda t: render_turn(t["role"], t["text"])), "").alias("text")).alias("rendered"))
    return rendered.groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"), F.array_join(
        F.sort_array(F.collect_list("rendered"))["text"], "").alias("text"))
