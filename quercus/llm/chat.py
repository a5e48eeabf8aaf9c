"""Logged conversations, reduced to maximal ones and rendered for training.

Chat services log a conversation anew after every turn, so most logged conversations are
prefixes of longer ones. A rolling hash identifies every prefix of every conversation; an
anti-join removes conversations whose whole is a prefix of a longer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quercus.llm.tables import keep, table

#: Turn numbers hashed and ordered together.
SPAN = 1024

_PREFIX = ["length", "hash_a", "hash_b"]


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns of conversations that no longer conversation starts with.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are in
    order of ``turn``, then ``role`` and ``text``; repeated rows count once. Of equal conversations
    the one with the smallest ``conv_id`` stays. A null role is ``unknown`` and a null text is empty.
    Rows without ``conv_id`` are left out; a null ``turn`` comes first. Returns ``conv_id``,
    ``position`` (from 1), ``role`` and ``text``. An empty table gives an empty result.
    """
    rows = (turns.where("conv_id is not null")
            .select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
                    F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .distinct().withColumn("span", F.expr(f"floor(turn / {SPAN})")))
    sizes = rows.groupBy("conv_id", "span").count()
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("conv_id", "span", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("conv_id", "span").orderBy("turn", "role", "text")
    placed = keep(rows.withColumn("place", F.row_number().over(within)).join(starts, ["conv_id", "span"])
                  .select("conv_id", "span", (F.col("start") + F.col("place")).alias("position"), "role", "text"), "turns")

    prefixes = keep(_prefixes(placed), "prefixes")
    lengths = prefixes.groupBy("conv_id").agg(F.max("length").alias("total"))
    prefixes = prefixes.join(lengths, "conv_id")
    whole = prefixes.where("length = total")
    longest = whole.join(prefixes.where("length < total").select(_PREFIX).distinct(), _PREFIX, "left_anti")
    kept = longest.groupBy(_PREFIX).agg(F.min("conv_id").alias("conv_id")).select("conv_id")
    return placed.drop("span").join(kept, "conv_id", "left_semi")


def render(turns: DataFrame, part_turns: int | None = None) -> DataFrame:
    """Chat markup of each whole conversation, or of parts of at most ``part_turns`` turns.

    Returns ``conv_id``, ``part`` (from 0), ``n_turns`` and ``text``. Markup inside a turn is broken up
    by a space, so a turn can never end itself or start another.
    """
    part = F.expr(f"(position - 1) div {part_turns}") if part_turns else F.lit(0).cast("long")
    safe = lambda c: F.replace(F.col(c), F.lit("<|im_"), F.lit("<| im_"))
    turn = F.concat(F.lit("<|im_start|>"), safe("role"), F.lit("\n"), safe("text"), F.lit("<|im_end|>\n"))
    return (turns.select("conv_id", part.alias("part"), F.struct("position", turn.alias("markup")).alias("turn"))
            .groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", "part", F.size("turns").alias("n_turns"), F.array_join("turns.markup", "").alias("text")))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation of the whole ``conversations`` table, rendered."""
    return render(maximal_conversations(table(spark, folder, "conversations")))


def _prefixes(placed: DataFrame) -> DataFrame:
    """A 128-bit hash of every prefix: turns hashed with their position and combined by xor.

    Hashes of whole spans are combined first, so a very long conversation is never one task.
    """
    hashed = placed.select("conv_id", "span", "position", F.xxhash64("position", "role", "text").alias("a"),
                           F.xxhash64("text", "role", "position").alias("b"))
    spans = hashed.groupBy("conv_id", "span").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.select("conv_id", "span", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in "ab"))
    rolling = Window.partitionBy("conv_id", "span").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return (hashed.withColumns({c: F.bit_xor(c).over(rolling) for c in "ab"}).join(before, ["conv_id", "span"])
            .select("conv_id", F.col("position").alias("length"), F.col("a").bitwiseXOR(F.col("before_a")).alias("hash_a"),
                    F.col("b").bitwiseXOR(F.col("before_b")).alias("hash_b")))
