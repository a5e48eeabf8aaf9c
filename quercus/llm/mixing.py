"""Interleave sources at target weights by proportionate-fair scheduling.

Time runs in slots of one block each. The k-th block of a source with share ``w`` of the slots is
released at slot ``floor((k - 1) / w)`` and due by slot ``ceil(k / w)``; in every slot the released
block that is due first goes. Then no source is ever a whole block ahead of or behind its
share. With whole-number shares of a period the schedule repeats, so one period is worked out
once and every block finds its slot by arithmetic and a join. Sources too small for a block of their own
in each period share the blocks of one common source, among which they are scheduled alike.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quercus.llm.tables import keep, table

#: Documents whose order within their source is settled in one task, on average.
TASK_DOCUMENTS = 50_000

#: Blocks that a source needs in a period to be scheduled there by itself, and the longest period.
OWN_BLOCKS, LONGEST = 10, 1_000_000

#: The common source of all that are scheduled one level further down.
REST = -1


def fair_period(units: dict[int, int]) -> list[tuple[int, int]]:
    """The source and its block number (from 0) for each slot of one period.

    ``units`` gives each source's blocks in a period, at least 1; the period is their sum.
    """
    period = sum(units.values())
    waiting = [(0, -(-period // n), name, 0) for name, n in units.items()]
    heapq.heapify(waiting)
    ready, slots = [], []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, due, name, k = heapq.heappop(waiting)
            heapq.heappush(ready, (due, name, k))
        _, name, k = heapq.heappop(ready)
        slots.append((name, k))
        if k + 1 < units[name]:
            heapq.heappush(waiting, ((k + 1) * period // units[name], -(-(k + 2) * period // units[name]), name, k + 1))
    return slots


def fair_levels(amounts: dict[int, float], slots: int) -> list[dict[int, int]]:
    """The blocks of each source in a period of its level, from the outermost level.

    A period has about ``slots`` blocks, or as many as the smallest share in it needs. On all levels but the
    last, ``REST`` stands for the sources that come further down.
    """
    levels = []
    while amounts:
        total = sum(amounts.values())
        rest = {s: a for s, a in amounts.items() if slots * a < OWN_BLOCKS * total}
        if len(rest) in (1, len(amounts)):
            rest = {}
        own = {s: a for s, a in amounts.items() if s not in rest} | ({REST: sum(rest.values())} if rest else {})
        length = min(LONGEST, max(slots, round(OWN_BLOCKS * total / min(own.values()))))
        levels.append({s: max(1, round(length * a / total)) for s, a in own.items()})
        amounts = rest
    return levels


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block: int = 16, slots: int = 1000,
                smoothing: float = 0.7, epochs: float = 16) -> DataFrame:
    """Order documents so that every stretch of the stream holds each source at its weight.

    ``docs`` has ``doc_id`` and ``source``; other columns are ignored. ``weights`` gives each
    source's share (any positive scale); without it shares follow the source sizes to the power
    ``smoothing``, which lifts small sources. Shares are kept to about one block in ``slots``, and those of small
    sources to a tenth of themselves, down to a millionth of the stream.

    The stream runs until every document has appeared, so no document is lost; sources that are
    short for their weight start over, as further epochs. A source that would come more than ``epochs``
    times gets a smaller share, which bounds the stream to that many times the documents. Within an epoch the
    order is a fixed shuffle. Returns ``doc_id``, ``source``, ``epoch`` (from 0), ``slot`` (the block's place in the
    stream) and ``position`` (the document's place, gapless from 0). A null source counts as the
    source with an empty name. Repeated rows and null ids are mixed like any other. An empty
    table gives an empty result. A source without a weight raises an error.
    """
    named = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    sizes = {r["source"]: r["count"] for r in named.groupBy("source").count().collect()}
    spark = docs.sparkSession
    if not sizes:
        return spark.createDataFrame([], "doc_id long, source string, epoch long, slot long, position long")
    if missing := sorted(set(sizes) - set(weights or sizes)):
        raise ValueError(f"no target weight for the sources {missing}")
    names = sorted(sizes)
    shares = [weights[s] if weights else sizes[s] ** smoothing for s in names]
    longest = max(sizes[s] / share for s, share in zip(names, shares))
    levels = fair_levels({k: min(share * longest, epochs * sizes[s]) for k, (s, share) in enumerate(zip(names, shares))}, slots)

    places = []
    for units in levels:
        places.append({name: [] for name in units})
        for slot, (name, _) in enumerate(fair_period(units)):
            places[-1][name].append(slot)
    lengths = [sum(units.values()) for units in levels]
    level_of = {name: level for level, units in enumerate(levels) for name in units if name != REST}

    def chain(name: int) -> list[tuple[int, list[int]]]:
        """Period and places of a source at its own level and of the common source at those above."""
        return [(lengths[level], places[level][name if level == level_of[name] else REST]) for level in range(level_of[name], -1, -1)]

    def slot_of(name: int, number: int) -> int:
        for length, at in chain(name):
            number = number // len(at) * length + at[number % len(at)]
        return number

    def blocks_before(name: int, slot: int) -> int:
        for length, at in reversed(chain(name)):
            slot = slot // length * len(at) + bisect_left(at, slot % length)
        return slot

    end = 1 + max(slot_of(k, (sizes[s] - 1) // block) for k, s in enumerate(names))
    plan = spark.createDataFrame([(s, k, sizes[s], level_of[k], levels[level_of[k]][k], block * blocks_before(k, end)) for k, s in enumerate(names)],
                                 "source string, name int, size long, level int, units long, taken long")
    ranked = _ranked(named, sum(sizes.values())).join(F.broadcast(plan), "source")
    copies = ranked.withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("(taken - 1 - rank) div size"))))
    copies = copies.withColumn("at", F.col("epoch") * F.col("size") + F.col("rank")).withColumn("slot", F.expr(f"at div {block}"))
    for level in reversed(range(len(levels))):
        here = spark.createDataFrame([(name, k, slot) for name, at in places[level].items() for k, slot in enumerate(at)], "own int, turn long, place long")
        own = F.when(F.col("level") == level, F.col("name")).when(F.col("level") > level, F.lit(REST))
        units = F.when(F.col("level") == level, F.col("units")).otherwise(F.lit(levels[level].get(REST, 1)))
        copies = (copies.withColumns({"own": own, "n": units}).withColumn("turn", F.col("slot") % F.col("n"))
                  .join(F.broadcast(here), ["own", "turn"], "left")
                  .withColumn("slot", F.coalesce(F.expr(f"slot div n * {lengths[level]} + place"), F.col("slot"))).drop("own", "turn", "n", "place"))
    return copies.select("doc_id", "source", "epoch", "slot", (F.col("slot") * block + F.col("at") % block).alias("position"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stream of the whole ``documents`` table, sources weighted by size to the power 0.7."""
    return mix_sources(table(spark, folder, "documents"))


def _ranked(docs: DataFrame, count: int) -> DataFrame:
    """Each document's place, from 0, in a fixed shuffle of its source.

    The hash range is cut into bins of bounded size; counts of earlier bins give each bin's first
    place, so no source is ever sorted as a whole.
    """
    bins = 1 + count // TASK_DOCUMENTS
    binned = keep(docs.withColumn("mixed", F.xxhash64("doc_id")).withColumn("bin", F.pmod("mixed", F.lit(bins))), "bins")
    sizes = binned.groupBy("source", "bin").count()
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("source", "bin", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "bin").orderBy("mixed", "doc_id")
    return (binned.withColumn("place", F.row_number().over(within) - 1).join(starts, ["source", "bin"])
            .select("doc_id", "source", (F.col("start") + F.col("place")).alias("rank")))
