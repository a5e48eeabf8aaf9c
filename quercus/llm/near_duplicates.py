"""Groups of documents whose word shingles overlap by at least a given share.

Method: many universal hash minima per document, cut into bands; documents that agree in a band
share a bucket. Each document is first checked against the bucket minimum with which its
signature agrees most often, which joins most copies at one comparison each. Buckets that still
hold several groups are then compared group against group on the full shingle sets, inside
tasks of bounded size that return only the links that join groups. Groups are connected
components by alternating large-star and small-star.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quercus.llm.shingles import MinHash, shingle_sets
from quercus.llm.tables import connected_components, keep, table
from quercus.llm.words import portions

#: Shingles that one comparison task holds at a time, besides a single longer document.
TASK_SHINGLES = 1_000_000


def near_duplicates(docs: DataFrame, percent: int = 75, width: int = 5, bands: int = 40, rows: int = 6) -> DataFrame:
    """Group documents with ``100 * |A & B| >= percent * |A | B|`` over their shingle sets.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable by links) and
    ``kept`` (whether that is the document itself).

    With the default 40 bands of 6 rows, a pair at exactly 0.75 shares a bucket with probability
    0.9996, and closer pairs with more; every link is confirmed on the full sets. Null, empty and
    blank texts have no shingles and stand alone. Rows that repeat a ``doc_id`` count as one
    document holding all their texts' links. A row without id stands alone, with a null
    ``component_id``, and is kept. An empty table gives an empty result.
    """
    sketches = keep(_sketch(docs, width, bands, rows), "sketches")
    known = sketches.where("doc_id is not null and n_shingles > 0")
    classes = keep(known.groupBy("content").agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = known.join(classes, "content").where("doc_id = first_id")
    members = firsts.select(F.explode("keys").alias("bucket"), "doc_id", "n_shingles")
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last")
    near = keep(members.join(shared.drop("last"), "bucket"), "buckets")

    wanted = keep(near.select("doc_id").distinct(), "candidates")
    sets = keep(_sets(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), width), "sets")
    copies = keep(known.select("doc_id", "content").join(classes, "content")
                  .groupBy("doc_id").agg(F.min("first_id").alias("node"), F.collect_set("first_id").alias("nodes")), "copies")
    repeated = copies.where(F.size("nodes") > 1).select(F.col("node").alias("a"), F.explode("nodes").alias("b"))
    groups = keep(connected_components(_confirm_pivots(near, sets, percent).unionByName(repeated)), "groups")
    merged = connected_components(_confirm_buckets(near, sets, groups, percent))

    first = (copies.join(groups, "node", "left").select("doc_id", F.coalesce("component", "node").alias("node"))
             .join(merged, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles").join(first, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(table(spark, folder, "documents"))


def _sketch(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """Per document: set size, a 128-bit fingerprint of the set, and a key for each band."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(bands, rows)
        for batch in portions(batches):
            sizes, prints, keys = [], [], []
            for s in shingle_sets(batch["text"], width):
                sizes.append(len(s))
                prints.append(xxhash.xxh3_128_digest(s.data))
                keys.append(minhash.band_keys(s) if len(s) else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "content", "keys"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, content binary, keys array<long>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """The full shingle set of each document."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = [s.view(np.int64) for s in shingle_sets(batch["text"], width)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.mapInArrow(collect, "doc_id long, shingles array<long>")


def _confirm_pivots(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents and the bucket minimum that their signatures agree with most."""
    best = (near.where("doc_id != pivot").groupBy("doc_id", "pivot").count()
            .groupBy("doc_id").agg(F.max_by("pivot", F.struct("count", -F.col("pivot"))).alias("pivot")))
    pairs = (best.join(sets, "doc_id")
             .join(sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("other")), "pivot"))
    common = F.size(F.array_intersect("shingles", "other"))
    return (pairs.where(100 * common >= percent * (F.size("shingles") + F.size("other") - common))
            .select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")))


def _confirm_buckets(near: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links that join the groups which still meet in a bucket.

    A bucket beyond ``TASK_SHINGLES`` is cut into parts, and each pair of parts is compared in
    a task of its own, so no pair is left out and no task holds a whole large bucket.
    """
    placed = (near.select("bucket", F.col("doc_id").alias("node"), "n_shingles").join(groups, "node", "left")
              .select("bucket", "node", "n_shingles", F.coalesce("component", "node").alias("component")))
    mixed = (placed.groupBy("bucket")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum("n_shingles").alias("volume"))
             .where("low < high").select("bucket", F.ceil(F.col("volume") / TASK_SHINGLES).cast("int").alias("parts")))
    part = F.pmod(F.hash("node"), F.col("parts"))
    tiles = (placed.join(mixed, "bucket").select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .select("bucket", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "node", "component", "n_shingles"))
    tiles = keep(tiles, "tiles")
    tasks = 1 + (tiles.agg(F.sum("n_shingles")).first()[0] or 0) // TASK_SHINGLES
    rows = (tiles.drop("n_shingles").join(sets.withColumnRenamed("doc_id", "node"), "node")
            .withColumn("task", F.pmod(F.xxhash64("bucket", "p", "q"), F.lit(tasks))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [link for _, tile in rows.groupby(["bucket", "p", "q"], sort=False)
                 for link in joining_links(tile["component"].to_numpy(), list(tile["shingles"]), percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return rows.groupBy("task").applyInPandas(compare, "a long, b long")


def joining_links(groups: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets of different groups, as many as it takes to join what belongs together.

    Every set outside the most frequent group is compared with all sets of other groups.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    names, label = np.unique(groups, return_inverse=True)
    mark = np.zeros(len(values), np.int32)
    for p in np.flatnonzero(label != np.bincount(label).argmax()):
        if (label == label[p]).all():
            return
        own = codes[starts[p] : starts[p] + sizes[p]]
        mark[own] = 1
        common = np.add.reduceat(mark[codes], starts)
        mark[own] = 0
        linked = (label != label[p]) & (100 * common >= percent * (sizes + sizes[p] - common))
        for old, at in zip(*np.unique(label[linked], return_index=True)):
            yield int(groups[p]), int(groups[np.flatnonzero(linked)[at]])
            label[label == old] = label[p]
