"""Groups of embeddings whose cosine reaches a threshold, over all pairs of rows.

Vectors are scaled to length one and turned so that their leading dimensions carry the most
variance. Pairs are compared in tiles: the leading dimensions are accumulated first, the norms of
what remains bound the rest of the product, and only pairs that can still reach the threshold
are compared in full, by their components as given. Tiles return link counts and group labels, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quercus.llm.tables import connected_components, keep, table

#: Vectors on each side of a tile, and how many of them are worked through at a time.
TILE, STRIP = 8192, 512

#: Vectors from which the turned axes are fitted. Any axes give the same links, good ones sooner.
AXES_SAMPLE = 20_000


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link all pairs of vectors with a cosine of at least ``least``, in double precision.

    ``vectors`` has ``vec_id`` (long) and ``embedding``; other columns are ignored. Returns one row
    per vector: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    id reachable by links) and ``kept`` (whether that is the vector itself).

    Vectors that are null, empty or zero, or hold null or non-finite components, link with
    nothing, nor do vectors of different lengths link. Rows that repeat a ``vec_id`` are compared as
    vectors of their own but give one row, with the links of all. Rows without an id link with
    nothing and give one kept row. An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    sound = (F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usable = keep(rows.where(F.coalesce(sound, F.lit(False))), "vectors")
    found = keep(_compare(usable, least), "vector_links")
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (rows.select("vec_id").distinct().join(links, "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the whole ``embeddings`` table at a cosine of 0.9."""
    return near_vectors(table(spark, folder, "embeddings"))


def _axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, orthogonal axes by falling variance."""
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(AXES_SAMPLE).select("embedding").toPandas()["embedding"]
    axes = {}
    for size, group in sample.groupby(sample.map(len)):
        x = _units(np.stack(group.to_list()))
        axes[size] = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    return axes


def _units(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(vectors: DataFrame, least: float) -> DataFrame:
    """Each linked vector's links in each tile, and one vector that stands for its group there."""
    axes = _axes(vectors)
    blocks = 1 + vectors.count() // TILE
    placed = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    tiles = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumn("tile", F.least("block", "other") * blocks + F.greatest("block", "other")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = divmod(int(rows["tile"].iloc[0]), blocks)
        parts = [tile_links(g, axes.get(size), least, low, high) for size, g in rows.groupby(rows["embedding"].map(len))]
        return pd.concat(parts)

    return tiles.select("tile", "block", "vec_id", "embedding").groupBy("tile").applyInPandas(compare, "vec_id long, n_links long, root long")


def tile_links(rows: pd.DataFrame, axes: np.ndarray | None, least: float, low: int, high: int) -> pd.DataFrame:
    """Compare the blocks ``low`` and ``high`` of a tile, or one block with itself if they are the same.

    Either block may have no rows.
    """
    rows = rows.sort_values(["block", "vec_id"], ignore_index=True)
    given = np.stack(rows["embedding"].to_list())
    given = np.ldexp(given, -np.frexp(np.abs(given).max(axis=1, keepdims=True))[1])
    norms = np.linalg.norm(given, axis=1)
    x = _units(given)
    x = x if axes is None else x @ axes
    split = int((rows["block"] == low).sum())
    own = low == high
    lead = max(1, x.shape[1] // 4)
    bound = np.column_stack([x[:, :lead], np.linalg.norm(x[:, lead:], axis=1)])
    label, counts = np.arange(len(x)), np.zeros(len(x), np.int64)
    for at in range(0, split, STRIP):
        end = min(at + STRIP, split)
        start = at if own else split
        i, j = np.nonzero(bound[at:end] @ bound[start:].T >= least - 1e-9)
        i, j = i + at, j + start
        if own:
            i, j = i[i < j], j[i < j]
        for cut in range(0, len(i), 1 << 18):
            a, b = i[cut : cut + (1 << 18)], j[cut : cut + (1 << 18)]
            linked = np.einsum("ij,ij->i", given[a], given[b]) / (norms[a] * norms[b]) >= least
            a, b = a[linked], b[linked]
            counts += np.bincount(a, minlength=len(x)) + np.bincount(b, minlength=len(x))
            join_labels(label, a, b)
    linked = counts > 0
    return pd.DataFrame({"vec_id": rows["vec_id"][linked], "n_links": counts[linked], "root": rows["vec_id"].to_numpy()[label[linked]]})


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of every link, and all that carry their labels, one label."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low < high
        if not apart.any():
            return
        np.minimum.at(label, high[apart], low[apart])
        while (label != label[label]).any():
            label[:] = label[label]
