"""Hard negatives for contrastive training: near rows of another label, a little below each positive.

Every vector is stored with the mean and the deviation of its segments. For two vectors the means'
product, plus or minus the product of the deviations, bounds each segment's part of their inner product.
Blocks of anchors meet blocks of rows: bounds over few long segments rule out most rows, bounds over
more and shorter segments rule out more of the rest, and only what is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quercus.llm.tables import keep, table

#: Segments of a vector, from the coarsest level to the finest.
LEVELS = (4, 16)

#: Components of all vectors on one side of a tile together, and anchors that are compared at a time.
TILE_VALUES, STRIP = 1 << 20, 256


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        least: int = 80, most: int = 100) -> DataFrame:
    """For each anchor and positive, the best rows of other labels in a band below the positive's score.

    ``vectors`` has ``vec_id`` (long), ``label`` and ``embedding`` of whole numbers; ``anchors`` the ``vec_id`` of
    the rows to mine for. Scores are inner products; higher ones come first, ties by the smaller
    ``vec_id``. An anchor's positives are its first rows of the same label, itself left out. A negative scores between
    ``least`` and ``most`` percent of the positive, both included. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without ``vec_id``, ``label`` or ``embedding``, or with a null or non-finite component, take no part.
    Of rows that repeat a ``vec_id`` the one with the smallest label, then embedding, counts. Vectors of
    different lengths are never compared. Without anchors, positives or negatives the result is empty.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
            .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"))
    stored = keep(rows.select("vec_id", F.xxhash64("label").alias("label"), F.size("embedding").alias("size"), "embedding")
                  .mapInPandas(_summarise, "vec_id long, label long, size int, vector binary, summary binary"), "segments")
    asked = keep(stored.join(anchors.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi"), "anchors")
    row_blocks, anchor_blocks = (1 + (t.agg(F.sum("size")).first()[0] or 0) // TILE_VALUES for t in (stored, asked))

    def tiles(left: DataFrame) -> tuple:
        """Each anchor once for every block of rows, and each row once for every block of anchors."""
        sides = []
        for side, own, other in ((left, "anchor_block", "row_block"), (stored, "row_block", "anchor_block")):
            blocks = {"anchor_block": anchor_blocks, "row_block": row_blocks}
            sides.append(side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])))
                         .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[other] - 1).cast("long"))))
                         .groupBy("size", "anchor_block", "row_block"))
        return sides[0].cogroup(sides[1])

    def first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    def near(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return _table(nearest(a, b, positives), "anchor_id long, vec_id long, score double")

    def band(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return _table(in_band(a, b, negatives, least, most), "anchor_id long, positive_score double, vec_id long, score double")

    same = keep(first(tiles(asked).applyInPandas(near, "anchor_id long, vec_id long, score double"), ["anchor_id"], positives), "positives")
    targets = same.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("targets"))
    other = first(tiles(asked.join(targets, "vec_id")).applyInPandas(band, "anchor_id long, positive_score double, vec_id long, score double"),
                  ["anchor_id", "positive_score"], negatives)
    pairs = same.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return pairs.join(other, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"),
        F.col("positive_score").cast("long"), F.col("score").cast("long").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth row of the whole ``embeddings`` table.

    Components are scaled by 256 and rounded down, so that scores are whole numbers. Every seventh row takes the next of
    the ten labels, which sets wrong labels among the near rows.
    """
    rows = table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * 256)
    whole = F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x))
    return mine_hard_negatives(rows.select("vec_id", label.alias("label"), whole.alias("embedding")), rows.where("vec_id % 100 = 0"))


def segment_summaries(x: np.ndarray) -> np.ndarray:
    """Per vector and level: the segments' means, scaled by the root of their lengths, then their deviations."""
    levels = []
    for count in _segments(x.shape[1]):
        parts = np.array_split(x, count, axis=1)
        sums = [p.sum(axis=1) / max(1, p.shape[1]) ** 0.5 for p in parts]
        spread = [np.linalg.norm(p - p.mean(axis=1, keepdims=True), axis=1) if p.shape[1] else np.zeros(len(x)) for p in parts]
        levels += [*sums, *spread]
    return np.column_stack(levels)


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for _, same in rows.groupby("size"):
            x = np.stack(same.pop("embedding").to_list())
            yield same.assign(vector=[v.tobytes() for v in x], summary=[s.tobytes() for s in segment_summaries(x)])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def _strips(anchors: pd.DataFrame, rows: pd.DataFrame, same_label: bool) -> Iterator[tuple]:
    """Anchors of one label a strip at a time, with the rows of that label or of all others."""
    rows = rows.sort_values("vec_id", ignore_index=True)
    for label, group in anchors.groupby("label"):
        others = rows[(rows["label"] == label) == same_label]
        if len(others):
            ids, x, summary = others["vec_id"].to_numpy(), _matrix(others["vector"]), _matrix(others["summary"])
            for at in range(0, len(group), STRIP):
                yield group.iloc[at : at + STRIP], ids, x, summary


def _segments(dims: int) -> list[int]:
    """The number of segments at each level."""
    return [min(count, max(1, dims)) for count in LEVELS]


def _bounds(a: np.ndarray, b: np.ndarray, dims: int) -> Iterator[Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]]:
    """For each level, from coarse to fine, a function that gives the lowest and highest possible scores of some rows."""
    at = 0
    for count in _segments(dims):
        means, spreads = slice(at, at + count), slice(at + count, at + 2 * count)

        def bound(rows: np.ndarray, means: slice = means, spreads: slice = spreads) -> tuple[np.ndarray, np.ndarray]:
            middle, reach = a[:, means] @ b[rows, means].T, a[:, spreads] @ b[rows, spreads].T
            slack = 1e-9 * (np.abs(middle) + reach) + 1e-6
            return middle - reach - slack, middle + reach + slack

        yield bound
        at += 2 * count


def nearest(anchors: pd.DataFrame, rows: pd.DataFrame, count: int) -> tuple:
    """Each anchor's ``count`` best rows of its own label, as columns: anchor, row, score."""
    found = []
    for group, ids, x, summary in _strips(anchors, rows, True):
        a, own = _matrix(group["vector"]), group["vec_id"].to_numpy()
        left = np.arange(len(ids))
        for bound in _bounds(_matrix(group["summary"]), summary, x.shape[1]):
            low, high = bound(left)
            low[own[:, None] == ids[left]] = -np.inf
            if len(left) > count:
                left = left[(high >= -np.partition(-low, count - 1, axis=1)[:, count - 1 : count]).any(axis=0)]
        scores = a @ x[left].T
        scores[own[:, None] == ids[left]] = -np.inf
        i, j = _best(scores, count)
        found.append((own[i], ids[left[j]], scores[i, j]))
    return _joined(found, 3)


def in_band(anchors: pd.DataFrame, rows: pd.DataFrame, count: int, least: int, most: int) -> tuple:
    """For each anchor and target score, the ``count`` best rows of other labels in the band below the target.

    Returns columns: anchor, target, row, score.
    """
    found = []
    for group, ids, x, summary in _strips(anchors, rows, False):
        a, own = _matrix(group["vector"]), group["vec_id"].to_numpy()
        targets = [np.sort(np.asarray(t, float))[::-1] for t in group["targets"]]
        targets = np.array([np.r_[t, np.full(max(map(len, targets)) - len(t), np.nan)] for t in targets])
        floor, ceiling = (np.where(targets >= 0, targets * share / 100, np.nan) for share in (least, most))
        left = np.arange(len(ids))
        for bound in _bounds(_matrix(group["summary"]), summary, x.shape[1]):
            low, high = bound(left)
            left = left[((high >= np.nanmin(floor, axis=1, initial=np.inf)[:, None]) & (low <= np.nanmax(ceiling, axis=1, initial=-np.inf)[:, None])).any(axis=0)]
        scores = a @ x[left].T
        for target in targets.T:
            inside = (100 * scores >= least * target[:, None]) & (100 * scores <= most * target[:, None])
            i, j = _best(np.where(inside, scores, -np.inf), count)
            found.append((own[i], target[i], ids[left[j]], scores[i, j]))
    return _joined(found, 4)


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` greatest finite scores of each row; ties go to the earlier column."""
    if scores.shape[1] > count:
        least = -np.partition(-scores, count - 1, axis=1)[:, count - 1 : count]
    else:
        least = np.full((len(scores), 1), -np.inf)
    i, j = np.nonzero((scores >= least) & (scores > -np.inf))
    order = np.lexsort((j, -scores[i, j], i))
    i, j = i[order], j[order]
    first = np.arange(len(i)) - np.searchsorted(i, i) < count
    return i[first], j[first]


def _joined(found: list[tuple], columns: int) -> tuple:
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0),) * columns


def _table(columns: tuple, schema: str) -> pd.DataFrame:
    kinds = {"long": np.int64, "double": np.float64}
    return pd.DataFrame({name: c.astype(kinds[kind]) for (name, kind), c in zip(map(str.split, schema.split(", ")), columns)})
