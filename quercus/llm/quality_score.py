"""A quality score for documents, learned from labelled ones.

Statistics of each whole text pass through random Fourier features, which approximate a Gaussian
kernel. Every partition sums its share of the normal equations, ridge regression solves them,
and isotonic regression on rows held back from the fit turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quercus.llm.tables import keep, table
from quercus.llm.words import hash_words, portions, runs, text_bytes

#: Byte classes: other, lower case, upper case, digit, blank, newline, point or comma, quote or
#: bracket, other ASCII punctuation, beyond ASCII.
_CLASS = np.zeros(256, np.uint8)
for _number, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t\r\x0b\x0c", b"\n", b".,", b"'\"()[]-:;?!",
                                  b"#$%&*+/<=>@\\^_`{|}~", range(128, 256)), 1):
    _CLASS[list(_bytes)] = _number

STATISTICS = 16
BINS = 1000


def score_documents(docs: DataFrame, labels: DataFrame, features: int = 128, ridge: float = 1e-3, cutoff: float = 0.3) -> DataFrame:
    """Score how likely each document is to be labelled good.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); other
    columns are ignored, and only the text enters a score. Documents fall into five folds by
    ``crc32`` of the id: fold 0 is held out, fold 1 calibrates, the others train. Returns per row
    ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``cutoff`` on).

    Null and empty texts are scored by their (zero) statistics. Null labels are left out and
    repeated ones averaged. Without training labels every score is 0.5. A null ``doc_id`` is
    scored and not held out. An empty table gives an empty result.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    measured = keep(_statistics(docs).withColumn("fold", F.coalesce(fold, F.lit(-1))), "statistics")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    learn = keep(measured.where("fold > 0").join(known, "doc_id").select("fold", "x", "label"), "labelled")
    model = _fit(learn, features, ridge)

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model(np.stack(x.to_list())) if len(x) else [], dtype=float)

    return (measured.select("doc_id", (F.col("fold") == 0).alias("held_out"), score("x").alias("score"))
            .withColumn("predicted", (F.col("score") >= cutoff).cast("int")))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from ``labels``."""
    return score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def _statistics(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            data, starts = text_bytes(batch["text"])
            words, places = hash_words(data, starts)
            cuts = np.searchsorted(places, starts)
            x = [text_statistics(data[a:b], words[c:d]) for a, b, c, d in zip(starts[:-1], starts[1:], cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(x, pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, "doc_id long, x array<double>")


def text_statistics(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Sizes, shares of byte classes, and shares of distinct words and word runs of a text."""
    shares = np.bincount(_CLASS[data], minlength=10) / max(len(data), 1)
    count = np.unique(words, return_counts=True)[1]
    n = max(len(words), 1)
    triples = runs(words, 3)
    return np.array([np.log1p(len(words)), np.log1p(len(data) / n), len(count) / n, count.max(initial=0) / n,
                     len(np.unique(triples)) / max(len(triples), 1), np.log1p(shares[5] * len(data)), *np.sqrt(shares)])


def _fit(learn: DataFrame, features: int, ridge: float):
    """A function from statistics to calibrated scores."""
    columns = [F.col("x")[i] for i in range(STATISTICS)]
    spread = learn.agg(F.count("*"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if not spread[0]:
        return lambda x: np.full(len(x), 0.5)
    mean, deviation = np.array(spread[1 : STATISTICS + 1]), np.maximum(np.array(spread[STATISTICS + 1 :]), 1e-3)
    draw = np.random.default_rng(7)
    turn, shift = draw.normal(size=(STATISTICS, features)) / np.sqrt(STATISTICS), draw.uniform(0, 2 * np.pi, features)

    def expand(x: np.ndarray) -> np.ndarray:
        z = np.clip((x - mean) / deviation, -8, 8)
        return np.column_stack([np.ones(len(z)), z / np.sqrt(STATISTICS), np.sqrt(2 / features) * np.cos(z @ turn + shift)])

    width = 1 + STATISTICS + features
    total = _normal_equations(learn.where("fold > 1"), expand, width)
    weights = np.linalg.solve(total[:, :width] + ridge * max(total[0, 0], 1) * np.eye(width), total[:, width])
    raw = lambda x: np.clip(expand(x) @ weights, -0.5, 1.5)
    edges, levels = _calibration(learn.where("fold = 1"), raw)
    return lambda x: np.interp(raw(x), edges, levels)


def _normal_equations(learn: DataFrame, expand, width: int) -> np.ndarray:
    """Sum over all rows of the features times themselves and the label.

    Each partition gives one matrix; 16 tasks add these up, so the number that reaches the
    driver does not grow with the input.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width + 1))
        for rows in batches:
            if len(rows):
                x = expand(np.stack(rows["x"].to_list()))
                total += x.T @ np.column_stack([x, rows["label"]])
        yield pd.DataFrame({"total": [total.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width * (width + 1))
        for rows in batches:
            for part in rows["total"]:
                total += np.frombuffer(part)
        yield pd.DataFrame({"total": [total.tobytes()]})

    parts = learn.select("x", "label").mapInPandas(partial, "total binary").repartition(16).mapInPandas(add, "total binary").collect()
    return sum(np.frombuffer(p["total"]) for p in parts).reshape(width, width + 1)


def _calibration(held: DataFrame, raw) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of the label on the raw score, over narrow bins of the score."""
    @F.pandas_udf("int")
    def bin_of(x: pd.Series) -> pd.Series:
        return pd.Series(((raw(np.stack(x.to_list())) + 0.5) / 2 * BINS).astype(int) if len(x) else [], dtype="int32")

    bins = held.select(bin_of("x").alias("bin"), "label").groupBy("bin").agg(F.count("*"), F.sum("label")).orderBy("bin").collect()
    if not bins:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    at, n, good = map(np.array, zip(*bins))
    return (at + 0.5) / BINS * 2 - 0.5, isotonic(good / n, n)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to the values, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([float(value), float(weight), 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (v, w, k), last = pools.pop(), pools[-1]
            last[:] = [(last[0] * last[1] + v * w) / (last[1] + w), last[1] + w, last[2] + k]
    return np.concatenate([np.full(int(k), v) for v, _, k in pools])
