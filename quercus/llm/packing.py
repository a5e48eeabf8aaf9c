"""Documents cut and packed into fixed token windows with little padding.

Overlong documents are first cut into full windows; what remains of each document is packed by
best-fit-decreasing, where a segment tree over remaining capacities finds the tightest open
window. Only the spans of the pieces are shuffled, never their ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quercus.llm.tables import keep, table
from quercus.llm.tokens import TextEncoder, default_ranks
from quercus.llm.windows import cut, pack_lengths
from quercus.llm.words import portions

#: Pieces that one task packs on average; each task leaves at most a few windows part empty.
TASK_PIECES = 10_000


def pack_documents(docs: DataFrame, window: int = 1024, end_id: int = 0, ranks_path: str | None = None) -> DataFrame:
    """Place every token id of every document in a window.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document is its ids
    followed by ``end_id``, so a null or empty text is the end id alone. Returns one row per
    piece: ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32`` (of the piece's ids as little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` (the window) and ``offset`` in it. Pieces fill a window from 0 without gaps.
    Repeated rows and rows with a null ``doc_id`` are packed like any other. An empty table
    gives an empty result.

    ``docs`` may say in ``stretch`` (a number from 0 to 2^36 - 1) to which part of an ordered stream a document belongs.
    Then a window holds documents of one stretch only, and ``sequence_id`` follows the order of stretches.
    A stretch is packed by one task, so it should have some thousands of documents. Where ``stretch`` is absent or
    null, documents are spread at random.
    """
    pieces = keep(_pieces(docs, window, end_id, ranks_path or default_ranks()), "pieces")
    tasks = 1 + pieces.count() // TASK_PIECES
    spread = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(tasks))

    def place(task: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        number, pieces["offset"] = pack_lengths(pieces["length"].to_numpy(), window)
        pieces["sequence_id"] = number + (task[0] << 27)
        return pieces.drop(columns="task")

    # pandas would turn ids beside a null into floats, so they pass as text
    return (pieces.withColumn("task", F.coalesce("stretch", spread)).drop("stretch").withColumn("doc_id", F.col("doc_id").cast("string"))
            .groupBy("task").applyInPandas(place, "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, offset long, sequence_id long")
            .select(F.col("doc_id").cast("long"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table in windows of 1024 tokens."""
    return pack_documents(table(spark, folder, "documents"))


def _pieces(docs: DataFrame, window: int, end_id: int, ranks_path: str) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(ranks_path)
        for batch in portions(batches):
            found = []
            for doc_id, text, stretch in zip(batch["doc_id"].to_pylist(), batch["text"], batch["stretch"].to_pylist()):
                ids = encoder.encode(text.as_py(), end_id)
                found += [(doc_id, at, n, zlib.crc32(ids[at : at + n].data), len(ids), stretch) for at, n in cut(len(ids), window)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "stretch"])

    stretch = F.col("stretch") if "stretch" in docs.columns else F.lit(None)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), stretch.cast("long").alias("stretch")).mapInArrow(
        encode, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, stretch long")
