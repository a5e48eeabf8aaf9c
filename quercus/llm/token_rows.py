"""Packed token-id rows for training, as binary columns.

Documents are encoded, cut into pieces of at most one row, packed by best-fit-decreasing and
written as rows of ids with cumulative segment lengths and position ids that restart at every
segment. Joining the ``token_ids`` of many rows gives a matrix of ``row_tokens`` columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quercus.llm.tables import table
from quercus.llm.tokens import TextEncoder, default_ranks
from quercus.llm.windows import cut, pack_lengths
from quercus.llm.words import portions

#: Characters of text whose pieces meet in one packing task.
TASK_CHARS = 16_000_000

ROWS = ("sequence_id long, n_tokens int, token_ids binary, position_ids binary, cu_seqlens array<int>, "
        "doc_ids array<long>, starts array<long>")


def token_rows(docs: DataFrame, row_tokens: int = 2048, end_id: int = 50256, ranks_path: str | None = None) -> DataFrame:
    """Pack all documents into rows of ``row_tokens`` ids (at most 65536), without losing one.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each document is followed by
    ``end_id``, so a null or empty text is that id alone. Returns per row: ``sequence_id``,
    ``n_tokens`` before padding, ``token_ids`` and ``position_ids`` (little-endian unsigned
    16-bit, padded with ``end_id`` and 0), ``cu_seqlens`` (0 and the end of each segment), and the
    ``doc_ids`` and ``starts`` of the segments, from which every document can be put together
    again. Repeated rows and null ids are packed like any other; an empty table gives no rows.
    """
    chars = docs.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    tasks = 1 + chars // TASK_CHARS
    path = ranks_path or default_ranks()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(path)
        for batch in portions(batches):
            found = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py(), end_id).astype("<u2")
                found += [(doc_id, at, ids[at : at + n].tobytes()) for at, n in cut(len(ids), row_tokens)]
            columns = zip(("doc_id", "start", "ids"), zip(*found), (pa.int64(), pa.int64(), pa.binary()))
            yield pa.RecordBatch.from_pydict({name: pa.array(values, kind) for name, values, kind in columns})

    def assemble(task: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "start", "ids"], ignore_index=True)
        sizes = pieces["ids"].str.len().to_numpy() // 2
        row, offset = pack_lengths(sizes, row_tokens)
        order = np.lexsort((offset, row))
        ids, starts = pieces["ids"].to_list(), pieces["start"].to_list()
        docs = [None if x is None else int(x) for x in pieces["doc_id"].to_list()]
        return pd.DataFrame([_row(int(row[at[0]]) * tasks + task[0], [ids[i] for i in at], sizes[at], [docs[i] for i in at], [starts[i] for i in at],
                                  row_tokens, end_id)
                             for at in np.split(order, np.flatnonzero(np.diff(row[order])) + 1)])

    pieces = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
              .mapInArrow(encode, "doc_id long, start long, ids binary"))
    # pandas would turn ids beside a null into floats, so they pass as text
    return (pieces.withColumn("task", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(tasks))).withColumn("doc_id", F.col("doc_id").cast("string"))
            .groupBy("task").applyInPandas(assemble, ROWS))


def document_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table as packed rows of 2048 token ids."""
    return token_rows(table(spark, folder, "documents"))


def _row(number: int, pieces: list[bytes], sizes: np.ndarray, docs: list, starts: list[int], row_tokens: int, end_id: int) -> dict:
    ends = np.cumsum(sizes)
    used = int(ends[-1])
    ids, positions = np.full(row_tokens, end_id, "<u2"), np.zeros(row_tokens, "<u2")
    ids[:used] = np.frombuffer(b"".join(pieces), "<u2")
    positions[:used] = np.arange(used) - np.repeat(ends - sizes, sizes)
    return {"sequence_id": number, "n_tokens": used, "token_ids": ids.tobytes(), "position_ids": positions.tobytes(),
            "cu_seqlens": [0, *ends.tolist()], "doc_ids": docs, "starts": starts}
