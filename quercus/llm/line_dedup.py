"""Lines that repeat an earlier line of the corpus up to one edited word.

Equal lines are joined by their hash. For the rest, each line emits every variant with one word
deleted as a hashed key (its deletion neighbourhood); lines one edit apart share a key. A single
edit leaves one end of a line untouched, so only lines that share an end of up to half their words
with another line emit variants. The edit distance of each match is verified on the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quercus.llm.tables import keep, table
from quercus.llm.words import Spans, hash_words, portions, scramble, text_bytes

_PLACE = ("doc_id", "version", "line_no")


def repeated_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """Find lines that equal an earlier line or are within one edited word of it.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Lines end at a newline; words
    are runs of characters other than ASCII white space, and A-Z count as a-z. Lines are in order
    of ``doc_id`` and line number. A line counts as repeated whether or not the earlier line is
    itself repeated. Returns ``doc_id``, ``version`` (hash of the text), ``line_no`` (from 0),
    ``first_doc_id`` and ``first_line_no`` of an earlier match.

    Equal lines count at every length. Lines one edit apart count if both have ``min_words`` words:
    one word is much of a short line. Lines without a word part paragraphs and are never reported.
    Null and empty texts have no lines. Rows with a null ``doc_id`` do not take part. Equal rows
    count as one document; of different texts under one id, the smaller hash comes first.
    """
    lines = keep(_lines(docs, min_words), "lines")
    place = F.struct(*_PLACE)
    firsts = keep(lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n")), "first_lines")

    halves = lines.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low < high")
    likely = halves.join(shared.select("half"), "half", "left_semi").select("line").distinct()
    chosen = firsts.join(likely, "line", "left_semi").groupBy("first.doc_id", "first.version").agg(F.collect_set("first.line_no").alias("wanted"))
    close = keep(_variants(_versioned(docs).join(chosen, ["doc_id", "version"])), "variants")
    nearly = _verified(_earliest(close.select("line", "key", "gone"), firsts), close)

    earlier = firsts.where("n > 1").select("line", "first").unionAll(nearly).groupBy("line").agg(F.min("first").alias("first"))
    found = lines.select("line", place.alias("here")).join(earlier, "line").where("first < here")
    return found.select("here.*", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no")).distinct()


def without_repeated_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """The documents without their repeated lines; every other column and row stays as it is.

    Adds ``n_removed`` (a column of that name is replaced). A text that loses all its lines
    becomes empty.
    """
    gone = (repeated_lines(docs, min_words).groupBy("doc_id", "version")
            .agg(F.collect_set("line_no").alias("gone")))
    rows = docs.select(F.struct("*").alias("row"))
    same = (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64("row.text") == F.col("version"))
    kept = F.filter(F.split("row.text", "\n"), lambda _, at: ~F.array_contains("gone", at))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return (rows.join(gone, same, "left")
            .select(F.col("row").withField("text", text).withField("n_removed", F.coalesce(F.array_size("gone"), F.lit(0))).alias("row"))
            .select("row.*"))


def deduplicated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table without lines that repeat an earlier one."""
    return without_repeated_lines(table(spark, folder, "documents")).select("doc_id", "n_removed", "text")


def _versioned(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text").where("doc_id is not null")


def _line_words(texts: pa.Array, wanted: list | None = None) -> tuple[np.ndarray, ...]:
    """Word hashes of a batch, and per line: text number, line number, first word, end word."""
    data, starts = text_bytes(texts)
    words, places = hash_words(data, starts)
    line_starts = np.union1d(starts[:-1][np.diff(starts) > 0], np.flatnonzero(data == 10) + 1)
    line_starts = line_starts[line_starts < len(data)]
    text_no = np.searchsorted(starts, line_starts, "right") - 1
    first_line = np.searchsorted(line_starts, starts)
    begin = np.searchsorted(places, line_starts)
    return words, text_no, np.arange(len(line_starts)) - first_line[text_no], begin, np.append(begin[1:], len(words))


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words, text_no, line_no, begin, end = _line_words(batch["text"])
            filled = end > begin
            text_no, line_no, begin, end = text_no[filled], line_no[filled], begin[filled], end[filled]
            spans, size = Spans(words), end - begin
            half, shorter = half_length(size), half_length(size - 1)
            keys = [end_key(spans, at, length, side) for length in (half, shorter) for side, at in enumerate((begin, end - length))]
            count = np.where(size < min_words, 0, np.where(half == shorter, 2, 4))
            flat = np.stack(keys, 1)[np.arange(4) < count[:, None]]
            halves = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(text_no)), batch["version"].take(pa.array(text_no)), pa.array(line_no, pa.int32()),
                 pa.array(whole_key(spans, begin, end)), halves],
                [*_PLACE, "line", "halves"])

    return _versioned(docs).mapInArrow(scan, "doc_id long, version long, line_no int, line long, halves array<long>")


def half_length(size: np.ndarray) -> np.ndarray:
    """Words at either end that one edit can leave untouched, for a line and the next longer one.

    From four words on this is rounded down to a multiple of four, so that most neighbouring
    lengths agree and a line needs one key for each end.
    """
    half = size // 2
    return np.where(half >= 4, half - half % 4, half)


def end_key(spans: Spans, at: np.ndarray, length: np.ndarray, side: int) -> np.ndarray:
    return scramble(spans.hash(at, at + length) + (2 * length + side).astype(np.uint64)).view(np.int64)


def whole_key(spans: Spans, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return scramble(spans.hash(begin, end)).view(np.int64)


def _variants(docs: DataFrame) -> DataFrame:
    """Keys of the wanted lines: ``line``, ``key`` and the number of the word that is ``gone``.

    A row without ``gone`` stands for the whole line and holds its words.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 100):
            words, text_no, line_no, begin, end = _line_words(batch["text"])
            wanted = [set(w) for w in batch["wanted"].to_pylist()]
            chosen = np.array([n in wanted[t] for t, n in zip(text_no.tolist(), line_no.tolist())], bool)
            text_no, line_no, begin, end = text_no[chosen], line_no[chosen], begin[chosen], end[chosen]
            spans, size = Spans(words), end - begin
            of = np.repeat(np.arange(len(size)), size)
            at = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
            shorter = scramble(spans.without(begin[of], begin[of] + at, end[of])).view(np.int64)
            whole = whole_key(spans, begin, end)
            held = [words[a:b].astype(np.uint32).view(np.int32) for a, b in zip(begin, end)]
            for columns in ((whole[of], shorter, at, [None] * len(of)), (whole, whole, [None] * len(size), held)):
                kinds = zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in kinds], ["line", "key", "gone", "words"])

    return docs.select("text", "wanted").mapInArrow(emit, "line long, key long, gone int, words array<int>")


def _earliest(keys: DataFrame, firsts: DataFrame) -> DataFrame:
    """For each line, the earliest line that shares a key in a way that means one edit.

    Most keys belong to a single line; those go before places are looked up.
    """
    shared = keys.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low < high").select("key")
    meeting = keep(keys.join(shared, "key").join(firsts, "line").select("key", "gone", "line", F.struct("first.*", "line").alias("here")), "meeting_lines")
    whole, cut = meeting.where("gone is null"), meeting.where("gone is not null")
    least = F.min("here").alias("match")
    pairs = (cut.join(cut.groupBy("key", "gone").agg(least), ["key", "gone"]).select("line", "here", "match")
             .unionAll(cut.join(whole.groupBy("key").agg(least), "key").select("line", "here", "match"))
             .unionAll(whole.join(cut.groupBy("key").agg(least), "key").select("line", "here", "match")))
    return pairs.where("match < here").groupBy("line").agg(F.min("match").alias("match"))


def _verified(matches: DataFrame, keys: DataFrame) -> DataFrame:
    """The matches whose words really are one edit apart."""
    words = keys.where("gone is null").select("line", "words")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.loc[[one_edit_apart(a, b) for a, b in zip(rows["words"], rows["other"])], ["line"]]

    pairs = (matches.join(words, "line")
             .join(words.select(F.col("line").alias("earlier"), F.col("words").alias("other")), F.col("match.line") == F.col("earlier")))
    sure = pairs.select("line", "words", "other").mapInPandas(check, "line long")
    return matches.join(sure, "line", "left_semi").select("line", F.struct(*(F.col(f"match.{c}") for c in _PLACE)).alias("first"))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether at most one word is inserted, deleted or substituted between two lines."""
    if abs(len(a) - len(b)) > 1:
        return False
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    if not len(differ):
        return True
    at = differ[0]
    return np.array_equal(a[at + (len(a) >= len(b)) :], b[at + (len(b) >= len(a)) :])
