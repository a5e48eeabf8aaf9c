"""How the tokens of two vocabularies line up in a corpus.

Every text is encoded with a byte-level vocabulary (A) and with a vocabulary of pieces (B). A text's
bytes are the same under both, so byte offsets where tokens of both end cut them into groups,
and two tokens are linked where their bytes overlap. Each batch of texts is worked through in
Arrow: lists of ids are flattened with the number of their text, segmented cumulative sums give
the byte at which each token ends, and a hash join on text and end brings both sides together.
Batches count in how many texts a pair of ids is linked; Spark adds the counts up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quercus.llm.tables import keep, table
from quercus.llm.tokens import PieceEncoder, TextEncoder, default_pieces, default_ranks
from quercus.llm.words import even_portions

#: Pair counts sent to every executor at once (about 60 MB). More pairs take more passes.
BROADCAST_PAIRS = 1_000_000

#: A pair of ids is one number: the id of A times this, plus the id of B.
PAIR = 1 << 20

#: A space beside other white space, or at either end of a text; also an empty text.
_LOOSE_SPACE = r"^$|^ | $| [\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}] "

_ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                      ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32())), ("texts", pa.list_(pa.int64()))])


def align_tokens(docs: DataFrame, ranks_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """Token groups and links of every document, and how common its links are in the corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A puts a space before each text,
    as B does by itself. Returns per row: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``
    (overlapping pairs of tokens), ``n_best`` (links that no other link of the same A id beats in
    the number of documents that hold it), ``count_sum`` (those numbers added up over the links) and
    ``groups_sha256`` of the ids, written ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that either vocabulary does not spell byte for byte, has no
    tokens: its numbers are 0 and its hash is empty. Repeated rows and rows without an id are
    documents of their own. An empty table gives an empty result.
    """
    paths = ranks_path or default_ranks(), pieces_path or default_pieces()
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "pairs array<long>, times array<int>, texts array<long>")
    aligned = keep(rows.mapInArrow(lambda batches: _align(batches, *paths), schema).withColumn("row", F.monotonically_increasing_id()), "aligned")

    counts = (aligned.where("texts is not null").select(F.inline(F.arrays_zip("pairs", "texts")))
              .groupBy("pairs").agg(F.sum("texts").alias("texts")))
    of_a = Window.partitionBy(F.expr(f"pairs div {PAIR}"))
    counts = keep(counts.select("pairs", "texts", (F.col("texts") == F.max("texts").over(of_a)).alias("best")), "pair_counts")

    documents = aligned.where("texts is null")
    links = documents.select("row", F.inline(F.arrays_zip("pairs", "times")))
    parts, sums = 1 + counts.count() // BROADCAST_PAIRS, None
    for part in range(parts):
        known = F.broadcast(counts.where(F.pmod(F.xxhash64("pairs"), F.lit(parts)) == part))
        found = links.join(known, "pairs").groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("texts")).alias("count_sum"))
        sums = found if sums is None else sums.unionByName(found)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return documents.drop("pairs", "times", "texts").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table under the two default vocabularies."""
    return align_tokens(table(spark, folder, "documents"))


def _align(batches: Iterator[pa.RecordBatch], ranks_path: str, pieces_path: str) -> Iterator[pa.RecordBatch]:
    """A row for every text, and rows with nothing but counts: in how many texts pairs are linked."""
    a, b = TextEncoder(ranks_path), PieceEncoder(pieces_path)
    seen = []
    for batch in even_portions(batches, "text"):
        rows, counts = align_batch(batch, a, b)
        yield rows
        seen.append(counts)
        if sum(map(len, seen)) > BROADCAST_PAIRS:
            yield _count_row(seen)
            seen = []
    if seen:
        yield _count_row(seen)


def _count_row(counts: list[pa.Table]) -> pa.RecordBatch:
    total = pa.concat_tables(counts).group_by("pair", use_threads=False).aggregate([("texts", "sum")]).combine_chunks()
    row = {name: pa.nulls(1, kind) for name, kind in zip(_ALIGNED.names, _ALIGNED.types)}
    for name, column in (("pairs", "pair"), ("texts", "texts_sum")):
        row[name] = pa.ListArray.from_arrays([0, len(total)], _flat(total[column]))
    return pa.RecordBatch.from_arrays(list(row.values()), schema=_ALIGNED)


def align_batch(batch: pa.RecordBatch, a: TextEncoder, b: PieceEncoder) -> tuple[pa.RecordBatch, pa.Table]:
    """The texts' rows, and in how many of them each pair is linked."""
    raw = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch["text"]]
    texts = pa.array([t.decode(errors="replace") for t in raw], pa.string())
    ids_a = _encode(texts, lambda words: _word_lists(words, a), lambda texts: _lists([a.encode_text(" " + t) for t in texts]))
    ids_b = _encode(texts, *[lambda texts: _lists(b.encode_texts(texts))] * 2)
    spelled = np.array([t != b"" for t in raw]) & _spell(ids_a, a.spelling, raw) & _spell(ids_b, b.spelling, raw)
    sound = np.flatnonzero(spelled)
    ids_a, ids_b = ids_a.take(pa.array(sound)), ids_b.take(pa.array(sound))

    ends = (_ends(ids_a, a.spelling, "a").join(_ends(ids_b, b.spelling, "b"), ["text", "end"], join_type="full outer", use_threads=False)
            .sort_by([("text", "ascending"), ("end", "ascending")]).combine_chunks())
    text, at_a, at_b = (_flat(ends[c]) for c in ("text", "a", "b"))
    has_a, has_b = (np.asarray(pc.is_valid(x).to_numpy(zero_copy_only=False)) for x in (at_a, at_b))
    common = has_a & has_b
    pair = pc.add(pc.multiply(pc.fill_null_backward(at_a), PAIR), pc.fill_null_backward(at_b))
    links = (pa.table({"text": text, "pair": pair}).group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")])
             .sort_by([("text", "ascending"), ("pair", "ascending")]).combine_chunks())
    counts = links.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "texts"])

    numbers = np.arange(len(sound) + 1)
    group_text = text.to_numpy()[common]
    groups = pc.binary_join_element_wise(*(pc.binary_join(pa.ListArray.from_arrays(np.r_[0, np.cumsum(has)[common]].astype(np.int32), _flat(at.drop_null().cast(pa.string()))), ",")
                                           for has, at in ((has_a, at_a), (has_b, at_b))), "|")
    group_starts = np.searchsorted(group_text, numbers)
    written = pc.binary_join(pa.ListArray.from_arrays(group_starts.astype(np.int32), groups), ";")
    hashes = np.full(len(batch), "", object)
    hashes[sound] = [hashlib.sha256(w.as_buffer()).hexdigest() for w in written]

    def per_text(values: np.ndarray) -> pa.Array:
        out = np.zeros(len(batch), np.int64)
        out[sound] = values
        return pa.array(out)

    link_starts = np.searchsorted(_flat(links["text"]).to_numpy(), numbers)
    sizes = np.zeros(len(batch), np.int64)
    sizes[sound] = np.diff(link_starts)
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    columns = [batch["doc_id"], per_text(ids_a.value_lengths()), per_text(ids_b.value_lengths()), per_text(np.diff(group_starts)),
               per_text(np.diff(np.searchsorted(text.to_numpy(), numbers))), pa.array(hashes, pa.string()),
               pa.ListArray.from_arrays(offsets, _flat(links["pair"])), pa.ListArray.from_arrays(offsets, _flat(links["count_all"]).cast(pa.int32())),
               pa.nulls(len(batch), pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, schema=_ALIGNED), counts


def _flat(column: pa.ChunkedArray | pa.Array) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _encode(texts: pa.Array, encode_words: Callable[[list[str]], pa.ListArray], encode_texts: Callable[[list[str]], pa.ListArray]) -> pa.ListArray:
    """The ids of each text, with a space before it that the encoding functions add.

    No token of either vocabulary reaches across a space between two visible characters. Texts that have only such
    spaces are taken apart there, and each different word is encoded once.
    """
    loose = pc.match_substring_regex(texts, _LOOSE_SPACE)
    ids = []
    for words, encode in ((pc.split_pattern(texts.filter(pc.invert(loose)), " "), encode_words), (_singles(texts.filter(loose)), encode_texts)):
        coded = words.flatten().dictionary_encode()
        found = encode(coded.dictionary.to_pylist()).take(coded.indices)
        ends = np.asarray(found.offsets)[np.asarray(words.offsets)] if len(words) else np.zeros(1, np.int32)
        ids.append(pa.ListArray.from_arrays(ends, found.flatten()))
    order = np.argsort(np.argsort(loose.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
    return pa.concat_arrays(ids).take(pa.array(order))


def _singles(texts: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), texts)


def _word_lists(words: list[str], encoder: TextEncoder) -> pa.ListArray:
    """The ids of each word with a space before it, from one text that holds them all."""
    ids = pa.array(encoder.encode_text("".join([" " + w for w in words])), pa.int64())
    ends = np.cumsum(pc.binary_length(encoder.spelling).take(ids).to_numpy())
    sizes = pc.binary_length(pa.array(words, pa.string())).to_numpy() + 1
    return pa.ListArray.from_arrays(np.r_[0, np.searchsorted(ends, np.cumsum(sizes)) + 1].astype(np.int32), ids)


def _lists(ids: list) -> pa.ListArray:
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter(chain.from_iterable(ids), np.int64, sizes.sum())
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), flat)


def _spell(ids: pa.ListArray, spelling: pa.Array, raw: list[bytes]) -> np.ndarray:
    """Whether each list of ids spells a space and its text."""
    joined = spelling.take(ids.flatten())
    ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset :][np.asarray(ids.offsets)] if len(joined) else np.zeros(len(ids) + 1, np.int64)
    data = joined.buffers()[2]
    return np.array([end - start == len(text) + 1 and data[start:end].to_pybytes() == b" " + text for start, end, text in zip(ends, ends[1:], raw)], bool)


def _ends(ids: pa.ListArray, spelling: pa.Array, name: str) -> pa.Table:
    """For each token: the number of its text, the byte of the text at which it ends, and its id."""
    flat, text = pc.list_flatten(ids), pc.list_parent_indices(ids)
    total = pc.cumulative_sum(pc.binary_length(spelling).take(flat))
    before = np.r_[0, total.to_numpy()][np.asarray(ids.offsets)[:-1]]
    return pa.table({"text": text, "end": pc.subtract(total, pa.array(before).take(text)), name: flat})
