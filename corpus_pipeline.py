"""From raw documents to packed training windows, as a chain of stored stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written as Parquet and
read again as the next stage's documents. All but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quercus.llm.host_quality import host_verdicts
from quercus.llm.line_dedup import without_repeated_lines
from quercus.llm.mixing import mix_sources
from quercus.llm.near_duplicates import near_duplicates
from quercus.llm.packing import pack_documents
from quercus.llm.tables import keep, table

#: Documents that are packed together, so that windows keep to the order of the stream.
STRETCH = 10_000


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or come from a host of mostly failing ones.

    Documents without ``doc_id`` stay. Rows that repeat an id go if one of them fails.
    """
    return _without(docs, host_verdicts(docs).where("not kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line, and documents of which no word is left.

    ``n_chars`` follows the text where lines were removed.
    """
    others = F.struct(*(c for c in docs.columns if c not in ("doc_id", "text")), F.lit(True).alias("_held")).alias("others")
    lines = without_repeated_lines(docs.select("doc_id", "text", others))
    changed, held = F.col("n_removed") > 0, {c: F.col(f"others.{c}") for c in docs.columns if c not in ("doc_id", "text")}
    if "n_chars" in held:
        held["n_chars"] = F.when(changed, F.length("text")).otherwise(held["n_chars"]).cast(docs.schema["n_chars"].dataType)
    columns = [held[c].alias(c) if c in held else c for c in docs.columns]
    return lines.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near copies.

    Documents without ``doc_id`` stay; rows that repeat an id stay or go together.
    """
    return _without(docs, near_duplicates(docs).where("not kept"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in the order of the mixed stream, in which every stretch holds each source at its weight.

    Documents of sources that are short for their weight come again, an epoch later. Every document
    stays at least once. Rows equal in id, source and text share their places.
    """
    rows = docs.select(F.xxhash64("doc_id", "source", "text").alias("key"), F.struct("*").alias("row"))
    stream = mix_sources(rows.select(F.col("key").alias("doc_id"), "row.source"))
    places = keep(stream.groupBy(F.col("doc_id").alias("key"), "epoch").agg(F.min("position").alias("position")), "places")
    return rows.join(places, "key").orderBy("position").select("row.*")


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of every document in windows of 1024, which follow the order of the stored documents.

    The order is that of the files and of the rows in them. Documents that do not come straight from files have none.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    try:
        docs = docs.select("doc_id", "text", (part * 65536 + F.floor(F.col("_metadata.row_index") / STRETCH)).alias("stretch"))
    except AnalysisException:
        docs = docs.select("doc_id", "text")
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of the folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is not among the rejected."""
    return docs.join(keep(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)
