"""The stages of the corpus pipeline on a small table of the shared test data."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P


@pytest.fixture(scope="module")
def stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in P.STAGES:
        out.append(docs)
        docs = P.keep(stage(spark, docs, folder), name)
    return [*out, docs]


def test_stages_keep_the_columns_and_documents(stages):
    raw, clean, lines, single, mixed, packed = stages
    assert all(s.columns == raw.columns for s in (clean, lines, single, mixed))
    ids = [{r.doc_id for r in s.select("doc_id").distinct().collect()} for s in stages]
    assert ids[0] > ids[1] >= ids[2] >= ids[3] == ids[4] == ids[5]


def test_every_stage_takes_an_empty_table_and_odd_rows(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    odd = docs.limit(30).unionByName(docs.limit(3)).withColumn("row", F.lit("clash")).withColumn("kept", F.lit(1))
    odd = odd.unionByName(odd.limit(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in odd.schema)))
    for name, stage in P.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0, name
        assert stage(spark, odd, "").count() > 0, name


def test_documents_made_up_of_repeated_lines_go(spark):
    rows = [(1, "Home\nA line of its own"), (2, "Home\n\nhome"), (3, "Home\nAnother line")]
    got = P.drop_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 3: "Another line"}


def test_windows_follow_the_stored_order(spark, monkeypatch):
    monkeypatch.setattr(P, "STRETCH", 50)
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some words "), (F.col("id") % 90).cast("int")).alias("text"))
    stored = P.keep(docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id"), "stream")
    windows = P.pack_windows(spark, stored, "").groupBy("sequence_id").agg(F.min("doc_id"), F.max("doc_id")).orderBy("sequence_id").collect()
    assert len(windows) > 20 and all(last - first < 50 for _, first, last in windows)
    assert all(before[1] - after[2] < 50 for before, after in zip(windows, windows[1:]))


def test_repeats_of_a_document_lie_an_epoch_apart(spark):
    rows = [(i, f"text {i}", "big" if i < 400 else "small") for i in range(420)] + [(None, "a", "big"), (None, "b", "big")]
    got = P.keep(P.mix_to_weights(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), ""), "mixed").collect()
    small = [r.doc_id for r in got if r.source == "small"]
    assert len(small) > 20 and len(set(small[:20])) == 20 and small[20:] == small[:-20]
    assert {(r.doc_id, r.text) for r in got} == {r[:2] for r in rows}
    assert 0.3 < sum(r.source == "small" for r in got[: len(got) // 2]) / len(small) < 0.7
