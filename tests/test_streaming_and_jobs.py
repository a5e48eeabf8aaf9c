"""Streams end where the batch jobs are; other jobs checked against direct computations."""

import os
from collections import Counter

from pyspark.sql import functions as F

from quercus.plans import parcel_jobs as PJ
from quercus.plans import text_jobs as TJ
from quercus.streaming import jobs as SJ

from helpers import rows_of


def same(a, b, cols):
    assert rows_of(a.collect(), cols) == rows_of(b.collect(), cols)


def test_stream_score_requests_equals_batch(spark, sf0001, scratch):
    cols = ["request_id", "node_id", "label"]
    same(SJ.stream_score_requests(spark, sf0001, os.path.join(scratch, "s")), PJ.score_requests_with_tree(spark, sf0001), cols)


def test_stream_score_requests_resumes_without_duplicates(spark, sf0001, scratch):
    out = os.path.join(scratch, "s")
    SJ.stream_score_requests(spark, sf0001, out)
    again = SJ.stream_score_requests(spark, sf0001, out)
    assert again.count() == again.select("request_id").distinct().count() == 180


def test_stream_upsert_outcomes_equals_batch(spark, sf0001, scratch):
    cols = ["parcel_id", "outcome", "recorded_at", "source"]
    same(SJ.stream_upsert_outcomes(spark, sf0001, os.path.join(scratch, "o")), PJ.upsert_current_outcomes(spark, sf0001), cols)


def test_outcome_merge_is_batch_and_order_independent(spark, sf0001, scratch):
    events = spark.read.parquet(os.path.join(sf0001, "parcel_events.parquet"))
    table = PJ.OutcomeTable(spark, os.path.join(scratch, "t"))
    late, early = events.filter(F.col("recorded_at") >= "2026-04-01"), events.filter(F.col("recorded_at") < "2026-04-01")
    table.merge(late)
    table.merge(early)
    table.merge(early)
    cols = ["parcel_id", "outcome", "recorded_at", "source"]
    same(table.current(), PJ.upsert_current_outcomes(spark, sf0001), cols)


def test_stream_domain_violations_equals_batch(spark, sf0001, scratch):
    batch = PJ.check_parcel_domains(spark, sf0001).filter(F.col("attr") != "outcome")
    same(SJ.stream_domain_violations(spark, sf0001, os.path.join(scratch, "v")), batch, ["attr", "value", "n"])


def test_stream_root_class_counts_equals_batch(spark, sf0001, scratch):
    same(SJ.stream_root_class_counts(spark, sf0001, os.path.join(scratch, "r")), PJ.merge_shard_counts(spark, sf0001),
         ["attr", "value", "label", "n"])


def test_approx_domain_sizes_within_five_percent(spark, sf001):
    p = PJ.P.distinct_parcels(spark.read.parquet(os.path.join(sf001, "parcels.parquet")))
    feats = list(PJ.parcel_schema(spark, sf001).features) + ["sender_id"]
    exact = {f: p.select(f).filter(F.col(f).isNotNull()).distinct().count() for f in feats}
    for r in PJ.approx_domain_sizes(spark, sf001).collect():
        assert abs(r["n_distinct"] - exact[r["attr"]]) <= 0.05 * exact[r["attr"]]


def test_holdout_counts_add_up(spark, sf0001):
    r = PJ.holdout_evaluation(spark, sf0001).collect()[0]
    view = PJ.training_rows(spark, sf0001, ["shipped_at"])
    assert r["n_train"] + r["n_test"] == view.count()
    assert r["n_test"] == view.filter(F.col("shipped_at") >= "2026-06-01").count()
    assert 0 <= r["n_correct"] <= r["n_test"]


def test_per_carrier_trees_are_separate_fits(spark, sf0001):
    per = PJ.fit_tree_per_carrier(spark, sf0001)
    s = PJ.parcel_schema(spark, sf0001)
    view = PJ.training_rows(spark, sf0001)
    for carrier in ["northwind", "orbitex"]:
        alone = PJ.fit_tree(view.filter(F.col("carrier") == carrier), s.features, "label", s.as_dict(), s.classes,
                            used=["carrier"], branching=s.branching)
        cols = ["node_id", "parent_id", "split_attr", "is_leaf", "label", "n"]
        same(per.filter(F.col("carrier") == carrier), alone, cols)


def test_tree_shape_summary_matches_fit(spark, sf0001):
    nodes = PJ.fit_parcel_tree(spark, sf0001).collect()
    shape = {r["depth"]: r for r in PJ.tree_shape_summary(spark, sf0001).collect()}
    assert sum(r["n_nodes"] for r in shape.values()) == len(nodes)
    assert shape[0]["n_rows"] == PJ.training_rows(spark, sf0001).count()
    assert Counter(n["depth"] for n in nodes) == {d: r["n_nodes"] for d, r in shape.items()}


def test_line_summaries(spark, sf0001):
    summary = {(r["dataset_id"], r["status"]): r["n"] for r in TJ.line_quality_summary(spark, sf0001).collect()}
    lines = spark.read.parquet(os.path.join(sf0001, "data_lines.parquet"))
    assert sum(summary.values()) == lines.count()
    bad = Counter(r["dataset_id"] for r in TJ.quarantine_bad_lines(spark, sf0001).collect())
    for ds, n in bad.items():
        assert sum(v for (d, st), v in summary.items() if d == ds and st not in ("ok", "redelivered")) == n
    entropy = TJ.class_entropy_per_dataset(spark, sf0001).collect()
    assert {r["dataset_id"] for r in entropy}.isdisjoint(set(bad))
