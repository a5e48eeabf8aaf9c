"""Sharing rows among branches, errors of cut trees, and the choice between two trees, against plain walks."""

import collections

import pytest
from pyspark.sql import functions as F

from quercus.operators import tree_ops as TO
from quercus.plans import parcel_jobs as PJ
from quercus.plans import selection_jobs as CJ
from quercus.sources.storage import latest_version

NODES = [(0, -1, 0, None, None, "a", False, "x", 10), (1, 0, 1, "a", "1", None, True, "x", 4), (2, 0, 1, "a", "2", "b", False, "y", 6), (3, 0, 1, "a", "3", "b", False, "z", 0),
         (7, 2, 2, "b", "1", None, True, None, 0), (8, 2, 2, "b", "2", None, True, "y", 5), (9, 2, 2, "b", "3", None, True, "x", 1),
         (10, 3, 2, "b", "1", None, True, None, 0), (11, 3, 2, "b", "2", None, True, None, 0), (12, 3, 2, "b", "3", None, True, None, 0)]
ROWS = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in ("1", "2", "3", "9", None) for b in ("1", "2", "3", "9", None))]


@pytest.fixture()
def tree(spark):
    return spark.createDataFrame(NODES, "node_id long, parent_id long, depth int, edge_attr string, edge_value string, split_attr string, is_leaf boolean, label string, n long")


def test_rows_without_a_way_are_shared_among_branches(spark, tree):
    by_id = {n[0]: n for n in NODES}

    def walk(node, row, weight, above, out):
        _, _, _, _, _, split, leaf, label, _ = by_id[node]
        above = label or above
        kids = [n for n in NODES if n[1] == node]
        known, total = [k for k in kids if k[4] == row.get(split)], sum(k[8] for k in kids)
        if leaf or not known and not total:
            out[above] += weight
        for kid, part in [(known[0], 1)] if known and not leaf else [(k, k[8] / total) for k in kids if k[8]] if not leaf else []:
            walk(kid[0], row, weight * part, above, out)
        return out

    got = TO.share_out(spark.createDataFrame(ROWS, "id long, a string, b string"), "id", tree, TO.attr_map(["a", "b"]), tree.select("node_id", "n")).collect()
    want = {}
    for i, a, b in ROWS:
        shares = walk(0, {"a": a, "b": b}, 1.0, None, collections.Counter())
        label = max(shares, key=lambda k: (round(shares[k], 9), k))
        want[i] = (label, round(shares[label], 9))
    assert {r.id: (r.label, round(r.confidence, 9)) for r in got} == want and len({round(c, 3) for _, c in want.values()}) > 2


def test_errors_of_cut_trees(spark, tree):
    rows = [(i, a, b, "xyz"[i % 3], 1 + i % 2) for i, a, b in ROWS if a in ("1", "2", "3") and b in ("1", "2", "3")]
    nodes = tree.withColumn("g", F.lit(1))
    lines = spark.createDataFrame(rows, "id long, a string, b string, label string, weight long").withColumn("g", F.lit(1))
    got = {r.depth: (r.n_lines, r.n_wrong) for r in CJ.errors_by_depth(lines, nodes, TO.attr_map(["a", "b"]), ["g"], F.lit(3)).collect()}
    for depth in range(4):
        cut = CJ.cut_at_depth(nodes, spark.createDataFrame([(1, depth)], "g int, depth int"), ["g"])
        scored = TO.predict(lines, cut, ["a", "b"], ["g"]).collect()
        assert got[depth] == (sum(r.weight for r in scored), sum(r.weight for r in scored if r.predicted != r.label))


def test_the_better_tree_is_published(spark, sf0001, scratch):
    got = CJ.promote_retrained_tree(spark, sf0001, scratch).collect()
    test = PJ.training_rows(spark, sf0001, ["shipped_at"]).filter(F.col("shipped_at") >= F.lit(PJ.HOLDOUT_START).cast("timestamp"))
    old = PJ.stored_tree(spark, sf0001)
    right = TO.predict(test, old, PJ.P.ATTRIBUTES).filter("predicted = label").count()
    assert sum(r.n_test for r in got) == test.count() and sum(r.n_stored_correct for r in got) == right
    assert {r.promoted for r in got} == {sum(r.n_new_correct for r in got) > right}
    model = spark.read.parquet(f"{latest_version(spark, scratch)}/nodes")
    assert model.count() == model.select("node_id").distinct().count() and (got[0].promoted or model.exceptAll(old).isEmpty())
