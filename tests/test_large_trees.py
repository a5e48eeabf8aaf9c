"""Trees with many attributes, columns of many values, and levels too large to broadcast."""

import random

import pytest
from pyspark.sql import functions as F

from quercus.operators import tree_ops
from quercus.operators.tree_ops import predict, render_report
from quercus.plans import fit, learner
from quercus.plans.fit import InvalidTrainingData, fit_tree


@pytest.fixture(scope="module")
def survey(spark):
    """Random answers to a few questions, with labels that depend on them in part."""
    rng = random.Random(4)
    rows = [[rng.choice("abcd") for _ in range(5)] for _ in range(300)]
    return spark.createDataFrame([(*r, "yes" if (r[0] < "c") != (r[3] == "a") or rng.random() < 0.1 else "no") for r in rows], "a string, b string, c string, d string, e string, label string")


def report(nodes):
    return [r["line"] for r in render_report(nodes).orderBy("line_no").collect()]


def test_thirty_attributes_of_twenty_values_fit(spark):
    rng = random.Random(5)
    names = [f"q{i}" for i in range(30)]
    rows = [[str(rng.randrange(20)) for _ in names] for _ in range(60)]
    df = spark.createDataFrame([(*r, "yes" if rng.random() < 0.5 else "no") for r in rows], ", ".join(f"{n} string" for n in [*names, "label"]))
    nodes = fit_tree(df, names, "label", {n: [str(v) for v in range(20)] for n in names}, ["no", "yes"])
    found = nodes.orderBy("depth", "path").collect()
    assert [r["node_id"] for r in found] == list(range(len(found)))
    assert predict(df, nodes, names).filter("predicted = label").count() == 60


def test_counted_nodes_give_the_same_trees(spark, survey, monkeypatch):
    names = ["a", "b", "c", "d"]
    expected = {r["e"]: [] for r in survey.select("e").distinct().collect()}
    plain = fit_tree(survey, names, "label", by="e")
    monkeypatch.setattr(fit, "id_type_for", lambda branching, depth: None)
    counted = fit_tree(survey, names, "label", by="e")
    for e in expected:
        assert report(counted.filter(F.col("e") == e)) == report(plain.filter(F.col("e") == e))
        found = counted.filter(F.col("e") == e).orderBy("depth", "path").collect()
        assert [r["node_id"] for r in found] == list(range(len(found)))


def test_domains_in_a_table_give_the_same_tree(spark, survey, monkeypatch):
    names = ["a", "b", "c", "d", "e"]
    expected = fit_tree(survey, names, "label")
    monkeypatch.setattr(fit, "PLAN_VALUES", 0)
    nodes = fit_tree(survey, names, "label")
    assert sorted(map(str, nodes.collect())) == sorted(map(str, expected.select(nodes.columns).collect()))
    with pytest.raises(InvalidTrainingData, match="1 training rows"):
        fit_tree(survey.union(spark.createDataFrame([("a", None, "a", "a", "a", "no")], survey.schema)), names, "label")


def test_column_of_many_values(spark):
    df = spark.range(120_000).select(
        F.format_string("%06d", F.col("id") % 40_000).alias("code"), F.when(F.col("id") % 3 == 0, "x").otherwise("y").alias("kind"),
        F.when((F.col("id") % 40_000 == 7) & (F.col("id") % 3 == 0), "odd").when(F.col("id") % 2 == 0, "even").otherwise("uneven").alias("label"))
    nodes = fit_tree(df, ["code", "kind"], "label")
    assert nodes.filter("depth = 1").count() == 40_000
    assert [r["edge_value"] for r in nodes.filter("depth = 1 and not is_leaf").collect()] == ["000007"]
    assert predict(df, nodes, ["code", "kind"]).filter("predicted = label").count() == 120_000


@pytest.mark.parametrize("limit", [0, tree_ops.BROADCAST_TREE_BYTES])
def test_routes_equal_a_plain_walk(spark, survey, monkeypatch, limit):
    """Unknown and missing values stop a row; levels joined by shuffle and by broadcast agree."""
    monkeypatch.setattr(tree_ops, "BROADCAST_TREE_BYTES", limit)
    names = ["a", "b", "c", "d", "e"]
    nodes = fit_tree(survey, names, "label", max_depth=3)
    odd = spark.createDataFrame([("a", "z", None, "a", "b"), (None,) * 5, ("b", "b", "z", "z", "z")], "a string, b string, c string, d string, e string")
    rows = survey.drop("label").union(odd)
    table = {r["node_id"]: r for r in nodes.collect()}
    kids = {(r["parent_id"], r["edge_value"]): r["node_id"] for r in table.values() if r["depth"]}
    routed = tree_ops.route(rows, nodes, tree_ops.attr_map(names), visited=True).collect()
    labels = {tuple(r[n] for n in names): r["predicted"] for r in predict(rows, nodes, names).collect()}
    assert len(routed) == 303
    for r in routed:
        at, way, used = 0, [0], []
        while at is not None and not table[at]["is_leaf"]:
            asked = table[at]["split_attr"]
            at = kids.get((at, r[asked]))
            if at is not None:
                way, used = [*way, at], [*used, asked]
        assert (r["node_id"], r["visited"], r["used"]) == (at, way, used)
        assert r["leaf_depth"] == (None if at is None else table[at]["depth"])
        assert labels[tuple(r[n] for n in names)] == (None if at is None else table[at]["label"])
