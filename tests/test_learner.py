"""The tree learner: golden trees, the deciding rules, a brute-force comparison and properties."""

import hashlib
import itertools
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quercus.operators.tree_ops import render_report
from quercus.plans.fit import InvalidTrainingData, fit_tree
from quercus.plans.learner import LevelStore

TENNIS = """Sunny,Hot,High,Weak,No
Sunny,Hot,High,Strong,No
Overcast,Hot,High,Weak,Si
Rain,Mild,High,Weak,Si
Rain,Cool,Normal,Weak,Si
Rain,Cool,Normal,Strong,No
Overcast,Cool,Normal,Strong,Si
Sunny,Mild,High,Weak,No
Sunny,Cool,Normal,Weak,Si
Rain,Mild,Normal,Weak,Si
Sunny,Mild,Normal,Strong,Si
Overcast,Mild,High,Strong,Si
Overcast,Hot,Normal,Weak,Si
Rain,Mild,High,Strong,No"""
TENNIS_COLS = ["Outlook", "Temperature", "Humidity", "Wind", "Play"]
TENNIS_DOMAINS = {
    "Outlook": ["Sunny", "Overcast", "Rain"],
    "Temperature": ["Hot", "Mild", "Cool"],
    "Humidity": ["High", "Normal"],
    "Wind": ["Weak", "Strong"],
}
TENNIS_TREE = [
    "Outlook = Sunny",
    "|----Humidity = High : No",
    "|----Humidity = Normal : Si",
    "Outlook = Overcast : Si",
    "Outlook = Rain",
    "|----Wind = Weak : Si",
    "|----Wind = Strong : No",
]

CAR_DOMAINS = {
    "buying": ["vhigh", "high", "med", "low"],
    "maint": ["vhigh", "high", "med", "low"],
    "doors": ["2", "3", "4", "5more"],
    "persons": ["2", "4", "more"],
    "lug_boot": ["small", "med", "big"],
    "safety": ["low", "med", "high"],
}
CAR_CLASSES = ["unacc", "acc", "good", "vgood"]
CAR_TREE_SHA256 = "26407c491de71f6216372a9def457d86a019e6cdd4afb40a935286bf36957fc0"


def lines_of(nodes):
    return [r["line"] for r in render_report(nodes).orderBy("line_no").collect()]


def frame(spark, rows, cols):
    return spark.createDataFrame([r.split(",") if isinstance(r, str) else list(r) for r in rows], cols)


def test_tennis_tree(spark):
    df = frame(spark, TENNIS.split("\n"), TENNIS_COLS)
    nodes = fit_tree(df, TENNIS_COLS[:4], "Play", TENNIS_DOMAINS, ["Si", "No"])
    assert lines_of(nodes) == TENNIS_TREE
    root = nodes.filter("depth = 0").collect()[0]
    assert (root["split_attr"], root["label"], root["n"]) == ("Outlook", "Si", 14)


def test_car_tree_matches_saved_tree(spark):
    path = os.path.join(os.path.dirname(__file__), "data", "car.data")
    rows = [l for l in open(path).read().split("\n") if l]
    cols = [*CAR_DOMAINS, "class"]
    nodes = fit_tree(frame(spark, rows, cols), list(CAR_DOMAINS), "class", CAR_DOMAINS, CAR_CLASSES)
    lines = lines_of(nodes)
    assert len(lines) == 407
    assert hashlib.sha256("".join(l + "\n" for l in lines).encode()).hexdigest() == CAR_TREE_SHA256
    by_depth = {r["depth"]: r["count"] for r in nodes.groupBy("depth").count().collect()}
    assert [by_depth[d] for d in range(1, 7)] == [3, 6, 16, 62, 134, 186]
    leaves = Counter(r["label"] for r in nodes.filter("is_leaf").collect())
    assert leaves == {"unacc": 68, "acc": 151, "good": 42, "vgood": 35}


AB = {"a": ["0", "1"], "b": ["0", "1"]}


def test_xor_splits_on_zero_gain_attributes(spark):
    df = frame(spark, ["0,0,n", "0,1,y", "1,0,y", "1,1,n"], ["a", "b", "y"])
    nodes = fit_tree(df, ["a", "b"], "y", AB, ["n", "y"])
    inner = {r["node_id"]: r["split_attr"] for r in nodes.filter("not is_leaf").collect()}
    assert inner == {0: "a", 1: "b", 2: "b"}
    assert sorted(r["node_id"] for r in nodes.filter("is_leaf").collect()) == [3, 4, 5, 6]


def test_class_tie_goes_to_greatest_label(spark):
    df = frame(spark, ["0,n", "0,y", "1,n"], ["a", "y"])
    nodes = fit_tree(df, ["a"], "y", {"a": ["0", "1"]}, ["n", "y"])
    assert lines_of(nodes) == ["a = 0 : y", "a = 1 : n"]


def test_empty_branch_is_a_null_leaf(spark):
    df = frame(spark, ["0,n", "1,y"], ["a", "y"])
    nodes = fit_tree(df, ["a"], "y", {"a": ["0", "1", "2"]}, ["n", "y"])
    assert lines_of(nodes) == ["a = 0 : n", "a = 1 : y", "a = 2 : null"]
    empty = nodes.filter("edge_value = '2'").collect()[0]
    assert empty["label"] is None and empty["n"] == 0 and empty["is_leaf"]


def test_contradiction_uses_every_attribute(spark):
    df = frame(spark, ["0,0,n", "0,0,y"], ["a", "b", "y"])
    nodes = fit_tree(df, ["a", "b"], "y", AB, ["n", "y"])
    leaves = nodes.filter("is_leaf").collect()
    assert sorted(r["label"] or "null" for r in leaves) == ["null", "null", "y"]
    assert {r["split_attr"] for r in nodes.filter("not is_leaf").collect()} == {"a", "b"}


def test_one_class_gives_a_root_only_tree(spark):
    df = frame(spark, ["0,0,y", "1,1,y"], ["a", "b", "y"])
    nodes = fit_tree(df, ["a", "b"], "y", AB, ["n", "y"])
    assert nodes.count() == 1 and lines_of(nodes) == []


def test_undeclared_value_fails_the_fit(spark):
    df = frame(spark, ["2,0,y", "0,0,n"], ["a", "b", "y"])
    with pytest.raises(InvalidTrainingData):
        fit_tree(df, ["a", "b"], "y", AB, ["n", "y"])


def test_null_cell_fails_with_derived_domains(spark):
    df = spark.createDataFrame([("0", "n"), (None, "y")], "a string, y string")
    with pytest.raises(InvalidTrainingData):
        fit_tree(df, ["a"], "y")


def test_no_features_is_rejected(spark):
    df = frame(spark, ["y"], ["y"])
    with pytest.raises(ValueError):
        fit_tree(df, [], "y")


def brute_force(rows, feats, domains, classes):
    """Plain recursive ID3 with the same rules, for comparison."""
    B = max([len(domains[f]) for f in feats] + [len(classes)])
    out = {}

    def majority(rs):
        c = Counter(r[-1] for r in rs)
        return max(((n, lab) for lab, n in c.items()), default=(0, None))[1]

    def grow(node, parent, depth, rs, unused, edge):
        c = Counter(r[-1] for r in rs)
        leaf = len(c) <= 1 or not unused
        best = None
        if not leaf:
            def score(i):
                s = 0.0
                for v in domains[feats[i]]:
                    sub = Counter(r[-1] for r in rs if r[i] == v)
                    nv = sum(sub.values())
                    s += (nv * math.log2(nv) if nv else 0.0) - sum(n * math.log2(n) for n in sub.values())
                return round(s / len(rs), 9)
            best = min(unused, key=lambda i: (score(i), i))
        out[node] = (parent, depth, edge, None if leaf else feats[best], leaf, majority(rs), len(rs))
        if not leaf:
            for o, v in enumerate(domains[feats[best]]):
                grow(node * B + o + 1, node, depth + 1, [r for r in rs if r[best] == v], [i for i in unused if i != best], (feats[best], v))

    grow(0, -1, 0, rows, list(range(len(feats))), (None, None))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_matches_brute_force_on_random_tables(spark, seed):
    rnd = random.Random(seed)
    feats = ["f0", "f1", "f2", "f3"]
    domains = {f: [f"v{j}" for j in range(rnd.randint(2, 4))] for f in feats}
    classes = ["c0", "c1", "c2"]
    rows = []
    for _ in range(rnd.randint(20, 120)):
        r = [rnd.choice(domains[f][:-1]) if rnd.random() < 0.8 else rnd.choice(domains[f]) for f in feats]
        label = classes[(hash(tuple(r[:2])) + rnd.randint(0, 1)) % 3] if rnd.random() < 0.7 else rnd.choice(classes)
        rows.append(tuple(r) + (label,))
    rows += rows[:5]
    df = spark.createDataFrame(rows, [*feats, "y"])
    got = {
        r["node_id"]: (r["parent_id"], r["depth"], (r["edge_attr"], r["edge_value"]), r["split_attr"], r["is_leaf"], r["label"], r["n"])
        for r in fit_tree(df, feats, "y", domains, classes).collect()
    }
    assert got == brute_force(rows, feats, domains, classes)


def test_tree_is_unchanged_by_replication_and_partitioning(spark):
    df = frame(spark, TENNIS.split("\n"), TENNIS_COLS)
    base = fit_tree(df, TENNIS_COLS[:4], "Play", TENNIS_DOMAINS, ["Si", "No"])
    tripled = df.union(df).union(df).repartition(5)
    again = fit_tree(tripled, TENNIS_COLS[:4], "Play", TENNIS_DOMAINS, ["Si", "No"])
    key = ["node_id", "split_attr", "is_leaf", "label"]
    assert sorted(tuple(r) for r in base.select(*key).collect()) == sorted(tuple(r) for r in again.select(*key).collect())
    n1 = {r["node_id"]: r["n"] for r in base.collect()}
    n3 = {r["node_id"]: r["n"] for r in again.collect()}
    assert {k: 3 * v for k, v in n1.items()} == n3


def test_children_counts_add_up_to_the_parent(spark):
    path = os.path.join(os.path.dirname(__file__), "data", "car.data")
    rows = [l for l in open(path).read().split("\n") if l]
    nodes = fit_tree(frame(spark, rows, [*CAR_DOMAINS, "class"]), list(CAR_DOMAINS), "class", CAR_DOMAINS, CAR_CLASSES)
    kids = nodes.filter("depth > 0").groupBy(F.col("parent_id").alias("node_id")).agg(F.sum("n").alias("kids"))
    joined = nodes.select("node_id", "n").join(kids, "node_id").select("n", "kids").collect()
    assert joined and all(r["n"] == r["kids"] for r in joined)


def test_resumed_fit_equals_full_fit(spark):
    df = frame(spark, TENNIS.split("\n"), TENNIS_COLS)
    full = fit_tree(df, TENNIS_COLS[:4], "Play", TENNIS_DOMAINS, ["Si", "No"])
    store = LevelStore.fresh(spark, "resume-test")
    assert fit_tree(df, TENNIS_COLS[:4], "Play", TENNIS_DOMAINS, ["Si", "No"], store=store, level_budget=1) is None
    resumed = fit_tree(df, TENNIS_COLS[:4], "Play", TENNIS_DOMAINS, ["Si", "No"], store=store)
    cols = ["node_id", "parent_id", "depth", "edge_attr", "edge_value", "split_attr", "is_leaf", "label", "n"]
    assert sorted(map(tuple, full.select(*cols).collect()), key=repr) == sorted(map(tuple, resumed.select(*cols).collect()), key=repr)
    assert resumed.count() == resumed.select("node_id").distinct().count()


def test_max_depth_stops_growth(spark):
    path = os.path.join(os.path.dirname(__file__), "data", "car.data")
    rows = [l for l in open(path).read().split("\n") if l]
    df = frame(spark, rows, [*CAR_DOMAINS, "class"])
    full = fit_tree(df, list(CAR_DOMAINS), "class", CAR_DOMAINS, CAR_CLASSES)
    cut = fit_tree(df, list(CAR_DOMAINS), "class", CAR_DOMAINS, CAR_CLASSES, max_depth=2)
    assert cut.agg(F.max("depth")).collect()[0][0] == 2
    assert cut.filter("depth = 2 and not is_leaf").count() == 0
    cols = ["node_id", "split_attr", "label", "n"]
    upper = full.filter("depth < 2").select(*cols)
    assert sorted(map(tuple, upper.collect())) == sorted(map(tuple, cut.filter("depth < 2").select(*cols).collect()))


def test_grouped_fit_equals_separate_fits(spark):
    df = frame(spark, TENNIS.split("\n"), TENNIS_COLS)
    grouped = fit_tree(df, TENNIS_COLS[:4], "Play", TENNIS_DOMAINS, ["Si", "No"], by="Wind", used=["Wind"])
    for wind in ["Weak", "Strong"]:
        alone = fit_tree(df.filter(F.col("Wind") == wind), TENNIS_COLS[:4], "Play", TENNIS_DOMAINS, ["Si", "No"], used=["Wind"])
        a = sorted(map(tuple, alone.select("node_id", "split_attr", "label", "n").collect()), key=repr)
        g = sorted(map(tuple, grouped.filter(F.col("Wind") == wind).select("node_id", "split_attr", "label", "n").collect()), key=repr)
        assert a == g


def test_deep_numbering_switches_to_decimal_ids(spark):
    feats = [f"m{i:02d}" for i in range(16)]
    domains = {f: [f"c{j:02d}" for j in range(20)] for f in feats}
    rows = [tuple(f"c{(i * (k + 1)) % 20:02d}" for k in range(16)) + (("ok", "fault")[i % 2],) for i in range(12)]
    nodes = fit_tree(spark.createDataFrame(rows, [*feats, "y"]), feats, "y", domains, ["ok", "fault"])
    assert "decimal" in nodes.schema["node_id"].dataType.simpleString()
    assert nodes.filter("depth = 0").collect()[0]["n"] == 12
