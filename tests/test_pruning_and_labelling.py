"""Pruning on held-back rows and labelling of new lines, against plain walks over the node table."""

import os
import random

import pytest
from pyspark.sql import functions as F

from quercus.operators.pruning import prune
from quercus.operators.tree_ops import attr_map
from quercus.plans.fit import fit_tree
from quercus.plans.text_jobs import predict_text_dataset_lines, prune_text_dataset_trees
from quercus.sources.storage import latest_version

NAMES = ["a", "b", "c"]


def walk(children, nodes, value_of):
    """The nodes from the root to where a row stops."""
    at, seen = 0, [0]
    while not nodes[at].is_leaf:
        at = children.get((at, value_of(nodes[at].split_attr)))
        if at is None:
            return seen, None
        seen.append(at)
    return seen, at


def by_id(rows):
    nodes = {int(r.node_id): r for r in rows}
    return nodes, {(int(r.parent_id), r.edge_value): int(r.node_id) for r in rows if r.depth}


@pytest.mark.parametrize("seed", [1, 2])
def test_pruning_matches_a_recursive_walk(spark, seed):
    rng = random.Random(seed)

    def row():
        a, b, c = (rng.choice("xyz") for _ in NAMES)
        return a, b, c, rng.choice("pq") if rng.random() < 0.3 else ("p" if a == "x" or b == "y" else "q")

    domains = {n: list("xyzw") for n in NAMES}
    grown = fit_tree(spark.createDataFrame([row() for _ in range(60)], [*NAMES, "label"]), NAMES, "label", domains=domains, classes=["p", "q"])
    held = [row() for _ in range(40)]
    got = {int(r.node_id): (r.is_leaf, r.split_attr, r.n_held, r.n_wrong)
           for r in prune(grown, spark.createDataFrame(held, [*NAMES, "label"]), attr_map(NAMES)).collect()}

    nodes, children = by_id(grown.collect())
    n_held, n_wrong = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0)
    for r in held:
        for n in walk(children, nodes, dict(zip(NAMES, r)).get)[0]:
            n_held[n] += 1
            n_wrong[n] += nodes[n].label != r[3]

    def pruned(n):
        below = [pruned(child) for (parent, _), child in children.items() if parent == n]
        cost = sum(c for c, _ in below)
        if nodes[n].is_leaf or n_wrong[n] <= cost:
            return n_wrong[n], {n: (True, None, n_held[n], n_wrong[n])}
        return cost, {n: (False, nodes[n].split_attr, n_held[n], n_wrong[n])} | {k: v for _, left in below for k, v in left.items()}

    cost, want = pruned(0)
    assert got == want and 1 < len(want) < len(nodes)
    assert cost <= sum(n_wrong[n] for n in nodes if nodes[n].is_leaf)


def test_pruned_reports_are_numbered_and_never_longer_than_the_full_ones(spark, tmp_path):
    base = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    rows = prune_text_dataset_trees(spark, base, str(tmp_path / "out")).collect()
    stored = spark.read.parquet(latest_version(spark, str(tmp_path / "out")) + "/nodes")
    assert len(rows) == stored.filter("depth > 0").count() > 0
    for ds in {r.dataset_id for r in rows}:
        mine = sorted((r for r in rows if r.dataset_id == ds), key=lambda r: r.line_no)
        assert [r.line_no for r in mine] == list(range(1, len(mine) + 1))
        root = stored.filter((F.col("dataset_id") == ds) & (F.col("depth") == 0)).first()
        assert sum(r.n_wrong for r in mine if " : " in r.line) < root.n_wrong
        assert sum(r.n_held for r in mine if " : " in r.line) == root.n_held
