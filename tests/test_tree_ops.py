"""Stored-tree operators against a plain Python walk of the same tree."""

import math
import os
from collections import Counter, defaultdict

import pytest

from quercus.plans import parcel_jobs as PJ


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    tree = [r.asDict() for r in spark.read.parquet(os.path.join(sf0001, "tree_nodes.parquet")).collect()]
    parcels = {r["parcel_id"]: r.asDict() for r in PJ.P.distinct_parcels(spark.read.parquet(os.path.join(sf0001, "parcels.parquet"))).collect()}
    view = [r.asDict() for r in PJ.training_rows(spark, sf0001).collect()]
    return tree, parcels, view


def walk(tree, row):
    """Route a row from the root; returns (visited nodes, leaf or None)."""
    by_id = {n["node_id"]: n for n in tree}
    kids = defaultdict(dict)
    for n in tree:
        if n["depth"] > 0:
            kids[n["parent_id"]][n["edge_value"]] = n["node_id"]
    cur, visited = 0, [0]
    while not by_id[cur]["is_leaf"]:
        nxt = kids[cur].get(row.get(by_id[cur]["split_attr"]))
        if nxt is None:
            return visited, None
        cur = nxt
        visited.append(cur)
    return visited, cur


def test_route_parcels_to_leaves(spark, sf0001, tables):
    tree, parcels, _ = tables
    depth = {n["node_id"]: n["depth"] for n in tree}
    got = {r["parcel_id"]: (r["node_id"], r["depth"]) for r in PJ.route_parcels_to_leaves(spark, sf0001).collect()}
    want = {}
    for pid, row in parcels.items():
        leaf = walk(tree, row)[1]
        want[pid] = (leaf, None if leaf is None else depth[leaf])
    assert got == want


def test_predict_parcel_outcomes(spark, sf0001, tables):
    tree, parcels, _ = tables
    label = {n["node_id"]: n["label"] for n in tree}
    got = {r["parcel_id"]: r["predicted"] for r in PJ.predict_parcel_outcomes(spark, sf0001).collect()}
    assert got == {pid: (None if (l := walk(tree, row)[1]) is None else label[l]) for pid, row in parcels.items()}


def test_node_statistics(spark, sf0001, tables):
    tree, _, view = tables
    dist = Counter()
    for row in view:
        for n in walk(tree, row)[0]:
            dist[(n, row["label"])] += 1
    got = {(r["node_id"], r["label"]): r["n"] for r in PJ.node_class_distribution(spark, sf0001).collect()}
    assert got == dict(dist)
    maj = {r["node_id"]: (r["majority"], r["n"]) for r in PJ.node_majority_label(spark, sf0001).collect()}
    pure = {r["node_id"]: (r["n_classes"], r["is_pure"]) for r in PJ.node_purity(spark, sf0001).collect()}
    for n in tree:
        cells = {lab: c for (node, lab), c in dist.items() if node == n["node_id"]}
        best = max(((c, lab) for lab, c in cells.items()), default=(0, None))[1]
        assert maj[n["node_id"]] == (best, sum(cells.values()))
        assert pure[n["node_id"]] == (len(cells), len(cells) <= 1)


def test_leaf_rules_and_report_order(spark, sf0001, tables):
    tree, _, _ = tables
    by_id = {n["node_id"]: n for n in tree}

    def tests_of(nid):
        out = []
        while by_id[nid]["depth"] > 0:
            out.append(f"{by_id[nid]['edge_attr']} = {by_id[nid]['edge_value']}")
            nid = by_id[nid]["parent_id"]
        return " AND ".join(reversed(out))

    rules = {r["node_id"]: (r["rule"], r["label"], r["depth"]) for r in PJ.leaf_rules(spark, sf0001).collect()}
    assert rules == {n["node_id"]: (tests_of(n["node_id"]), n["label"], n["depth"]) for n in tree if n["is_leaf"]}

    kids = defaultdict(list)
    for n in tree:
        if n["depth"] > 0:
            kids[n["parent_id"]].append(n)
    order = []

    def dfs(nid):
        for k in sorted(kids[nid], key=lambda c: c["node_id"] - c["parent_id"] * 13 - 1):
            leaf = f" : {k['label'] if k['label'] is not None else 'null'}" if k["is_leaf"] else ""
            order.append(("|----" * (k["depth"] - 1)) + f"{k['edge_attr']} = {k['edge_value']}{leaf}")
            dfs(k["node_id"])

    dfs(0)
    got = [r["line"] for r in PJ.render_tree_report(spark, sf0001).orderBy("line_no").collect()]
    assert got == order


def test_score_requests_and_confusion(spark, sf0001, tables):
    tree, _, view = tables
    label = {n["node_id"]: n["label"] for n in tree}
    reqs = [r.asDict() for r in spark.read.parquet(os.path.join(sf0001, "score_requests.parquet")).collect()]
    got = {r["request_id"]: (r["node_id"], r["label"]) for r in PJ.score_requests_with_tree(spark, sf0001).collect()}
    want = {}
    for r in reqs:
        leaf = walk(tree, r)[1]
        want[r["request_id"]] = (leaf, None if leaf is None else label[leaf])
    assert got == want
    conf = Counter()
    for row in view:
        leaf = walk(tree, row)[1]
        conf[(row["label"], None if leaf is None else label[leaf])] += 1
    assert {(r["actual"], r["predicted"]): r["n"] for r in PJ.confusion_matrix_parcels(spark, sf0001).collect()} == dict(conf)


def test_grow_one_level_keeps_tree_and_adds_children(spark, sf0001, tables):
    tree, _, _ = tables
    grown = PJ.grow_one_level(spark, sf0001)
    best = {r["node_id"]: r["best_attr"] for r in PJ.best_split_per_leaf(spark, sf0001).collect()}
    rows = {r["node_id"]: r for r in grown.collect()}
    assert set(n["node_id"] for n in tree) <= set(rows)
    for nid, attr in best.items():
        assert rows[nid]["split_attr"] == attr and not rows[nid]["is_leaf"]
        kids = [r for r in rows.values() if r["parent_id"] == nid]
        assert kids and all(k["edge_attr"] == attr and k["is_leaf"] for k in kids)
        assert sum(k["n"] for k in kids) == rows[nid]["n"]


def entropy_after(rows, attr):
    """Conditional class entropy of the rows once they are split by an attribute."""
    parts = defaultdict(Counter)
    for row in rows:
        parts[row[attr]][row["label"]] += 1
    return -sum(c * math.log2(c / part.total()) for part in parts.values() for c in part.values()) / len(rows)


def most_frequent(rows):
    counts = Counter(r["label"] for r in rows)
    return max(((c, label) for label, c in counts.items()), default=(0, None))[1]


def test_next_level_matches_a_plain_walk(spark, sf0001, tables):
    tree, _, view = tables
    schema = PJ.parcel_schema(spark, sf0001)
    domains, by_id = schema.as_dict(), {n["node_id"]: n for n in tree}
    reached, visits = defaultdict(list), defaultdict(list)
    for row in view:
        visited, leaf = walk(tree, row)
        reached[leaf].append(row)
        for node in visited:
            visits[node].append(row)
    best, children, frontier = {}, {}, set()
    for leaf, rows in reached.items():
        up, used = leaf, set()
        while leaf is not None and by_id[up]["depth"]:
            used.add(by_id[up]["edge_attr"])
            up = by_id[up]["parent_id"]
        unused = [f for f in schema.features if f not in used]
        if leaf is None or not unused or len({r["label"] for r in rows}) < 2:
            continue
        scores = [round(entropy_after(rows, f), 9) for f in unused]
        attr = unused[scores.index(min(scores))]
        best[leaf] = (attr, min(scores), len(rows))
        frontier |= {(r["parcel_id"], leaf, r["label"]) for r in rows}
        for k, value in enumerate(domains[attr]):
            there = [r for r in rows if r[attr] == value]
            children[leaf * 13 + k + 1] = (leaf, by_id[leaf]["depth"] + 1, attr, value, k, [f for f in unused if f != attr], there)

    assert best and {r.node_id: (r.best_attr, round(r.cond_entropy, 9), r.n) for r in PJ.best_split_per_leaf(spark, sf0001).collect()} == best
    assert {tuple(r) for r in PJ.frontier_rows(spark, sf0001).collect()} == frontier
    assert {r.node_id: tuple(r)[1:] for r in PJ.expand_children(spark, sf0001).collect()} == {i: c[:6] for i, c in children.items()}

    grown = PJ.grow_one_level(spark, sf0001)
    assert not any("/parcels.parquet" in f or "/parcel_events.parquet" in f for f in grown.inputFiles())
    want = {i: (*c[:4], None, True, most_frequent(c[6]), len(c[6])) for i, c in children.items()}
    for i, n in by_id.items():
        split = best[i][0] if i in best else n["split_attr"]
        want[i] = (n["parent_id"], n["depth"], n["edge_attr"], n["edge_value"], split, n["is_leaf"] and i not in best,
                   most_frequent(visits[i]), len(visits[i]))
    assert {r.node_id: tuple(r)[1:] for r in grown.collect()} == want


def test_report_has_a_line_for_every_node_of_an_odd_tree(spark, data_root):
    base = os.path.join(data_root, "odd")
    lines = PJ.render_tree_report(spark, base).collect()
    n_nodes = spark.read.parquet(os.path.join(base, "tree_nodes.parquet")).filter("depth > 0").count()
    assert len(lines) == n_nodes
    assert all(r["line"] is not None for r in lines)
    assert sorted(r["line_no"] for r in lines) == list(range(1, n_nodes + 1))
