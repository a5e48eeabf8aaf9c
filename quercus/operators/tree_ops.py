"""Operators over a stored tree: paths, routing, per-node statistics and readable output.

A tree is a node table (``node_id, parent_id, depth, edge_attr, edge_value, split_attr,
is_leaf, label``), optionally with a group key when several trees are stored together.
Rows are routed level by level: at each depth, rows sitting at an inner node look up the child
whose ``edge_value`` equals their value of the node's ``split_attr`` (exact match). Each level
is one hash join of node and value with that depth's edges. The edges of a level are broadcast while they are small, so only
the levels of a very large tree that are large themselves shuffle the rows, which are spread over many nodes by then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quercus.functions.columns import majority
from quercus.functions.numbering import dense_number
from quercus.sources.storage import new_scratch_path

#: Levels up to this estimated size are sent to every executor; larger ones are joined by shuffle.
BROADCAST_TREE_BYTES = 64 << 20


def _keys(group: Sequence[str]) -> list[str]:
    return list(group)


def max_depth_of(nodes: DataFrame) -> int:
    """Deepest level of the tree (a one-row aggregate)."""
    d = nodes.agg(F.max("depth")).collect()[0][0]
    return int(d or 0)


def _maybe_broadcast(df: DataFrame, n_bytes: int) -> DataFrame:
    return F.broadcast(df) if n_bytes <= BROADCAST_TREE_BYTES else df


def tree_bytes(nodes: DataFrame) -> int:
    """Estimated memory of a node table: its strings and 100 bytes for each node."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c in ("edge_value", "split_attr", "label")]
    return nodes.agg(F.sum(F.lit(100) + texts[0] + texts[1] + texts[2])).collect()[0][0] or 0


def with_paths(nodes: DataFrame, group: Sequence[str] = (), branching: int | None = None) -> DataFrame:
    """Add ``path`` (ordinals from the root) and ``used`` (split attributes above each node).

    Without an ``ordinal`` column it is recovered from the numbering:
    ``node_id - parent_id * branching - 1``. One join per level, chained in a single plan.
    """
    g = _keys(group)
    if "ordinal" not in nodes.columns:
        if branching is None:
            raise ValueError("branching is needed to recover child ordinals")
        nodes = nodes.withColumn(
            "ordinal",
            F.when(F.col("depth") > 0, (F.col("node_id") - F.col("parent_id") * F.lit(branching) - 1).cast("int")),
        )
    nodes = nodes.drop("path", "used")
    depth = max_depth_of(nodes)
    level = nodes.filter(F.col("depth") == 0).withColumn("path", F.array().cast(T.ArrayType(T.IntegerType()))).withColumn(
        "used", F.array().cast(T.ArrayType(T.StringType()))
    )
    out = level
    for d in range(1, depth + 1):
        parents = level.select(*g, F.col("node_id").alias("parent_id"), F.col("path").alias("_pp"), F.col("used").alias("_pu"))
        level = (
            nodes.filter(F.col("depth") == d)
            .join(parents, [*g, "parent_id"])
            .withColumn("path", F.array_append("_pp", F.col("ordinal")))
            .withColumn("used", F.array_append("_pu", F.col("edge_attr")))
            .drop("_pp", "_pu")
        )
        out = out.unionByName(level)
    return out


def report_line() -> Column:
    """``'|----'`` per level below the first, ``attr = value``, and ``' : label'`` on leaves.

    A missing label, attribute or value is written as ``null``, so every node has a line.
    """
    def text(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("null"))

    leaf = F.when(F.col("is_leaf"), F.concat(F.lit(" : "), text("label"))).otherwise(F.lit(""))
    return F.concat(F.repeat(F.lit("|----"), F.col("depth") - 1), text("edge_attr"), F.lit(" = "), text("edge_value"), leaf)


def render_report(nodes: DataFrame, group: Sequence[str] = (), branching: int | None = None) -> DataFrame:
    """One line per non-root node in depth-first order, children in domain order.

    Columns: ``[group...,] line_no, line, node_id``; ``line_no`` counts from 1 per tree.
    The order key is the path of ordinals, which sorts depth-first; numbering is a range-
    partitioned sort with per-partition offsets, never a single-task window.
    """
    g = _keys(group)
    if "path" not in nodes.columns:
        nodes = with_paths(nodes, g, branching)
    lines = nodes.filter(F.col("depth") > 0).select(*g, "node_id", "path", report_line().alias("line"))
    numbered = dense_number(lines, ["path"], "line_no", restart_by=g)
    return numbered.select(*g, "line_no", "line", "node_id")


def leaf_rules(nodes: DataFrame, group: Sequence[str] = (), branching: int | None = None) -> DataFrame:
    """Each leaf as the conjunction of its tests from the root (``a = v AND b = w``) and its label."""
    g = _keys(group)
    base = nodes.drop("path", "used")
    depth = max_depth_of(base)
    level = base.filter(F.col("depth") == 0).withColumn("tests", F.array().cast(T.ArrayType(T.StringType())))
    out = level
    for d in range(1, depth + 1):
        parents = level.select(*g, F.col("node_id").alias("parent_id"), F.col("tests").alias("_pt"))
        level = (
            base.filter(F.col("depth") == d)
            .join(parents, [*g, "parent_id"])
            .withColumn("tests", F.array_append("_pt", F.concat(F.col("edge_attr"), F.lit(" = "), F.col("edge_value"))))
            .drop("_pt")
        )
        out = out.unionByName(level)
    return out.filter("is_leaf").select(*g, "node_id", F.array_join("tests", " AND ").alias("rule"), "label", "depth")


def _edges(nodes: DataFrame, group: Sequence[str]) -> DataFrame:
    """The edges of a tree: from which node and value to which child, with what the child does."""
    return _stored(nodes.filter((F.col("depth") > 0) & F.col("edge_value").isNotNull()).select(
        *group, F.col("parent_id").alias("node_id"), F.col("edge_value").alias("_value"), "depth", F.col("node_id").alias("_kid"),
        F.col("edge_attr").alias("_edge"), *_at_node("_kid_split", "_kid_label")))


def _at_node(split: str, label: str) -> list[Column]:
    """The attribute that an inner node asks for, and the label that a leaf gives."""
    return [F.when(~F.col("is_leaf"), F.col("split_attr")).alias(split), F.when(F.col("is_leaf"), F.col("label")).alias(label)]


def _stored(steps: DataFrame) -> DataFrame:
    """Write the steps of a tree, so that its levels are read from storage and not each worked out anew."""
    path = new_scratch_path(steps.sparkSession, "tree-steps")
    steps.write.parquet(path)
    return steps.sparkSession.read.schema(steps.schema).parquet(path)


def route(rows: DataFrame, nodes: DataFrame, attrs: Column, group: Sequence[str] = (),
          visited: bool = False) -> DataFrame:
    """Route rows from the root to a leaf; adds ``node_id`` (NULL when stuck) and ``leaf_depth``.

    ``attrs`` is a ``map<string,string>`` column from attribute name to the row's value. With
    ``visited``, also adds ``visited``: every node the row reached, the stopping node included,
    and ``used``: the attributes that the edges on its way name.
    """
    return _walk(rows, nodes, attrs, group, visited).drop("_label")


def _walk(rows: DataFrame, nodes: DataFrame, attrs: Column, group: Sequence[str], visited: bool = False) -> DataFrame:
    """``route``, with the label of the leaf as ``_label``."""
    g = _keys(group)
    edges = _edges(nodes, g)
    text = [F.coalesce(F.octet_length(c), F.lit(0)) for c in ("_value", "_edge", "_kid_split", "_kid_label")]
    sizes = dict(edges.groupBy("depth").agg(F.sum(F.lit(100) + sum(text[1:], text[0]))).collect())
    roots = nodes.filter(F.col("depth") == 0).select(*g, "node_id", *_at_node("_split", "_label"))
    cur = (rows.withColumn("_attrs", attrs).withColumn("node_id", F.lit(0).cast(nodes.schema["node_id"].dataType))
           .join(roots if g else F.broadcast(roots), [*g, "node_id"], "left").withColumn("leaf_depth", F.lit(0)))
    if visited:
        cur = cur.withColumn("visited", F.array(F.col("node_id"))).withColumn("used", F.array().cast("array<string>"))
    for depth in range(1, max(sizes, default=0) + 1):
        level = _maybe_broadcast(edges.filter(F.col("depth") == depth).drop("depth"), sizes.get(depth, 0))
        cur = cur.withColumn("_value", F.try_element_at("_attrs", F.col("_split"))).join(level, [*g, "node_id", "_value"], "left")
        asked, moved = F.col("_split").isNotNull(), F.col("_kid").isNotNull()
        new = {"node_id": F.when(asked, F.col("_kid")).otherwise(F.col("node_id")),
               "leaf_depth": F.when(asked, F.when(moved, F.lit(depth))).otherwise(F.col("leaf_depth")),
               "_split": F.col("_kid_split"),
               "_label": F.when(asked, F.col("_kid_label")).otherwise(F.col("_label"))}
        if visited:
            new["visited"] = F.when(moved, F.array_append("visited", F.col("_kid"))).otherwise(F.col("visited"))
            new["used"] = F.when(moved, F.array_append("used", F.col("_edge"))).otherwise(F.col("used"))
        cur = cur.withColumns(new).drop("_value", "_kid", "_edge", "_kid_split", "_kid_label")
    # an inner node without children leads nowhere
    stuck = F.col("_split").isNotNull()
    return cur.withColumns({c: F.when(~stuck, F.col(c)) for c in ("node_id", "leaf_depth")}).drop("_attrs", "_split")


def attr_map(names: Sequence[str]) -> Column:
    """``map<string,string>`` from attribute name to the row's value of that column."""
    parts: list[Column] = []
    for n in names:
        parts += [F.lit(n), F.col(n).cast("string")]
    return F.create_map(*parts)


def predict(rows: DataFrame, nodes: DataFrame, attrs: Column | Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Route rows and attach the leaf's label as ``predicted`` (NULL when stuck or empty leaf).

    ``attrs`` names the attribute columns, or is a map from attribute name to value.
    """
    routed = _walk(rows, nodes, attrs if isinstance(attrs, Column) else attr_map(attrs), group)
    return routed.withColumnRenamed("_label", "predicted")


def node_class_distribution(rows: DataFrame, nodes: DataFrame, names: Sequence[str], label: str = "label",
                            group: Sequence[str] = ()) -> DataFrame:
    """Per node and class, the rows whose route passes through the node (true counts)."""
    g = _keys(group)
    routed = route(rows, nodes, attr_map(names), g, visited=True).withColumn("n", F.lit(1))
    return visited_classes(routed.withColumnRenamed(label, "label"), g)


def visited_classes(routed: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per node and ``label``, the sum of ``n`` over the routed rows that ``visited`` the node."""
    g = _keys(group)
    return (routed.select(*g, F.explode("visited").alias("node_id"), "label", "n")
            .groupBy(*g, "node_id", "label").agg(F.sum("n").alias("n")))


def node_majority(dist: DataFrame, nodes: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per node of the tree: ``majority`` label (ties to the greatest), ``n`` rows, ``n_classes``."""
    g = _keys(group)
    stats = dist.groupBy(*g, "node_id").agg(
        majority("n", "label").alias("majority"),
        F.sum("n").alias("n"),
        F.count_if(F.col("n") > 0).cast("int").alias("n_classes"),
    )
    return nodes.select(*g, "node_id").join(stats, [*g, "node_id"], "left").select(
        *g, "node_id", "majority", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_classes", F.lit(0)).cast("int").alias("n_classes"),
    )


def leaf_counts(rows: DataFrame, nodes: DataFrame, features: Sequence[str], label: str = "label",
                group: Sequence[str] = ()) -> DataFrame:
    """Value-by-class tables of every unused attribute at every leaf, in one pass over the rows."""
    routed = route(rows, nodes, attr_map(features), group, visited=True).withColumn("n", F.lit(1))
    return unused_counts(routed.withColumnRenamed(label, "label"), features, group)


def unused_counts(routed: DataFrame, features: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Per leaf, attribute that did not decide the way there, value and ``label``: the sum of ``n``."""
    g = _keys(group)
    melted = routed.filter(F.col("node_id").isNotNull()).select(
        *g, "node_id", "label", "n", F.explode(unused(features)).alias("attr"), attr_map(features).alias("_attrs"))
    return (melted.groupBy(*g, "node_id", "attr", F.element_at("_attrs", F.col("attr")).alias("value"), "label")
            .agg(F.sum("n").alias("n")))


def unused(features: Sequence[str]) -> Column:
    """The attributes, in header order, that did not decide a routed row's way."""
    return F.array_except(F.array(*[F.lit(f) for f in features]), F.col("used"))


def share_out(rows: DataFrame, key: str, nodes: DataFrame, attrs: Column, sizes: DataFrame) -> DataFrame:
    """The most likely label of each row, also where values are missing or unknown.

    A row starts at the root with weight 1. Where its value of the split attribute leads to no child, it goes to all
    children, its weight shared by their ``n`` in ``sizes``; if these are all 0 it stays. Weight counts for the label of the
    node where it ends or, if that is NULL, for the nearest label above. Returns ``key``, ``label`` (the greatest
    weight, compared rounded to 9 decimals, ties to the greatest label) and ``confidence``, its weight. Both are NULL where
    no label has weight.
    """
    kids = (nodes.filter("depth > 0").select("node_id", "parent_id", "edge_value").join(sizes.select("node_id", "n"), "node_id", "left").groupBy(F.col("parent_id").alias("node_id"))
            .agg(F.collect_list(F.struct("edge_value", "node_id", F.coalesce("n", F.lit(0)).alias("n"))).alias("_kids")))
    steps = nodes.select("node_id", "depth", F.col("label").alias("_label"), F.col("split_attr").alias("_split")).join(kids, "node_id", "left")
    steps = _stored(steps)
    size = tree_bytes(nodes)
    at = rows.select(key, attrs.alias("_attrs"), F.lit(0).cast(nodes.schema["node_id"].dataType).alias("node_id"),
                     F.lit(1.0).alias("_weight"), F.lit(None).cast("string").alias("_above"))
    for depth in range(max_depth_of(nodes) + 1):
        here = at.join(_maybe_broadcast(steps.filter(F.col("depth") == depth).drop("depth"), size), "node_id", "left")
        value = F.try_element_at(F.col("_attrs"), F.col("_split"))
        here = here.withColumn("_known", F.filter("_kids", lambda k: k["edge_value"] == value))
        total = F.aggregate("_kids", F.lit(0).cast("long"), lambda n, k: n + k["n"])
        # one way down with all the weight, or all ways with their shares, or none
        way = lambda node, part: F.struct(node.alias("node_id"), part.cast("double").alias("part"))
        ways = (F.when(F.size("_known") > 0, F.transform("_known", lambda k: way(k["node_id"], F.lit(1))))
                .when(total > 0, F.transform(F.filter("_kids", lambda k: k["n"] > 0), lambda k: way(k["node_id"], k["n"] / total)))
                .otherwise(F.array(way(F.col("node_id"), F.lit(1)))))
        at = here.select(key, "_attrs", "_weight", F.coalesce("_label", "_above").alias("_above"), F.explode(ways).alias("_way")).select(
            key, "_attrs", "_way.node_id", (F.col("_weight") * F.col("_way.part")).alias("_weight"), "_above")
    weights = at.groupBy(key, F.col("_above").alias("label")).agg(F.sum("_weight").alias("w"))
    best = F.max(F.when(F.col("label").isNotNull(), F.struct(F.round("w", 9).alias("r"), "label", "w")))
    return weights.groupBy(key).agg(best.alias("b")).select(key, "b.label", F.col("b.w").alias("confidence"))
