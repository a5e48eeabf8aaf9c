"""Multiway decision-tree learner (ID3 with the rules below), one level per pass over the data.

Rules:

- The root holds all rows. A node's label is its most frequent class, ties to the greatest
  label; a node with no rows is a leaf with a NULL label.
- A node is a leaf when at most one class occurs, when no attribute is left unused on its
  path, or when it sits at ``max_depth``.
- Otherwise it splits on the unused attribute with the lowest conditional class entropy,
  compared rounded to 9 decimals, ties to the earliest attribute; there is no minimum gain.
- A split makes one child per *declared* value, in domain order, rows or not.
- Node ids: root 0, child ``parent * B + ordinal + 1`` with ``B`` the largest declared domain
  (class domain included). Ids use ``bigint`` and switch to ``decimal(38,0)`` when the deepest
  possible id would overflow it. Where even 38 digits are too few, as with many attributes of many
  values, the nodes that exist are counted instead: level by level, in path order, from the root's 0.

Plan per level, all on Spark:

1. ``counts``: the current rows (``node_id``, ordinal array ``vals``, ``label``, ``weight``,
   ``unused``) explode their unused attributes and aggregate to
   ``(node, attribute, value, label) -> n``. Partial aggregation runs map-side, and the
   four-part key spreads even the root level, which has a single node, over all reducers.
2. Scores, best split and the children's class totals all derive from that small counts
   table; the children are generated from the declared domains, so empty branches exist.
3. Rows advance one edge with a join against the split nodes (broadcast while the frontier
   is small, a shuffle join beyond that) and rows in closed children are dropped.

Equal rows are collapsed into a weight once, before the first level, so later levels cost in
proportion to distinct attribute combinations rather than input rows. The nodes of every level, and
the rows now and then, are written under a store folder and committed with a marker, which cuts the
lineage, survives lost executors and lets an interrupted fit resume from its last level.

Several trees can grow at once: every table carries a group key ``_g`` (a constant for a
single tree), so per-group fits share the same passes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quercus.functions.columns import majority, xlog2x
from quercus.functions.numbering import dense_number
from quercus.sources.storage import committed_path, content_bytes, list_names, new_scratch_path, read_committed, write_committed

LONG_ID = T.LongType()
WIDE_ID = T.DecimalType(38, 0)
BROADCAST_BYTES_LIMIT = 16 * 1024 * 1024

NODE_COLUMNS = ["node_id", "parent_id", "depth", "edge_attr", "edge_value", "split_attr", "is_leaf", "label", "n"]


def id_type_for(branching: int, depth: int) -> T.DataType | None:
    """``bigint`` when every id down to ``depth`` fits, else ``decimal(38,0)``; None when 38 digits are too few."""
    largest = sum(branching ** i for i in range(depth + 1))
    if largest < 2 ** 63:
        return LONG_ID
    return WIDE_ID if largest < 10 ** 38 else None


@dataclass
class LevelStore:
    """Committed tables of one fit: ``level-DDD/nodes`` for each level and ``level-DDD/rows`` for some."""

    spark: SparkSession
    root: str
    node_schema: T.StructType | None = None

    @staticmethod
    def fresh(spark: SparkSession, name: str = "tree-fit") -> "LevelStore":
        return LevelStore(spark, new_scratch_path(spark, name))

    def _name(self, depth: int, part: str) -> str:
        return f"level-{depth:03d}/{part}"

    def levels(self, part: str) -> list[int]:
        """The levels at which ``nodes`` or ``rows`` are committed."""
        names = (re.fullmatch(rf"level-(\d+)__{part}", n) for n in list_names(self.spark, f"{self.root}/_commits"))
        return sorted(int(m[1]) for m in names if m)

    def write_rows(self, depth: int, df: DataFrame) -> DataFrame:
        return self.spark.read.schema(df.schema).parquet(write_committed(df, self.root, self._name(depth, "rows")))

    def read_rows(self, depth: int) -> DataFrame:
        return read_committed(self.spark, self.root, self._name(depth, "rows"))

    def write_nodes(self, depth: int, df: DataFrame) -> None:
        """Commit the nodes of one level, by depth and by whether they are open."""
        self.node_schema = self.node_schema or df.schema
        write_committed(df, self.root, self._name(depth, "nodes"), partition_by=["depth", "is_open"])

    def _path(self, depth: int) -> str:
        path = committed_path(self.spark, self.root, self._name(depth, "nodes"))
        if path is None:
            raise ValueError(f"level {depth} of {self.root} is not committed")
        return path

    def open_bytes(self, depth: int) -> int | None:
        """Size of the level's open nodes on storage, None when no node is open (no job runs)."""
        return content_bytes(self.spark, f"{self._path(depth)}/depth={depth}/is_open=true")

    def read_nodes(self, depth: int | None = None) -> DataFrame:
        """The nodes of one level, or all of them."""
        paths = [self._path(d) for d in ([depth] if depth is not None else self.levels("nodes"))]
        self.node_schema = self.node_schema or self.spark.read.parquet(paths[0]).schema
        parts = [self.spark.read.schema(self.node_schema).parquet(path) for path in paths]
        nodes = reduce(DataFrame.unionByName, parts)
        return nodes if depth is None else nodes.filter(F.col("depth") == depth)


def _small(df: DataFrame, n_bytes: int | None) -> DataFrame:
    """Broadcast ``df`` if its size is known to be small."""
    return F.broadcast(df) if n_bytes is not None and n_bytes <= BROADCAST_BYTES_LIMIT else df


def _open_flag(n_classes: Column, unused: Column, depth: Column, max_depth: int | None) -> Column:
    flag = (n_classes > 1) & (F.size(unused) > 0)
    if max_depth is not None:
        flag = flag & (depth < F.lit(max_depth))
    return flag


def _root_nodes(rows: DataFrame, groups: DataFrame, id_type: T.DataType, max_depth: int | None) -> DataFrame:
    dist = rows.groupBy("_g", "label").agg(F.sum("weight").alias("n"))
    stats = dist.groupBy("_g").agg(
        F.sum("n").alias("n"),
        majority("n", "label").alias("label"),
        F.count_if(F.col("n") > 0).cast("int").alias("n_classes"),
    )
    root = groups.join(stats, "_g", "left")
    return root.select(
        "_g",
        F.lit(0).cast(id_type).alias("node_id"),
        F.lit(-1).cast(id_type).alias("parent_id"),
        F.lit(0).alias("depth"),
        F.array().cast(T.ArrayType(T.IntegerType())).alias("path"),
        F.lit(None).cast("int").alias("ordinal"),
        F.lit(None).cast("int").alias("edge_attr_idx"),
        F.lit(None).cast("string").alias("edge_attr"),
        F.lit(None).cast("string").alias("edge_value"),
        F.col("label").cast("string").alias("label"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.col("n_classes"), F.lit(0)).cast("int").alias("n_classes"),
        F.col("unused"),
        F.col("branching").cast("long").alias("branching"),
        F.array().cast("array<boolean>").alias("open_kids"),
    ).withColumn("is_open", _open_flag(F.col("n_classes"), F.col("unused"), F.col("depth"), max_depth))


def level_counts(rows: DataFrame) -> DataFrame:
    """``(_g, node_id, attr_idx, ord, label) -> n`` over each row's unused attributes."""
    melted = rows.select("_g", "node_id", "label", "weight", "vals", F.explode("unused").alias("attr_idx"))
    return melted.groupBy(
        "_g", "node_id", "attr_idx", F.element_at("vals", F.col("attr_idx") + 1).alias("ord"), "label"
    ).agg(F.sum("weight").alias("n"))


def attribute_scores(counts: DataFrame, keys: list[str], attr: str = "attr_idx", value: str = "ord") -> DataFrame:
    """Per ``keys`` and attribute: ``n``, ``score = sum_v (n_v log2 n_v - sum_c n_vc log2 n_vc)``
    (``N`` times the conditional class entropy) and ``cond_entropy = score / n``."""
    per_value = counts.groupBy(*keys, attr, value).agg(
        F.sum("n").alias("n_v"), F.sum(xlog2x("n")).alias("s_v")
    )
    return per_value.groupBy(*keys, attr).agg(
        F.sum("n_v").alias("n"), F.sum(xlog2x("n_v") - F.col("s_v")).alias("score")
    ).withColumn("cond_entropy", F.col("score") / F.col("n").cast("double"))


def best_attribute(scores: DataFrame, keys: list[str], attr: str = "attr_idx") -> DataFrame:
    """Lowest ``cond_entropy`` rounded to 9 decimals, ties to the lowest attribute index."""
    best = scores.groupBy(*keys).agg(
        F.min(F.struct(F.round("cond_entropy", 9).alias("k"), F.col(attr).alias("a"), F.col("cond_entropy").alias("ce"))).alias("b")
    )
    return best.select(*keys, F.col("b.a").alias(attr), F.col("b.ce").alias("cond_entropy"))


def _grow_level(frontier: DataFrame, counts: DataFrame, feature_domains: DataFrame, id_type: T.DataType | None,
                max_depth: int | None, open_bytes: int | None) -> DataFrame:
    """Children of every frontier node, with class totals taken from the parent's counts.

    ``counts`` is the level's contingency table, hash-partitioned by node. Three chained
    aggregations on the node key then stay inside that partitioning with no join and no
    further exchange: per value (class totals, majority), per attribute (score and the
    values seen with their totals) and per node (the best attribute by rounded conditional
    entropy then index, and that attribute's values via ``min_by``). Declared values that were not
    seen are added from the attribute's domain, so they still get a child. This takes time in
    proportion to the number of values. A node's counts are bounded by its declared domains
    times the classes, so one node per task is never too much. The first child of a node tells in ``open_kids``
    which of its children are open.
    """
    node = ["_g", "node_id"]
    per_value = counts.groupBy(*node, "attr_idx", "ord").agg(
        F.sum("n").alias("n_v"),
        F.sum(xlog2x("n")).alias("s_v"),
        majority("n", "label").alias("label"),
        F.count_if(F.col("n") > 0).cast("int").alias("n_classes"),
    )
    per_attr = per_value.groupBy(*node, "attr_idx").agg(
        F.sum("n_v").alias("n"),
        F.sum(xlog2x("n_v") - F.col("s_v")).alias("score"),
        F.collect_list(F.struct("ord", F.col("n_v").alias("n"), "label", "n_classes")).alias("seen"),
    )
    key = F.struct(F.round(F.col("score") / F.col("n").cast("double"), 9).alias("k"), F.col("attr_idx").alias("a"))
    decided = per_attr.groupBy(*node).agg(F.min(key)["a"].alias("split_idx"), F.min_by("seen", key).alias("seen"))
    parents = _small(frontier.select(*node, "depth", "path", "unused", "branching"), open_bytes)
    shared = "_g" not in feature_domains.columns
    dom = feature_domains.select(
        *([] if shared else ["_g"]), F.col("attr_idx").alias("split_idx"), F.col("attr").alias("edge_attr"), "values"
    )
    kids = decided.join(parents, node).join(dom, ["split_idx"] if shared else ["_g", "split_idx"])
    unseen = F.array_except(F.sequence(F.lit(0), F.size("values") - 1), F.transform("seen", lambda k: k["ord"]))
    empty = F.transform(unseen, lambda o: F.struct(
        o.alias("ord"), F.lit(0).cast("long").alias("n"), F.lit(None).cast("string").alias("label"), F.lit(0).alias("n_classes")))
    kids = kids.withColumn("all", F.array_sort(F.concat("seen", empty)))
    can_open = F.size("unused") > 1
    if max_depth is not None:
        can_open = can_open & (F.col("depth") + 1 < F.lit(max_depth))
    open_kids = F.when(can_open, F.transform("all", lambda k: k["n_classes"] > 1))
    kids = kids.withColumn("open_kids", open_kids)
    child = F.transform("all", lambda k: F.struct(
        k.alias("stats"), F.element_at("values", k["ord"] + 1).alias("edge_value"), F.when(k["ord"] == 0, F.col("open_kids")).alias("open_kids")))
    kids = kids.select(
        "_g", F.col("node_id").alias("parent_id"), (F.col("depth") + 1).alias("depth"), "path", "split_idx", "edge_attr", "branching",
        F.array_remove("unused", F.col("split_idx")).alias("unused"), F.explode(child).alias("kid"))
    ordinal = F.col("kid.stats.ord")
    node_id = F.lit(None).cast(LONG_ID) if id_type is None else (F.col("parent_id") * F.col("branching") + ordinal + 1).cast(id_type)
    kids = kids.select(
        "_g",
        node_id.alias("node_id"),
        F.col("parent_id").cast(id_type or LONG_ID).alias("parent_id"),
        "depth",
        F.array_append("path", ordinal).alias("path"),
        ordinal.cast("int").alias("ordinal"),
        F.col("split_idx").alias("edge_attr_idx"),
        "edge_attr",
        "kid.edge_value",
        "kid.stats.label",
        "kid.stats.n",
        "kid.stats.n_classes",
        "unused",
        "branching",
        F.coalesce("kid.open_kids", F.array().cast("array<boolean>")).alias("open_kids"),
    )
    return kids.withColumn("is_open", _open_flag(F.col("n_classes"), F.col("unused"), F.col("depth"), max_depth))


def _count_on(children: DataFrame, above: DataFrame) -> DataFrame:
    """Number the children in path order, from each tree's greatest number in the level above on."""
    last = above.groupBy("_g").agg(F.max("node_id").alias("_last"))
    ranked = dense_number(children, ["parent_id", "ordinal"], "_place", restart_by=["_g"], number_type="long")
    return ranked.join(last, "_g").withColumn("node_id", F.col("_last") + F.col("_place")).select(children.columns)


def _advance_rows(rows: DataFrame, children: DataFrame, parents_bytes: int | None) -> DataFrame:
    """Move each row one edge down and keep it only if its child is still open.

    The first child of a node carries the node's split attribute and which of the children are open. Children are
    numbered in a row, so it says it all and nothing is aggregated. First children are broadcast when the parents' size is
    under the limit, else joined with a shuffle on the node key.
    """
    moves = children.filter((F.col("ordinal") == 0) & F.exists("open_kids", lambda is_open: is_open)).select(
        "_g", F.col("parent_id").alias("node_id"), F.col("node_id").alias("first_kid"), "open_kids", F.col("edge_attr_idx").alias("split_idx"))
    moved = rows.join(_small(moves, parents_bytes), ["_g", "node_id"]).withColumn(
        "ord", F.element_at("vals", F.col("split_idx") + 1)
    )
    return moved.filter(F.element_at("open_kids", F.col("ord") + 1)).select(
        "_g", (F.col("first_kid") + F.col("ord")).cast(children.schema["node_id"].dataType).alias("node_id"), "vals", "label", "weight",
        F.array_remove("unused", F.col("split_idx")).alias("unused"),
    )


#: Levels after which the rows are stored again.
MATERIALIZE_EVERY = 3


def grow_trees(store: LevelStore, rows: DataFrame, feature_domains: DataFrame, groups: DataFrame,
               *, id_type: T.DataType | None = LONG_ID, max_depth: int | None = None, level_budget: int | None = None,
               materialize_every: int = MATERIALIZE_EVERY) -> DataFrame | None:
    """Grow every group's tree to completion, resuming from the store's last committed level.

    ``rows``: ``_g, vals array<int>, label string, weight bigint, unused array<int>`` (NULL-free, encoded,
    ``unused`` the attributes available at the root). They are read more than once, so they should come from a stored table.
    ``feature_domains``: ``[_g,] attr_idx, attr, values array<string>`` (declared values in
    order); without ``_g`` the domains are shared by every group. Mark them for broadcast if they are small.
    ``groups``: ``_g, branching bigint, unused array<int>``. ``id_type`` comes from ``id_type_for``.
    Returns the node table with ``_g``, ``path`` and ``ordinal`` alongside the node columns.
    With ``level_budget``, at most that many levels are grown in this call; if the tree is not
    finished by then the call returns None and a later call with the same store continues.

    A level is complete once its node table is committed. Rows stay persisted from one level to the next
    and are written every ``materialize_every`` levels, which cuts the lineage; a resumed fit rebuilds them from the
    last written rows through the committed node tables. Whether a frontier is empty, and whether it is small
    enough to broadcast, is read from the size of its folder, without a Spark job. Levels are not chained into
    one plan: rows and nodes depend on each other, so such a plan doubles with every level.
    """
    if not store.levels("nodes"):
        store.write_nodes(0, _root_nodes(rows, groups, id_type or LONG_ID, max_depth))
    first = depth = store.levels("nodes")[-1]
    level_rows, cached = _rebuild_rows(store, rows, depth, id_type or LONG_ID), []
    try:
        while (size := store.open_bytes(depth)) is not None:
            if level_budget is not None and depth - first >= level_budget:
                return None
            cached.append(level_rows := level_rows.persist(StorageLevel.MEMORY_AND_DISK))
            counts = level_counts(level_rows).repartition("_g", "node_id")
            frontier = store.read_nodes(depth).filter("is_open")
            children = _grow_level(frontier, counts, feature_domains, id_type, max_depth, size)
            if id_type is None:
                children = _count_on(children, store.read_nodes(depth))
            depth += 1
            store.write_nodes(depth, children)
            while len(cached) > 1:
                cached.pop(0).unpersist()
            if store.open_bytes(depth) is not None:
                level_rows = _advance_rows(level_rows, store.read_nodes(depth), size)
                if depth % materialize_every == 0:
                    level_rows = store.write_rows(depth, level_rows)
    finally:
        for df in cached:
            df.unpersist()
    return assemble_nodes(store)


def _rebuild_rows(store: LevelStore, rows: DataFrame, depth: int, id_type: T.DataType) -> DataFrame:
    """Rows of the open nodes at ``depth``: the latest stored rows, advanced if the last pass stopped before it wrote its own."""
    start = max(store.levels("rows"), default=0)
    if start:
        rows = store.read_rows(start)
    else:
        open_roots = store.read_nodes(0).filter("is_open").select("_g")
        rows = rows.join(_small(open_roots, store.open_bytes(0)), "_g", "left_semi").withColumn("node_id", F.lit(0).cast(id_type))
    for d in range(start, depth):
        if store.open_bytes(d) is not None:
            rows = _advance_rows(rows, store.read_nodes(d + 1), store.open_bytes(d))
    return rows.select("_g", "node_id", "vals", "label", "weight", "unused")


def assemble_nodes(store: LevelStore) -> DataFrame:
    """All committed levels, with each inner node's split attribute attached."""
    nodes = store.read_nodes()
    split_of = nodes.filter(F.col("depth") > 0).filter("ordinal = 0").select("_g", F.col("parent_id").alias("node_id"), F.col("edge_attr").alias("split_attr"))
    return nodes.join(split_of, ["_g", "node_id"], "left").select(
        "_g", "node_id", "parent_id", "depth", "edge_attr", "edge_value",
        F.when(F.col("is_open"), F.col("split_attr")).alias("split_attr"),
        (~F.col("is_open")).alias("is_leaf"),
        "label", "n", "path", "ordinal", "n_classes",
    )
