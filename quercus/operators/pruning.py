"""Pruning of grown trees on rows held back from the fit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quercus.operators.tree_ops import max_depth_of, route
from quercus.sources.storage import new_scratch_path


def held_back_errors(nodes: DataFrame, held: DataFrame, attrs: Column, group: Sequence[str] = (),
                     weight: str | None = None) -> DataFrame:
    """The nodes with ``n_held``, the held-back rows that reach them, and ``n_wrong``.

    A row counts as wrong at a node when its ``label`` is not the node's; a NULL label is always wrong.
    ``weight`` names a column that tells how many rows a row stands for.
    """
    keys = [*group, "node_id"]
    reached = (route(held, nodes, attrs, group, visited=True)
               .select(*group, F.explode("visited").alias("node_id"), F.col("label").alias("class"), (F.col(weight) if weight else F.lit(1)).alias("weight"))
               .groupBy(*keys, "class").agg(F.sum("weight").alias("n")))
    wrong = F.when(F.col("class") == F.col("label"), 0).otherwise(F.col("n"))
    counts = reached.join(nodes.select(*keys, "label"), keys).groupBy(*keys).agg(F.sum("n").alias("n_held"), F.sum(wrong).alias("n_wrong"))
    return nodes.join(counts, keys, "left").fillna(0, ["n_held", "n_wrong"])


def prune(nodes: DataFrame, held: DataFrame, attrs: Column, group: Sequence[str] = (),
          weight: str | None = None) -> DataFrame:
    """Keep only splits that label held-back rows better than their node alone would.

    Children before parents, an inner node becomes a leaf if its own label is wrong for no more of
    the rows reaching it than its subtree as pruned so far. ``nodes`` is a fitted node table with
    ``path``; ``held`` has ``label`` and whatever ``attrs``, a map from attribute name to value, needs.
    Returns the nodes left, with ``n_held`` and ``n_wrong``. The cost of each level is stored before
    the next is worked out, so plans stay short however deep the tree is.
    """
    spark, work, keys = nodes.sparkSession, new_scratch_path(nodes.sparkSession, "pruning"), [*group, "node_id"]
    held_back_errors(nodes, held, attrs, group, weight).write.parquet(f"{work}/errors")
    counted = spark.read.parquet(f"{work}/errors")
    levels = [f"{work}/level-{depth}" for depth in range(max_depth_of(counted) + 1)]
    subtrees = counted.limit(0).select(*keys, F.col("n_wrong").alias("subtree"))
    for depth in reversed(range(len(levels))):
        (counted.filter(F.col("depth") == depth).join(subtrees, keys, "left")
         .withColumn("cut", F.coalesce(F.col("n_wrong") <= F.col("subtree"), F.lit(False)))
         .withColumn("cost", F.least("n_wrong", "subtree")).drop("subtree").write.parquet(levels[depth]))
        subtrees = (spark.read.parquet(levels[depth]).groupBy(*group, F.col("parent_id").alias("node_id"))
                    .agg(F.sum("cost").alias("subtree")))

    judged = spark.read.parquet(*levels)
    ancestors = F.transform(F.sequence(F.lit(0), F.col("depth") - 1), lambda n: F.slice("path", F.lit(1), n))
    cuts = judged.filter("cut").select(*group, F.col("path").alias("ancestor"))
    gone = judged.filter("depth > 0").select(*keys, F.explode(ancestors).alias("ancestor")).join(cuts, [*group, "ancestor"], "left_semi")
    return (judged.join(gone.select(*keys), keys, "left_anti")
            .withColumn("split_attr", F.when(~F.col("cut"), F.col("split_attr")))
            .withColumn("is_leaf", F.col("is_leaf") | F.col("cut")).select(*nodes.columns, "n_held", "n_wrong"))
