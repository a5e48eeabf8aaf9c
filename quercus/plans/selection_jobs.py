"""Choosing between trees: how deep they should grow, and whether a retrained one replaces the stored one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quercus.operators import tree_ops as TO
from quercus.plans.fit import fit_text_datasets, fit_tree
from quercus.plans.parcel_jobs import HOLDOUT_START, parcel_schema, stored_tree, training_rows
from quercus.plans.text_jobs import attribute_names, folded_lines, store_reports
from quercus.sources.storage import new_scratch_path, new_version

#: Parts that the lines are dealt into for cross-validation.
FOLDS = 10


def errors_by_depth(lines: DataFrame, nodes: DataFrame, values: F.Column, group: list[str], depths: F.Column) -> DataFrame:
    """Lines of each group that its tree labels wrong when cut at each depth, down to ``depths``.

    ``lines`` has ``label`` and ``weight``, the number of lines that a row stands for. A tree cut at a depth labels a
    line by the node that the line reaches there, or by the leaf where it stops before. A NULL label is
    always wrong. Returns ``depth``, ``n_lines`` and ``n_wrong`` by ``group``.
    """
    reached = TO.route(lines.withColumn("_deepest", depths), nodes, values, group, visited=True)
    last = F.col("at") == F.size("visited") - 1
    steps = (reached.select(*group, "label", "weight", "_deepest", "visited", F.posexplode("visited").alias("at", "node_id"))
             .select(*group, "node_id", "label", "weight", "at", F.when(last, F.col("_deepest")).otherwise(F.col("at")).alias("to"))
             .groupBy(*group, "node_id", "label", "at", "to").agg(F.sum("weight").alias("weight")))
    labelled = steps.join(nodes.select(*group, "node_id", F.col("label").alias("predicted")), [*group, "node_id"])
    wrong = F.when(F.col("predicted") == F.col("label"), 0).otherwise(F.col("weight"))
    return (labelled.withColumn("wrong", wrong).withColumn("depth", F.explode(F.sequence("at", "to")))
            .groupBy(*group, "depth").agg(F.sum("weight").alias("n_lines"), F.sum("wrong").alias("n_wrong")))


def cut_at_depth(nodes: DataFrame, depths: DataFrame, group: list[str]) -> DataFrame:
    """The trees cut at the ``depth`` that ``depths`` gives for each group; nodes at that depth become leaves."""
    kept = nodes.join(F.broadcast(depths.select(*group, F.col("depth").alias("_deepest"))), group).filter(F.col("depth") <= F.col("_deepest"))
    leaf = F.col("is_leaf") | (F.col("depth") == F.col("_deepest"))
    return kept.withColumn("is_leaf", leaf).withColumn("split_attr", F.when(~leaf, F.col("split_attr"))).select(nodes.columns)


def choose_tree_depth(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Find by cross-validation how deep each clean dataset's tree should grow, and store the reports of those trees.

    A line belongs to the fold of its number's last digit. Each fold is labelled by a tree that grew on the other nine;
    all those trees grow in the same passes. The depth with the fewest wrong lines is chosen, ties to the smallest.
    Returns one row per dataset and depth: ``n_lines``, ``n_wrong`` and whether it is ``chosen``.
    """
    lines, schemas = folded_lines(spark, base, (F.col("line_no") % FOLDS).cast("int"))
    trial = F.col("dataset_id") * FOLDS + F.col("other")
    growing = (lines.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))).filter("other != fold").withColumn("dataset_id", trial)
               .groupBy("dataset_id", "ords", "label").agg(F.sum("weight").alias("weight")))
    path = new_scratch_path(spark, "growing-lines")
    growing.write.parquet(path)
    present = {r[0] for r in lines.select((F.col("dataset_id") * FOLDS + F.col("fold"))).distinct().collect()}
    trials = {ds * FOLDS + fold: schema for ds, schema in schemas.items() for fold in range(FOLDS) if ds * FOLDS + fold in present}
    nodes = fit_text_datasets(spark, spark.read.parquet(path), trials)

    held = (lines.join(F.broadcast(attribute_names(spark, schemas)), "dataset_id").withColumn("dataset_id", F.col("dataset_id") * FOLDS + F.col("fold")))
    errors = errors_by_depth(held, nodes, F.map_from_arrays("names", "vals"), ["dataset_id"], F.size("names"))
    totals = errors.groupBy(F.expr(f"dataset_id div {FOLDS}").alias("dataset_id"), "depth").agg(F.sum("n_lines").alias("n_lines"), F.sum("n_wrong").alias("n_wrong"))
    best = Window.partitionBy("dataset_id").orderBy("n_wrong", "depth")
    result = totals.withColumn("chosen", F.row_number().over(best) == 1)
    with new_version(spark, out or new_scratch_path(spark, "tree-depths")) as folder:
        result.write.parquet(f"{folder}/depths")
        depths = spark.read.parquet(f"{folder}/depths")
        full = fit_text_datasets(spark, lines, schemas)
        store_reports(spark, cut_at_depth(full, depths.filter("chosen"), ["dataset_id"]), list(schemas), f"{folder}/reports")
    return depths.select("dataset_id", F.col("depth").cast("int"), "n_lines", "n_wrong", "chosen")


def promote_retrained_tree(spark: SparkSession, base: str, out: str | None = None, split_at: str = HOLDOUT_START) -> DataFrame:
    """Retrain the parcel tree, compare it with the stored one on later parcels, and publish the better of the two.

    The new tree grows on parcels shipped before ``split_at``; both trees label the later ones. The new tree is
    promoted if it is right more often in total. The winner's node table is the latest version below ``out``. Returns per
    declared class: ``n_test`` parcels, those that each tree labels right, and ``promoted``.
    """
    s = parcel_schema(spark, base)
    late = F.col("shipped_at") >= F.lit(split_at).cast("timestamp")
    path = new_scratch_path(spark, "dated-rows")
    training_rows(spark, base, ["shipped_at"], s).groupBy(*s.features, "label", late.alias("late")).agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    rows = spark.read.parquet(path)
    old = stored_tree(spark, base)
    new = fit_tree(rows.filter("not late"), s.features, "label", s.as_dict(), s.classes, weight="n").select(old.columns)

    scored = TO.predict(rows.filter("late"), old, s.features).select(*s.features, "label", "n", F.col("predicted").alias("stored"))
    scored = TO.predict(scored, new, s.features)
    right = lambda c: F.sum(F.when(F.col(c) == F.col("label"), F.col("n")).otherwise(0)).alias(c)
    found = {r["label"]: r for r in scored.groupBy("label").agg(F.sum("n").alias("n"), right("stored"), right("predicted")).collect()}
    counts = [(c, *(int(found[c][k]) if c in found else 0 for k in ("n", "stored", "predicted"))) for c in s.classes]
    promoted = sum(c[3] for c in counts) > sum(c[2] for c in counts)
    with new_version(spark, out or new_scratch_path(spark, "current-model")) as folder:
        (new if promoted else old).write.parquet(f"{folder}/nodes")
    return spark.createDataFrame([(*c, promoted) for c in counts], "label string, n_test long, n_stored_correct long, n_new_correct long, promoted boolean")
