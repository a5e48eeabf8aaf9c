"""Jobs of the parcel-outcome model: ingestion, training view, tree fit, scoring and analysis.

Every job takes the session and the folder holding the source tables (``parcels``,
``parcel_events``, ``schema_lines``, ``tree_nodes``, ``score_requests`` as Parquet) and returns
a DataFrame. Jobs that store results take an ``out`` folder; by default a fresh folder under
the session's shared scratch space is used.

The parcel schema (attributes, domains and classes) is declared by header dataset 100; the
stored model in ``tree_nodes`` numbers its nodes with the largest declared domain of that
header as base.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quercus.functions.columns import majority, utc_date
from quercus.operators import counts as C
from quercus.operators import tree_ops as TO
from quercus.plans.fit import collapse_rows, fit_tree
from quercus.plans.learner import NODE_COLUMNS, LevelStore, attribute_scores, best_attribute, id_type_for
from quercus.sources import parcels as P
from quercus.sources.schema_text import Schema, header_schemas
from quercus.sources.storage import (new_scratch_path, new_version, read_batches, read_sorted_out, write_committed, write_sorted_out,
                                     write_text_file)

PARCEL_DATASET = 100

#: Numbering base of the stored parcel tree: the largest domain its header declares.
STORED_BRANCHING = 13
HOLDOUT_START = "2026-06-01T00:00:00Z"


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def parcel_schema(spark: SparkSession, base: str) -> Schema:
    schemas = header_schemas(_t(spark, base, "schema_lines"))
    if PARCEL_DATASET not in schemas:
        raise ValueError(f"header dataset {PARCEL_DATASET} is missing or unusable")
    return schemas[PARCEL_DATASET]


def training_rows(spark: SparkSession, base: str, extra: list[str] | None = None, schema: Schema | None = None) -> DataFrame:
    s = schema or parcel_schema(spark, base)
    return P.training_view(_t(spark, base, "parcels"), _t(spark, base, "parcel_events"), s, extra)


def stored_tree(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "tree_nodes")


# ---------------------------------------------------------------- ingestion and merging


def _sort_parcels(spark: SparkSession, base: str, s: Schema, folder: str) -> tuple[DataFrame, DataFrame, int]:
    """Clean parcels, quarantined ones and the number of those, all from one pass over the parcel records."""
    checked = P.checked_parcels(_t(spark, base, "parcels"), s)
    n_bad = write_sorted_out(checked, f"{folder}/parcels", F.col("failed_attr").isNotNull())
    clean, bad = (read_sorted_out(spark, f"{folder}/parcels", checked.schema, bad) for bad in (False, True))
    return clean.drop("failed_attr", "failed_value"), bad, n_bad


def ingest_parcels(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store clean and quarantined parcels as the latest version below ``out``; return the clean ones as stored.

    A repeated run gives a new version of both and adds nothing to earlier ones.
    """
    with new_version(spark, out or new_scratch_path(spark, "parcels")) as folder:
        clean, _, _ = _sort_parcels(spark, base, parcel_schema(spark, base), folder)
    return clean


def release_repairable_parcels(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Win back quarantined parcels whose values differ from declared ones only in case or outer space.

    Stores, as the latest version below ``out``, the ``clean`` parcels with the released ones and what stays in
    ``quarantine``. Returns the released parcels.
    """
    s = parcel_schema(spark, base)
    with new_version(spark, out or new_scratch_path(spark, "released-parcels")) as folder:
        clean, bad, _ = _sort_parcels(spark, base, s, new_scratch_path(spark, "sorted-parcels"))
        P.repairable_parcels(bad, s).write.parquet(f"{folder}/released")
        released = spark.read.parquet(f"{folder}/released")
        clean.unionByName(released.drop("n_repaired")).write.parquet(f"{folder}/clean")
        bad.join(released, "parcel_id", "left_anti").write.parquet(f"{folder}/quarantine")
    return released


class OutcomeTable:
    """A stored current-outcome table, one latest record per parcel, kept in hash buckets.

    Rows live in ``buckets`` hash buckets of ``parcel_id``. ``merge`` reduces a batch to its
    latest record per parcel, written per bucket; a bucket with no stored rows takes that
    folder as it is, and only buckets that already hold rows are rewritten, from their stored
    rows plus the batch by ``max(struct(recorded_at, outcome, source))``. A new manifest naming
    every bucket's folder is then published with one atomic commit. The merge is order- and
    batch-independent and idempotent, so a re-run with the same events changes nothing, and a
    stop before the commit leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def _version(self) -> int:
        from quercus.sources.storage import list_names

        names = [n for n in list_names(self.spark, f"{self.root}/_manifests") if n.startswith("v") and "." not in n]
        return max((int(n[1:]) for n in names), default=0)

    def _manifest(self) -> dict[int, str]:
        import json

        from quercus.sources.storage import read_small_text

        v = self._version()
        if v == 0:
            return {}
        return {int(k): p for k, p in json.loads(read_small_text(self.spark, f"{self.root}/_manifests/v{v:08d}")).items()}

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.option("basePath", self.root).parquet(*paths)

    def current(self) -> DataFrame | None:
        manifest = self._manifest()
        if not manifest:
            return None
        return self._read(sorted(manifest.values())).select("parcel_id", "outcome", "recorded_at", "source")

    def merge(self, batch: DataFrame) -> DataFrame:
        import json
        import uuid

        from quercus.sources.storage import commit_marker, list_names

        bucket = F.pmod(F.xxhash64("parcel_id"), F.lit(self.buckets)).cast("int")
        reduced = P.current_outcomes(batch).withColumn("bucket", bucket)
        attempt = f"{self.root}/attempts/{uuid.uuid4().hex}"
        reduced.write.partitionBy("bucket").parquet(f"{attempt}/batch")
        touched = sorted(int(n.split("=")[1]) for n in list_names(self.spark, f"{attempt}/batch") if n.startswith("bucket="))
        manifest = self._manifest()
        stale = [b for b in touched if b in manifest]
        for b in touched:
            if b not in manifest:
                manifest[b] = f"{attempt}/batch/bucket={b}"
        if stale:
            cols = ["parcel_id", "outcome", "recorded_at", "source"]
            fresh = self._read([f"{attempt}/batch/bucket={b}" for b in stale]).select(*cols)
            old = self._read([manifest[b] for b in stale]).select(*cols)
            merged = P.current_outcomes(fresh.unionByName(old)).withColumn("bucket", bucket)
            merged.write.partitionBy("bucket").parquet(f"{attempt}/merged")
            for b in stale:
                manifest[b] = f"{attempt}/merged/bucket={b}"
        v = self._version() + 1
        if not commit_marker(self.spark, f"{self.root}/_manifests/v{v:08d}", json.dumps({str(k): p for k, p in manifest.items()})):
            raise RuntimeError("another merge committed the same version concurrently; retry")
        return self.current()


def upsert_current_outcomes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    table = OutcomeTable(spark, out or new_scratch_path(spark, "outcomes"))
    return table.merge(_t(spark, base, "parcel_events")).select("parcel_id", "outcome", "recorded_at", "source")


def outcome_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return P.outcome_conflicts(_t(spark, base, "parcel_events"))


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    return P.duplicate_delivery_report(_t(spark, base, "parcels"))


def bin_parcel_weight(spark: SparkSession, base: str) -> DataFrame:
    return P.bin_parcel_weight(_t(spark, base, "parcels"))


def build_parcel_training_view(spark: SparkSession, base: str) -> DataFrame:
    return training_rows(spark, base)


def melt_parcel_features(spark: SparkSession, base: str) -> DataFrame:
    s = parcel_schema(spark, base)
    return C.melt_features(training_rows(spark, base, schema=s), s.features, "label", keep=["parcel_id"])


def encode_parcel_ordinals(spark: SparkSession, base: str) -> DataFrame:
    s = parcel_schema(spark, base)
    return P.encode_ordinals(P.distinct_parcels(_t(spark, base, "parcels")), s, ["parcel_id"])


def check_parcel_domains(spark: SparkSession, base: str) -> DataFrame:
    s = parcel_schema(spark, base)
    return P.check_parcel_domains(_t(spark, base, "parcels"), _t(spark, base, "parcel_events"), s)


def derive_parcel_domains(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct non-NULL values of each attribute over all parcel rows (no header used)."""
    from quercus.functions.numbering import dense_number

    p = _t(spark, base, "parcels").withColumn("weight_band", P.weight_band("weight_g"))
    cells = p.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("attr_idx"), F.lit(f).alias("attr"), F.col(f).alias("value")) for i, f in enumerate(P.ATTRIBUTES)
    ])).alias("c")).select("c.*").filter(F.col("value").isNotNull()).distinct()
    numbered = dense_number(cells, ["value"], "ordinal", restart_by=["attr_idx"])
    return numbered.select("attr_idx", "attr", (F.col("ordinal") - 1).cast("int").alias("ordinal"), "value")


def approx_domain_sizes(spark: SparkSession, base: str) -> DataFrame:
    return P.approx_domain_sizes(_t(spark, base, "parcels"), list(P.ATTRIBUTES))


def collapse_weighted_rows(spark: SparkSession, base: str) -> DataFrame:
    s = parcel_schema(spark, base)
    c = collapse_rows(training_rows(spark, base, schema=s), s.features, "label")
    return c.select(*s.features, "label", "weight")


# ---------------------------------------------------------------- root tables and scores


def _root_counts(spark: SparkSession, base: str, keys: list[str] | None = None, extra: list[str] | None = None) -> tuple[DataFrame, Schema]:
    s = parcel_schema(spark, base)
    rows = training_rows(spark, base, extra, s)
    return C.class_counts(rows, s.features, "label", keys=keys or []), s


def densify_root_counts(spark: SparkSession, base: str) -> DataFrame:
    counts, s = _root_counts(spark, base)
    return C.densify_counts(counts, s).select("attr", "value", "label", "n")


def merge_shard_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Count each daily load shard, store the shard tables, then merge the stored shards."""
    s = parcel_schema(spark, base)
    rows = training_rows(spark, base, ["loaded_at"], s).withColumn("shard", utc_date("loaded_at"))
    per_shard = C.class_counts(rows, s.features, "label", keys=["shard"])
    with new_version(spark, out or new_scratch_path(spark, "shard-counts")) as folder:
        per_shard.write.partitionBy("shard").parquet(f"{folder}/shards")
    stored = spark.read.parquet(f"{folder}/shards")
    return C.merge_counts(stored.drop("shard")).select("attr", "value", "label", "n")


def parcel_split_scores(spark: SparkSession, base: str) -> DataFrame:
    counts, _ = _root_counts(spark, base)
    return C.split_scores(counts).select("attr", "n", "score", "cond_entropy", "gain", "rank")


def value_class_entropy(spark: SparkSession, base: str) -> DataFrame:
    counts, s = _root_counts(spark, base)
    return C.value_class_entropy(counts, s).select("attr", "value", "n", "entropy", "majority")


def attribute_gain_by_month(spark: SparkSession, base: str) -> DataFrame:
    s = parcel_schema(spark, base)
    rows = training_rows(spark, base, ["shipped_at"], s).withColumn("month", F.trunc(utc_date("shipped_at"), "month"))
    counts = C.class_counts(rows, s.features, "label", keys=["month"])
    return C.split_scores(counts, ["month"]).select("month", "attr", "n", "cond_entropy", "gain")


def sampled_root_split(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Rank the root split candidates on a sample of the parcels.

    Parcels are sampled by a hash of their id at the scans of both tables, so only the sample is
    shuffled and joined; ``rank = 1`` is the chosen attribute and ``n`` the sampled row count.
    """
    s = parcel_schema(spark, base)
    chosen = F.pmod(F.xxhash64("parcel_id", F.lit(seed)), F.lit(1_000_000)) < int(fraction * 1_000_000)
    sample = P.training_view(_t(spark, base, "parcels").filter(chosen), _t(spark, base, "parcel_events").filter(chosen), s)
    return C.split_scores(C.class_counts(sample, s.features, "label")).select("attr", "n", "cond_entropy", "gain", "rank")


# ---------------------------------------------------------------- learning


def _collapsed_training_rows(spark: SparkSession, base: str, s: Schema) -> tuple[DataFrame, int]:
    """Equal training rows as one with their number ``n``, and how many parcels are quarantined, in one pass.

    All quarantined parcels make up a single row of the stored table.
    """
    current = P.current_outcomes(_t(spark, base, "parcel_events")).select("parcel_id", F.col("outcome").alias("label"))
    rows = P.checked_parcels(_t(spark, base, "parcels"), s).join(current, "parcel_id", "left").withColumn("bad", F.col("failed_attr").isNotNull())
    cells = [F.when(~F.col("bad"), F.col(c)).alias(c) for c in (*s.features, "label")]
    path = new_scratch_path(spark, "collapsed-parcels")
    rows.filter(F.col("bad") | P.declared(F.col("label"), s.classes)).groupBy("bad", *cells).agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    stored = spark.read.parquet(path)
    return stored.filter("not bad").drop("bad"), stored.filter("bad").agg(F.sum("n")).first()[0] or 0


def fit_parcel_tree(spark: SparkSession, base: str, out: str | None = None, max_depth: int | None = None,
                    store: LevelStore | None = None) -> DataFrame:
    """Fit the parcel tree and store nodes, report and the number of quarantined parcels as the latest version below ``out``."""
    s = parcel_schema(spark, base)
    started = time.perf_counter()
    rows, quarantined = _collapsed_training_rows(spark, base, s)
    nodes = fit_tree(rows, s.features, "label", s.as_dict(), s.classes, max_depth=max_depth, store=store, weight="n")
    elapsed = time.perf_counter() - started
    with new_version(spark, out or new_scratch_path(spark, "parcel-tree")) as folder:
        nodes.select(*NODE_COLUMNS, "path", "ordinal").write.parquet(f"{folder}/nodes")
        stored = spark.read.parquet(f"{folder}/nodes")
        lines = stored.filter("depth > 0").select("path", TO.report_line().alias("line"))
        write_text_file(spark, f"{folder}/report.txt", [f"Elapsed time: {elapsed}", "", "---new tree---", ""], lines, ["", "---end tree---"], order_by="path")
        write_text_file(spark, f"{folder}/quarantined.txt", [str(quarantined)], None, [])
    return stored.select(*NODE_COLUMNS)


def fit_tree_max_depth(spark: SparkSession, base: str, max_depth: int = 3) -> DataFrame:
    return fit_parcel_tree(spark, base, max_depth=max_depth)


def resume_tree_fit(spark: SparkSession, base: str, store_path: str | None = None,
                    level_budget: int | None = None) -> DataFrame | None:
    """Grow the parcel tree in a resumable store; call again with the same store to continue.

    With ``level_budget`` at most that many levels are grown per call (None when unfinished).
    Levels already committed are read back, never recomputed, and no node is stored twice.
    """
    store = LevelStore(spark, store_path) if store_path else LevelStore.fresh(spark, "resumable-fit")
    s = parcel_schema(spark, base)
    nodes = fit_tree(training_rows(spark, base, schema=s), s.features, "label", s.as_dict(), s.classes, store=store,
                     level_budget=level_budget)
    return None if nodes is None else nodes.select(*NODE_COLUMNS)


def tree_shape_summary(spark: SparkSession, base: str) -> DataFrame:
    s = parcel_schema(spark, base)
    nodes = fit_tree(training_rows(spark, base, schema=s), s.features, "label", s.as_dict(), s.classes)
    return shape_summary(nodes)


def shape_summary(nodes: DataFrame) -> DataFrame:
    leaf = F.col("is_leaf")
    return nodes.groupBy("depth").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if(~leaf).alias("n_splits"),
        F.count_if(leaf).alias("n_leaves"),
        F.count_if(leaf & (F.col("n") == 0)).alias("n_empty"),
        F.count_if(leaf & (F.col("n_classes") > 1)).alias("n_impure"),
        F.sum("n").cast("long").alias("n_rows"),
    )


def fit_tree_per_carrier(spark: SparkSession, base: str) -> DataFrame:
    """One tree per carrier over the other attributes; carrier counts as used from the root."""
    s = parcel_schema(spark, base)
    nodes = fit_tree(training_rows(spark, base, schema=s), s.features, "label", s.as_dict(), s.classes,
                     by="carrier", used=["carrier"], branching=s.branching)
    return nodes.select("carrier", *NODE_COLUMNS)


def holdout_evaluation(spark: SparkSession, base: str, split_at: str = HOLDOUT_START) -> DataFrame:
    """Fit on parcels shipped before ``split_at``; accuracy of the rest routed through that tree."""
    s = parcel_schema(spark, base)
    rows = training_rows(spark, base, ["shipped_at"], s)
    cut = F.col("shipped_at") < F.lit(split_at).cast("timestamp")
    train, test = rows.filter(cut), rows.filter(~cut)
    nodes = fit_tree(train, s.features, "label", s.as_dict(), s.classes)
    n_train = nodes.filter(F.col("depth") == 0).agg(F.sum("n")).collect()[0][0] or 0
    scored = TO.predict(test, nodes, s.features)
    res = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("predicted") == F.col("label")).alias("n_correct"),
    )
    return res.select(
        F.lit(n_train).cast("long").alias("n_train"), "n_test", "n_correct",
        F.when(F.col("n_test") > 0, F.col("n_correct") / F.col("n_test")).alias("accuracy"),
    )


# ---------------------------------------------------------------- the stored model


def _parcel_rows(spark: SparkSession, base: str) -> DataFrame:
    return P.distinct_parcels(_t(spark, base, "parcels"))


def route_parcels_to_leaves(spark: SparkSession, base: str) -> DataFrame:
    routed = TO.route(_parcel_rows(spark, base), stored_tree(spark, base), TO.attr_map(P.ATTRIBUTES))
    return routed.select("parcel_id", "node_id", F.col("leaf_depth").alias("depth"))


def predict_parcel_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return TO.predict(_parcel_rows(spark, base), stored_tree(spark, base), P.ATTRIBUTES).select("parcel_id", "node_id", "predicted")


def score_requests_with_tree(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Label each score request with the stored tree; predictions are the latest version below ``out``, keyed by request."""
    scored = TO.predict(_t(spark, base, "score_requests"), stored_tree(spark, base), P.ATTRIBUTES)
    with new_version(spark, out or new_scratch_path(spark, "predictions")) as folder:
        scored.select("request_id", "node_id", F.col("predicted").alias("label")).write.parquet(f"{folder}/predictions")
    return spark.read.parquet(f"{folder}/predictions")


def score_incomplete_requests(spark: SparkSession, base: str) -> DataFrame:
    """Label every score request with the stored tree, also those with missing or unknown values, and say how sure the label is.

    Where a value leads nowhere, the request is shared among all branches by the training parcels that took them.
    """
    return TO.share_out(_t(spark, base, "score_requests"), "request_id", stored_tree(spark, base), TO.attr_map(P.ATTRIBUTES), node_majority_label(spark, base))


def render_tree_report(spark: SparkSession, base: str, out: str | None = None, branching: int = STORED_BRANCHING) -> DataFrame:
    """Report lines of the stored tree, also stored as ``report.txt`` in the latest version below ``out``."""
    lines = TO.render_report(stored_tree(spark, base), branching=branching)
    with new_version(spark, out or new_scratch_path(spark, "report")) as folder:
        write_text_file(spark, f"{folder}/report.txt", [], lines, [])
    return lines


def leaf_rules(spark: SparkSession, base: str) -> DataFrame:
    return TO.leaf_rules(stored_tree(spark, base))


def confusion_matrix_parcels(spark: SparkSession, base: str) -> DataFrame:
    s = parcel_schema(spark, base)
    scored = TO.predict(training_rows(spark, base, schema=s), stored_tree(spark, base), s.features)
    return scored.groupBy(F.col("label").alias("actual"), "predicted").agg(F.count(F.lit(1)).alias("n"))


def _distribution(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    s = parcel_schema(spark, base)
    tree = stored_tree(spark, base)
    return TO.node_class_distribution(training_rows(spark, base, schema=s), tree, s.features), tree


def node_class_distribution(spark: SparkSession, base: str) -> DataFrame:
    return _distribution(spark, base)[0]


def node_majority_label(spark: SparkSession, base: str) -> DataFrame:
    dist, tree = _distribution(spark, base)
    return TO.node_majority(dist, tree).select("node_id", "majority", "n")


def node_purity(spark: SparkSession, base: str) -> DataFrame:
    dist, tree = _distribution(spark, base)
    m = TO.node_majority(dist, tree)
    return m.select("node_id", "n_classes", (F.col("n_classes") <= 1).alias("is_pure"))


def parcel_class_counts(spark: SparkSession, base: str) -> DataFrame:
    s = parcel_schema(spark, base)
    return TO.leaf_counts(training_rows(spark, base, schema=s), stored_tree(spark, base), s.features).select(
        "node_id", "attr", "value", "label", "n"
    )


def leaf_counts_by_depth(spark: SparkSession, base: str) -> DataFrame:
    """Training rows of each class that reach, and that stop at, each depth of the stored tree."""
    s, tree = parcel_schema(spark, base), stored_tree(spark, base)
    routed = TO.route(training_rows(spark, base, schema=s), tree, TO.attr_map(s.features), visited=True)
    stops = routed.groupBy((F.size("visited") - 1).alias("depth"), "label").agg(F.count(F.lit(1)).alias("n"))
    grid = tree.select("depth").distinct().select("depth", F.explode(F.array(*map(F.lit, s.classes))).alias("label"))
    deeper = Window.partitionBy("label").orderBy(F.desc("depth"))
    n = F.coalesce("n", F.lit(0)).cast("long")
    return grid.join(stops, ["depth", "label"], "left").select(
        F.col("depth").cast("int"), "label", F.sum(n).over(deeper).alias("n_reached"), n.alias("n_stopped"))


def _placed_rows(spark: SparkSession, base: str, s: Schema, parcels: bool = False) -> DataFrame:
    """Training rows with their way through the stored tree, written once for all later steps.

    Equal rows are collapsed into one with their number ``n``, unless single ``parcels`` are wanted.
    """
    rows = training_rows(spark, base, schema=s)
    rows = rows.withColumn("n", F.lit(1)) if parcels else rows.groupBy(*s.features, "label").agg(F.count(F.lit(1)).alias("n"))
    path = new_scratch_path(spark, "placed-rows")
    TO.route(rows, stored_tree(spark, base), TO.attr_map(s.features), visited=True).write.parquet(path)
    return spark.read.parquet(path)


def _best_splits(spark: SparkSession, placed: DataFrame, s: Schema) -> DataFrame:
    path = new_scratch_path(spark, "best-splits")
    best_splits_from_counts(TO.unused_counts(placed, s.features), s).write.parquet(path)
    return spark.read.parquet(path)


def best_splits_from_counts(counts: DataFrame, s: Schema) -> DataFrame:
    """Per leaf with two or more classes and an unused attribute: the attribute to split on next."""
    idx = F.create_map(*[x for i, f in enumerate(s.features) for x in (F.lit(f), F.lit(i))])
    c = counts.withColumn("attr_idx", F.element_at(idx, F.col("attr")))
    scores = attribute_scores(c, ["node_id"], attr="attr_idx", value="value")
    classes = c.groupBy("node_id").agg(F.count_distinct("label").alias("n_labels"))
    best = best_attribute(scores, ["node_id"])
    n = scores.groupBy("node_id").agg(F.max("n").alias("n"))
    names = F.array(*[F.lit(f) for f in s.features])
    return best.join(classes, "node_id").filter(F.col("n_labels") >= 2).join(n, "node_id").select(
        "node_id", F.element_at(names, F.col("attr_idx") + 1).alias("best_attr"), "attr_idx", "cond_entropy",
        F.col("n").cast("long").alias("n"),
    )


def best_split_per_leaf(spark: SparkSession, base: str) -> DataFrame:
    s = parcel_schema(spark, base)
    return _best_splits(spark, _placed_rows(spark, base, s), s).select("node_id", "best_attr", "cond_entropy", "n")


def _children(spark: SparkSession, placed: DataFrame, best: DataFrame, s: Schema) -> DataFrame:
    """One child for each declared value of the attribute that a leaf splits on."""
    leaves = placed.groupBy("node_id").agg(F.any_value("leaf_depth").alias("depth"), F.any_value(TO.unused(s.features)).alias("unused"))
    dom = C.declared_values(spark, s).select(F.col("attr").alias("best_attr"), "ordinal", "value")
    return best.join(leaves, "node_id").join(F.broadcast(dom), "best_attr").select(
        (F.col("node_id") * F.lit(s.branching) + F.col("ordinal") + 1).cast("long").alias("node_id"),
        F.col("node_id").alias("parent_id"),
        (F.col("depth") + 1).cast("int").alias("depth"),
        F.col("best_attr").alias("edge_attr"),
        F.col("value").alias("edge_value"),
        F.col("ordinal").cast("int").alias("ordinal"),
        F.array_remove("unused", F.col("best_attr")).alias("unused"),
    )


def expand_children(spark: SparkSession, base: str) -> DataFrame:
    s = parcel_schema(spark, base)
    placed = _placed_rows(spark, base, s)
    return _children(spark, placed, _best_splits(spark, placed, s), s)


def grow_one_level(spark: SparkSession, base: str) -> DataFrame:
    """Advance the stored tree one level: split its impure leaves and label every node afresh.

    Source tables are read and rows are routed once; all decisions follow from the stored result.
    """
    s, tree = parcel_schema(spark, base), stored_tree(spark, base)
    placed = _placed_rows(spark, base, s)
    best = _best_splits(spark, placed, s)
    split = best.select("node_id", F.col("best_attr").alias("_best"))
    maj = TO.node_majority(TO.visited_classes(placed), tree).select("node_id", "majority", "n")
    old = tree.join(maj, "node_id", "left").join(split, "node_id", "left").select(
        "node_id", "parent_id", "depth", "edge_attr", "edge_value",
        F.coalesce("_best", "split_attr").alias("split_attr"),
        (F.col("is_leaf") & F.col("_best").isNull()).alias("is_leaf"),
        F.col("majority").alias("label"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )
    value = F.element_at(TO.attr_map(s.features), F.col("_best"))
    child_stats = (placed.join(split, "node_id").groupBy(F.col("node_id").alias("parent_id"), value.alias("edge_value"), "label")
                   .agg(F.sum("n").alias("n")).groupBy("parent_id", "edge_value").agg(majority("n", "label").alias("label"), F.sum("n").alias("n")))
    new = _children(spark, placed, best, s).join(child_stats, ["parent_id", "edge_value"], "left").select(
        "node_id", "parent_id", "depth", "edge_attr", "edge_value",
        F.lit(None).cast("string").alias("split_attr"), F.lit(True).alias("is_leaf"), "label",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )
    return old.unionByName(new)


def frontier_rows(spark: SparkSession, base: str) -> DataFrame:
    """The training rows that sit in a leaf which splits next."""
    s = parcel_schema(spark, base)
    placed = _placed_rows(spark, base, s, parcels=True)
    return placed.join(_best_splits(spark, placed, s), "node_id", "left_semi").select("parcel_id", "node_id", "label")


def refit_on_new_outcomes(spark: SparkSession, base: str, models: str | None = None) -> DataFrame:
    """Fit the parcel tree as of the end of every day and keep every day's model.

    Models stay in the folder ``models``. A later run with the same folder fits only the days after
    the last one stored, and none without new days; a record that arrives late for a stored day
    counts from the next fitted day on. Returns all stored models by ``day``.

    A parcel's label as of day D is its current outcome among records up to D. Each parcel's
    label history becomes intervals of days, and all daily models grow in the same passes from
    these. A node is stored once for the days in a row (``day`` to ``until``) in which it stays the same.
    """
    s = parcel_schema(spark, base)
    models = models or new_scratch_path(spark, "daily-models")
    node_id = id_type_for(s.branching, len(s.features)).simpleString()
    columns = (f"day date, until date, node_id {node_id}, parent_id {node_id}, depth int, edge_attr string, edge_value string, "
               "split_attr string, is_leaf boolean, label string, n long")

    def stored() -> DataFrame:
        days = F.explode(F.sequence("day", F.coalesce("until", "day"))).alias("day")
        return read_batches(spark, models, "days", columns).select(days, *NODE_COLUMNS)

    done = read_batches(spark, models, "days", columns).agg(F.max(F.coalesce("until", "day"))).first()[0]
    clean = P.ingest_parcels(_t(spark, base, "parcels"), s).select("parcel_id", *s.features)
    ev = _t(spark, base, "parcel_events").withColumn("day", utc_date("recorded_at"))
    per_day = ev.groupBy("parcel_id", "day").agg(F.max(F.struct("recorded_at", "outcome", "source")).alias("c"))
    by_parcel = Window.partitionBy("parcel_id").orderBy("day")
    hist = per_day.withColumn("cur", F.max("c").over(by_parcel.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "until", F.lead("day").over(by_parcel)
    )
    last_day = ev.agg(F.max("day")).collect()[0][0]
    if last_day is None or done and last_day <= done:
        return stored()
    hist = hist.select(
        "parcel_id", F.greatest("day", F.date_add(F.lit(done), 1)).alias("start"),
        F.coalesce(F.date_sub("until", 1), F.lit(last_day)).alias("end"),
        F.col("cur.outcome").alias("label"),
    ).filter(P.declared(F.col("label"), s.classes) & (F.col("start") <= F.col("end")))
    spans = hist.join(clean, "parcel_id").groupBy(*s.features, "label", "start", "end").agg(F.count(F.lit(1)).alias("w"))
    spans = spans.select(*s.features, "label", "w", F.struct("start", "end").alias("days"))
    nodes = fit_tree(spans, s.features, "label", s.as_dict(), s.classes, during="days", weight="w", branching=s.branching)
    write_committed(nodes.select(F.col("days.start").alias("day"), F.col("days.end").alias("until"), *NODE_COLUMNS), models, f"days-{last_day:%Y%m%d}")
    return stored()
