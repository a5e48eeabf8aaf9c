"""Jobs over header text and raw data lines: parsing, validation, loading and per-dataset trees.

Every job takes the session and the folder holding ``schema_lines`` and ``data_lines`` as
Parquet. Text datasets are learned together: one grouped fit grows the tree of every
dataset in the same passes, each with its own header's domains and numbering base.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quercus.functions.columns import entropy_from_counts, split_fields, xlog2x
from quercus.operators import tree_ops as TO
from quercus.operators.pruning import prune
from quercus.plans.fit import fit_text_datasets
from quercus.plans.learner import NODE_COLUMNS
from quercus.sources import data_lines as D
from quercus.sources.schema_text import check_schema_text as _check_schema
from quercus.sources.schema_text import Schema, domains_frame, header_schemas
from quercus.sources.schema_text import parse_schema_text as _parse_schema
from quercus.sources.storage import latest_version, new_scratch_path, new_version, write_text_file


class BadTrainingLines(ValueError):
    """Raised when a dataset to train on holds invalid lines; ``counts`` has their number per reason."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        listed = ", ".join(f"{n} {reason}" for reason, n in counts.items())
        super().__init__(f"invalid lines: {listed}; quarantine_bad_lines lists them")


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def parse_schema_text(spark: SparkSession, base: str) -> DataFrame:
    return _parse_schema(_t(spark, base, "schema_lines"))


def check_schema_text(spark: SparkSession, base: str) -> DataFrame:
    return _check_schema(_t(spark, base, "schema_lines"))


def split_data_lines(spark: SparkSession, base: str) -> DataFrame:
    return D.split_data_lines(_t(spark, base, "data_lines"))


def ingest_data_lines_once(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Load every file's first delivery into a restart-safe line store and read it back."""
    s = D.LineStore(spark, store or new_scratch_path(spark, "lines"))
    s.ingest(_t(spark, base, "data_lines"))
    return s.table()


def quarantine_bad_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store valid lines as typed rows and invalid ones in a quarantine, as the latest version below ``out``; return the quarantine."""
    with new_version(spark, out or new_scratch_path(spark, "validated-lines")) as folder:
        _, bad, _ = D.write_validated(_t(spark, base, "schema_lines"), _t(spark, base, "data_lines"), f"{folder}/lines")
    return bad


def check_line_domains(spark: SparkSession, base: str) -> DataFrame:
    return D.check_line_domains(_t(spark, base, "schema_lines"), _t(spark, base, "data_lines"))


def line_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    return D.line_quality_summary(_t(spark, base, "schema_lines"), _t(spark, base, "data_lines"))


def _domains(spark: SparkSession, schemas: dict[int, Schema]) -> DataFrame:
    return domains_frame(spark, schemas)


def collapsed_lines(schemas: dict[int, Schema], lines: DataFrame, fold: Column | None = None) -> DataFrame:
    """Every line's verdict, stored once: equal valid lines as one row, and the number of bad lines per reason.

    Returns ``dataset_id``, ``reason`` (NULL for valid lines), ``vals``, ``ords``, ``label`` and ``weight``, and ``fold`` if
    lines of different folds are to stay apart. All that a job needs of its lines comes from this table, so
    they are read and checked a single time.
    """
    checked = D.validate_lines(schemas, lines)
    valid = F.col("reason").isNull()
    path = new_scratch_path(lines.sparkSession, "collapsed-lines")
    (checked.groupBy(F.col("dataset_id").cast("long"), "reason", F.when(valid, F.slice("fields", 1, F.col("k"))).alias("vals"),
                     F.slice("ords", 1, F.col("k")).alias("ords"), F.when(valid, F.element_at("fields", F.col("k") + 1)).alias("label"),
                     *([] if fold is None else [fold.alias("fold")]))
     .agg(F.count(F.lit(1)).alias("weight")).write.parquet(path))
    return lines.sparkSession.read.parquet(path)


def clean_lines(spark: SparkSession, base: str) -> tuple[DataFrame, dict[int, Schema]]:
    """The collapsed lines and schemas of the datasets with a usable header and no invalid line.

    Only the first load of each file counts.
    """
    lines, schemas = folded_lines(spark, base, F.lit(0))
    return lines.drop("fold"), schemas


def folded_lines(spark: SparkSession, base: str, fold: Column) -> tuple[DataFrame, dict[int, Schema]]:
    """Like ``clean_lines``, with lines collapsed within each ``fold``, a number worked out from their columns."""
    schemas = header_schemas(_t(spark, base, "schema_lines"))
    rows = collapsed_lines(schemas, D.first_loads(_t(spark, base, "data_lines")), fold)
    found = rows.groupBy("dataset_id").agg(F.count("reason").alias("bad")).filter("bad = 0").collect()
    clean = {int(r["dataset_id"]): schemas[int(r["dataset_id"])] for r in sorted(found)}
    return rows.filter(F.col("dataset_id").isin(list(clean))).drop("reason"), clean


def class_entropy_per_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Per clean dataset and declared class: line count, share and the dataset's class entropy."""
    lines, schemas = clean_lines(spark, base)
    per = lines.groupBy("dataset_id", "label").agg(F.sum("weight").alias("n"))
    classes = _domains(spark, schemas).filter("is_label").select("dataset_id", F.col("value").alias("label"))
    grid = classes.join(per, ["dataset_id", "label"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    tot = grid.groupBy("dataset_id").agg(F.sum("n").alias("total"), F.sum(xlog2x("n")).alias("s"))
    return grid.join(tot, "dataset_id").select(
        F.col("dataset_id").cast("long"), "label", "n",
        F.when(F.col("total") > 0, F.col("n") / F.col("total")).alias("share"),
        entropy_from_counts("total", "s").alias("entropy"),
    )


def train_on_lines(schema: Schema, lines: DataFrame, out: str) -> DataFrame:
    """Learn one tree from raw lines (column ``line``) and store its nodes and report as a new version below ``out``.

    The lines are read once and collapsed to weighted combinations of valid values, or counts of
    what is wrong. Fails, storing no model, when any line is invalid; the message gives the number
    of bad lines per reason, and ``quarantine_bad_lines`` lists them. Returns the report lines.
    """
    spark = lines.sparkSession
    started = time.perf_counter()
    blank = {c: F.lit(None).cast("string") for c in D.LINE_COLUMNS if c not in ("dataset_id", "line")}
    rows = collapsed_lines({0: schema}, lines.select(F.lit(0).cast("long").alias("dataset_id"), "line").withColumns(blank))
    if bad := rows.filter("reason is not null").groupBy("reason").agg(F.sum("weight").alias("n")).orderBy("reason").collect():
        raise BadTrainingLines({r["reason"]: r["n"] for r in bad})
    nodes = fit_text_datasets(spark, rows, {0: schema}).drop("dataset_id")
    return store_model(spark, nodes, out, time.perf_counter() - started)


def store_model(spark: SparkSession, nodes: DataFrame, out: str, elapsed: float) -> DataFrame:
    """Store a tree as the latest version below ``out``: the tables ``nodes`` and ``lines`` and the indented ``report.txt``.

    Returns the report lines. ``latest_version`` names the folder; earlier models stay.
    """
    with new_version(spark, out) as folder:
        nodes.write.parquet(f"{folder}/nodes")
        TO.render_report(spark.read.parquet(f"{folder}/nodes")).select("line_no", "line").write.parquet(f"{folder}/lines")
        report = spark.read.parquet(f"{folder}/lines")
        write_text_file(spark, f"{folder}/report.txt", [f"Elapsed time: {elapsed}", "", "---new tree---", ""], report, ["", "---end tree---"])
    return report


def train_tree_from_text(spark: SparkSession, base: str, dataset_id: int = 101, out: str | None = None) -> DataFrame:
    """Whole training job for one dataset: validate the first load of each file, learn, report."""
    schemas = header_schemas(_t(spark, base, "schema_lines").filter(F.col("dataset_id") == dataset_id))
    if dataset_id not in schemas:
        raise ValueError(f"dataset {dataset_id} has no usable header")
    lines = D.first_loads(_t(spark, base, "data_lines").filter(F.col("dataset_id") == dataset_id))
    return train_on_lines(schemas[dataset_id], lines, out or new_scratch_path(spark, f"text-tree-{dataset_id}"))


def train_tree_from_files(spark: SparkSession, header: str, data: list[str], out: str) -> DataFrame:
    """Train from files: the path of a header file, paths of data files or folders, an output folder.

    Lines end at a line feed, a carriage return or both. Stores ``report.txt`` and ``nodes`` as the
    latest version below ``out`` and returns the report lines.
    """
    text = spark.read.text(header, wholetext=True)
    lines = text.select(F.lit(0).cast("long").alias("dataset_id"), F.lit(header).alias("file_name"),
                        F.posexplode(F.split("value", "\r\n|\r|\n")).alias("line_no", "line"))
    schemas = header_schemas(lines)
    if not schemas:
        raise ValueError(f"{header} is not a usable header: {[r['issue'] for r in _check_schema(lines).collect()]}")
    return train_on_lines(schemas[0], D.read_data_files(spark, data), out)


def fit_car_evaluation_tree(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Learn the car-evaluation table, whose header and data lines lie in one table of lines."""
    lines = _t(spark, base, "car_lines")
    header = F.col("file_name").endswith(".names")
    (schema,) = header_schemas(lines.filter(header)).values()
    return train_on_lines(schema, lines.filter(~header), out or new_scratch_path(spark, "car-tree"))


def save_tree_model(spark: SparkSession, base: str, dataset_id: int = 101, out: str | None = None) -> DataFrame:
    """Train on one dataset, store node table and report below ``out``, and read the latest node table back.

    Storing twice in the same place gives the second model.
    """
    out = out or new_scratch_path(spark, f"model-{dataset_id}")
    train_tree_from_text(spark, base, dataset_id, out)
    return spark.read.parquet(f"{latest_version(spark, out)}/nodes").select(*NODE_COLUMNS)


def _clean_fit(spark: SparkSession, base: str) -> tuple[DataFrame, dict[int, Schema], DataFrame]:
    """The trees of the clean datasets, their schemas and their collapsed lines."""
    lines, schemas = clean_lines(spark, base)
    return fit_text_datasets(spark, lines, schemas), schemas, lines


def attribute_names(spark: SparkSession, schemas: dict[int, Schema]) -> DataFrame:
    """One row per header: its attribute names in order."""
    return spark.createDataFrame([(ds, list(sc.features)) for ds, sc in schemas.items()], "dataset_id bigint, names array<string>")


def text_dataset_training_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Per clean dataset: how many of its own lines its tree labels correctly."""
    nodes, schemas, lines = _clean_fit(spark, base)
    named = lines.join(F.broadcast(attribute_names(spark, schemas)), "dataset_id")
    scored = TO.predict(named, nodes, F.map_from_arrays("names", "vals"), ["dataset_id"])
    right = F.when(F.col("predicted") == F.col("label"), F.col("weight")).otherwise(0)
    acc = scored.groupBy("dataset_id").agg(F.sum("weight").alias("n_lines"), F.sum(right).alias("n_correct"))
    leaves = nodes.filter("is_leaf").groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_leaves"))
    return acc.join(leaves, "dataset_id").select(
        F.col("dataset_id").cast("long"), "n_lines", "n_correct", (F.col("n_correct") / F.col("n_lines")).alias("accuracy"), "n_leaves"
    )


def export_report_per_dataset(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Report lines of every clean dataset; stores one node table and one ``report-<dataset>.txt`` for each below ``out``."""
    nodes, schemas, _ = _clean_fit(spark, base)
    return store_reports(spark, nodes, list(schemas), out or new_scratch_path(spark, "reports"))


def store_reports(spark: SparkSession, nodes: DataFrame, datasets: list[int], out: str) -> DataFrame:
    """Store the datasets' node tables and report files as the latest version below ``out``; returns the report lines."""
    with new_version(spark, out) as folder:
        nodes.write.partitionBy("dataset_id").parquet(f"{folder}/nodes")
        TO.render_report(spark.read.parquet(f"{folder}/nodes"), group=["dataset_id"]).write.parquet(f"{folder}/lines")
        lines = spark.read.parquet(f"{folder}/lines")
        for ds in datasets:
            write_text_file(spark, f"{folder}/report-{ds}.txt", [], lines.filter(F.col("dataset_id") == ds), [])
    return lines.select(F.col("dataset_id").cast("long"), "line_no", "line")


def fit_meter_faults_tree(spark: SparkSession, base: str, dataset_id: int = 104) -> DataFrame:
    """Tree of the wide meter dataset from its valid lines; deep ids switch to decimal(38,0)."""
    schemas = {ds: s for ds, s in header_schemas(_t(spark, base, "schema_lines")).items() if ds == dataset_id}
    lines = D.first_loads(_t(spark, base, "data_lines").filter(F.col("dataset_id") == dataset_id))
    return fit_text_datasets(spark, collapsed_lines(schemas, lines).filter("reason is null"), schemas).select(*NODE_COLUMNS)


def predict_text_dataset_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Label the lines of ``new_lines`` with the trees learned from the clean datasets.

    Trees and predictions are stored as the latest version below ``out``. Each file is taken
    once. A line needs only the fields on its path; ``predicted`` and ``depth`` are NULL where one of
    those is missing or undeclared, or where the dataset has no tree.
    """
    grown, schemas, _ = _clean_fit(spark, base)
    with new_version(spark, out or new_scratch_path(spark, "line-predictions")) as folder:
        grown.write.parquet(f"{folder}/nodes")
        nodes = spark.read.parquet(f"{folder}/nodes")
        lines = (D.first_loads(_t(spark, base, "new_lines")).select("dataset_id", "file_name", "line_no", split_fields("line").alias("fields"))
                 .join(F.broadcast(attribute_names(spark, schemas)), "dataset_id", "left"))
        values = F.map_from_arrays("names", F.transform("names", lambda _, i: F.get("fields", i)))
        scored = TO.predict(lines, nodes, values, ["dataset_id"])
        (scored.select(F.col("dataset_id").cast("long"), "file_name", F.col("line_no").cast("long"), "predicted", F.col("leaf_depth").cast("int").alias("depth"))
         .write.parquet(f"{folder}/predictions"))
    return spark.read.parquet(f"{folder}/predictions")


def prune_text_dataset_trees(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Reports of the clean datasets' trees, cut back to splits that hold on unseen lines.

    Every fifth line of a file is held back; trees grow on the others and are pruned on those.
    The pruned trees are stored as the latest version below ``out``. Returns the report lines with ``n_held``, the
    held-back lines that reach the node, and ``n_wrong``, those of another class than its label.
    """
    lines, schemas = folded_lines(spark, base, (F.col("line_no") % 5 == 0).cast("int"))
    grown = fit_text_datasets(spark, lines.filter("fold = 0"), schemas)
    held = lines.filter("fold = 1").join(F.broadcast(attribute_names(spark, schemas)), "dataset_id")
    pruned = prune(grown, held, F.map_from_arrays("names", "vals"), ["dataset_id"], weight="weight")
    with new_version(spark, out or new_scratch_path(spark, "pruned-trees")) as folder:
        pruned.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    return (TO.render_report(nodes, ["dataset_id"]).join(nodes.select("dataset_id", "node_id", "n_held", "n_wrong"), ["dataset_id", "node_id"])
            .select(F.col("dataset_id").cast("long"), F.col("line_no").cast("int"), "line", "n_held", "n_wrong"))
