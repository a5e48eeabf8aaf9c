"""Raw comma-separated data lines: splitting, once-only ingestion, validation and quarantine.

Data files arrive as a table of lines (``dataset_id, file_name, line_no, line, loaded_at``);
a file may be delivered more than once. Only the first load of each file counts.
A line is valid when it has at least ``k + 1`` fields (``k`` attributes, then the class) and
each of those fields is exactly a declared value of its column; further fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quercus.functions.columns import split_fields
from quercus.sources.schema_text import Schema, domains_frame, header_schemas
from quercus.sources.storage import commit_marker, list_names, path_exists, read_small_text, read_sorted_out, write_sorted_out

LINE_COLUMNS = ["dataset_id", "file_name", "line_no", "line", "loaded_at"]


def read_data_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of data text files. Files of any size are read in splits; line order is not kept."""
    return spark.read.text(paths).select(F.col("value").alias("line"))


def split_data_lines(lines: DataFrame) -> DataFrame:
    """Each line as its field array (``fields``) and field count (``n_fields``)."""
    return lines.select(
        "dataset_id", "file_name", "line_no", "loaded_at",
        split_fields("line").alias("fields"),
    ).withColumn("n_fields", F.size("fields").cast("int"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no, loaded_at)``: repeated rows of a load are equal copies."""
    return lines.select(*LINE_COLUMNS).distinct()


def first_loads(lines: DataFrame) -> DataFrame:
    """Lines of the first load of every file; later re-deliveries of a file are left out.

    Copies of a row collapse to one. The earliest ``loaded_at`` per file is a map-side-
    combined aggregate (one row per file), joined back on ``(file_name, loaded_at)``; AQE
    broadcasts it when small and splits a hot file's partition otherwise.
    """
    first = lines.groupBy("file_name").agg(F.min("loaded_at").alias("loaded_at"))
    return distinct_lines(lines).join(first, ["file_name", "loaded_at"], "left_semi").select(*LINE_COLUMNS)


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Lines of loads after a file's first one (copies collapsed)."""
    first = lines.groupBy("file_name").agg(F.min("loaded_at").alias("loaded_at"))
    return distinct_lines(lines).join(first, ["file_name", "loaded_at"], "left_anti").select(*LINE_COLUMNS)


class LineStore:
    """A restart-safe line table partitioned by ``dataset_id``, with a manifest of loaded files.

    Each ``ingest`` call takes the first load of every file not yet in the manifest. Its lines
    go to a fresh attempt folder; a run is committed by atomically publishing a marker for
    the next run number, whose content names the attempt folder and whose manifest lists
    its files. A stop before the marker leaves an unreferenced folder, so the retried run
    neither loses nor doubles lines, and re-running over the same input adds nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _runs(self) -> list[int]:
        return sorted(int(n.split("-")[1]) for n in list_names(self.spark, f"{self.root}/_runs") if n.startswith("run-") and "." not in n)

    def _committed_folders(self) -> list[str]:
        return [read_small_text(self.spark, f"{self.root}/_runs/run-{r:08d}").strip() for r in self._runs()]

    def loaded_files(self) -> DataFrame | None:
        folders = self._committed_folders()
        if not folders:
            return None
        return self.spark.read.parquet(*[f"{f}/files" for f in folders])

    def ingest(self, lines: DataFrame) -> int:
        """Load every new file's first delivery; returns the committed run number (0 if nothing new)."""
        import uuid

        candidates = first_loads(lines)
        done = self.loaded_files()
        if done is not None:
            candidates = candidates.join(done.select("file_name"), "file_name", "left_anti")
        attempt = f"{self.root}/attempts/{uuid.uuid4().hex}"
        candidates.write.partitionBy("dataset_id").parquet(f"{attempt}/lines")
        if not any(n.startswith("dataset_id=") for n in list_names(self.spark, f"{attempt}/lines")):
            return 0
        written = self.spark.read.parquet(f"{attempt}/lines")
        files = written.groupBy("file_name").agg(F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("n_lines"))
        files.write.parquet(f"{attempt}/files")
        runs = self._runs()
        run = (runs[-1] if runs else 0) + 1
        if not commit_marker(self.spark, f"{self.root}/_runs/run-{run:08d}", attempt):
            raise RuntimeError("another ingest committed the same run concurrently; retry")
        return run

    def table(self) -> DataFrame:
        folders = self._committed_folders()
        if not folders:
            raise ValueError(f"nothing loaded into {self.root}")
        parts = [
            self.spark.read.parquet(f"{f}/lines").withColumn("dataset_id", F.col("dataset_id").cast("long")).select(*LINE_COLUMNS)
            for f in folders
            if path_exists(self.spark, f"{f}/lines")
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def dataset_domain_maps(spark: SparkSession, schemas: dict[int, Schema]) -> DataFrame:
    """Per dataset: ``k`` and, per column (attributes then class), a value-to-ordinal map.

    One small row per declared header, built as a local relation and broadcast to the lines.
    """
    rows = [
        (ds, len(sc.features), [{v: o for o, v in enumerate(d)} for d in (*sc.domains, sc.classes)])
        for ds, sc in schemas.items()
    ]
    return spark.createDataFrame(rows, "dataset_id bigint, k int, dmaps array<map<string,int>>")


def validate_lines(schema_lines: DataFrame | dict[int, Schema], lines: DataFrame) -> DataFrame:
    """Every line with its verdict.

    Adds ``fields``, ``n_fields``, ``k``, ``reason`` (NULL when valid, else ``bad_header``,
    ``empty``, ``short`` or ``undeclared``), ``field_idx`` and ``value`` (the first
    undeclared field) and ``ords`` (ordinals of the first ``k + 1`` fields of a valid line).
    The per-dataset domain maps are one small row per declared header and are broadcast.
    """
    maps = dataset_domain_maps(lines.sparkSession, header_schemas(schema_lines))
    lined = lines.select(*LINE_COLUMNS).withColumn("fields", split_fields("line")).withColumn(
        "n_fields", F.size("fields").cast("int")
    )
    j = lined.join(F.broadcast(maps), "dataset_id", "left")
    idx = F.sequence(F.lit(0), F.col("k"))
    ords = F.transform(idx, lambda i: F.element_at(F.element_at("dmaps", i + 1), F.element_at("fields", i + 1)))
    j = j.withColumn("ords", F.when(F.col("n_fields") >= F.col("k") + 1, ords))
    first_bad = F.array_position(F.transform("ords", lambda o: o.isNull()), F.lit(True))
    j = j.withColumn("_bad", first_bad)
    reason = (
        F.when(F.col("k").isNull(), F.lit("bad_header"))
        .when(F.col("line") == "", F.lit("empty"))
        .when(F.col("n_fields") < F.col("k") + 1, F.lit("short"))
        .when(F.col("_bad") > 0, F.lit("undeclared"))
    )
    j = j.withColumn("reason", reason)
    undeclared = F.col("reason") == "undeclared"
    return j.select(
        *LINE_COLUMNS, "fields", "n_fields", "k", "reason",
        F.when(undeclared, (F.col("_bad") - 1).cast("int")).alias("field_idx"),
        F.when(undeclared, F.element_at("fields", F.col("_bad").cast("int"))).alias("value"),
        F.when(F.col("reason").isNull(), F.col("ords")).alias("ords"),
    )


def quarantine_bad_lines(schema_lines: DataFrame, data_lines: DataFrame) -> DataFrame:
    """One row per invalid line of the first loads, with the first reason that applies."""
    v = validate_lines(schema_lines, first_loads(data_lines))
    return v.filter(F.col("reason").isNotNull()).select(
        F.col("dataset_id").cast("long"), "file_name", F.col("line_no").cast("long"), "reason", "field_idx", "value"
    )


def write_validated(schema_lines: DataFrame, data_lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame, int]:
    """Write valid lines as typed rows and bad ones with their reasons, in one pass over the first loads.

    Returns both as stored and the number of bad lines.
    """
    v = validate_lines(schema_lines, first_loads(data_lines))
    valid = F.col("reason").isNull()
    rows = v.select(
        F.col("dataset_id").cast("long"), "file_name", F.col("line_no").cast("long"), "loaded_at", "reason", "field_idx", "value",
        F.when(valid, F.slice("fields", 1, F.col("k"))).alias("vals"), F.when(valid, F.element_at("fields", F.col("k") + 1)).alias("label"),
        F.slice("ords", 1, F.col("k")).alias("ords"))
    n_bad = write_sorted_out(rows, out, ~valid, ["dataset_id"])
    good, bad = (read_sorted_out(data_lines.sparkSession, out, rows.schema, flag) for flag in (False, True))
    return good.drop("reason", "field_idx", "value"), bad.drop("loaded_at", "vals", "label", "ords"), n_bad


def check_line_domains(schema_lines: DataFrame, data_lines: DataFrame) -> DataFrame:
    """Per dataset and column, each undeclared value with the number of lines holding it there.

    Lines shorter than ``k + 1`` fields are counted once per dataset in a row whose
    ``attr_idx`` and ``value`` are NULL. Datasets without a usable header are skipped.
    """
    maps = dataset_domain_maps(data_lines.sparkSession, header_schemas(schema_lines))
    lined = first_loads(data_lines).select("dataset_id", split_fields("line").alias("fields"))
    j = lined.join(F.broadcast(maps), "dataset_id", "inner")
    short = F.size("fields") < F.col("k") + 1
    cells = j.select(
        "dataset_id",
        F.when(
            short, F.array(F.struct(F.lit(None).cast("int").alias("attr_idx"), F.lit(None).cast("string").alias("value")))
        )
        .otherwise(
            F.filter(
                F.transform(
                    F.sequence(F.lit(0), F.col("k")),
                    lambda i: F.struct(
                        i.cast("int").alias("attr_idx"),
                        F.when(
                            F.element_at(F.element_at("dmaps", i + 1), F.element_at("fields", i + 1)).isNull(),
                            F.element_at("fields", i + 1),
                        ).alias("value"),
                    ),
                ),
                lambda c: c["value"].isNotNull(),
            )
        )
        .alias("bad"),
        short.alias("short"),
    ).select("dataset_id", "short", F.explode("bad").alias("c"))
    return cells.groupBy("dataset_id", F.col("c.attr_idx").alias("attr_idx"), F.col("c.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.col("dataset_id").cast("long"), "attr_idx", "value", "n")


def line_quality_summary(schema_lines: DataFrame, data_lines: DataFrame) -> DataFrame:
    """Per dataset: lines by validation outcome (``ok`` or a quarantine reason) and re-delivered lines."""
    v = validate_lines(schema_lines, first_loads(data_lines)).select(
        "dataset_id", F.coalesce(F.col("reason"), F.lit("ok")).alias("status")
    )
    r = redelivered_lines(data_lines).select("dataset_id", F.lit("redelivered").alias("status"))
    return v.unionByName(r).groupBy("dataset_id", "status").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("dataset_id").cast("long"), "status", "n"
    )
