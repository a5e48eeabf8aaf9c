"""Structured Streaming jobs: scoring, outcome merging and continuously maintained counts.

Sources are Parquet folders read with ``readStream``; results do not depend on how files fall
into batches or on their order. Sinks are written from ``foreachBatch`` and committed once per
batch id, so a batch replayed after a restart changes nothing and no row is doubled. Checkpoints live under the job's output folder on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quercus.operators import counts as C
from quercus.operators import tree_ops as TO
from quercus.plans import parcel_jobs as PJ
from quercus.sources import parcels as P
from quercus.sources.schema_text import Schema
from quercus.sources.storage import new_scratch_path, read_batches, write_committed


def _path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream a Parquet table: a folder of delivered files, or a single file in a folder.

    A run takes all files that wait.
    """
    from quercus.sources.storage import _jvm_path

    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    fs, jpath = _jvm_path(spark, path)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(spark: SparkSession, query_writer, checkpoint: str) -> None:
    """Run a stream over all waiting files, with state on disk rather than in the heap."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)
    if q.exception() is not None:
        raise q.exception()


def stream_score_requests(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Score requests as they arrive with the fixed stored tree; each request appears once."""
    out = out or new_scratch_path(spark, "stream-scores")
    tree = spark.read.parquet(_path(base, "tree_nodes"))

    def score(batch: DataFrame, batch_id: int) -> None:
        scored = TO.predict(batch, tree, P.ATTRIBUTES).select("request_id", "node_id", F.col("predicted").alias("label"))
        write_committed(scored, out, f"predictions-{batch_id}")

    _run(spark, _stream(spark, _path(base, "score_requests")).writeStream.foreachBatch(score), f"{out}/_checkpoint")
    stored = read_batches(spark, out, "predictions", "request_id long, node_id long, label string")
    return stored.dropDuplicates(["request_id"]).select("request_id", "node_id", "label")


def stream_upsert_outcomes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply the outcome feed as a stream; each batch merges into the stored current table."""
    out = out or new_scratch_path(spark, "stream-outcomes")
    table = PJ.OutcomeTable(spark, f"{out}/current")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    _run(spark, _stream(spark, _path(base, "parcel_events")).writeStream.foreachBatch(merge), f"{out}/_checkpoint")
    cur = table.current()
    if cur is None:
        return P.current_outcomes(spark.read.parquet(_path(base, "parcel_events")).limit(0))
    return cur.select("parcel_id", "outcome", "recorded_at", "source")


def _violation_cells(df: DataFrame, schema: Schema) -> DataFrame:
    bad = [
        F.when(~P.declared(F.col(f), d), F.struct(F.lit(f).alias("attr"), F.col(f).alias("value")))
        for f, d in zip(schema.features, schema.domains)
    ]
    return df.select(F.explode(F.array(*bad)).alias("c")).filter(F.col("c").isNotNull()).select("c.attr", "c.value")


def stream_domain_violations(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Count NULL or undeclared parcel attribute values as parcel rows arrive, each parcel once.

    A parcel may be delivered again at any later time, so the ids seen stay in the state for
    good; it lies on disk. No row is ever too late to count.
    """
    out = out or new_scratch_path(spark, "stream-violations")
    s = PJ.parcel_schema(spark, base)
    rows = (
        _stream(spark, _path(base, "parcels"))
        .dropDuplicates(["parcel_id"])
        .withColumn("weight_band", P.weight_band("weight_g"))
    )
    counts = _violation_cells(rows, s).groupBy("attr", "value").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_committed(batch, out, f"counts-{batch_id}")

    _run(spark, counts.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/_checkpoint")
    return read_batches(spark, out, "counts", "attr string, value string, n long", last=True)


def _cells(rows: DataFrame, schema: Schema, sign: int) -> DataFrame:
    counts = C.class_counts(rows.filter("label is not null"), schema.features, "label")
    return counts.select("attr", "value", "label", (F.col("n") * sign).alias("delta"))


def stream_root_class_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Root value-by-class counts kept up to date as parcel rows and outcome records stream in.

    Both feeds are unioned into one stream. Its state holds each parcel's attributes and current outcome, whatever
    the order in which they come. A batch stores the parcels it changed and, as ``delta``, their cells less those that
    they had in earlier batches, both under its batch id. The table is the sum of deltas.
    """
    out = out or new_scratch_path(spark, "stream-root-counts")
    s = PJ.parcel_schema(spark, base)
    features = [F.col(f).cast("string").alias(f) for f in s.features]
    record = "struct<recorded_at: timestamp, outcome: string, source: string>"
    parcels = _stream(spark, _path(base, "parcels")).withColumn("weight_band", P.weight_band("weight_g")).select(
        "parcel_id", F.struct(*features).alias("attrs"), F.lit(None).cast(record).alias("record"))
    events = _stream(spark, _path(base, "parcel_events")).select(
        "parcel_id", F.lit(None).cast(parcels.schema["attrs"].dataType).alias("attrs"), F.struct("recorded_at", "outcome", "source").cast(record).alias("record"))
    current = parcels.unionByName(events).groupBy("parcel_id").agg(F.max("attrs").alias("attrs"), F.max("record").alias("record"))
    stored_parcels = ", ".join(["batch long", "parcel_id " + current.schema["parcel_id"].dataType.simpleString(), *(f"`{f}` string" for f in s.features), "label string"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        label = F.when(P.declared(F.col("record.outcome"), s.classes), F.col("record.outcome")).alias("label")
        both = batch.filter("attrs is not null and record is not null").select(F.lit(batch_id).cast("long").alias("batch"), "parcel_id", "attrs.*", label)
        write_committed(both.filter(P.first_failing_attribute(s).isNull()), out, f"parcels-{batch_id}")
        known = read_batches(session, out, "parcels", stored_parcels)
        changed, earlier = known.filter(F.col("batch") == batch_id), known.filter(F.col("batch") < batch_id)
        deltas = _cells(changed, s, 1)
        if batch_id:
            last = earlier.join(changed, "parcel_id", "left_semi").groupBy("parcel_id").agg(F.max(F.struct("batch", *s.features, "label")).alias("p"))
            deltas = deltas.unionByName(_cells(last.select("p.*"), s, -1))
        write_committed(deltas.groupBy("attr", "value", "label").agg(F.sum("delta").alias("delta")), out, f"deltas-{batch_id}")

    _run(spark, current.writeStream.outputMode("update").foreachBatch(publish), f"{out}/_checkpoint")
    stored = read_batches(spark, out, "deltas", "attr string, value string, label string, delta long")
    return stored.groupBy("attr", "value", "label").agg(F.sum("delta").alias("n")).filter(F.col("n") > 0)
