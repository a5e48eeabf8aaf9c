"""Shared-storage helpers: scratch folders, committed writes, single text files.

All paths go through the Hadoop ``FileSystem`` of the session, so they work on HDFS, object
stores and local disks alike. Scratch space lives under the folder the cluster names in
``spark.checkpoint.dir``, or else in the warehouse; it is never a machine-local temporary folder.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    That is the session's checkpoint folder or, where none is set, a folder in the warehouse:
    both lie on storage that every executor reaches.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/quercus/{name}-{uuid.uuid4().hex}"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_path(spark, path)
    return bool(fs.exists(jpath))


def content_bytes(spark: SparkSession, path: str) -> int | None:
    """Total size in bytes of the files under ``path``, or None when it does not exist."""
    fs, jpath = _jvm_path(spark, path)
    if not fs.exists(jpath):
        return None
    return int(fs.getContentSummary(jpath).getLength())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _jvm_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


def read_small_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _jvm_path(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        out = []
        line = reader.readLine()
        while line is not None:
            out.append(str(line))
            line = reader.readLine()
        return "\n".join(out)
    finally:
        stream.close()


def commit_marker(spark: SparkSession, marker: str, content: str) -> bool:
    """Atomically publish ``content`` at ``marker``: write a unique temporary file, then rename.

    Returns False when the marker already exists (another attempt committed first); the
    temporary file is then removed, since this call made it.
    """
    fs, final = _jvm_path(spark, marker)
    tmp = spark._jvm.org.apache.hadoop.fs.Path(f"{marker}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(final) or not fs.rename(tmp, final):
        fs.delete(tmp, False)
        return False
    return True


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """A fresh folder below ``root`` for what one run stores; without an error it becomes the latest version.

    Earlier versions stay as they are, and readers see a version only once it is complete. Of runs that
    end at the same time each gets a number of its own.
    """
    name = f"versions/{uuid.uuid4().hex}"
    yield f"{root.rstrip('/')}/{name}"
    number = 1 + max(_version_numbers(spark, root), default=0)
    while not commit_marker(spark, f"{root.rstrip('/')}/_latest/v{number:08d}", name):
        number += 1


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete version below ``root``, or None."""
    number = max(_version_numbers(spark, root), default=None)
    return number and f"{root.rstrip('/')}/{read_small_text(spark, f'{root}/_latest/v{number:08d}').strip()}"


def _version_numbers(spark: SparkSession, root: str) -> list[int]:
    return [int(n[1:]) for n in list_names(spark, f"{root}/_latest") if re.fullmatch(r"v\d+", n)]


def write_sorted_out(rows: DataFrame, path: str, bad: Column, keys: Iterable[str] = ()) -> int:
    """Write good and bad rows into ``path/bad=false`` and ``path/bad=true`` in one pass; returns the number of bad rows.

    ``keys`` are columns to partition by below that. The number is taken where the rows are written, so
    it is exact even if tasks run again.
    """
    seen = Observation()
    flagged = rows.withColumn("bad", bad).observe(seen, F.count_if("bad").alias("bad"))
    flagged.write.partitionBy("bad", *keys).parquet(path)
    return seen.get["bad"] or 0


def read_sorted_out(spark: SparkSession, path: str, schema: StructType, bad: bool) -> DataFrame:
    """The good or the bad rows below ``path``, with the columns of ``schema``."""
    flagged = StructType([*schema.fields, StructField("bad", BooleanType())])
    return spark.read.schema(flagged).parquet(path).where(F.col("bad") == bad).select(schema.names)


def write_committed(df: DataFrame, base: str, name: str, partition_by: Iterable[str] = ()) -> str:
    """Write ``df`` as Parquet into a fresh attempt folder and publish it under ``name``.

    A stop before the marker leaves only an unreferenced attempt folder, so a restart
    rewrites the table without doubling it; readers only ever see committed attempts.
    Returns the committed folder.
    """
    spark = df.sparkSession
    attempt = f"{base}/{name}/attempt-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(attempt)
    marker = f"{base}/_commits/{name.replace('/', '__')}"
    if not commit_marker(spark, marker, attempt):
        return read_small_text(spark, marker).strip()
    return attempt


def committed_path(spark: SparkSession, base: str, name: str) -> str | None:
    marker = f"{base}/_commits/{name.replace('/', '__')}"
    if not path_exists(spark, marker):
        return None
    return read_small_text(spark, marker).strip()


def read_committed(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    path = committed_path(spark, base, name)
    return None if path is None else spark.read.parquet(path)


def read_batches(spark: SparkSession, base: str, name: str, schema: str, last: bool = False) -> DataFrame:
    """The tables committed as ``name-<number>``, or only the one with the greatest number."""
    numbers = sorted(int(n[len(name) + 1:]) for n in list_names(spark, f"{base}/_commits") if re.fullmatch(rf"{name}-\d+", n))
    paths = [committed_path(spark, base, f"{name}-{n}") for n in (numbers[-1:] if last else numbers)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_text_file(spark: SparkSession, path: str, head: Iterable[str], lines: DataFrame | None,
                    tail: Iterable[str], column: str = "line", order_by: str = "line_no") -> None:
    """Write one UTF-8 text file: ``head`` lines, the ordered ``column`` of ``lines``, ``tail``.

    Lines are joined by newlines and the file ends without a final newline. Tasks sort the lines and
    write them as parts, which are then joined as streams of bytes. Fails when the file exists.
    """
    fs, folder = _jvm_path(spark, new_scratch_path(spark, "text-parts"))
    files = []
    if lines is not None:
        lines.orderBy(order_by).select(column).write.text(folder.toString())
        files = sorted((f for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-") and f.getLen()), key=lambda f: f.getPath().getName())
    target, jpath = _jvm_path(spark, path)
    first, tail = "".join(f"{line}\n" for line in head), list(tail)
    out = target.create(jpath, False)
    try:
        out.write(bytearray((first if files or tail else first[:-1]).encode()))
        for n, file in enumerate(files, 1):
            stream = fs.open(file.getPath())
            try:
                length = file.getLen() - (n == len(files) and not tail)
                spark._jvm.org.apache.commons.io.IOUtils.copyLarge(stream, out, 0, length)
            finally:
                stream.close()
        out.write(bytearray("\n".join(tail).encode()))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Whole text of a small file written by ``write_text_file`` (used to check reports)."""
    fs, jpath = _jvm_path(spark, path)
    stream = fs.open(jpath)
    try:
        data = spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
