"""Header text, raw data lines and the whole text training job, on small made-up files."""

import os

import pytest
from pyspark.sql import functions as F

from quercus.functions.columns import split_fields
from quercus.plans import text_jobs as TJ
from quercus.sources import data_lines as D
from quercus.sources.schema_text import check_schema_text, header_schemas, parse_schema_text
from quercus.sources.storage import latest_version, read_text_file

# Made-up headers for the tests: one clean, one with its class line too early, one with
# repeated and empty values.
HEADERS = {
    1: ["Name File: weather", "Attributes values: 4", "", "Outlook: Sunny, Overcast, Rain", "Temperature: Hot, Mild, Cool",
        "Humidity: High, Normal", "Wind: Weak, Strong: gusts ignored", "Class values: Si, No"],
    2: ["a: x, y", "Class values: p, q", "b: u, v"],
    3: ["Day Part: after noon, night, after noon", "c: , z", "Class values: p, q"],
}
TENNIS = """Sunny,Hot,High,Weak,No
Sunny,Hot,High,Strong,No
Overcast,Hot,High,Weak,Si
Rain,Mild,High,Weak,Si
Rain,Cool,Normal,Weak,Si
Rain,Cool,Normal,Strong,No
Overcast,Cool,Normal,Strong,Si
Sunny,Mild,High,Weak,No
Sunny,Cool,Normal,Weak,Si
Rain,Mild,Normal,Weak,Si
Sunny,Mild,Normal,Strong,Si
Overcast,Mild,High,Strong,Si
Overcast,Hot,Normal,Weak,Si
Rain,Mild,High,Strong,No""".split("\n")


def header_table(spark):
    rows = [(ds, f"h{ds}.names", i + 1, line) for ds, lines in HEADERS.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "dataset_id bigint, file_name string, line_no int, line string")


def line_table(spark, lines, dataset_id=1, file_name="f1.csv", loaded_at="2026-01-02 00:00:00"):
    rows = [(dataset_id, file_name, i + 1, line, loaded_at) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "dataset_id bigint, file_name string, line_no bigint, line string, loaded_at string").withColumn(
        "loaded_at", F.col("loaded_at").cast("timestamp")
    )


def test_header_issues_and_domains(spark):
    issues = {(r["dataset_id"], r["issue"]) for r in check_schema_text(header_table(spark)).collect()}
    assert issues == {(2, "class_not_last"), (3, "duplicate_value"), (3, "empty_value")}
    schemas = header_schemas(header_table(spark))
    assert list(schemas) == [1]
    s = schemas[1]
    assert s.features == ("Outlook", "Temperature", "Humidity", "Wind")
    assert s.domain("Wind") == ("Weak", "Strong") and s.classes == ("Si", "No")
    rows = parse_schema_text(header_table(spark)).filter("is_label").collect()
    assert sorted((r["attr_idx"], r["ordinal"], r["value"]) for r in rows) == [(4, 0, "Si"), (4, 1, "No")]


def test_split_fields(spark):
    cases = ["a,b,,", "", ",,,", "a,b,\r", "x", "a, b,c"]
    df = spark.createDataFrame([(c,) for c in cases], "line string").select("line", split_fields("line").alias("f"))
    got = {r["line"]: list(r["f"]) for r in df.collect()}
    assert got == {"a,b,,": ["a", "b"], "": [""], ",,,": [], "a,b,\r": ["a", "b", "\r"], "x": ["x"], "a, b,c": ["a", " b", "c"]}


def test_validation_reasons(spark):
    # Made-up dirty lines: short, empty, padded, wrong case, extra field.
    lines = ["Sunny,Hot,High,Weak,No", "Sunny,Hot,High", "", "Sunny, Hot,High,Weak,No", "sunny,Hot,High,Weak,No",
             "Rain,Mild,High,Strong,No,extra", "Rain,Mild,High,Strong,Maybe"]
    bad = {r["line_no"]: (r["reason"], r["field_idx"], r["value"])
           for r in D.quarantine_bad_lines(header_table(spark), line_table(spark, lines)).collect()}
    assert bad == {2: ("short", None, None), 3: ("empty", None, None), 4: ("undeclared", 1, " Hot"),
                   5: ("undeclared", 0, "sunny"), 7: ("undeclared", 4, "Maybe")}
    other = D.quarantine_bad_lines(header_table(spark), line_table(spark, ["x,p"], dataset_id=2)).collect()
    assert [r["reason"] for r in other] == ["bad_header"]


def test_line_store_loads_each_file_once(spark, scratch):
    first = line_table(spark, ["a", "b"], file_name="f1.csv", loaded_at="2026-01-02 00:00:00")
    again = line_table(spark, ["a", "b", "c"], file_name="f1.csv", loaded_at="2026-01-05 00:00:00")
    other = line_table(spark, ["z"], file_name="f2.csv", loaded_at="2026-01-06 00:00:00")
    store = D.LineStore(spark, os.path.join(scratch, "lines"))
    store.ingest(first)
    store.ingest(first.unionByName(again))
    store.ingest(first.unionByName(again).unionByName(other))
    store.ingest(first.unionByName(again).unionByName(other))
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in store.table().collect())
    assert got == [("f1.csv", 1, "a"), ("f1.csv", 2, "b"), ("f2.csv", 1, "z")]
    once = D.LineStore(spark, os.path.join(scratch, "lines-once"))
    once.ingest(first.unionByName(again).unionByName(other))
    assert sorted(map(tuple, once.table().select("file_name", "line_no", "line").collect())) == got


def _write_tables(spark, folder, lines):
    header_table(spark).write.parquet(os.path.join(folder, "schema_lines.parquet"))
    line_table(spark, lines).write.parquet(os.path.join(folder, "data_lines.parquet"))


def test_train_tree_from_text_writes_model_and_report(spark, scratch):
    base = os.path.join(scratch, "tables")
    _write_tables(spark, base, TENNIS)
    out = os.path.join(scratch, "model")
    lines = [r["line"] for r in TJ.train_tree_from_text(spark, base, 1, out).orderBy("line_no").collect()]
    assert lines == ["Outlook = Sunny", "|----Humidity = High : No", "|----Humidity = Normal : Si",
                     "Outlook = Overcast : Si", "Outlook = Rain", "|----Wind = Weak : Si", "|----Wind = Strong : No"]
    text = read_text_file(spark, latest_version(spark, out) + "/report.txt")
    head, rest = text.split("\n", 1)
    assert head.startswith("Elapsed time: ")
    assert rest == "\n---new tree---\n\n" + "\n".join(lines) + "\n\n---end tree---"
    assert spark.read.parquet(latest_version(spark, out) + "/nodes").count() == 8


def test_train_tree_from_text_fails_on_bad_lines_and_writes_nothing(spark, scratch):
    base = os.path.join(scratch, "tables")
    _write_tables(spark, base, TENNIS + ["Sunny,Hot,High"])
    out = os.path.join(scratch, "model")
    with pytest.raises(TJ.BadTrainingLines):
        TJ.train_tree_from_text(spark, base, 1, out)
    assert not os.path.exists(out)
