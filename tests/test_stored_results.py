"""Jobs that run again into the same folder: the newest result counts, and earlier ones stay."""

import os

import pytest
from pyspark.sql import functions as F

from quercus.plans import parcel_jobs as PJ
from quercus.plans import text_jobs as TJ
from quercus.sources import storage as S


def files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


@pytest.fixture()
def changed(spark, sf0001, tmp_path):
    """The same tables with part of their rows."""
    for name in ("schema_lines", "data_lines", "parcels"):
        table = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        keep = {"data_lines": F.col("line_no") % 3 > 0, "parcels": F.col("parcel_id") % 3 > 0}.get(name, F.lit(True))
        table.filter(keep).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [TJ.save_tree_model, PJ.ingest_parcels, PJ.release_repairable_parcels, TJ.quarantine_bad_lines])
def test_a_second_run_returns_its_own_result_and_changes_nothing(spark, sf0001, changed, scratch, job):
    rows = lambda df: sorted(map(repr, df.collect()))
    out = os.path.join(scratch, "out")
    first = job(spark, sf0001, out=out)
    before, kept, folder = rows(first), files(out), S.latest_version(spark, out)
    assert rows(job(spark, sf0001, out=out)) == before and S.latest_version(spark, out) != folder
    second = rows(job(spark, changed, out=out))
    assert second != before and rows(first) == before
    assert kept.items() <= files(out).items()


def test_a_failed_run_leaves_the_latest_version(spark, scratch):
    with S.new_version(spark, scratch) as folder:
        spark.range(3).write.parquet(f"{folder}/rows")
    with pytest.raises(RuntimeError), S.new_version(spark, scratch) as other:
        spark.range(5).write.parquet(f"{other}/rows")
        raise RuntimeError
    assert S.latest_version(spark, scratch) == folder and S.latest_version(spark, f"{scratch}/none") is None


def test_rows_are_sorted_out_and_counted_in_one_pass(spark, scratch):
    df = spark.range(100).selectExpr("id", "if(id % 7 = 0, 'bad', null) as reason", "id % 2 as part")
    path = os.path.join(scratch, "sorted")
    assert S.write_sorted_out(df, path, F.col("reason").isNotNull(), ["part"]) == 15
    good, bad = (S.read_sorted_out(spark, path, df.schema, flag) for flag in (False, True))
    assert good.columns == df.columns and good.count() == 85 and {r.id % 7 for r in bad.collect()} == {0}


@pytest.mark.parametrize("head", [[], ["one", "", "two"]])
@pytest.mark.parametrize("tail", [[], [""], ["", "end"]])
@pytest.mark.parametrize("n", [None, 0, 1, 5000])
def test_text_files_are_joined_from_sorted_parts(spark, scratch, head, tail, n):
    lines = None if n is None else spark.range(n).selectExpr("-id as line_no", "concat('line é ', id) as line").repartition(7)
    S.write_text_file(spark, f"{scratch}/report.txt", head, lines, tail)
    want = "\n".join([*head, *(f"line é {k}" for k in reversed(range(n or 0))), *tail])
    assert S.read_text_file(spark, f"{scratch}/report.txt") == want
