"""Training from files, feeds that arrive in any order, and results free of session settings."""

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from quercus.plans import parcel_jobs as PJ
from quercus.plans import text_jobs as TJ
from quercus.sources.storage import latest_version, read_text_file
from quercus.streaming import jobs as SJ

from helpers import rows_of

CAR_HEADER = ("Name File: car\r\nbuying: vhigh, high, med, low\r\nmaint: vhigh, high, med, low\r\ndoors: 2, 3, 4, 5more\r\n"
              "persons: 2, 4, more\r\nlug_boot: small, med, big\r\nsafety: low, med, high\r\nClass values: unacc, acc, good, vgood\r\n")
CAR_TREE_SHA256 = "26407c491de71f6216372a9def457d86a019e6cdd4afb40a935286bf36957fc0"


@pytest.fixture(scope="module")
def shuffled(spark, sf0001, tmp_path_factory):
    """The tables with the parcel and outcome feeds dealt over four files without any order."""
    folder = str(tmp_path_factory.mktemp("feeds"))
    for name in ("schema_lines", "parcels", "parcel_events"):
        table = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        if name != "schema_lines":
            table = table.repartition(4, F.xxhash64("parcel_id", F.rand(3)))
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_car_table_from_files(spark, scratch):
    header, data = os.path.join(scratch, "car.names"), os.path.join(os.path.dirname(__file__), "data", "car.data")
    with open(header, "w", newline="") as f:
        f.write(CAR_HEADER)
    report = TJ.train_tree_from_files(spark, header, [data], os.path.join(scratch, "out"))
    tree = "".join(r["line"] + "\n" for r in report.orderBy("line_no").collect())
    assert hashlib.sha256(tree.encode()).hexdigest() == CAR_TREE_SHA256
    written = read_text_file(spark, latest_version(spark, os.path.join(scratch, "out")) + "/report.txt")
    assert written.split("\n", 1)[1] == f"\n---new tree---\n\n{tree}\n---end tree---"


def test_report_lines_are_rendered_once_and_stored(spark, scratch):
    header, data, out = (os.path.join(scratch, n) for n in ("small.names", "small.data", "out"))
    with open(header, "w") as f:
        f.write("Name File: small\nsize: low, high\nClass values: no, yes\n")
    with open(data, "w") as f:
        f.write("low,no\nhigh,yes\n")
    report = TJ.train_tree_from_files(spark, header, [data], out)
    stored = spark.read.parquet(f"{latest_version(spark, out)}/lines")
    assert sorted(report.collect()) == sorted(stored.collect()) and report.inputFiles() == stored.inputFiles()


def test_bad_lines_are_counted_in_full(spark, scratch):
    header, data = os.path.join(scratch, "car.names"), os.path.join(scratch, "car.data")
    with open(header, "w", newline="") as f:
        f.write(CAR_HEADER)
    with open(data, "w") as f:
        f.write("low,low,2,2,small,low,unacc\n" + "broken\n" * 70 + "low,low,2,2,small,low,maybe\n")
    with pytest.raises(TJ.BadTrainingLines) as e:
        TJ.train_tree_from_files(spark, header, [data], os.path.join(scratch, "out"))
    assert e.value.counts == {"short": 70, "undeclared": 1} and not os.path.exists(os.path.join(scratch, "out"))


def test_streamed_violations_do_not_depend_on_arrival(spark, shuffled, scratch):
    want = PJ.check_parcel_domains(spark, shuffled).filter("attr != 'outcome'").collect()
    out = os.path.join(scratch, "violations")
    for _ in range(2):
        assert rows_of(SJ.stream_domain_violations(spark, shuffled, out).collect(), ["attr", "value", "n"]) == rows_of(want, ["attr", "value", "n"])


def test_streamed_outcomes_and_counts_do_not_depend_on_arrival(spark, shuffled, scratch):
    cols = ["parcel_id", "outcome", "recorded_at", "source"]
    assert rows_of(SJ.stream_upsert_outcomes(spark, shuffled, os.path.join(scratch, "o")).collect(), cols) == \
        rows_of(PJ.upsert_current_outcomes(spark, shuffled).collect(), cols)
    cols = ["attr", "value", "label", "n"]
    assert rows_of(SJ.stream_root_class_counts(spark, shuffled, os.path.join(scratch, "r")).collect(), cols) == \
        rows_of(PJ.merge_shard_counts(spark, shuffled).collect(), cols)


def test_later_records_move_a_parcel_between_cells(spark, scratch):
    feeds, out, noon = os.path.join(scratch, "feeds"), os.path.join(scratch, "r"), dt.datetime(2026, 1, 1, 12)
    domains = {"carrier": "a, b", "service": "s", "origin_zone": "z1, z2", "dest_zone": "z1", "weight_band": "light, heavy",
               "packaging": "box", "insured": "yes, no", "weekday": "mon", "Class values": "delivered, late"}
    header = ["Name File: parcels", *(f"{name}: {values}" for name, values in domains.items())]

    def deliver(name, rows, columns):
        spark.createDataFrame(rows, columns).write.mode("append").parquet(f"{feeds}/{name}.parquet")

    def parcels(ids):
        deliver("parcels", [(k, 1, "abx"[k % 3], "s", f"z{1 + k % 2}", "z1", 10 + 9000 * (k % 2), "box", "yes", "mon", noon, noon) for k in ids],
                "parcel_id long, sender_id long, carrier string, service string, origin_zone string, dest_zone string, weight_g long, "
                "packaging string, insured string, weekday string, shipped_at timestamp, loaded_at timestamp")

    def outcomes(records):
        deliver("parcel_events", [(k, outcome, noon + dt.timedelta(days=day), "scan") for k, outcome, day in records],
                "parcel_id long, outcome string, recorded_at timestamp, source string")

    deliver("schema_lines", [(100, "parcels.names", n, line) for n, line in enumerate(header, 1)], "dataset_id long, file_name string, line_no long, line string")
    batches = [(range(40), [(k, "late", 1) for k in range(60)]),
               (range(30, 60), [(k, ("delivered", None, "late")[k % 3], k % 4) for k in range(0, 60, 2)]),
               (range(5), [(k, "delivered", 9) for k in range(1, 60, 7)])]
    for n, (ids, records) in enumerate(batches):
        parcels(ids)
        outcomes(records)
        for _ in range(2):
            got = rows_of(SJ.stream_root_class_counts(spark, feeds, out).collect(), ["attr", "value", "label", "n"])
            assert got and got == rows_of(PJ.merge_shard_counts(spark, feeds).collect(), ["attr", "value", "label", "n"])
        assert f"parcels-{n}" in os.listdir(f"{out}/_commits")


def test_a_rewritten_header_counts_at_once(spark, shuffled, scratch):
    headers, parcels = (spark.read.parquet(os.path.join(shuffled, f"{t}.parquet")) for t in ("schema_lines", "parcels"))
    parcels.write.parquet(os.path.join(scratch, "parcels.parquet"))
    kept = []
    for classes in ("yes, no", "yes"):
        changed = headers.withColumn("line", F.when(F.col("line").startswith("insured: "), f"insured: {classes}").otherwise(F.col("line")))
        changed.coalesce(1).write.mode("overwrite").parquet(os.path.join(scratch, "schema_lines.parquet"))
        kept.append(PJ.ingest_parcels(spark, scratch).count())
    assert 0 < kept[1] < kept[0]


def test_months_are_utc_months(spark, sf0001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    want = PJ.attribute_gain_by_month(spark, sf0001).select(F.col("month").cast("string"), "attr", "n").collect()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = PJ.attribute_gain_by_month(spark, sf0001).select(F.col("month").cast("string"), "attr", "n").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(got) == sorted(want) and len(want) == 48


def test_sampling_happens_before_the_first_shuffle(spark, sf0001):
    plan = PJ.sampled_root_split(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    scans = [k for k, line in enumerate(plan.split("\n")) if "FileScan parquet" in line and "parcel_id" in line]
    lines = plan.split("\n")
    assert scans and all("pmod" in "".join(lines[k - 2:k]) for k in scans)


def test_released_parcels_were_quarantined(spark, sf0001, scratch):
    out = os.path.join(scratch, "released")
    released = PJ.release_repairable_parcels(spark, sf0001, out)
    clean, left = (spark.read.parquet(f"{latest_version(spark, out)}/{t}") for t in ("clean", "quarantine"))
    before = PJ.ingest_parcels(spark, sf0001)
    assert released.filter("n_repaired < 1").count() == 0 and released.join(before, "parcel_id").count() == 0 < released.count()
    assert clean.count() == before.count() + released.count()
    assert clean.count() + left.count() == spark.read.parquet(os.path.join(sf0001, "parcels.parquet")).select("parcel_id").distinct().count()


def test_counts_by_depth_add_up(spark, sf0001):
    got = {(r.depth, r.label): r for r in PJ.leaf_counts_by_depth(spark, sf0001).collect()}
    for (depth, label), r in got.items():
        deeper = got.get((depth + 1, label))
        assert r.n_reached == r.n_stopped + (deeper.n_reached if deeper else 0)
    assert sum(r.n_reached for (depth, _), r in got.items() if depth == 0) == PJ.training_rows(spark, sf0001).count()
