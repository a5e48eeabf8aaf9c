"""Daily refits: only new days are fitted, and each day's model is that of a single fit."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from quercus.plans import parcel_jobs as PJ
from quercus.plans.fit import fit_tree
from quercus.plans.learner import NODE_COLUMNS
from quercus.sources.storage import list_names


def folder_until(spark, source, target, day):
    """The parcel tables with the outcome records before a day."""
    for name in ("parcels", "schema_lines", "parcel_events"):
        rows = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        if name == "parcel_events":
            rows = rows.where(F.col("recorded_at") < F.lit(f"{day}T00:00:00Z").cast("timestamp"))
        rows.write.parquet(f"{target}/{name}.parquet")
    return target


def test_a_refit_fits_only_new_days(spark, sf0001, scratch):
    models = f"{scratch}/models"
    early = folder_until(spark, sf0001, f"{scratch}/early", "2026-01-09")
    late = folder_until(spark, sf0001, f"{scratch}/late", "2026-01-12")
    first = {tuple(r) for r in PJ.refit_on_new_outcomes(spark, early, models).collect()}
    assert {str(r[0]) for r in first} <= {f"2026-01-0{d}" for d in range(4, 9)}

    grown = {tuple(r) for r in PJ.refit_on_new_outcomes(spark, late, models).collect()}
    assert first < grown and len(list_names(spark, f"{models}/_commits")) == 2
    assert grown == {tuple(r) for r in PJ.refit_on_new_outcomes(spark, late).collect()}

    assert {tuple(r) for r in PJ.refit_on_new_outcomes(spark, late, models).collect()} == grown
    assert len(list_names(spark, f"{models}/_commits")) == 2

    rows = PJ.P.ingest_parcels(spark.read.parquet(f"{late}/parcels.parquet"), PJ.parcel_schema(spark, late)).select("parcel_id")
    current = spark.read.parquet(f"{late}/parcel_events.parquet").groupBy("parcel_id").agg(
        F.max(F.struct("recorded_at", "outcome", "source")).alias("c"))
    known = rows.join(current, "parcel_id").where(F.col("c.outcome").isin(list(PJ.parcel_schema(spark, late).classes))).count()
    last = max(r[0] for r in grown)
    assert [r[-1] for r in grown if r[0] == last and r[1] == 0] == [known]


def test_daily_trees_from_spans_are_those_of_each_day(spark):
    rng = random.Random(3)
    first, cells = dt.date(2026, 3, 1), []
    for _ in range(160):
        a, b = sorted(rng.choices([d for d in range(30) if d not in (11, 12)], k=2))
        spans = [(a, b)] if b < 11 or a > 12 else [(a, 10), (13, b)]
        row = (rng.choice("pqr"), rng.choice("xy"), rng.choice("klmn"), rng.choice(("no", "so", "yes")))
        cells += [(*row, first + dt.timedelta(s), first + dt.timedelta(e)) for s, e in spans]
    rows = spark.createDataFrame(cells, "a string, b string, c string, label string, start date, end date")
    rows = rows.withColumn("days", F.struct("start", "end"))
    domains, classes = {"a": "pqrs", "b": "xy", "c": "klmn"}, ("no", "so", "yes")
    got = fit_tree(rows, "abc", "label", domains, classes, during="days").select("days.*", *NODE_COLUMNS)
    by_day = got.select(F.explode(F.sequence("start", "end")).alias("day"), *NODE_COLUMNS)
    daily = rows.withColumn("day", F.explode(F.sequence("start", "end")))
    want = fit_tree(daily, "abc", "label", domains, classes, by="day").select("day", *NODE_COLUMNS).collect()
    assert sorted(map(repr, by_day.collect())) == sorted(map(repr, want)) and len({r.day for r in want}) == 28


def test_nodes_that_stay_the_same_are_stored_once(spark):
    day = dt.date(2026, 3, 1)
    kept = [(a, b, "yes" if a == b else "no", day, day + dt.timedelta(99)) for a in "xy" for b in "xy"]
    rows = spark.createDataFrame(kept, "a string, b string, label string, start date, end date").withColumn("days", F.struct("start", "end"))
    nodes = fit_tree(rows, "ab", "label", {"a": "xy", "b": "xy"}, ("no", "yes"), during="days").collect()
    assert len(nodes) == 7 and {tuple(r.days) for r in nodes} == {(day, day + dt.timedelta(99))}
