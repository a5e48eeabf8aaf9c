"""Plan shape: built-in expressions only, pruned scans, and no shuffle join on row-level tables."""

import os

from quercus.operators import tree_ops as TO
from quercus.plans import learner as L
from quercus.plans import parcel_jobs as PJ
from quercus.sources import views as V


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_level_counts_run_without_python(spark, sf0001):
    s = PJ.parcel_schema(spark, sf0001)
    view = PJ.training_rows(spark, sf0001)
    from quercus.plans.fit import collapse_rows

    rows = collapse_rows(view, s.features, "label")
    plan = plan_of(rows)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "HashAggregate" in plan


def test_routing_uses_broadcast_joins(spark, sf0001):
    s = PJ.parcel_schema(spark, sf0001)
    routed = TO.route(PJ._parcel_rows(spark, sf0001), PJ.stored_tree(spark, sf0001), TO.attr_map(s.features))
    plan = plan_of(routed)
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan


def test_view_scans_read_only_needed_columns(spark, sf0001):
    view = V.doc_quality_view(spark, sf0001)
    plan = plan_of(view)
    scans = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert scans and all("text" not in line for line in scans)


def test_store_reads_committed_levels_only(spark, scratch):
    store = L.LevelStore(spark, os.path.join(scratch, "store"))
    assert store.levels("nodes") == []
