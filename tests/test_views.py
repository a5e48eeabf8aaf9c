"""Trees over the warehouse views reproduce their known shapes at sf0.01."""

from pyspark.sql import functions as F

from quercus.plans import parcel_jobs as PJ
from quercus.plans import view_jobs as VJ


def shape(nodes):
    r = nodes.agg(
        F.count_if(~F.col("is_leaf")).alias("splits"),
        F.count_if("is_leaf").alias("leaves"),
        F.count_if(F.col("is_leaf") & (F.col("n") == 0)).alias("empty"),
    ).collect()[0]
    root = nodes.filter("depth = 0").collect()[0]
    return root["split_attr"], r["splits"], r["leaves"], r["empty"]


def test_doc_quality_tree(spark, sf001):
    assert shape(VJ.fit_doc_quality_tree(spark, sf001)) == ("source", 77, 159, 47)
    acc = VJ.doc_quality_training_accuracy(spark, sf001).collect()[0]
    assert (acc["n_rows"], acc["n_correct"]) == (399, 357)


def test_doc_quality_attribute_ranking(spark, sf001):
    got = {r["attr"]: (round(r["cond_entropy"], 6), r["rank"]) for r in VJ.rank_doc_quality_attributes(spark, sf001).collect()}
    assert got == {"source": (0.527652, 1), "length_band": (0.585587, 2), "lang": (0.594298, 3), "toxic": (0.597329, 4)}


def test_order_and_line_trees(spark, sf001):
    assert shape(VJ.fit_order_status_tree(spark, sf001))[:3] == ("region", 146, 375)
    assert shape(VJ.fit_line_returns_tree(spark, sf001))[:3] == ("ship_year", 177, 294)


def test_sampled_root_split_ranks_every_attribute(spark, sf001):
    sampled = PJ.sampled_root_split(spark, sf001).collect()
    assert sorted(r["rank"] for r in sampled) == list(range(1, 9))
    assert 0 < sampled[0]["n"] < PJ.training_rows(spark, sf001).count()
