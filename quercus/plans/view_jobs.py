"""Trees over the warehouse views: document quality, order status and line-item returns.

Domains are derived from the whole view (sorted distinct values), so a NULL cell fails the fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quercus.operators import counts as C
from quercus.operators import tree_ops as TO
from quercus.plans.fit import fit_tree
from quercus.plans.learner import NODE_COLUMNS
from quercus.sources import views as V


def fit_doc_quality_tree(spark: SparkSession, base: str) -> DataFrame:
    return fit_tree(V.doc_quality_view(spark, base), V.DOC_FEATURES, "quality").select(*NODE_COLUMNS)


def fit_order_status_tree(spark: SparkSession, base: str) -> DataFrame:
    return fit_tree(V.order_status_view(spark, base), V.ORDER_FEATURES, "o_orderstatus").select(*NODE_COLUMNS)


def fit_line_returns_tree(spark: SparkSession, base: str) -> DataFrame:
    return fit_tree(V.line_returns_view(spark, base), V.LINE_FEATURES, "l_returnflag").select(*NODE_COLUMNS)


def rank_doc_quality_attributes(spark: SparkSession, base: str) -> DataFrame:
    counts = C.class_counts(V.doc_quality_view(spark, base), V.DOC_FEATURES, "quality")
    return C.split_scores(counts).select("attr", "cond_entropy", "gain", "rank")


def best_doc_quality_attribute(spark: SparkSession, base: str) -> DataFrame:
    """The single attribute that best predicts document quality, with its conditional entropy."""
    return rank_doc_quality_attributes(spark, base).filter(F.col("rank") == 1)


def doc_quality_training_accuracy(spark: SparkSession, base: str) -> DataFrame:
    view = V.doc_quality_view(spark, base)
    nodes = fit_tree(view, V.DOC_FEATURES, "quality")
    scored = TO.predict(view, nodes, V.DOC_FEATURES)
    agg = scored.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("predicted") == F.col("quality")).alias("n_correct"))
    return agg.select("n_rows", "n_correct", (F.col("n_correct") / F.col("n_rows")).alias("accuracy"))
