"""Categorical training views over warehouse tables.

Each view returns the feature columns in order and the label, all cast to strings, with the
numeric columns binned first. Joins are inner equi-joins on the tables' keys; Catalyst prunes
every scan to the columns named here and AQE picks broadcast or shuffle joins from actual sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quercus.functions.columns import length_band, price_band, quantity_band

DOC_FEATURES = ["lang", "source", "length_band", "toxic"]
ORDER_FEATURES = ["priority", "segment", "region", "price_band"]
LINE_FEATURES = ["linestatus", "linenumber", "qty_band", "ship_year"]


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def doc_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents joined to their labels: language, source, length band and toxicity predict quality."""
    d = documents.select("doc_id", "lang", "source", "n_chars")
    lab = labels.select("doc_id", "quality", "toxic")
    return d.join(lab, "doc_id").select(
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
        length_band("n_chars").alias("length_band"),
        F.col("toxic").cast("string").alias("toxic"),
        F.col("quality").cast("string").alias("quality"),
    )


def order_status(orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Orders with customer segment and region: priority, segment, region and price band predict status."""
    o = orders.select("o_custkey", "o_orderpriority", "o_totalprice", "o_orderstatus")
    c = customer.select("c_custkey", "c_mktsegment", "c_nationkey")
    n = nation.select("n_nationkey", "n_regionkey")
    r = region.select("r_regionkey", "r_name")
    j = (
        o.join(c, o["o_custkey"] == c["c_custkey"])
        .join(n, c["c_nationkey"] == n["n_nationkey"])
        .join(r, n["n_regionkey"] == r["r_regionkey"])
    )
    return j.select(
        F.col("o_orderpriority").cast("string").alias("priority"),
        F.col("c_mktsegment").cast("string").alias("segment"),
        F.col("r_name").cast("string").alias("region"),
        price_band("o_totalprice").alias("price_band"),
        F.col("o_orderstatus").cast("string").alias("o_orderstatus"),
    )


def line_returns(lineitem: DataFrame) -> DataFrame:
    """Every line item: status, line number, quantity band and ship year predict the return flag."""
    return lineitem.select(
        F.col("l_linestatus").cast("string").alias("linestatus"),
        F.col("l_linenumber").cast("string").alias("linenumber"),
        quantity_band("l_quantity").alias("qty_band"),
        F.year("l_shipdate").cast("string").alias("ship_year"),
        F.col("l_returnflag").cast("string").alias("l_returnflag"),
    )


def doc_quality_view(spark: SparkSession, base: str) -> DataFrame:
    return doc_quality(_table(spark, base, "documents"), _table(spark, base, "labels"))


def order_status_view(spark: SparkSession, base: str) -> DataFrame:
    return order_status(*[_table(spark, base, t) for t in ("orders", "customer", "nation", "region")])


def line_returns_view(spark: SparkSession, base: str) -> DataFrame:
    return line_returns(_table(spark, base, "lineitem"))
