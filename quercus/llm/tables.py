"""Reading corpus tables, keeping intermediate tables, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quercus.sources.storage import new_scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared scratch folder and read it back.

    Later steps then start from files that outlive any executor, and plan joins by real sizes.
    """
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph, by alternating large-star and small-star.

    ``links`` has columns ``a`` and ``b`` of type long; null ends and self-links are ignored.
    Returns ``node`` and ``component``, the smallest node reachable. Each round points the
    neighbours of every node at its smallest neighbour: first those larger than the node
    (large-star), then those smaller (small-star). The rounds end when no link changes; every
    component is then a star. Minima are aggregated before they are joined back, so a node with
    very many links is never gathered in one task.
    """
    stars = keep(_pointed_down(links.select("a", "b")), "links")
    before = _fingerprint(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _pointed_down(stars.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a")
                              .select(F.col("v").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = keep(_pointed_down(small.unionByName(least.select("a", F.col("m").alias("b")))), "links")
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    roots = stars.select("b").distinct()
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("component"))))


def _pointed_down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return (links.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and an order-free sum of their hashes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
