"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starforge.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b; both long): the component is its
    smallest node.

    Alternates two steps that keep the components and soon leave a star for each: every node
    ties its larger neighbours to its smallest one, then its smaller neighbours. Smallest
    neighbours are found by an aggregate that combines before the shuffle, so a node with
    very many links does not gather in one task.
    """
    links = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = saved(both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low")), "lowest")
        large = saved(both.filter("b > a").join(low, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .filter("a <> b").distinct(), "large_star")
        low = saved(large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node"), "lowest")
        links = saved(large.join(low, F.col("a") == F.col("node")).select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l")).select("l.*")
            .filter("a <> b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b"), F.col("b")).distinct())
        before = now
