"""Connected components of a graph that fits on no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import scratch_path


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node of each node's component, from links (``a``, ``b``) of 64-bit nodes.

    Large-star and small-star steps by turns: every node is linked to the smallest of its neighbours until all
    links point to the smallest node of the component, after a number of rounds that grows with the logarithm of
    its size.  Each step is a written table, so a lost executor costs one step.  Columns: ``node``, ``component``;
    nodes without a link to another are absent.
    """
    folder = scratch_path(spark, "components")

    def star(links: DataFrame, name: str, large: bool) -> DataFrame:
        both = links.union(links.select("b", "a")) if large else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        # Written first, so that adaptive execution can split the links of a node that has very many.
        both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least")).write.parquet(f"{folder}/{name}-least")
        joined = both.join(spark.read.parquet(f"{folder}/{name}-least"), "a")
        moved = joined.where("b > a") if large else joined.where("b <> least")
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not large:
            out = out.union(joined.select("a", F.col("least").alias("b")))
        out.where("a <> b").distinct().write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).first())

    links = links.select("a", "b").where("a <> b")
    before, turn = None, 0
    while True:
        links = star(star(links, f"{turn}-large", True), f"{turn}-small", False)
        if (now := state(links)) == before:
            break
        before, turn = now, turn + 1
    tops = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops.select("node", F.col("node").alias("component")))
