"""Connected components of links by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.session import fresh_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node next to it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.withColumnRenamed("least", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node with a link.

    ``links`` has two columns of node numbers; direction, repeats and links of
    a node to itself do not matter, links with a null are ignored. Each step
    only sends a node's minimum to its neighbours, so a node with many links
    is never gathered in one place; results go to the shared folder after each
    step. Steps grow with the logarithm of the number of nodes.
    """
    spark, folder = links.sparkSession, fresh_dir(links.sparkSession, "components")
    links = links.toDF("a", "b").dropna().filter("a != b")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, step = None, 0
    while True:
        path = f"{folder}/step{step}"
        (links if not step else _small_star(_large_star(links))).write.parquet(path)
        links = spark.read.parquet(path)
        state = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or not state[0]:
            break
        before, step = state, step + 1
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)
