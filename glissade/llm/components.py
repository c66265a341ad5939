"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glissade.session import checkpoint_root


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link every node above ``a`` that shares a link with ``a`` to the smallest node around ``a``."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("k"), F.least("a", "low").alias("low"))
    return both.join(smallest, both["a"] == smallest["k"]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _towards_parent(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(smallest.withColumnRenamed("a", "k"), F.col("a") == F.col("k")).where("b > low")
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component, from links given as columns (a, b).

    Returns (node, component) for every node but the smallest of each component; nodes that
    no link names are absent. Alternates two rewrites that keep components and turn each
    into a star around its smallest node, in a number of passes that grows with the logarithm of the
    component's length. Each pass is checkpointed; only a count and a hash reach the driver.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").where("a != b").distinct().checkpoint()
    seen = None
    while True:
        links = _towards_parent(_towards_smallest(links).distinct()).distinct().checkpoint()
        now = tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())
        if now == seen or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
