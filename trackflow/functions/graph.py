"""Graph helpers over edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge to another node.

    ``edges`` has columns src and dst of one orderable type; edges count in both
    directions, and null ends, loops and repeated edges are ignored.  Returns
    (node, component).

    Alternates two star operations.  The large star hangs a node's larger
    neighbours on the smallest node it knows, the small star does the same
    with its smaller neighbours.  Components shrink to stars around their
    smallest node in a number of rounds logarithmic in the length of the
    longest path.  The loop ends when a round changes nothing, however many
    rounds that takes; one row per round reaches the driver.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.filter(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("low"))
             .distinct().checkpoint())
    seen = _fingerprint(links)
    while seen[0]:
        links = _small_star(_large_star(links)).checkpoint()
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    centres = links.select(F.col("low").alias("node")).distinct()
    return (links.select("node", F.col("low").alias("component"))
            .unionByName(centres.withColumn("component", F.col("node"))))


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and an order-free checksum of them."""
    mark = F.xxhash64("node", "low").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mark)).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it, or itself."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = (both.groupBy("node").agg(F.min("low").alias("least"))
                .select("node", F.least("node", "least").alias("least")))
    return (both.filter(F.col("low") > F.col("node")).join(smallest, "node")
            .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = (links.join(smallest, "node").filter(F.col("low") != F.col("least"))
             .select(F.col("low").alias("node"), F.col("least").alias("low")))
    return moved.unionByName(smallest.withColumnRenamed("least", "low")).distinct()
