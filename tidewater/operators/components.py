"""Connected components of an edge table, by alternating star contractions.

Each round points every node's neighbours at the smallest node they can see, so components of any
shape become stars within a few rounds. Edges stay distributed; every round is checkpointed, and
only an edge count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import config


def _attach_to_least(edges: DataFrame) -> DataFrame:
    """For each node, its larger neighbours now point at the least of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _gather_smaller(edges: DataFrame) -> DataFrame:
    """For each node, it and its smaller neighbours now point at the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``, whose two columns hold integer ids.

    ``component`` is the smallest id reachable. Self-links, repeated links and null ends are
    ignored, so a node without other links has no row.
    """
    spark = edges.sparkSession
    config.shared_dir(spark)
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNull() | F.col(b).isNull())
    links = links.where(~links[2] & (F.col("a") != F.col("b"))).select("a", "b").distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = _gather_smaller(_attach_to_least(links)).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
