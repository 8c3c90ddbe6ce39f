"""Walks over edge tables: reachability, and the ends of chains.

Reachability goes breadth first, one join per level.

Each level joins the current frontier to the edges and removes nodes already reached, so every
node is expanded once and cycles end the walk. Each level is checkpointed, so the reached set is a union of short,
materialised levels and the plan never grows with the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import config


def reachable(seeds: DataFrame, edges: DataFrame, max_depth: int | None = None) -> DataFrame:
    """``(node, depth)`` for every node reachable from ``seeds`` (column ``node``) along ``edges``
    (columns ``src``, ``dst``); depth is the fewest edges from any seed, 0 for seeds."""
    spark = seeds.sparkSession
    config.shared_dir(spark)
    frontier = seeds.select("node").distinct().withColumn("depth", F.lit(0)).checkpoint()
    levels = [frontier]
    links = edges.select("src", "dst").distinct().checkpoint()
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        reached = levels[0]
        for level in levels[1:]:
            reached = reached.unionByName(level)
        step = (
            frontier.join(links, frontier["node"] == links["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached.select("node"), "node", "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint()
        )
        if step.isEmpty():
            break
        levels.append(step)
        frontier = step
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def chain_ends(links: DataFrame) -> DataFrame:
    """``(node, end, steps)``: where the chain from each node ends, and after how many links.

    ``links`` has one row per node and its ``next`` one, null at an end. Every round lets each node jump to where
    the node it points at has got to, so a chain of n links takes log2(n) rounds. A cycle is an error.
    """
    config.shared_dir(links.sparkSession)
    at_end = F.col("next").isNull()
    state = links.select(
        "node", F.coalesce("next", "node").alias("end"), F.when(at_end, 0).otherwise(1).cast("long").alias("steps")
    ).checkpoint()
    walked = 0
    while True:
        nodes, longest, total = state.agg(F.count("*"), F.max("steps"), F.sum("steps")).first()
        if not nodes or total == walked:
            return state
        if longest > nodes:
            raise ValueError("the links hold a cycle")
        walked = total
        ahead = state.select(F.col("node").alias("__at"), F.col("end").alias("__end"), F.col("steps").alias("__more"))
        state = (
            state.join(ahead, F.col("end") == F.col("__at"), "left")
            .select("node", F.coalesce("__end", "end").alias("end"), (F.col("steps") + F.coalesce("__more", F.lit(0))).alias("steps"))
            .checkpoint()
        )
