"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random direction. Vectors near a
border go to both sides, and several trees make up for pairs that one tree parts. Deeper trees part more
pairs, so trees are added until made-up pairs at the threshold nearly all share a leaf. Vectors are compared
exactly within leaves only; a pair counts in the first leaf that both share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import config
from tidewater.operators.components import connected_components

TREES, MOST_TREES = 6, 64
MISSED = 1e-4
"""Largest share of pairs at the threshold that the trees may part, whatever the number of vectors."""
LEAF_ROWS = 1_000
SAMPLE_ROWS = 50_000
"""Vectors that the trees are fitted on at most; every vector is then placed and compared."""
BLOCK_ROWS = 4_000
_SPILL = 0.04
_DENSE = 16
_BLOCK = 100
"""Sampled vectors compared with the whole sample at once."""


@dataclass(frozen=True)
class Tree:
    """Inner nodes by number; a child below 0 is leaf ``-child - 1``. All nodes of a level share its direction."""

    directions: np.ndarray
    borders: np.ndarray
    children: list[tuple[int, int]]
    leaves: int

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of row and leaf; a row near borders has several."""
        if not self.children:
            return np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        rows, leaves = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        sides = vectors @ self.directions.T
        pending = [(0, 0, np.arange(len(vectors)))]
        while pending:
            node, level, at = pending.pop()
            if node < 0:
                rows.append(at)
                leaves.append(np.full(len(at), -node - 1))
            elif len(at):
                side = sides[at, level]
                low, high = self.borders[node]
                left, right = self.children[node]
                pending += [(left, level + 1, at[side <= high]), (right, level + 1, at[side >= low])]
        return np.concatenate(rows), np.concatenate(leaves)


def grow_tree(sample: np.ndarray, stop: int, seed: int) -> Tree:
    """Split the sample at medians until a part has ``stop`` rows or fewer, with overlap at every border."""
    random = np.random.default_rng(seed)
    directions, borders, children = [], [], []
    leaves = 0

    def grow(rows: np.ndarray, level: int) -> int:
        nonlocal leaves
        if level == len(directions):
            directions.append(random.standard_normal(sample.shape[1]))
        side = sample[rows] @ directions[level]
        low, high = np.quantile(side, [0.5 - _SPILL, 0.5 + _SPILL]) if len(rows) else (0.0, 0.0)
        if len(rows) <= stop or (side <= high).all() or (side >= low).all():
            leaves += 1
            return -leaves
        node = len(children)
        borders.append((low, high))
        children.append((0, 0))
        children[node] = grow(rows[side <= high], level + 1), grow(rows[side >= low], level + 1)
        return node

    grow(np.arange(len(sample)), 0)
    return Tree(np.array(directions), np.array(borders), children, leaves)


def _together(tree: Tree, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` share a leaf with the same row of ``b``."""
    keys = [row * tree.leaves + leaf for row, leaf in (tree.place(a), tree.place(b))]
    found = np.zeros(len(a), dtype=bool)
    found[np.intersect1d(*keys) // tree.leaves] = True
    return found


def grow_forest(sample: np.ndarray, stop: int, cosine: float, trees: int = TREES) -> list[Tree]:
    """At least ``trees`` trees, and so many that they part at most ``MISSED`` of the pairs at the threshold.

    The pairs are sampled vectors, each turned towards another one by the link angle. Where even
    ``MOST_TREES`` trees part too many, as among vectors of few dimensions, leaves are made larger.
    """
    random = np.random.default_rng(0)
    toward = sample[random.permutation(len(sample))] - sample[random.permutation(len(sample))]
    toward -= (toward * sample).sum(axis=1, keepdims=True) * sample
    length = np.linalg.norm(toward, axis=1)
    some = length > 1e-6
    a = sample[some]
    b = cosine * a + np.sqrt(max(0.0, 1 - cosine**2)) * toward[some] / length[some, None]
    while True:
        forest: list[Tree] = []
        left = np.arange(len(a))
        while len(forest) < trees or (len(left) > MISSED * len(a) and len(forest) < MOST_TREES):
            forest.append(grow_tree(sample, stop, len(forest)))
            left = left[~_together(forest[-1], a[left], b[left])]
        if len(left) <= MISSED * len(a):
            return forest
        stop *= 2


def dense_centres(sample: np.ndarray, cosine: float) -> np.ndarray:
    """Centres of crowds in the sample, so far apart that no link can join two crowds.

    A crowd is all vectors within half the link angle of its centre: any two of them are linked, so their links need
    no comparing. Every group with some hundredths of a percent of the vectors has enough sampled members.
    """
    angle = np.arccos(cosine)
    left, centres = np.ones(len(sample), dtype=bool), []
    for start in range(0, len(sample), _BLOCK):
        block = sample[start : start + _BLOCK]
        near = (block @ sample.T >= np.cos(angle / 2)).sum(axis=1)
        for i in np.argsort(-near, kind="stable"):
            if near[i] < _DENSE:
                break
            if left[start + i]:
                centres.append(block[i])
                left &= sample @ block[i] < np.cos(min(2 * angle, np.pi)) - 1e-9
    return np.array(centres).reshape(-1, sample.shape[1])


def _unit(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def linked_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", cosine: float = 0.9, trees: int = TREES) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Vectors are linked from a cosine of ``cosine`` on, in double precision. ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the least id reachable over links, and ``kept`` marks the rows with that
    id. Null, empty and zero vectors and those with null or non-finite parts are linked with nothing.
    Vectors of another length than most are linked with equal ones only. Ids must be integers. ``trees`` is the least
    number of trees; large tables get more.
    """
    spark = vectors.sparkSession
    config.shared_dir(spark)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.col("v").isNotNull() & F.forall("v", finite) & F.exists("v", lambda x: x != 0) & F.col("vec_id").isNotNull()
    # Copies are compared once; equal vectors share their least id.
    copies = rows.where(sound).groupBy("v").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")).checkpoint()
    common = copies.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    known = rows.where(sound).join(copies, "v").select("vec_id", "rep", "copies")
    if common is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    distinct = copies.where(F.size("v") == common["length"])
    drawn = distinct.orderBy(F.xxhash64("rep", F.lit(3)), "rep").limit(SAMPLE_ROWS).select("v").toArrow()
    sample = _unit(drawn["v"].combine_chunks())
    stop = max(8, int(LEAF_ROWS * len(sample) / common["count"]))
    centres = dense_centres(sample, cosine)
    half = np.cos(np.arccos(cosine) / 2) + 1e-9
    forest = spark.sparkContext.broadcast(grow_forest(sample, stop, cosine, trees))
    first_leaf = np.cumsum([0] + [tree.leaves for tree in forest.value]).tolist()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                unit = _unit(part.column(2))
                crowd = np.full(len(part), -1)
                if len(centres):
                    near = unit @ centres.T
                    crowd = np.where(near.max(axis=1) >= half, near.argmax(axis=1), -1)
                placed = [tree.place(unit) for tree in forest.value]
                row = np.concatenate([r for r, _ in placed])
                leaf = np.concatenate([x + first for (_, x), first in zip(placed, first_leaf)])
                order = np.lexsort((leaf, row))
                ends = np.cumsum(np.bincount(row, minlength=len(part)))
                leaves = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(leaf[order], pa.int32()))
                packed = pa.array([u.tobytes() for u in unit], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(crowd, pa.int32()), leaves, packed], names
                )

    names = ["rep", "copies", "crowd", "leaves", "unit"]
    schema = "rep long, copies long, crowd int, leaves array<int>, unit binary"
    placed = distinct.select("rep", "copies", "v").mapInArrow(place, schema).checkpoint()

    # A leaf that holds too many rows is compared in pairs of parts. Crowds need no comparing among themselves.
    spread = placed.withColumn("leaf", F.explode("leaves"))
    crowded = F.count(F.when(F.col("crowd") >= 0, 1))
    sizes = spread.groupBy("leaf").agg(F.count("*").alias("n"), crowded.alias("m"))
    whole = F.col("n") <= BLOCK_ROWS
    plan = sizes.select(
        "leaf",
        F.when(whole, 1).otherwise(F.ceil((F.col("n") - F.col("m")) * 2 / BLOCK_ROWS)).cast("int").alias("loose"),
        F.when(whole, 0).otherwise(F.ceil(F.col("m") * 2 / BLOCK_ROWS)).cast("int").alias("tight"),
    )
    is_tight = (F.col("crowd") >= 0) & (F.col("tight") > 0)
    own = F.when(is_tight, F.col("loose") + F.pmod(F.xxhash64("rep"), F.greatest("tight", F.lit(1)))).otherwise(
        F.pmod(F.xxhash64("rep"), F.greatest("loose", F.lit(1)))
    )
    partners = F.when(is_tight, F.col("loose")).otherwise(F.col("loose") + F.col("tight"))
    blocks = (
        spread.join(plan, "leaf")
        .withColumn("part", own.cast("int"))
        .where(partners > 0)
        .withColumn("with", F.explode(F.sequence(F.lit(0), partners - 1)))
        .withColumn("low", F.least("part", "with"))
        .withColumn("high", F.greatest("part", "with"))
        .select("leaf", "low", "high", "part", "rep", "copies", "crowd", "leaves", "unit")
    )

    def compare(table: pa.Table) -> pa.Table:
        leaf, low, high = (table[c][0].as_py() for c in ("leaf", "low", "high"))
        part, rep, weight, crowd = (table[c].to_numpy() for c in ("part", "rep", "copies", "crowd"))
        unit = np.frombuffer(b"".join(table["unit"].to_pylist()), dtype=np.float64).reshape(len(part), -1)
        lists = table["leaves"].to_pylist()
        width = max(map(len, lists))
        before = np.full((len(part), width), -1)
        for i, leaves in enumerate(lists):
            earlier = [x for x in leaves if x < leaf]
            before[i, : len(earlier)] = earlier
        a = np.flatnonzero(part == low)
        b = np.flatnonzero(part == high)
        links = np.zeros(len(part), dtype=np.int64)
        label = rep.copy()
        for start in range(0, len(a), 500):
            rows = a[start : start + 500]
            i, j = np.nonzero(unit[rows] @ unit[b].T >= cosine)
            i, j = rows[i], b[j]
            keep = (i != j) & ((crowd[i] < 0) | (crowd[i] != crowd[j]))
            i, j = i[keep], j[keep]
            for k in range(width):
                seen = ((before[i, k, None] == before[j]) & (before[i, k, None] >= 0)).any(axis=1)
                i, j = i[~seen], j[~seen]
            np.add.at(links, i, weight[j])
            if low != high:
                np.add.at(links, j, weight[i])
            found.append((i, j)) if start else (found := [(i, j)])
        if not len(a):
            return pa.table({"rep": rep[:0], "links": links[:0], "other": rep[:0]})
        i, j = (np.concatenate(x) for x in zip(*found))
        while len(i):
            least = np.minimum(label[i], label[j])
            if (label[i] == least).all() and (label[j] == least).all():
                break
            np.minimum.at(label, i, least)
            np.minimum.at(label, j, least)
        used = np.flatnonzero(links)
        return pa.table({"rep": rep[used], "links": links[used], "other": label[used]})

    found = blocks.groupBy("leaf", "low", "high").applyInArrow(compare, "rep long, links long, other long").checkpoint()
    crowds = placed.where("crowd >= 0").groupBy("crowd").agg(F.sum("copies").alias("all"), F.min("rep").alias("other"))
    together = placed.where("crowd >= 0").join(crowds, "crowd").select("rep", (F.col("all") - F.col("copies")).alias("links"), "other")
    every = found.unionByName(together)
    links = every.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(every.select("rep", "other"))
    linked = known.join(links, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"),
    )
    alone = rows.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
