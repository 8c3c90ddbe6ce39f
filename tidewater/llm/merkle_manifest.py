"""A Merkle manifest of a table: one digest for all rows, and for every row a proof that it belongs to it.

Rows of a group are the leaves of a tree in which every two neighbours are hashed together, level by level; the
roots of the groups are the leaves of a tree above them. All digests are SHA-256 as lowercase hex text.

Trees are built in blocks of 4,096 neighbours, twelve levels at a time. Proofs are made for blocks of leaves at once: a
block works out which nodes its leaves lack together, fetches each of them once, derives all nodes that its own leaves
share, and then reads the proof of every leaf from what it has.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidewater import config
from tidewater.operators.positions import with_positions

TIER = 12
"""Levels built at once: a block has at most ``2**TIER`` nodes."""
BROADCAST_GROUPS = 100_000
"""Groups up to which their sizes and proofs are sent to the rows; for more, the join shuffles both sides."""
_NODE = "tree long, size long, level int, at long, digest string"
_STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def digest_of(*values: Column) -> Column:
    """Digest of a row's values: each is ``-`` if null, else its length in UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    around = lambda at, s: F.concat(F.coalesce(s["left"], F.lit("")), at, F.coalesce(s["right"], F.lit("")))
    return F.aggregate(steps, leaf, lambda at, s: F.sha2(around(at, s), 256))


def siblings(steps: Column) -> Column:
    """All digests of a proof in order, from the leaf up and from left to right."""
    return F.flatten(F.transform(steps, lambda s: F.array_compact(F.array(s["left"], s["right"]))))


def _parents(digests: list[str]) -> list[str]:
    """One level up: every two neighbours hashed together, a last single one alone."""
    return [hashlib.sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]


def missing_nodes(leaves: np.ndarray, size: int) -> list[np.ndarray]:
    """By level, the fewest nodes which, with ``leaves``, allow a proof of each of them in a tree of ``size`` leaves."""
    known, missing = np.unique(leaves), []
    while size > 1:
        beside = known ^ 1
        missing.append(np.setdiff1d(beside[beside < size], known))
        known, size = np.unique(known >> 1), (size + 1) // 2
    return missing


def build_trees(leaves: DataFrame, folder: str) -> DataFrame:
    """All nodes above ``leaves``, written below ``folder``.

    ``leaves`` has one row per leaf: ``tree``, the ``size`` of that tree, ``level`` 0, its place ``at`` and its
    ``digest``. A tree ends where one node is left, so a lone leaf has none above it.
    """
    spark = leaves.sparkSession

    def raise_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        tree, size, level, at = (table[c][0].as_py() for c in ("tree", "size", "level", "at"))
        digests, found = table["digest"].to_pylist(), []
        width = (size + (1 << level) - 1) >> level
        for up in range(level + 1, level + TIER + 1):
            if width == 1:
                break
            digests, width, at = _parents(digests), (width + 1) // 2, at // 2
            found += [(tree, size, up, at + i, d) for i, d in enumerate(digests)]
        columns = list(zip(*found)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["tree", "size", "level", "at", "digest"]
    below, level, tiers = leaves, 0, []
    while True:
        # Widths shrink by half a level, so the next tier starts where this one ends.
        open_nodes = below.where((F.col("level") == level) & (F.col("size") > (1 << level)))
        blocks = open_nodes.withColumn("block", F.shiftright("at", TIER)).groupBy("tree", "block")
        path = f"{folder}/levels-{level}"
        blocks.applyInArrow(raise_block, _NODE).write.parquet(path)
        below = spark.read.schema(_NODE).parquet(path)
        tiers.append(path)
        level += TIER
        if below.where(F.col("size") > (1 << level)).isEmpty():
            return spark.read.schema(_NODE).parquet(*tiers)


def prove(chosen: DataFrame, leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``chosen``, which are some or all rows of ``leaves``, with their proofs within their trees as ``steps``.

    A step has the digests to the left and to the right of the node on the way up, of which at least one is null.
    """

    def lacking(table: pa.Table) -> pa.Table:
        tree, size, block = (table[c][0].as_py() for c in ("tree", "size", "block"))
        levels = missing_nodes(table["at"].to_numpy(), size)
        at = np.concatenate([*levels, np.zeros(0, np.int64)])
        level = np.repeat(np.arange(len(levels), dtype=np.int32), [len(x) for x in levels])
        return pa.table({"tree": np.full(len(at), tree), "block": np.full(len(at), block), "level": level, "at": at})

    def expand(own: pa.Table, fetched: pa.Table) -> pa.Table:
        size, path = own["size"][0].as_py(), own["at"].to_numpy()
        known = dict(zip(path.tolist(), own["digest"].to_pylist()))
        others: dict[int, list] = {}
        for level, at, digest in zip(*(fetched[c].to_pylist() for c in ("level", "at", "digest"))):
            others.setdefault(level, []).append((at, digest))
        steps: list[list] = [[] for _ in range(len(own))]
        level = 0
        while size > 1:
            known.update(others.get(level, []))
            for found, at in zip(steps, path.tolist()):
                found.append({"left": known[at - 1]} if at & 1 else {"right": known.get(at + 1)})
            path, size, level = path >> 1, (size + 1) // 2, level + 1
            pairs = {at: [known[i] for i in (2 * at, 2 * at + 1) if i in known] for at in np.unique(path).tolist()}
            known = {at: _parents(pair)[0] for at, pair in pairs.items()}
        return own.drop_columns("block").append_column("steps", pa.array(steps, _STEPS))

    placed = chosen.withColumn("block", F.shiftright("at", TIER))
    wanted = placed.select("tree", "size", "at", "block").groupBy("tree", "block")
    wanted = wanted.applyInArrow(lacking, "tree long, block long, level int, at long")
    every = leaves.select("tree", "level", "at", "digest").union(nodes.select("tree", "level", "at", "digest"))
    fetched = wanted.join(every, ["tree", "level", "at"]).groupBy("tree", "block")
    proven = StructType(chosen.schema.fields).add("steps", ArrayType(StructType().add("left", "string").add("right", "string")))
    return placed.groupBy("tree", "block").cogroup(fetched).applyInArrow(expand, proven)


@dataclass(frozen=True)
class Manifest:
    """``leaves`` with their rows, the ``nodes`` above them, and the proofs of the ``groups`` up to the ``root``."""

    leaves: DataFrame
    nodes: DataFrame
    groups: DataFrame
    root: str | None

    def proofs(self, chosen: DataFrame | None = None) -> DataFrame:
        """The columns of all rows, or of those of the ``chosen`` leaves, with ``subroot`` and ``steps`` up to the root."""
        proven = prove(self.leaves if chosen is None else chosen, self.leaves, self.nodes)
        groups = F.broadcast(self.groups) if self.groups.count() <= BROADCAST_GROUPS else self.groups
        steps = F.concat("steps", "steps_above").alias("steps")
        return proven.join(groups, "tree").select("row.*", "subroot", steps)


def build_manifest(rows: DataFrame, group: str, key: str, digest: str) -> Manifest:
    """The manifest of ``rows``, whose column ``digest`` holds their digests (see ``digest_of``).

    Each value of ``group``, null included, has its own tree, with leaves in ascending order of ``key`` (null first, equal
    keys by digest); the trees follow each other in the order of their values, null first and text by its bytes. Repeated
    rows are a leaf each. An empty table has no root. Columns ``subroot`` and ``steps`` of the rows would
    clash with those of the proofs. Nodes are written to the shared folder.
    """
    spark = rows.sparkSession
    folder = config.fresh_dir(spark, "merkle")
    # Written first: ordering reads the digests twice, and they are as dear as the texts are long.
    rows.select(F.struct(*rows.columns).alias("row"), F.col(group).alias("value"), F.col(key).alias("key"), F.col(digest).alias("digest")).write.parquet(f"{folder}/rows")
    numbered = with_positions(spark.read.parquet(f"{folder}/rows"), ["value", "key", "digest"])
    # The place of its first leaf among all rows numbers a tree.
    trees = numbered.groupBy("value").agg(F.min("position").alias("tree"), F.count("*").alias("size"))
    trees = trees.withColumnRenamed("value", "named").checkpoint()
    n_trees = trees.count()
    sized = numbered.join(F.broadcast(trees) if n_trees <= BROADCAST_GROUPS else trees, F.col("value").eqNullSafe(F.col("named")))
    place = (F.col("position") - F.col("tree")).alias("at")
    sized.select("row", "tree", "size", F.lit(0).alias("level"), place, "digest").write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    nodes = build_trees(leaves, f"{folder}/nodes")

    is_root = F.expr("size <= shiftleft(1L, level)")
    roots = leaves.select(nodes.columns).where(is_root).union(nodes.where(is_root)).select("tree", F.col("digest").alias("subroot"))
    tops = with_positions(roots, ["tree"]).select(
        F.col("tree").alias("row"), F.lit(0).cast("long").alias("tree"), F.lit(n_trees).cast("long").alias("size"), F.lit(0).alias("level"),
        (F.col("position") - 1).alias("at"), F.col("subroot").alias("digest"),
    ).checkpoint()
    above = build_trees(tops, f"{folder}/top")
    root = tops.select(nodes.columns).where(is_root).union(above.where(is_root)).first()
    groups = prove(tops, tops, above).select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), F.col("steps").alias("steps_above"))
    return Manifest(leaves, nodes, groups.checkpoint(), root and root.digest)
