"""Shards of near-equal size by sampled splitters.

Large groups of equal keys are placed first, each on the shard with the least so far; a group that is larger than a
shard fills some of them alone. All other records make up what the shards still lack: their keys are sampled
with a chance in proportion to record size, quantiles of the sample cut the key order into ranges, and exact sizes of the
ranges place every group on one line of bytes, which is cut to fit the shards. A range that holds far more than its
share is subdivided, by key or, for a large group, by record id, so no task sorts more than a few ranges' worth.
"""

from __future__ import annotations

import heapq
import json
from itertools import accumulate
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater import config

RANGES = 512
SAMPLED_KEYS = 50_000
LARGE = 50
"""A group of more than this part of a shard is placed by itself, so there are at most this many for each shard."""


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at or below ``key``, found in two short steps."""
    if not splitters:
        return F.lit(0)
    width = isqrt(len(splitters)) + 1
    blocks = [splitters[i : i + width] for i in range(0, len(splitters), width)]
    # Read from one text literal, which folds into a constant: hundreds of literals are slow to plan.
    table = F.from_json(F.lit(json.dumps([[b[0] for b in blocks], *blocks])), "array<array<bigint>>")
    below = lambda values: F.size(F.filter(values, lambda s: s <= key))
    block = F.greatest(below(table[0]) - 1, F.lit(0))
    return block * width + below(table[block + 1])


def place_large(groups: list[tuple[int, int, int]], total: int, shards: int) -> tuple[list[tuple[int, int, list[int], list[int]]], list[int]]:
    """Where large groups go, and what is left for the others.

    ``groups`` are ``(key, bytes, records)``. Returns ``(key, number, ends, targets)`` for each: of its line of bytes, what lies before
    the first of ``ends`` goes to the first of ``targets``, and so on. Then follow the places at which the line of all smaller
    groups is cut, so that every shard is filled up to the same level, if it is not above it already.
    """
    share = max(total // shards, 1)
    filled, plan, pieces = [0] * shards, [], []
    unused = iter(range(shards))
    for number, (key, size, records) in enumerate(sorted(groups, key=lambda g: (-g[1], g[0]))):
        alone = size // share if size < share * records else 0
        targets = [next(unused) for _ in range(alone)]
        for shard in targets:
            filled[shard] = share
        plan.append((key, number, [share * (i + 1) for i in range(alone)], targets))
        pieces.append((size - alone * share, number))
    least = [(size, shard) for shard, size in enumerate(filled)]
    heapq.heapify(least)
    for size, number in sorted(pieces, reverse=True):
        before, shard = least[0]
        heapq.heapreplace(least, (before + size, shard))
        filled[shard] += size
        plan[number][3].append(shard)
    level, below = 0, total - sum(size for _, size, _ in groups)
    for lower, size in enumerate(sorted(filled), 1):
        # The level that the emptiest shards reach together, as long as the next one is not above it.
        below += size
        if below / lower < size:
            break
        level = below / lower
    return plan, [int(x) for x in accumulate(max(level - size, 0) for size in filled)][:-1]


def assign_shards(records: DataFrame, key: str, record_id: str, size: str, shards: int, ranges: int = RANGES) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to every record.

    ``key`` is a 64-bit integer; records with equal keys share a shard unless their sizes add up to more than an
    equal share. Such a key is cut between records. ``record_id`` orders and spreads
    the records of one key. Shards miss an equal share by a small part of it, or by what the largest record or whole group makes
    unavoidable. A null key counts as 0, a null id as a value of its own, null sizes as 0; repeated rows
    are separate records. An empty table stays
    empty. ``records`` is read a few times: pass a written table or few columns. Columns named
    ``shard`` or ``slot`` are replaced.
    """
    spark = records.sparkSession
    columns = [c for c in records.columns if c not in ("shard", "slot")]
    rows = records.select(
        F.struct(*columns).alias("row"),
        F.coalesce(F.col(key), F.lit(0)).cast("long").alias("key"),
        F.xxhash64(record_id).alias("tie"),
        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
    )
    total, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    # Groups with much of a shard's bytes, or more rows than two ranges should hold: a bounded number of them.
    much = (F.col("bytes") * shards * LARGE > total) | (F.col("n") * (ranges / 2) > n_rows)
    large = rows.groupBy("key").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).where(much).collect()
    plan, cuts = place_large([tuple(r) for r in large], total, shards)
    planned = F.broadcast(spark.createDataFrame(plan, "key long, number int, ends array<long>, targets array<int>"))
    known = rows.join(planned, "key", "left")

    chance = F.shiftrightunsigned(F.xxhash64("key", "tie", F.lit(17)), 11) * F.lit(2.0**-53)
    small = F.col("number").isNull()
    sampled = known.where(small & (chance * F.lit(float(max(total, 1))) < F.col("size") * F.lit(float(SAMPLED_KEYS))))
    at = [i / ranges for i in range(1, ranges)]
    splitters = sorted(set(sampled.agg(F.percentile_approx("key", at, 10_000)).first()[0] or []))
    ranged = known.withColumn("range", F.when(small, _range_of(F.col("key"), splitters)).otherwise(len(splitters) + 1 + F.col("number")))

    # One row per range or part of one: few enough to broadcast whatever the number of records.
    filled = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    share = F.greatest(F.col("bytes") * ranges / max(total, 1), F.col("n") * ranges / max(n_rows, 1))
    parts = filled.select("range", F.greatest(F.ceil(share / 2), F.lit(1)).alias("parts"))
    part = F.pmod(F.when(small, F.xxhash64("key")).otherwise(F.col("tie")), F.col("parts")).alias("part")
    cells = ranged.join(F.broadcast(parts), "range").select(*ranged.columns, part)
    # Small groups share one line of bytes, each large one has its own.
    line = F.when(F.col("range") > len(splitters), F.col("range"))
    before = Window.partitionBy(line).orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.groupBy("range", "part").agg(F.sum("size").alias("b")).select("range", "part", F.coalesce(F.sum("b").over(before), F.lit(0)).alias("before"))
    cell = Window.partitionBy("range", "part")
    running = F.sum("size").over(cell.orderBy("key", "tie", "size").rowsBetween(Window.unboundedPreceding, 0))
    record_middle = F.col("before") + running - F.col("size") / 2
    group_end = F.sum("size").over(cell.orderBy("key"))
    group_middle = F.col("before") + group_end - F.sum("size").over(Window.partitionBy("range", "part", "key")) / 2
    target = F.get("targets", F.size(F.filter("ends", lambda end: end <= F.col("middle"))))
    placed = (
        cells.join(F.broadcast(offsets), ["range", "part"])
        .withColumn("middle", F.when(small, group_middle).otherwise(record_middle))
        .select("row", "range", "part", "key", "tie", F.when(small, _range_of(F.col("middle"), cuts)).otherwise(target).cast("int").alias("shard"))
        .withColumn("nth", F.row_number().over(Window.partitionBy("range", "part", "shard").orderBy("key", "tie")))
    )
    config.shared_dir(spark)
    placed = placed.select("row", "range", "part", "shard", "nth").checkpoint()
    earlier = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("shard", "range", "part").agg(F.count("*").alias("n"))
    first = first.select("shard", "range", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return placed.join(F.broadcast(first), ["shard", "range", "part"]).select("row.*", "shard", (F.col("first") + F.col("nth") - 1).alias("slot"))
