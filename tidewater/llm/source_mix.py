"""Mix sources to target weights by Poisson replication.

A source's repetition rate is its target share of the mixture over its present size. Each document
is drawn a Poisson-distributed number of times with that mean: the distribution is inverted at a
uniform number hashed from the document's id and text, so a rerun draws the same copies. The copies are
then shuffled over the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater import config

_STEP = 16.0
"""Largest mean inverted at once; a larger one is a sum of independent draws."""
_TERMS = 80
"""Counts covered by one inversion; the chance of more at a mean of 16 is below double precision."""
BROADCAST_SOURCES = 10_000
BROADCAST_REPEATS = 1_000_000
"""Hashes of repeated rows up to which they are sent to the documents; for more, the join shuffles both sides."""


def _cumulative(mean: Column) -> Column:
    """Poisson probabilities of at most 0, 1, 2, ... as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, add, lambda s: s["sums"])


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, growth: float = 1.0) -> DataFrame:
    """``(source, bytes, rate)``: how often a document of each source should appear on average.

    The mixture has ``growth`` times the bytes of ``docs``. Without ``weights`` all sources get the
    same share; with them, a source that they do not name gets none. A document counts its UTF-8 bytes
    and one for its end, so sources of empty texts have a size too.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    sizes = docs.groupBy("source").agg(F.sum(size).alias("bytes"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.lit(1.0))
    else:
        if any(w < 0 for w in weights.values()):
            raise ValueError("weights must not be negative")
        named = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], "name string, weight double")
        weighted = sizes.join(named, F.col("source").eqNullSafe(F.col("name")), "left").drop("name").fillna(0.0, ["weight"])
    config.shared_dir(docs.sparkSession)
    weighted = weighted.checkpoint()
    all_weights, all_bytes = weighted.agg(F.sum("weight"), F.sum("bytes")).first()
    per_weight = all_bytes * growth / all_weights if all_weights else 0.0
    return weighted.select("source", "bytes", (F.col("weight") * per_weight / F.col("bytes")).alias("rate"))


def _told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` packed as ``row``, with ``source`` and the hash ``own`` from which each row is drawn.

    It depends on id and text alone, so that it does not change with the way a table is split. Only rows that share both
    are told apart by their place in the input.
    """
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), "source", F.xxhash64("doc_id", F.col("doc_id").isNull(), "text").alias("own"), F.monotonically_increasing_id().alias("place")
    )
    repeated = rows.groupBy("own").count().where("count > 1").select(F.col("own").alias("same")).checkpoint()
    n = repeated.count()
    if not n:
        return rows.drop("place")
    marked = rows.join(F.broadcast(repeated) if n <= BROADCAST_REPEATS else repeated, F.col("own") == F.col("same"), "left")
    return marked.select("row", "source", F.when(F.col("same").isNull(), F.col("own")).otherwise(F.xxhash64("own", "place")).alias("own"))


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, growth: float = 1.0, seed: int = 0, copy: str | None = "copy"
) -> DataFrame:
    """``docs`` with each row repeated as its source's rate asks, in random order over the table.

    Column ``copy``, unless it is None, numbers the copies of a row from 1; a column of that name is replaced. A null source is
    a source of its own. Null and repeated ids are allowed, and repeated rows are drawn one by one. An empty table
    gives an empty mixture. Other columns, whatever their names, are carried along.
    """
    rates = source_rates(docs, weights, growth)
    draws = F.greatest(F.ceil(F.col("rate") / _STEP), F.lit(1))
    table = rates.select(F.col("source").alias("name"), draws.cast("int").alias("draws"), _cumulative(F.col("rate") / draws).alias("sums"))
    # Mixtures have few sources. Should there be many, the join shuffles and splits the large ones.
    if rates.count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    uniform = lambda i: F.shiftrightunsigned(F.xxhash64(F.lit(seed), "own", i), 11) * F.lit(2.0**-53)
    drawn = lambda total, i: total + F.size(F.filter("sums", lambda s: s <= uniform(i)))
    times = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), drawn)
    copies = (
        _told_apart(docs)
        .join(table, F.col("source").eqNullSafe(F.col("name")))
        .select("row", "own", times.alias("times"))
        .where("times > 0")
        .select("row", "own", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
        .select("row", "copy", F.xxhash64(F.lit(seed + 1), "own", "copy").alias("at"))
    )
    mixed = copies.repartition("at").sortWithinPartitions("at")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != copy]
    return mixed.select(*kept, *([F.col("copy").alias(copy)] if copy else []))
