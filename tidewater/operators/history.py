"""Change capture and type-2 history over a sequence of full snapshots.

Snapshots are numbered by a window over the small table of snapshot labels (one row per
snapshot). Change capture compares snapshots by aggregation alone, so no key's rows are ever
gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(snapshots: DataFrame, label: str) -> DataFrame:
    """``(label, seq, next_label)`` for a table of distinct snapshot labels."""
    order = Window.orderBy(label)
    return snapshots.select(label).distinct().select(
        label, F.row_number().over(order).alias("seq"), F.lead(label).over(order).alias("next_label")
    )


def changes(snapshots: DataFrame, rows: DataFrame, label: str, key: str, values: Sequence[str]) -> DataFrame:
    """``(label, key, change)`` between consecutive snapshots: insert, delete or update.

    A key is updated when its set of distinct rows differs between the two snapshots (nulls
    compare equal). ``snapshots`` lists every snapshot, including ones without rows.

    Each row stands once as "now" at its own snapshot and once as "before" at the next one. A row
    seen on one side only makes its key differ. Both steps are aggregations combined map-side,
    so repeated rows fold away early and a key with very many rows is spread by their values.
    """
    seq = numbered(snapshots, label)
    sides = F.explode(
        F.array(
            F.struct(F.when(F.col("seq") > 1, F.col(label)).alias("at"), F.lit(1).alias("side")),
            F.struct(F.col("next_label").alias("at"), F.lit(2).alias("side")),
        )
    )
    placed = (
        rows.select(label, key, *values)
        .join(seq, label)
        .select(key, *values, sides.alias("__s"))
        .filter(F.col("__s.at").isNotNull())
    )
    per_row = placed.groupBy(F.col("__s.at").alias("__at"), key, *values).agg(
        F.min("__s.side").alias("__first"), F.max("__s.side").alias("__last")
    )
    per_key = per_row.groupBy("__at", key).agg(
        F.max(F.col("__first") == 1).alias("__now"),
        F.max(F.col("__last") == 2).alias("__before"),
        F.max(F.col("__first") == F.col("__last")).alias("__differs"),
    )
    change = (
        F.when(~F.col("__before"), "insert")
        .when(~F.col("__now"), "delete")
        .when(F.col("__differs"), "update")
    )
    return per_key.select(F.col("__at").alias(label), key, change.alias("change")).filter(F.col("change").isNotNull())


def validity_runs(snapshots: DataFrame, rows: DataFrame, label: str, key: str, values: Sequence[str]) -> DataFrame:
    """Type-2 history: one row per maximal run of consecutive snapshots in which a key holds the
    same version, with ``valid_from`` (first snapshot of the run) and ``valid_to`` (the snapshot
    after the run, null when the run reaches the last snapshot)."""
    seq = numbered(snapshots, label)
    versions = rows.select(label, key, *values).distinct().join(seq, label)
    # Within one key and version, consecutive snapshots share seq - rank; the window holds at most
    # one row per snapshot.
    run_rank = F.row_number().over(Window.partitionBy(key, *values).orderBy("seq"))
    islands = versions.withColumn("__island", F.col("seq") - run_rank)
    runs = islands.groupBy(key, *values, "__island").agg(
        F.min(F.struct("seq", label)).alias("first"), F.max(F.struct("seq", "next_label")).alias("last")
    )
    return runs.select(
        key,
        *values,
        F.col(f"first.{label}").alias("valid_from"),
        F.col("last.next_label").alias("valid_to"),
    )


def value_changes(versions: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """``(key, before, after, began_at, changed_at)`` for each change of a key's value along ``order``.

    ``versions`` has at most one row per key and point in ``order``; points without the key do not interrupt a value.
    ``began_at`` is where the unbroken run of the old value began. Nulls equal each other.
    """
    # At most one row per snapshot in each window.
    along = Window.partitionBy(key).orderBy(order)
    begins = F.lag(order).over(along).isNull() | ~F.col(value).eqNullSafe(F.lag(value).over(along))
    runs = versions.withColumn("__begins", begins).where("__begins")
    return runs.select(
        key,
        F.lag(value).over(along).alias("before"),
        F.col(value).alias("after"),
        F.lag(order).over(along).alias("began_at"),
        F.col(order).alias("changed_at"),
    ).where("began_at IS NOT NULL")
