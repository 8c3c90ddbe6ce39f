"""Global positions in a total order, computed without a single-partition window.

Rows are range-partitioned on the order and sorted within partitions; each row's position is
its index inside its partition plus the number of rows in earlier partitions. The per-partition
counts form a table with one row per partition, which is the only thing broadcast. The sorted
rows are checkpointed first, because range bounds come from sampling and the counts must
describe exactly the rows that get numbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater import config

_LOCAL_BITS = 33


def with_positions(df: DataFrame, order: Sequence[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a dense 1-based ``name`` column following ``order`` (ascending, nulls first).

    The result does not depend on how the input is split, as long as ``order`` is a total order
    of the rows.
    """
    spark = df.sparkSession
    config.shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("__mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("__part", F.shiftright("__mid", _LOCAL_BITS)).withColumn(
        "__local", F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("__part")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .withColumn("__offset", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
        .select("__part", "__offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "__part")
    return numbered.withColumn(name, F.col("__offset") + F.col("__local") + 1).drop(
        "__mid", "__part", "__local", "__offset"
    )


def with_ranges(df: DataFrame, order: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Cut the rows into ranges of ``order`` with similar row counts, numbered upwards in ``__range``.

    The result is checkpointed: borders come from sampling, so a recomputed row could change its range.
    """
    spark = df.sparkSession
    config.shared_dir(spark)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).withColumn("__range", F.spark_partition_id()).checkpoint()


def running_total(df: DataFrame, order: str, value: str, name: str = "total", ranges: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over this row and all before it in ``order``, a unique key.

    Rows are cut into ranges of the key; each is summed by its own window, and what came before it is taken
    from a table of one row per range.
    """
    placed = with_ranges(df, [order], ranges)
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("__range").agg(F.sum(value).alias("__sum"))
    before = before.select("__range", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    so_far = Window.partitionBy("__range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumn("__inside", F.sum(value).over(so_far)).join(F.broadcast(before), "__range")
    return summed.withColumn(name, F.col("__before") + F.col("__inside")).drop("__range", "__inside", "__before")


def exact_percentiles(
    values: DataFrame, group: Sequence[str], value: str, quantiles: dict[str, float]
) -> DataFrame:
    """Linear-interpolation percentiles per group (position ``1 + q(n - 1)`` of the sorted values).

    Equal values are counted into one row before any sorting, so a frequent value costs no more than a
    rare one. The counted values of a large group are spread over key ranges; positions are running
    sums of the counts. Null values are left out, a null group is a group like any other.
    """
    counted = values.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("__copies"))
    # Structs compare equal where both sides are null, so they can serve as join keys.
    placed = with_ranges(counted, [*group, value]).withColumn("__group", F.struct(*group))
    all_ranges = Window.partitionBy("__group")
    earlier = all_ranges.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        placed.groupBy("__group", "__range")
        .agg(F.sum("__copies").alias("__rows"))
        .select(
            "__group",
            "__range",
            F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"),
            F.sum("__rows").over(all_ranges).alias("n"),
        )
    )
    so_far = Window.partitionBy("__group", "__range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.withColumn("__inside", F.sum("__copies").over(so_far)).join(totals, ["__group", "__range"])
    last = F.col("__before") + F.col("__inside")

    def place(q: float) -> Column:
        return F.lit(1.0) + F.lit(float(q)) * (F.col("n") - 1)

    def value_at(position: Column) -> Column:
        return F.max(F.when((position <= last) & (position > last - F.col("__copies")), F.col(value)))

    found = ranked.groupBy(*group).agg(
        F.max("n").alias("n"),
        *[value_at(F.floor(place(q))).alias(f"{name}__low") for name, q in quantiles.items()],
        *[value_at(F.ceil(place(q))).alias(f"{name}__high") for name, q in quantiles.items()],
    )
    between = [
        (F.col(f"{name}__low") + (place(q) - F.floor(place(q))) * (F.col(f"{name}__high") - F.col(f"{name}__low"))).alias(name)
        for name, q in quantiles.items()
    ]
    return found.select(*group, "n", *between)
