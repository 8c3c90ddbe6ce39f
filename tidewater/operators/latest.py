"""Latest row per key, chosen by an ordering, as one aggregation.

``max(struct(order..., values...))`` keeps the winning row's values without a window. Spark plans
it as a sort-based aggregate with a partial step before the shuffle, so each task sends at most
one row per key and a hot key never gathers its rows in one task; sorting spills to disk rather
than failing. Struct comparison puts nulls lowest, field by field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_struct(order: Sequence[str], values: Sequence[str], condition: Column | None = None) -> Column:
    """Aggregate giving the struct of the row with the greatest ``order`` (nulls lowest)."""
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)] + [F.col(c).alias(c) for c in values]
    packed = F.struct(*fields)
    if condition is not None:
        packed = F.when(condition, packed)
    return F.max(packed)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key with ``values`` taken from its greatest row by ``order``."""
    agg = df.groupBy(*keys).agg(latest_struct(order, values).alias("__latest"))
    return agg.select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in values])


def distinct_events(df: DataFrame) -> DataFrame:
    """One row per event. Delivered copies of an event are equal, so whole rows are compared.

    Select the columns that are needed, ``event_id`` among them, and shorten long text first: Spark then
    removes copies with a hash aggregate, and only these columns cross the shuffle.
    """
    return df.distinct()
