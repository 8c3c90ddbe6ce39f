"""Key-based merges of a batch into a table, without a transactional table format.

The merged table is built as a new DataFrame (winning batch rows plus untouched target rows) and
published as a new version, so readers see either the old or the new table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidewater.operators.latest import latest_per_key


def upsert(target: DataFrame, batch: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per batch key (its greatest row by ``order``) plus every target row whose key is not
    in the batch, unchanged and with repeats kept."""
    winners = latest_per_key(batch, [key], order, [c for c in columns if c != key]).select(*columns)
    keep = target.join(batch.select(key).distinct(), key, "left_anti").select(*columns)
    return winners.unionByName(keep)
