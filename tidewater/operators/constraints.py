"""Declared table rules checked across whole tables.

Each check returns its violations as a DataFrame. Standard SQL null rules apply: null passes
CHECK, enum, length, UNIQUE and foreign-key rules and fails only NOT NULL and PRIMARY KEY.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Array of the names of rules whose condition is true for a row (null conditions do not fire)."""
    flags = [F.when(cond, F.lit(name)) for name, cond in rules.items()]
    return F.filter(F.array(*flags), lambda name: name.isNotNull())


def null_violations(df: DataFrame, key: str, columns: Iterable[str]) -> DataFrame:
    """``(key, column_name)`` for each distinct key and required column holding a null."""
    rules = {c: F.col(c).isNull() for c in columns}
    return (
        df.select(F.col(key), F.explode(failed_rules(rules)).alias("column_name"))
        .distinct()
    )


def predicate_violations(df: DataFrame, columns: list[str], predicate: Column) -> DataFrame:
    """Distinct ``columns`` of rows where ``predicate`` is false (null counts as passing)."""
    return df.filter(~F.coalesce(predicate, F.lit(True))).select(*columns).distinct()


def enum_violations(df: DataFrame, key: str, column: str, allowed: Iterable[str]) -> DataFrame:
    """Distinct ``(key, column)`` where the value is set and outside ``allowed`` (exact match)."""
    allowed = list(allowed)
    return predicate_violations(df, [key, column], F.col(column).isin(allowed))


def length_violations(df: DataFrame, key: str, limits: Mapping[str, int]) -> DataFrame:
    """``(key, column_name, length)`` for text longer than its limit, in code points."""
    entries = [
        F.when(F.char_length(c) > n, F.struct(F.lit(c).alias("column_name"), F.char_length(c).alias("length")))
        for c, n in limits.items()
    ]
    hits = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return (
        df.select(F.col(key), F.explode(hits).alias("hit"))
        .select(key, "hit.column_name", F.col("hit.length").cast("int").alias("length"))
        .distinct()
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """``(key, row_count)`` for keys on two or more rows, and for a null key on any number."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter((F.col("row_count") >= 2) | F.col(key).isNull())


def shared_values(df: DataFrame, value: str, key: str) -> DataFrame:
    """``(value, id_count, ids)`` for non-null values held by two or more distinct keys.

    Pairs are made distinct first, so repeats of one key count once and the aggregation only
    sees one row per pair.
    """
    pairs = df.filter(F.col(value).isNotNull()).select(value, key).distinct()
    return (
        pairs.groupBy(value)
        .agg(F.count(F.lit(1)).alias("id_count"), F.sort_array(F.collect_list(key)).alias("ids"))
        .filter(F.col("id_count") >= 2)
    )


def orphans(child: DataFrame, parent: DataFrame, foreign_key: str, parent_key: str, columns: list[str]) -> DataFrame:
    """Distinct ``columns`` of child rows whose non-null foreign key matches no parent key.

    The parent side is reduced to its distinct keys; adaptive execution broadcasts it when its
    measured size is small and otherwise runs a sort-merge anti join with skew splitting.
    """
    keys = parent.select(F.col(parent_key).alias("__parent_key")).filter(F.col("__parent_key").isNotNull()).distinct()
    candidates = child.filter(F.col(foreign_key).isNotNull()).select(*columns).distinct()
    return candidates.join(keys, F.col(foreign_key) == F.col("__parent_key"), "left_anti")
