"""Relational sources read over JDBC.

A partitioned read splits the key range into ``num_partitions`` strides, one query per task, so
the extract runs in parallel. Each partition is its own query, so a source that changes during
the read is not seen at one instant; use one partition when that matters. Timestamps without a
zone are read as ``timestamp_ntz`` so that wall-clock values are never shifted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None, fetch_size: int):
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("preferTimestampNTZ", "true")
        .option("fetchsize", str(fetch_size))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str] | None = None):
    """Smallest and largest value of ``column`` in ``table``, read with one small query."""
    row = (
        _reader(spark, url, properties, 1)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .load()
        .collect()[0]
    )
    return row[0], row[1]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 1,
    lower_bound=None,
    upper_bound=None,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table or parenthesised subquery in full.

    With a ``partition_column`` and more than one partition, the read is split into strides of
    that column between the bounds (found with one query when not given). Rows outside the
    bounds are still read, by the first and last partitions.
    """
    reader = _reader(spark, url, properties, fetch_size).option("dbtable", table)
    if partition_column and num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            lower_bound, upper_bound = key_bounds(spark, url, table, partition_column, properties)
        if lower_bound is not None and upper_bound is not None and lower_bound < upper_bound:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(num_partitions))
            )
    return reader.load()
