"""Daily snapshot jobs: copy a source table in full into one interval's NDJSON folder, then load
that folder into a replaced warehouse table.

The extract keeps every row as stored (no filter, dedup or check). The load reads only the
folder's ``.json`` shards with the declared schema, so values round-trip unchanged: nulls, cents,
Unicode text and microsecond timestamps, never shifted by a zone. The two steps share nothing but
the folder, and neither shuffles.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater import config
from tidewater.sources import lake, warehouse
from tidewater.sources.jdbc import read_jdbc

DEFAULT_INTERVAL = datetime(2025, 1, 25)
DEFAULT_MAX_LINES = 1_000_000


def run_snapshot(
    source: DataFrame,
    columns: tuple[str, ...],
    schema: str,
    lake_root: str,
    table: str,
    warehouse_root: str,
    target: str,
    interval_start: datetime,
    max_lines: int | None = DEFAULT_MAX_LINES,
) -> DataFrame:
    """Extract ``columns`` of ``source`` into the interval's folder and publish the folder as ``target``.

    Returns the published table read back. A rerun of an interval replaces only its folder; a
    failed load leaves the previous warehouse version current.
    """
    lake.write_snapshot(source.select(*columns), lake_root, table, interval_start, max_lines)
    loaded = lake.read_snapshot(source.sparkSession, lake_root, table, interval_start, schema)
    return warehouse.publish(loaded, warehouse_root, target)


ORDERS_SNAPSHOT_SQL = "SELECT id, amount, status, user_id, created_at, updated_at FROM shop_orders"


def orders_snapshot(
    spark: SparkSession,
    tables_dir: str,
    interval_start: datetime = DEFAULT_INTERVAL,
    lake_root: str | None = None,
    warehouse_root: str | None = None,
    max_lines: int | None = DEFAULT_MAX_LINES,
    target: str = "orders",
) -> DataFrame:
    """Daily orders copy: ``shop_orders`` → interval folder → replaced ``orders`` table."""
    run = None if (lake_root and warehouse_root) else config.fresh_dir(spark, "orders-snapshot")
    return run_snapshot(
        config.read_table(spark, tables_dir, "shop_orders"),
        lake.ORDERS_COLUMNS,
        lake.ORDERS_SCHEMA,
        lake_root or f"{run}/lake",
        "shop_orders",
        warehouse_root or f"{run}/warehouse",
        target,
        interval_start,
        max_lines,
    )


USERS_SNAPSHOT_SQL = "SELECT id, name, email, created_at, updated_at FROM app_users"


def users_snapshot(
    spark: SparkSession,
    tables_dir: str,
    interval_start: datetime = DEFAULT_INTERVAL,
    lake_root: str | None = None,
    warehouse_root: str | None = None,
    max_lines: int | None = DEFAULT_MAX_LINES,
    target: str = "users",
) -> DataFrame:
    """Daily users copy: ``app_users`` → interval folder → replaced ``users`` table."""
    run = None if (lake_root and warehouse_root) else config.fresh_dir(spark, "users-snapshot")
    return run_snapshot(
        config.read_table(spark, tables_dir, "app_users"),
        lake.USERS_COLUMNS,
        lake.USERS_SCHEMA,
        lake_root or f"{run}/lake",
        "app_users",
        warehouse_root or f"{run}/warehouse",
        target,
        interval_start,
        max_lines,
    )


def jdbc_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    columns: tuple[str, ...],
    schema: str,
    lake_root: str,
    warehouse_root: str,
    target: str,
    interval_start: datetime = DEFAULT_INTERVAL,
    partition_column: str | None = None,
    num_partitions: int = 1,
    properties: dict[str, str] | None = None,
    max_lines: int | None = DEFAULT_MAX_LINES,
) -> DataFrame:
    """The daily copy straight from a relational database: a partitioned JDBC extract of
    ``columns`` (named as the database stores them), staged and published like the other copies."""
    source = read_jdbc(spark, url, table, partition_column, num_partitions, properties=properties)
    declared = StructType.fromDDL(schema).fieldNames()
    renamed = source.select(*[source[c].alias(n) for c, n in zip(columns, declared)])
    return run_snapshot(
        renamed, tuple(declared), schema, lake_root, table.lower(), warehouse_root, target, interval_start, max_lines
    )
