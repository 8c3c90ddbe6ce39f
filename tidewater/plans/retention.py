"""Monthly retention: purge rows older than a number of calendar months, counted in a zone.

The cutoff comes from an explicit ``as_of`` instant, never from the clock, so reruns agree. Each
table is rewritten as a new warehouse version holding only its kept rows; the counts come from a
scan of the time column alone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import config
from tidewater.functions import timezones as Z
from tidewater.sources import warehouse

DEFAULT_AS_OF = datetime(2025, 6, 14, 17, 0)
SUPERSEDED = "superseded_versions"
# Operational tables and the UTC time column the purge looks at.
PURGE_COLUMNS = {"task_runs": "ts", "run_log": "dttm", "backfill_requests": "requested_at"}


def retain(df: DataFrame, time_col: str, cutoff: datetime) -> DataFrame:
    """Rows at or after the cutoff, and rows without a time."""
    c = F.col(time_col)
    return df.filter((c >= Z.ntz(cutoff)) | c.isNull())


def superseded(spark: SparkSession, warehouse_root: str, name: str, time_col: str, cutoff: datetime) -> list[tuple[str, str, int]]:
    """``(table, folder, rows)`` of the older versions of a table that hold rows from before the cutoff."""
    older = warehouse.committed_versions(spark, warehouse_root, name)[:-1]
    if not older:
        return []
    version = F.regexp_extract("_metadata.file_path", rf"/({warehouse.VERSION_PREFIX}[0-9a-f-]+)/", 1)
    rows = spark.read.parquet(*older).where(F.col(time_col) < Z.ntz(cutoff))
    counts = {r["version"]: r["n"] for r in rows.groupBy(version.alias("version")).agg(F.count("*").alias("n")).collect()}
    return [(name, path, n) for path in older for v, n in counts.items() if f"/{v}" in path]


def purge(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    time_columns: dict[str, str],
    as_of: datetime,
    warehouse_root: str,
    months: int = 1,
    zone: str = Z.JAKARTA,
) -> DataFrame:
    """Publish each table with only its kept rows; returns ``(table_name, rows_before, rows_purged, rows_kept)``.

    A failed rewrite leaves that table's previous version current. No archive of purged rows is kept: readers see the
    new versions only, and the table ``superseded_versions`` lists every older version that still holds purged
    rows, for the storage to delete.
    """
    cutoff = Z.retention_cutoff(as_of, months, zone)

    def purge_one(name: str) -> tuple[str, int, int, int]:
        df = tables[name]
        c = F.col(time_columns[name])
        # Counted on the time column alone, before the rewrite reads the whole table.
        before, purged = df.agg(F.count(F.lit(1)), F.count(F.when(c < Z.ntz(cutoff), 1))).collect()[0]
        warehouse.publish(retain(df, time_columns[name], cutoff), warehouse_root, name)
        return name, int(before), int(purged), int(before) - int(purged)

    names = list(tables)
    # Tables are independent, so their rewrites run side by side; each is its own atomic publish.
    with ThreadPoolExecutor(max_workers=max(1, min(4, len(tables)))) as pool:
        results = list(pool.map(purge_one, names))
    held = [row for name in names for row in superseded(spark, warehouse_root, name, time_columns[name], cutoff)]
    warehouse.publish(spark.createDataFrame(held, "table_name string, path string, rows_purged bigint"), warehouse_root, SUPERSEDED)
    return spark.createDataFrame(
        results, "table_name string, rows_before bigint, rows_purged bigint, rows_kept bigint"
    )


RETENTION_PURGE_SQL = """
SELECT 'task_runs' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE ts < TIMESTAMP '2025-05-14 17:00:00') AS rows_purged,
       count(*) FILTER (WHERE NOT ts < TIMESTAMP '2025-05-14 17:00:00' OR ts IS NULL) AS rows_kept FROM task_runs
UNION ALL
SELECT 'run_log', count(*), count(*) FILTER (WHERE dttm < TIMESTAMP '2025-05-14 17:00:00'),
       count(*) FILTER (WHERE NOT dttm < TIMESTAMP '2025-05-14 17:00:00' OR dttm IS NULL) FROM run_log
UNION ALL
SELECT 'backfill_requests', count(*), count(*) FILTER (WHERE requested_at < TIMESTAMP '2025-05-14 17:00:00'),
       count(*) FILTER (WHERE NOT requested_at < TIMESTAMP '2025-05-14 17:00:00' OR requested_at IS NULL)
FROM backfill_requests
"""


def retention_purge(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 1,
    zone: str = Z.JAKARTA,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Monthly purge of the operational tables, published under ``warehouse_root``.

    When ``warehouse_root`` already holds published versions of the tables, those are purged;
    otherwise the tables are read from ``tables_dir``.
    """
    root = warehouse_root or config.fresh_dir(spark, "retention")
    tables = {}
    for name in PURGE_COLUMNS:
        if warehouse.committed_versions(spark, root, name):
            tables[name] = warehouse.read_table(spark, root, name)
        else:
            tables[name] = config.read_table(spark, tables_dir, name)
    return purge(spark, tables, PURGE_COLUMNS, as_of, root, months, zone)


RETENTION_AGE_PROFILE_SQL = """
SELECT 'task_runs' AS table_name, CAST(date_trunc('month', ts + INTERVAL 7 HOUR) AS DATE) AS month, count(*) AS rows
FROM task_runs GROUP BY ALL
UNION ALL
SELECT 'run_log', CAST(date_trunc('month', dttm + INTERVAL 7 HOUR) AS DATE), count(*) FROM run_log GROUP BY ALL
UNION ALL
SELECT 'backfill_requests', CAST(date_trunc('month', requested_at + INTERVAL 7 HOUR) AS DATE), count(*)
FROM backfill_requests GROUP BY ALL
"""


def retention_age_profile(spark: SparkSession, tables_dir: str, zone: str = Z.JAKARTA) -> DataFrame:
    """Rows per purgeable table and local month (null times form their own group)."""
    parts = []
    for name, col in PURGE_COLUMNS.items():
        df = config.read_table(spark, tables_dir, name)
        parts.append(
            df.groupBy(Z.local_month(F.col(col), zone).alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "month", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
