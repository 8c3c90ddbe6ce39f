"""Checks of the staged lake against its source, its schedule and itself, and the plan of what it keeps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import config
from tidewater.functions import json_lines as J
from tidewater.functions import timezones as Z
from tidewater.operators.history import value_changes
from tidewater.plans.lake_reports import ORDERS, SNAPSHOT_HISTORY_SCAN_SQL, USERS, lake_objects, order_fields_sql, order_history, valid_lines_sql
from tidewater.plans.task_history import INTERVAL_ROLLUP_STATUS_SQL, latest_states, rollup_status, task_runs
from tidewater.sources import staged as S

ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH h AS (
  SELECT s.id, s.interval_start, s.status,
         row_number() OVER (PARTITION BY s.id, s.interval_start ORDER BY o.written_at DESC, object_path DESC, line_no DESC) AS rn
  FROM ({SNAPSHOT_HISTORY_SCAN_SQL}) s JOIN lake_objects o USING (object_path, line_no) WHERE s.id IS NOT NULL),
p AS (
  SELECT *, lag(status) OVER w AS before, lag(interval_start) OVER w IS NULL OR lag(status) OVER w IS DISTINCT FROM status AS begins
  FROM h WHERE rn = 1 WINDOW w AS (PARTITION BY id ORDER BY interval_start)),
r AS (SELECT * FROM p WHERE begins),
c AS (SELECT *, lag(interval_start) OVER (PARTITION BY id ORDER BY interval_start) AS began FROM r)
SELECT before AS from_status, status AS to_status, count(*) AS changes, count(DISTINCT id) AS orders,
       avg(date_diff('second', began, interval_start) / 86400.0) AS avg_days
FROM c WHERE began IS NOT NULL GROUP BY ALL
"""


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How orders moved between statuses over the daily snapshots, and after how many days.

    Of an order that a snapshot holds several times, the line written last counts. Snapshots without the order
    are passed over; a null status is a status like any other.
    """
    lines = S.shards(lake_objects(spark, tables_dir), ORDERS).filter(F.col("line").isNotNull())
    orders = S.with_parsed(lines).filter("is_object").select(
        J.typed(F.col("value"), "id", "bigint").alias("id"),
        S.interval_start(F.col("object_path")).alias("interval_start"),
        F.struct("written_at", "object_path", "line_no", J.typed(F.col("value"), "status", "string").alias("status")).alias("version"),
    )
    daily = orders.where("id IS NOT NULL").groupBy("id", "interval_start").agg(F.max("version")["status"].alias("status"))
    changes = value_changes(daily, "id", "interval_start", "status")
    days = (F.col("changed_at") - F.col("began_at")).cast("interval second").cast("decimal(20,6)").cast("double") / 86400
    per_order = changes.groupBy("before", "after", "id").agg(F.count(F.lit(1)).alias("n"), F.sum(days).alias("days"))
    return per_order.groupBy(F.col("before").alias("from_status"), F.col("after").alias("to_status")).agg(
        F.sum("n").alias("changes"), F.count(F.lit(1)).alias("orders"), (F.sum("days") / F.sum("n")).alias("avg_days")
    )


COPIES = "copies"
COMPARED = ("amount", "status", "user_id", "created_at", "updated_at")

_ROW_SQL = "{'amount': amount, 'status': status, 'user_id': user_id, 'created_at': created_at, 'updated_at': updated_at}"
LAKE_SNAPSHOT_DRIFT_SQL = f"""
WITH c AS (
  SELECT TRY_CAST(split_part(object_path, '/', 3) AS TIMESTAMP) AS interval_start, {order_fields_sql('o')}
  FROM ({valid_lines_sql(ORDERS, objects='order_copies', root=COPIES)}) WHERE o IS NOT NULL),
a AS (SELECT interval_start, id, {', '.join(f"list_sort(list(DISTINCT coalesce(CAST({x} AS VARCHAR), chr(1)))) AS {x}" for x in COMPARED)},
             list_sort(list(DISTINCT CAST({_ROW_SQL} AS VARCHAR))) AS whole FROM c WHERE id IS NOT NULL GROUP BY ALL),
b AS (SELECT id, {', '.join(f"list_sort(list(DISTINCT coalesce(CAST({x} AS VARCHAR), chr(1)))) AS {x}" for x in COMPARED)},
             list_sort(list(DISTINCT CAST({_ROW_SQL} AS VARCHAR))) AS whole FROM shop_orders GROUP BY ALL)
SELECT interval_start, id, list_filter([{', '.join(f"CASE WHEN a.{x} <> b.{x} THEN '{x}' END" for x in sorted(COMPARED))}], lambda x: x IS NOT NULL) AS drifted
FROM a JOIN b USING (id) WHERE a.whole <> b.whole
"""


def drifted_rows(copies: DataFrame, source: DataFrame, label: str, key: str, values: tuple[str, ...]) -> DataFrame:
    """``(label, key, drifted)`` for each key whose distinct rows differ between a copy and the source.

    ``copies`` holds many copies, told apart by ``label``. ``drifted`` lists the columns whose distinct values differ,
    sorted; it is empty if only their combination does. Keys on one side only give no row, nulls equal each other.

    Equal rows of all copies and the source are folded into one that lists where it occurs, so the source is read
    and shuffled once for all copies. Only keys found to differ are then compared column by column.
    """
    spark = source.sparkSession
    config.shared_dir(spark)
    both = copies.select(label, key, *values, F.lit(False).alias("here")).unionByName(
        source.select(F.lit(None).cast(copies.schema[label].dataType).alias(label), key, *values, F.lit(True).alias("here"))
    )
    rows = (
        both.where(F.col(key).isNotNull())
        .groupBy(key, *values)
        .agg(F.max("here").alias("in_source"), F.collect_set(label).alias("labels"))
        .checkpoint()
    )
    in_source = F.col("in_source").cast("int")
    sources = rows.groupBy(key).agg(F.sum(in_source).alias("expected")).where("expected > 0")
    found = rows.select(key, "in_source", F.explode("labels").alias(label)).groupBy(label, key)
    counted = found.agg(F.count(F.lit(1)).alias("n"), F.sum(in_source).alias("matched")).join(sources, key)
    differing = counted.where("n != matched OR matched != expected").select(label, key).checkpoint()

    columns = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in values]))
    copied = rows.select(key, *values, F.explode("labels").alias(label)).join(differing, [label, key], "left_semi")
    expected = rows.where("in_source").join(differing, key)
    sides = copied.select(label, key, columns.alias("v"), F.lit(0).alias("side")).unionByName(
        expected.select(label, key, columns.alias("v"), F.lit(1).alias("side"))
    )
    one_sided = sides.groupBy(label, key, "v").agg((F.min("side") == F.max("side")).alias("alone"))
    names = F.collect_set(F.when(F.col("alone"), F.col("v.column")))
    return one_sided.groupBy(label, key).agg(F.sort_array(names).alias("drifted"))


def lake_snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose values in a staged copy differ from those in the source table, with the columns that differ."""
    lines = S.shards(config.read_table(spark, tables_dir, "order_copies"), ORDERS, root=COPIES).filter(F.col("line").isNotNull())
    start = Z.label_to_timestamp(F.split_part("object_path", F.lit("/"), F.lit(3)))
    copies = S.with_parsed(lines).filter("is_object").select(start.alias("interval_start"), *J.order_columns(F.col("value")))
    return drifted_rows(copies, config.read_table(spark, tables_dir, "shop_orders"), "interval_start", "id", COMPARED)


COPY_PIPELINES = {"shop_orders_daily": ORDERS, "shop_users_daily": USERS}

SNAPSHOT_DELIVERY_CHECK_SQL = f"""
WITH r AS (
  SELECT CASE pipeline_id WHEN 'shop_orders_daily' THEN 'shop_orders' ELSE 'shop_users' END AS table_name,
         strftime(interval_start, '%Y-%m-%d %H:%M:%S') AS interval_label, status
  FROM ({INTERVAL_ROLLUP_STATUS_SQL}) WHERE pipeline_id IN ('shop_orders_daily', 'shop_users_daily')),
f AS (
  SELECT DISTINCT split_part(object_path, '/', 2) AS table_name, split_part(object_path, '/', 3) AS interval_label, true AS found
  FROM lake_objects WHERE regexp_matches(object_path, '^lake/(shop_orders/[^/]+/shop_orders|shop_users/[^/]+/shop_users)__[^/]*\\.json$'))
SELECT table_name, interval_label, status, CASE WHEN found THEN 'no_success' ELSE 'no_folder' END AS finding
FROM r FULL JOIN f USING (table_name, interval_label)
WHERE (found IS NULL AND status = 'success') OR (found AND status IS DISTINCT FROM 'success')
"""


def undelivered(runs: DataFrame, objects: DataFrame) -> DataFrame:
    """Where ``runs`` (``pipeline_id``, ``interval_start``, ``status``) and the folders of staged ``objects`` disagree.

    ``no_folder``: the copy run succeeded, but left no shard. ``no_success``: there is a shard, but no successful run.
    """
    table = F.coalesce(*[F.when(F.col("pipeline_id") == p, t) for p, t in COPY_PIPELINES.items()])
    expected = runs.select(table.alias("table_name"), Z.interval_label(F.col("interval_start")).alias("interval_label"), "status")
    path = F.col("object_path")
    is_shard = S.is_shard_of(path, ORDERS) | S.is_shard_of(path, USERS)
    folders = objects.where(is_shard).select(S.table_name(path).alias("table_name"), S.label(path).alias("interval_label"))
    both = expected.join(folders.distinct().withColumn("found", F.lit(True)), ["table_name", "interval_label"], "full")
    succeeded = F.coalesce(F.col("status") == "success", F.lit(False))
    finding = F.when(F.col("found").isNull() & succeeded, "no_folder").when(F.col("found") & ~succeeded, "no_success")
    return both.select("table_name", "interval_label", "status", finding.alias("finding")).where("finding IS NOT NULL")


def snapshot_delivery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful copy runs that left no snapshot folder, and folders without a successful run."""
    events = task_runs(spark, tables_dir).filter(F.col("pipeline_id").isin(*COPY_PIPELINES))
    return undelivered(rollup_status(latest_states(events)), lake_objects(spark, tables_dir))


PLAN_AS_OF = datetime(2025, 3, 2, 17, 0)

LAKE_RETENTION_PLAN_SQL = """
WITH f AS (
  SELECT split_part(object_path, '/', 2) AS table_name, TRY_CAST(split_part(object_path, '/', 3) AS TIMESTAMP) AS interval_start,
         count(DISTINCT object_path) AS objects
  FROM lake_objects WHERE regexp_matches(object_path, '^lake/[^/]+/[^/]+/[^/]+$')
  GROUP BY ALL HAVING bool_or(object_path LIKE '%.json')),
r AS (
  SELECT *, CASE WHEN interval_start >= TIMESTAMP '2025-02-03 00:00:00' THEN 'recent'
                 WHEN interval_start = min(interval_start) OVER (PARTITION BY table_name, date_trunc('month', interval_start)) THEN 'month_first'
                 ELSE 'superseded' END AS reason FROM f)
SELECT table_name, interval_start, reason <> 'superseded' AS keep, reason, objects FROM r
"""


def plan_retention(folders: DataFrame, cutoff: datetime) -> DataFrame:
    """Add ``keep`` and ``reason`` to snapshot folders, one row per ``table_name`` and ``interval_start``.

    All folders from ``cutoff`` on stay, and of each earlier month a table's first. Planning again over the kept folders
    drops nothing.
    """
    month = F.trunc("interval_start", "month").alias("month")
    firsts = folders.groupBy("table_name", month).agg(F.min("interval_start").alias("interval_start"))
    firsts = firsts.select("table_name", "interval_start", F.lit(True).alias("first"))
    reason = F.when(F.col("interval_start") >= Z.ntz(cutoff), "recent").when(F.col("first"), "month_first").otherwise("superseded")
    planned = folders.join(firsts, ["table_name", "interval_start"], "left").withColumn("reason", reason)
    return planned.withColumn("keep", F.col("reason") != "superseded").drop("first")


def lake_retention_plan(
    spark: SparkSession, tables_dir: str, as_of: datetime = PLAN_AS_OF, months: int = 1, zone: str = Z.JAKARTA, output_dir: str | None = None
) -> DataFrame:
    """Which daily snapshot folders the lake keeps: all of the last month, then the first of each month.

    Every object in the folders to drop is listed in the table ``<output_dir>/objects_to_drop``, for the storage to
    delete; this job deletes nothing.
    """
    path = F.col("object_path")
    staged = lake_objects(spark, tables_dir).where(F.regexp_like(path, F.lit(S.PATH_PATTERN))).select("object_path").distinct()
    placed = staged.select("object_path", S.table_name(path).alias("table_name"), S.interval_start(path).alias("interval_start"))
    folders = placed.groupBy("table_name", "interval_start").agg(
        F.count(F.lit(1)).alias("objects"), F.bool_or(S.is_json_object_path(path)).alias("has_data")
    )
    config.shared_dir(spark)
    plan = plan_retention(folders.where("has_data"), Z.local_cutoff(as_of, months, zone)).checkpoint()
    out = output_dir or config.fresh_dir(spark, "lake-retention")
    dropped = placed.join(plan.where("NOT keep"), ["table_name", "interval_start"], "left_semi")
    dropped.select("object_path").write.parquet(f"{out}/objects_to_drop")
    return plan.select("table_name", "interval_start", "keep", "reason", "objects")


SNAPSHOT_ORPHAN_ORDERS_SQL = f"""
WITH o AS (SELECT DISTINCT interval_start, id, user_id FROM ({SNAPSHOT_HISTORY_SCAN_SQL}) WHERE id IS NOT NULL AND user_id IS NOT NULL),
d AS (SELECT DISTINCT TRY_CAST(split_part(object_path, '/', 3) AS TIMESTAMP) AS interval_start FROM lake_objects
      WHERE regexp_matches(object_path, '^lake/shop_users/[^/]+/shop_users__[^/]*\\.json$')),
u AS (SELECT DISTINCT TRY_CAST(split_part(object_path, '/', 3) AS TIMESTAMP) AS interval_start, TRY_CAST(o ->> '$.id' AS BIGINT) AS user_id, true AS known
      FROM ({valid_lines_sql(USERS)}) WHERE o IS NOT NULL),
c AS (SELECT o.*, coalesce(known, false) AS known FROM o JOIN d USING (interval_start) LEFT JOIN u USING (interval_start, user_id)),
l AS (SELECT *, max(interval_start) FILTER (NOT known) OVER (PARTITION BY id, user_id) AS last_orphaned FROM c)
SELECT id, user_id, min(interval_start) FILTER (NOT known) AS first_orphaned, last_orphaned, count(*) FILTER (NOT known) AS intervals,
       min(interval_start) FILTER (interval_start > last_orphaned) AS healed_at
FROM l WHERE last_orphaned IS NOT NULL GROUP BY ALL
"""


def orphaned_pairs(orders: DataFrame, users: DataFrame, intervals: DataFrame) -> DataFrame:
    """When the user of an order was missing from the users of the same interval, and when that was healed.

    ``orders`` has ``interval_start``, ``id`` and ``user_id``, ``users`` has ``interval_start`` and ``user_id``. Only the given
    ``intervals`` count. Repeated rows change nothing.
    """
    known = users.distinct().withColumn("known", F.lit(True))
    held = orders.distinct().join(intervals.distinct(), "interval_start", "left_semi").join(known, ["interval_start", "user_id"], "left")
    orphaned = F.when(F.col("known").isNull(), F.col("interval_start"))
    last = F.max(orphaned).over(Window.partitionBy("id", "user_id"))
    healed = F.when(F.col("interval_start") > F.col("last_orphaned"), F.col("interval_start"))
    return held.withColumn("last_orphaned", last).where("last_orphaned IS NOT NULL").groupBy("id", "user_id").agg(
        F.min(orphaned).alias("first_orphaned"),
        F.max("last_orphaned").alias("last_orphaned"),
        F.count(orphaned).alias("intervals"),
        F.min(healed).alias("healed_at"),
    )


def snapshot_orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged orders whose user is missing from the same day's user snapshot, and the later day that healed it.

    Days without any user snapshot are skipped; an empty snapshot has no users.
    """
    objects = lake_objects(spark, tables_dir)
    orders = order_history(objects).select("interval_start", "id", "user_id").where("id IS NOT NULL AND user_id IS NOT NULL")
    shards = S.shards(objects, USERS).withColumn("interval_start", S.interval_start(F.col("object_path")))
    parsed = S.with_parsed(shards.where("line IS NOT NULL")).where("is_object")
    users = parsed.select("interval_start", J.typed(F.col("value"), "id", "bigint").alias("user_id"))
    return orphaned_pairs(orders, users, shards.select("interval_start"))
