"""Changes to the source tables: merges, inserts, generated ids, defaults, deletes, dedup, history.

Jobs that change a table publish the result as a new warehouse version and return it; a failed
write leaves the previous version current.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import config
from tidewater.functions import json_lines as J
from tidewater.functions.timezones import ntz
from tidewater.operators.history import changes, validity_runs
from tidewater.operators.latest import latest_per_key
from tidewater.operators.merge import upsert
from tidewater.operators.positions import with_positions
from tidewater.plans.lake_reports import (
    DEFAULT_LABEL,
    ORDERS,
    USERS,
    lake_objects,
    order_fields_sql,
    order_history,
    valid_lines_sql,
)
from tidewater.plans.validation import (
    ORDER_RULES_SQL,
    ORDER_STATUSES,
    USER_RULES_SQL,
    order_violations,
    split_by_violations,
    user_violations,
)
from tidewater.sources import lake, warehouse
from tidewater.sources import staged as S

DEFAULT_AS_OF = datetime(2025, 2, 4, 0, 0)


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return config.read_table(spark, tables_dir, "shop_orders")


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return config.read_table(spark, tables_dir, "app_users")


def _warehouse(spark: SparkSession, root: str | None, purpose: str) -> str:
    return root or f"{config.fresh_dir(spark, purpose)}/warehouse"


def user_fields_sql(j: str) -> str:
    return f"""
      TRY_CAST({j} ->> '$.id' AS BIGINT) AS id, {j} ->> '$.name' AS name, {j} ->> '$.email' AS email,
      TRY_CAST({j} ->> '$.created_at' AS TIMESTAMP) AS created_at,
      TRY_CAST({j} ->> '$.updated_at' AS TIMESTAMP) AS updated_at"""


USERS_UPSERT_MERGE_SQL = f"""
WITH b AS (SELECT written_at, object_path, line_no, {user_fields_sql('o')}
           FROM ({valid_lines_sql(USERS, DEFAULT_LABEL)}) WHERE o IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, written_at DESC,
                                   object_path DESC, line_no DESC) AS rn FROM b)
SELECT id, name, email, created_at, updated_at FROM w WHERE rn = 1
UNION ALL
SELECT id, name, email, created_at, updated_at FROM app_users WHERE id NOT IN (SELECT id FROM b WHERE id IS NOT NULL)
"""

MERGE_ORDER = ["updated_at", "written_at", "object_path", "line_no"]


def users_upsert_merge(
    spark: SparkSession, tables_dir: str, label: str = DEFAULT_LABEL, warehouse_root: str | None = None
) -> DataFrame:
    """Merge one staged user folder into the users table by id and publish the result."""
    lines = S.shards(lake_objects(spark, tables_dir), USERS, label)
    batch = S.parsed_users(lines, keep=("written_at", "object_path", "line_no"))
    merged = upsert(_users(spark, tables_dir), batch, "id", MERGE_ORDER, list(lake.USERS_COLUMNS))
    return warehouse.publish(merged, _warehouse(spark, warehouse_root, "users-merge"), "users")


ORDERS_UPSERT_MERGE_SQL = f"""
WITH b AS (SELECT written_at, object_path, line_no, {order_fields_sql('o')}
           FROM ({valid_lines_sql(ORDERS, DEFAULT_LABEL)}) WHERE o IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, written_at DESC,
                                   object_path DESC, line_no DESC) AS rn FROM b)
SELECT id, user_id, amount, status, created_at, updated_at FROM w WHERE rn = 1
UNION ALL
SELECT id, user_id, amount, status, created_at, updated_at FROM shop_orders
WHERE id NOT IN (SELECT id FROM b WHERE id IS NOT NULL)
"""

ORDER_TABLE_COLUMNS = ["id", "user_id", "amount", "status", "created_at", "updated_at"]


def orders_upsert_merge(
    spark: SparkSession, tables_dir: str, label: str = DEFAULT_LABEL, warehouse_root: str | None = None
) -> DataFrame:
    """Merge one staged order folder into the orders table by id and publish the result."""
    lines = S.shards(lake_objects(spark, tables_dir), ORDERS, label)
    batch = S.parsed_orders(lines, keep=("written_at", "object_path", "line_no"))
    merged = upsert(_orders(spark, tables_dir), batch, "id", MERGE_ORDER, ORDER_TABLE_COLUMNS)
    return warehouse.publish(merged, _warehouse(spark, warehouse_root, "orders-merge"), "orders")


ASSIGN_SERIAL_IDS_SQL = f"""
SELECT object_path, line_no,
       (SELECT max(id) FROM shop_orders) + row_number() OVER (ORDER BY object_path, line_no) AS new_id
FROM lake_objects
WHERE regexp_matches(object_path, '^lake/shop_orders/{DEFAULT_LABEL}/shop_orders__[^/]*\\.json$') AND line IS NOT NULL
"""


def assign_ids(rows: DataFrame, order: list[str], start_after: int, name: str = "new_id") -> DataFrame:
    """Dense ids ``start_after + 1, 2, ...`` following ``order``, independent of partitioning."""
    positioned = with_positions(rows, order, "__position")
    return positioned.withColumn(name, F.lit(start_after) + F.col("__position")).drop("__position")


def assign_serial_ids(
    spark: SparkSession, tables_dir: str, label: str = DEFAULT_LABEL, start_after: int | None = None
) -> DataFrame:
    """Give the staged lines of one order folder increasing ids after the table's largest id."""
    if start_after is None:
        start_after = _orders(spark, tables_dir).agg(F.max("id")).collect()[0][0] or 0
    lines = S.shards(lake_objects(spark, tables_dir), ORDERS, label).filter(F.col("line").isNotNull())
    return assign_ids(lines.select("object_path", "line_no"), ["object_path", "line_no"], start_after)


FILL_TIMESTAMP_DEFAULTS_SQL = f"""
SELECT object_path, line_no, TRY_CAST(o ->> '$.id' AS BIGINT) AS id,
  CASE WHEN json_type(o, '$.created_at') IS NULL THEN TIMESTAMP '{DEFAULT_AS_OF}'
       ELSE TRY_CAST(o ->> '$.created_at' AS TIMESTAMP) END AS created_at,
  CASE WHEN json_type(o, '$.updated_at') IS NULL THEN TIMESTAMP '{DEFAULT_AS_OF}'
       ELSE TRY_CAST(o ->> '$.updated_at' AS TIMESTAMP) END AS updated_at
FROM ({valid_lines_sql(USERS, DEFAULT_LABEL)}) WHERE o IS NOT NULL
"""


def with_default(value, name: str, as_of: datetime):
    """An omitted field takes ``as_of``; an explicit JSON null stays null."""
    return F.when(~J.is_present(value, name), ntz(as_of)).otherwise(J.local_timestamp(value, name))


def fill_timestamp_defaults(
    spark: SparkSession, tables_dir: str, label: str = DEFAULT_LABEL, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Staged user lines with omitted timestamps filled with the load time."""
    lines = S.shards(lake_objects(spark, tables_dir), USERS, label).filter(F.col("line").isNotNull())
    parsed = S.with_parsed(lines).filter("is_object")
    v = F.col("value")
    return parsed.select(
        "object_path",
        "line_no",
        J.typed(v, "id", "bigint").alias("id"),
        with_default(v, "created_at", as_of).alias("created_at"),
        with_default(v, "updated_at", as_of).alias("updated_at"),
    )


INSERT_ORDERS_BATCH_SQL = f"""
WITH sel AS (SELECT * FROM lake_objects
             WHERE regexp_matches(object_path, '^lake/shop_orders/{DEFAULT_LABEL}/shop_orders__[^/]*\\.json$')
               AND line IS NOT NULL),
v AS (SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM sel),
o AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM v),
b AS (SELECT object_path, line_no, {order_fields_sql('o')},
             json_type(o, '$.created_at') IS NULL AS no_created FROM o WHERE o IS NOT NULL),
bad AS (SELECT count(*) AS n FROM o WHERE o IS NULL),
rules AS (SELECT count(*) AS n FROM b
          WHERE user_id IS NULL OR amount IS NULL OR status IS NULL OR amount <= 0
             OR status NOT IN ('PENDING', 'COMPLETED', 'CANCELED')
             OR user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL)),
ok AS (SELECT (SELECT n FROM bad) = 0 AND (SELECT n FROM rules) = 0 AS accepted)
SELECT id, user_id, amount, status, created_at, updated_at FROM shop_orders
UNION ALL
SELECT (SELECT max(id) FROM shop_orders) + row_number() OVER (ORDER BY object_path, line_no),
       user_id, amount, status,
       CASE WHEN no_created THEN TIMESTAMP '{DEFAULT_AS_OF}' ELSE created_at END,
       TIMESTAMP '{DEFAULT_AS_OF}'
FROM b WHERE (SELECT accepted FROM ok)
"""


def batch_rule_counts(batch: DataFrame, lines: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of an insert batch breaking each rule: ``(rule, rows)`` for rules broken at least once."""
    malformed = lines.filter(~F.col("is_object")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("malformed_line").alias("rule"), "rows"
    )
    known = users.select(F.col("id").alias("__uid")).filter(F.col("__uid").isNotNull()).distinct()
    flagged = batch.join(known, F.col("user_id") == F.col("__uid"), "left")
    rules = {
        "user_id_null": F.col("user_id").isNull(),
        "amount_null": F.col("amount").isNull(),
        "status_null": F.col("status").isNull(),
        "amount_not_positive": F.col("amount") <= 0,
        "status_not_allowed": ~F.col("status").isin(list(ORDER_STATUSES)),
        "user_missing": F.col("user_id").isNotNull() & F.col("__uid").isNull(),
    }
    counts = flagged.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in rules.items()])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("rows")) for n in rules])).alias("r")
    ).select("r.rule", "r.rows")
    return malformed.unionByName(stacked).filter(F.col("rows") > 0)


def insert_orders_batch(
    spark: SparkSession,
    tables_dir: str,
    label: str = DEFAULT_LABEL,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Append one staged order folder as new rows, all or nothing.

    Every rule is checked over the batch (user references against the users table); any
    violation, or any malformed line, rejects the whole batch and the orders table is published
    unchanged. The per-rule counts are written to ``<output_dir>/rejections``.
    """
    out = output_dir or config.fresh_dir(spark, "insert-orders")
    orders = _orders(spark, tables_dir)
    lines = S.with_parsed(S.shards(lake_objects(spark, tables_dir), ORDERS, label).filter(F.col("line").isNotNull()))
    v = F.col("value")
    batch = lines.filter("is_object").select(
        "object_path",
        "line_no",
        J.typed(v, "user_id", "bigint").alias("user_id"),
        J.amount(v).alias("amount"),
        J.typed(v, "status", "string").alias("status"),
        with_default(v, "created_at", as_of).alias("created_at"),
        ntz(as_of).alias("updated_at"),
    )
    batch_rule_counts(batch, lines, _users(spark, tables_dir)).write.parquet(f"{out}/rejections")
    rejections = spark.read.parquet(f"{out}/rejections")
    if rejections.isEmpty():
        start_after = orders.agg(F.max("id")).collect()[0][0] or 0
        new_rows = assign_ids(batch, ["object_path", "line_no"], start_after, "id").select(*ORDER_TABLE_COLUMNS)
        result = orders.select(*ORDER_TABLE_COLUMNS).unionByName(new_rows)
    else:
        result = orders.select(*ORDER_TABLE_COLUMNS)
    return warehouse.publish(result, f"{out}/warehouse", "orders")


CASCADE_DELETE_USERS_SQL = """
SELECT * FROM shop_orders
WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM app_users WHERE id % 10 = 0)
"""


def cascade_delete(users: DataFrame, orders: DataFrame, deleted) -> tuple[DataFrame, DataFrame]:
    """``(remaining_users, remaining_orders)`` after deleting users matching ``deleted`` and their orders.

    Orders that were already orphans, or have no user, stay.
    """
    gone = users.filter(F.coalesce(deleted, F.lit(False))).select(F.col("id").alias("__gone")).distinct()
    remaining_orders = orders.join(gone, F.col("user_id") == F.col("__gone"), "left_anti")
    remaining_users = users.filter(~F.coalesce(deleted, F.lit(False)))
    return remaining_users, remaining_orders


def cascade_delete_users(
    spark: SparkSession, tables_dir: str, predicate: str = "id % 10 = 0", warehouse_root: str | None = None
) -> DataFrame:
    """Delete users matching ``predicate`` with their orders; both tables are published together."""
    users, orders = cascade_delete(_users(spark, tables_dir), _orders(spark, tables_dir), F.expr(predicate))
    published = warehouse.publish_together(
        {"users": users, "orders": orders}, _warehouse(spark, warehouse_root, "cascade")
    )
    return published["orders"]


TABLE_RESET_SQL = f"""
SELECT * FROM shop_orders
WHERE id NOT IN (SELECT id FROM ({ORDER_RULES_SQL}))
  AND user_id IN (SELECT id FROM app_users WHERE id NOT IN (SELECT id FROM ({USER_RULES_SQL})))
"""


def table_reset(
    spark: SparkSession, tables_dir: str, reload: bool = True, warehouse_root: str | None = None
) -> DataFrame:
    """Recreate the users and orders tables and reload the rows that break no declared rule.

    An order goes when its user does. Without ``reload`` both tables end empty. Both become current in one
    switch, so a failed reset leaves the old tables as they were. Returns the new orders table.
    """
    users, orders = _users(spark, tables_dir), _orders(spark, tables_dir)
    _, sound_users = split_by_violations(users, user_violations(users))
    _, sound_orders = split_by_violations(orders, order_violations(orders, users))
    owned = sound_orders.join(sound_users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    new = {"users": sound_users.select(*lake.USERS_COLUMNS), "orders": owned.select(*ORDER_TABLE_COLUMNS)}
    if not reload:
        new = {name: rows.limit(0) for name, rows in new.items()}
    return warehouse.publish_together(new, _warehouse(spark, warehouse_root, "reset"))["orders"]


USERS_DEDUP_LATEST_SQL = """
SELECT id, name, email, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
                               name DESC NULLS LAST, email DESC NULLS LAST) AS rn FROM app_users)
WHERE rn = 1
"""


def users_dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user id: the latest version by updated_at, then created_at, name, email."""
    order = ["updated_at", "created_at", "name", "email"]
    return latest_per_key(_users(spark, tables_dir), ["id"], order, ["name", "email", "created_at", "updated_at"]).select(
        *lake.USERS_COLUMNS
    )


SNAPSHOT_CHANGE_CAPTURE_SQL = f"""
WITH snaps AS (
  SELECT DISTINCT TRY_CAST(split_part(object_path, '/', 3) AS TIMESTAMP) AS s FROM lake_objects
  WHERE regexp_matches(object_path, '^lake/shop_orders/[^/]+/shop_orders__[^/]*\\.json$')),
seq AS (SELECT s, lag(s) OVER (ORDER BY s) AS prev FROM snaps),
h AS (SELECT DISTINCT TRY_CAST(split_part(object_path, '/', 3) AS TIMESTAMP) AS s, {order_fields_sql('o')}
      FROM ({valid_lines_sql(ORDERS)}) WHERE o IS NOT NULL),
sets AS (SELECT s, id, list_sort(list((amount, status, user_id, created_at, updated_at))) AS r FROM h GROUP BY s, id),
cur AS (SELECT q.s AS snap_at, x.id, x.r FROM seq q JOIN sets x ON x.s = q.s WHERE q.prev IS NOT NULL),
prv AS (SELECT q.s AS snap_at, x.id, x.r FROM seq q JOIN sets x ON x.s = q.prev),
j AS (SELECT coalesce(c.snap_at, p.snap_at) AS snap_at, coalesce(c.id, p.id) AS id, c.r AS now, p.r AS before
      FROM cur c FULL JOIN prv p ON c.snap_at = p.snap_at AND c.id IS NOT DISTINCT FROM p.id)
SELECT snap_at AS interval_start, id,
  CASE WHEN before IS NULL THEN 'insert' WHEN now IS NULL THEN 'delete' ELSE 'update' END AS change
FROM j WHERE before IS NULL OR now IS NULL OR now IS DISTINCT FROM before
"""


def snapshot_change_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, deletes and updates of order ids between consecutive daily snapshots in the lake."""
    objects = lake_objects(spark, tables_dir)
    snaps = S.shards(objects, ORDERS).select(S.interval_start(F.col("object_path")).alias("interval_start"))
    rows = order_history(objects)
    values = ["amount", "status", "user_id", "created_at", "updated_at"]
    return changes(snaps, rows, "interval_start", "id", values)


USERS_SCD2_HISTORY_SQL = f"""
WITH snaps AS (
  SELECT DISTINCT TRY_CAST(split_part(object_path, '/', 3) AS TIMESTAMP) AS s FROM lake_objects
  WHERE regexp_matches(object_path, '^lake/shop_users/[^/]+/shop_users__[^/]*\\.json$')),
seq AS (SELECT s, row_number() OVER (ORDER BY s) AS n, lead(s) OVER (ORDER BY s) AS nxt FROM snaps),
v AS (SELECT DISTINCT TRY_CAST(split_part(object_path, '/', 3) AS TIMESTAMP) AS s, {user_fields_sql('o')}
      FROM ({valid_lines_sql(USERS)}) WHERE o IS NOT NULL),
k AS (SELECT v.*, q.n, q.nxt,
             q.n - row_number() OVER (PARTITION BY id, name, email, created_at, updated_at ORDER BY q.n) AS island
      FROM v JOIN seq q USING (s))
SELECT id, name, email, created_at, updated_at, min(s) AS valid_from, arg_max_null(nxt, n) AS valid_to
FROM k GROUP BY id, name, email, created_at, updated_at, island
"""


def users_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of users from the daily staged user snapshots."""
    objects = lake_objects(spark, tables_dir)
    user_shards = S.shards(objects, USERS)
    snaps = user_shards.select(S.interval_start(F.col("object_path")).alias("interval_start"))
    rows = S.parsed_users(user_shards.filter(F.col("line").isNotNull()), keep=("object_path",)).withColumn(
        "interval_start", S.interval_start(F.col("object_path"))
    )
    values = ["name", "email", "created_at", "updated_at"]
    return validity_runs(snaps, rows, "interval_start", "id", values).select(
        "id", *values, "valid_from", "valid_to"
    )


USER_ORDER_TOTALS_SQL = """
SELECT user_id, count(*) AS order_count, CAST(sum(amount) AS DECIMAL(20, 2)) AS amount_total
FROM shop_orders GROUP BY user_id
"""


def user_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and exact amount totals per user_id as stored (null user_id is its own group)."""
    return _orders(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").cast("decimal(20,2)").alias("amount_total")
    )


ORDER_STATUS_TOTALS_SQL = """
SELECT status, count(*) AS order_count, CAST(sum(amount) AS DECIMAL(20, 2)) AS amount_total
FROM shop_orders GROUP BY status
"""


def order_status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and exact amount totals per status value exactly as stored."""
    return _orders(spark, tables_dir).groupBy("status").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").cast("decimal(20,2)").alias("amount_total")
    )
