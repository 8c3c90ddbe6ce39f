"""Rule checks of the source tables and the violation reports that split them.

Declared rules of the two source tables:

* users: ``id`` primary key; ``name`` required, at most 100 characters; ``email`` required,
  unique (exact, case-sensitive), at most 150 characters.
* orders: ``id`` primary key; ``user_id`` required and references ``users.id``; ``amount``
  required and above zero; ``status`` required, one of PENDING, COMPLETED, CANCELED.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import config
from tidewater.functions.text import email_normal_form
from tidewater.operators import constraints as C

# Closed set of order statuses.
ORDER_STATUSES = ("PENDING", "COMPLETED", "CANCELED")
NAME_LIMIT = 100
EMAIL_LIMIT = 150
USERS_REQUIRED = ("id", "name", "email")
ORDERS_REQUIRED = ("id", "user_id", "amount", "status")


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return config.read_table(spark, tables_dir, "app_users")


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return config.read_table(spark, tables_dir, "shop_orders")


CHECK_NOT_NULL_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'app_users' AS table_name, id, 'id' AS column_name FROM app_users WHERE id IS NULL
  UNION ALL SELECT 'app_users', id, 'name' FROM app_users WHERE name IS NULL
  UNION ALL SELECT 'app_users', id, 'email' FROM app_users WHERE email IS NULL
  UNION ALL SELECT 'shop_orders', id, 'id' FROM shop_orders WHERE id IS NULL
  UNION ALL SELECT 'shop_orders', id, 'user_id' FROM shop_orders WHERE user_id IS NULL
  UNION ALL SELECT 'shop_orders', id, 'amount' FROM shop_orders WHERE amount IS NULL
  UNION ALL SELECT 'shop_orders', id, 'status' FROM shop_orders WHERE status IS NULL
)
"""


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of either source table missing a required value: ``(table_name, id, column_name)``."""
    users = C.null_violations(_users(spark, tables_dir), "id", USERS_REQUIRED)
    orders = C.null_violations(_orders(spark, tables_dir), "id", ORDERS_REQUIRED)
    return users.select(F.lit("app_users").alias("table_name"), "id", "column_name").unionByName(
        orders.select(F.lit("shop_orders").alias("table_name"), "id", "column_name")
    )


CHECK_AMOUNT_POSITIVE_SQL = """
SELECT DISTINCT id, amount FROM shop_orders WHERE amount IS NOT NULL AND amount <= 0
"""


def check_amount_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose amount is set and not above zero: distinct ``(id, amount)``."""
    return C.predicate_violations(_orders(spark, tables_dir), ["id", "amount"], F.col("amount") > 0)


CHECK_STATUS_ENUM_SQL = """
SELECT DISTINCT id, status FROM shop_orders
WHERE status IS NOT NULL AND status NOT IN ('PENDING', 'COMPLETED', 'CANCELED')
"""


def check_status_enum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose status lies outside the closed set (case-sensitive, untrimmed)."""
    return C.enum_violations(_orders(spark, tables_dir), "id", "status", ORDER_STATUSES)


CHECK_TEXT_LENGTH_SQL = """
SELECT DISTINCT * FROM (
  SELECT id, 'name' AS column_name, CAST(length(name) AS INTEGER) AS length FROM app_users WHERE length(name) > 100
  UNION ALL
  SELECT id, 'email', CAST(length(email) AS INTEGER) FROM app_users WHERE length(email) > 150
)
"""


def check_text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User names over 100 and emails over 150 code points: ``(id, column_name, length)``."""
    return C.length_violations(_users(spark, tables_dir), "id", {"name": NAME_LIMIT, "email": EMAIL_LIMIT})


CHECK_PRIMARY_KEY_SQL = """
SELECT 'app_users' AS table_name, id, count(*) AS row_count FROM app_users GROUP BY id
HAVING count(*) >= 2 OR id IS NULL
UNION ALL
SELECT 'shop_orders', id, count(*) FROM shop_orders GROUP BY id HAVING count(*) >= 2 OR id IS NULL
"""


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on more than one row of either source table: ``(table_name, id, row_count)``."""
    users = C.repeated_keys(_users(spark, tables_dir), "id")
    orders = C.repeated_keys(_orders(spark, tables_dir), "id")
    return users.select(F.lit("app_users").alias("table_name"), "id", "row_count").unionByName(
        orders.select(F.lit("shop_orders").alias("table_name"), "id", "row_count")
    )


CHECK_UNIQUE_EMAIL_SQL = """
SELECT email, count(*) AS id_count, list_sort(list(id)) AS ids
FROM (SELECT DISTINCT email, id FROM app_users WHERE email IS NOT NULL)
GROUP BY email HAVING count(*) >= 2
"""


def check_unique_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails held by two or more distinct user ids, with the sorted ids."""
    return C.shared_values(_users(spark, tables_dir), "email", "id")


CHECK_ORPHAN_ORDERS_SQL = """
SELECT DISTINCT o.id, o.user_id FROM shop_orders o
WHERE o.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.id = o.user_id)
"""


def check_orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose user_id matches no user id: distinct ``(id, user_id)``."""
    return C.orphans(_orders(spark, tables_dir), _users(spark, tables_dir), "user_id", "id", ["id", "user_id"])


EMAIL_CASE_COLLISIONS_SQL = r"""
WITH n AS (
  SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) AS normalized_email,
         email, id
  FROM app_users WHERE email IS NOT NULL
)
SELECT normalized_email, list_sort(list(DISTINCT email)) AS variants, count(DISTINCT id) AS id_count
FROM n GROUP BY normalized_email HAVING count(DISTINCT email) >= 2
"""


def email_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal forms (trimmed, lower case) reached by two or more distinct stored emails."""
    users = _users(spark, tables_dir).filter(F.col("email").isNotNull())
    normal = users.select(email_normal_form(F.col("email")).alias("normalized_email"), "email", "id")
    spellings = (
        normal.select("normalized_email", "email").distinct()
        .groupBy("normalized_email")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sort_array(F.collect_list("email")).alias("variants"))
        .filter(F.col("spellings") >= 2)
    )
    ids = normal.select("normalized_email", "id").distinct().groupBy("normalized_email").agg(
        F.count("id").alias("id_count")
    )
    return spellings.join(ids, "normalized_email").select("normalized_email", "variants", "id_count")


# Rule names of the violation reports.
ORDER_RULES_SQL = """
SELECT DISTINCT id, rule FROM (
  SELECT id, 'user_id_null' AS rule FROM shop_orders WHERE user_id IS NULL
  UNION ALL SELECT id, 'amount_null' FROM shop_orders WHERE amount IS NULL
  UNION ALL SELECT id, 'status_null' FROM shop_orders WHERE status IS NULL
  UNION ALL SELECT id, 'amount_not_positive' FROM shop_orders WHERE amount <= 0
  UNION ALL SELECT id, 'status_not_allowed' FROM shop_orders
            WHERE status NOT IN ('PENDING', 'COMPLETED', 'CANCELED')
  UNION ALL SELECT id, 'id_repeated' FROM shop_orders GROUP BY id HAVING count(*) >= 2
  UNION ALL SELECT o.id, 'user_missing' FROM shop_orders o
            WHERE o.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.id = o.user_id)
)
"""


def order_violations(orders: DataFrame, users: DataFrame) -> DataFrame:
    """``(id, rule)`` for every order id and every rule one of its rows breaks."""
    row_rules = C.failed_rules(
        {
            "user_id_null": F.col("user_id").isNull(),
            "amount_null": F.col("amount").isNull(),
            "status_null": F.col("status").isNull(),
            "amount_not_positive": F.col("amount") <= 0,
            "status_not_allowed": ~F.col("status").isin(list(ORDER_STATUSES)),
        }
    )
    per_row = orders.select("id", F.explode(row_rules).alias("rule"))
    repeated = C.repeated_keys(orders, "id").select("id", F.lit("id_repeated").alias("rule"))
    missing = C.orphans(orders, users, "user_id", "id", ["id", "user_id"]).select(
        "id", F.lit("user_missing").alias("rule")
    )
    return per_row.unionByName(repeated).unionByName(missing).distinct()


USER_RULES_SQL = """
SELECT DISTINCT id, rule FROM (
  SELECT id, 'name_null' AS rule FROM app_users WHERE name IS NULL
  UNION ALL SELECT id, 'email_null' FROM app_users WHERE email IS NULL
  UNION ALL SELECT id, 'name_too_long' FROM app_users WHERE length(name) > 100
  UNION ALL SELECT id, 'email_too_long' FROM app_users WHERE length(email) > 150
  UNION ALL SELECT id, 'id_repeated' FROM app_users GROUP BY id HAVING count(*) >= 2
  UNION ALL SELECT u.id, 'email_not_unique' FROM app_users u
            WHERE u.email IN (SELECT email FROM app_users WHERE email IS NOT NULL
                              GROUP BY email HAVING count(DISTINCT id) >= 2)
)
"""


def user_violations(users: DataFrame) -> DataFrame:
    """``(id, rule)`` for every user id and every rule one of its rows breaks."""
    row_rules = C.failed_rules(
        {
            "name_null": F.col("name").isNull(),
            "email_null": F.col("email").isNull(),
            "name_too_long": F.char_length("name") > NAME_LIMIT,
            "email_too_long": F.char_length("email") > EMAIL_LIMIT,
        }
    )
    per_row = users.select("id", F.explode(row_rules).alias("rule"))
    repeated = C.repeated_keys(users, "id").select("id", F.lit("id_repeated").alias("rule"))
    shared = C.shared_values(users, "email", "id").select("email")
    not_unique = users.join(shared, "email", "left_semi").select("id", F.lit("email_not_unique").alias("rule"))
    return reduce(DataFrame.unionByName, [per_row, repeated, not_unique]).distinct()


def split_by_violations(table: DataFrame, report: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """``(quarantine, clean)``: rows whose key has any violation, and all other rows unchanged."""
    flagged = report.select(key).distinct()
    return table.join(flagged, key, "left_semi"), table.join(flagged, key, "left_anti")


def _report_job(spark: SparkSession, table: DataFrame, report: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    out = output_dir or config.fresh_dir(spark, f"{name}-report")
    report.write.parquet(f"{out}/violations")
    written = spark.read.parquet(f"{out}/violations")
    quarantine, clean = split_by_violations(table, written)
    quarantine.write.parquet(f"{out}/quarantine")
    clean.write.parquet(f"{out}/clean")
    return written


def orders_violation_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate all orders: writes ``violations``, ``quarantine`` and ``clean`` tables; returns ``(id, rule)``."""
    orders = _orders(spark, tables_dir)
    return _report_job(spark, orders, order_violations(orders, _users(spark, tables_dir)), "orders", output_dir)


def users_violation_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate all users: writes ``violations``, ``quarantine`` and ``clean`` tables; returns ``(id, rule)``."""
    users = _users(spark, tables_dir)
    return _report_job(spark, users, user_violations(users), "users", output_dir)
