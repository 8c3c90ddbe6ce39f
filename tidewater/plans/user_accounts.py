"""Users over time and across accounts: which cohorts keep ordering, and which accounts belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import config
from tidewater.functions.text import email_normal_form
from tidewater.operators.components import connected_components
from tidewater.plans.table_changes import ORDER_TABLE_COLUMNS, USERS_DEDUP_LATEST_SQL, users_dedup_latest
from tidewater.sources import warehouse

USER_COHORT_RETENTION_SQL = f"""
WITH u AS (SELECT id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month FROM ({USERS_DEDUP_LATEST_SQL}) WHERE created_at IS NOT NULL),
s AS (SELECT cohort_month, count(*) AS cohort_users FROM u GROUP BY ALL),
o AS (SELECT DISTINCT user_id AS id, date_trunc('month', created_at) AS month FROM shop_orders WHERE created_at IS NOT NULL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS active_users, any_value(cohort_users) AS cohort_users
FROM u JOIN o USING (id) JOIN s USING (cohort_month) WHERE month >= cohort_month GROUP BY ALL
"""


def user_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each sign-up month ordered in each later calendar month, the first one included.

    A user's months with orders are counted once before the join, so a user with very many orders costs no more than others.
    """
    users = users_dedup_latest(spark, tables_dir).where("created_at IS NOT NULL")
    users = users.select(F.col("id").alias("user_id"), F.trunc("created_at", "month").alias("cohort_month"))
    orders = config.read_table(spark, tables_dir, "shop_orders").where("created_at IS NOT NULL")
    active = orders.select("user_id", F.trunc("created_at", "month").alias("month")).distinct()
    months = lambda day: F.year(day) * 12 + F.month(day)
    since = (months("month") - months("cohort_month")).cast("int").alias("months_since")
    counts = active.join(users, "user_id").where("month >= cohort_month").groupBy("cohort_month", since).agg(F.count("*").alias("active_users"))
    return counts.join(users.groupBy("cohort_month").agg(F.count("*").alias("cohort_users")), "cohort_month").select(
        "cohort_month", "months_since", "active_users", "cohort_users"
    )


USER_IDENTITY_MERGE_SQL = r"""
WITH RECURSIVE n AS (
  SELECT DISTINCT id, lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) AS form
  FROM app_users WHERE email IS NOT NULL),
e AS (SELECT DISTINCT a.id AS a, b.id AS b FROM n a JOIN n b USING (form) WHERE form <> ''),
r(id, other) AS (SELECT a, b FROM e UNION SELECT r.id, e.b FROM r JOIN e ON e.a = r.other),
s AS (SELECT id, min(other) AS survivor FROM r GROUP BY id)
SELECT o.id, coalesce(s.survivor, o.user_id) AS user_id, amount, status, created_at, updated_at
FROM shop_orders o LEFT JOIN s ON s.id = o.user_id
"""


def surviving_ids(users: DataFrame) -> DataFrame:
    """``(node, component)``: the least id of the person who holds each user id that shares an email with another one.

    Emails are compared in their normal form. Null and empty ones link nothing; chains of shared emails may have any length.
    """
    forms = users.select("id", email_normal_form(F.col("email")).alias("form")).where("id IS NOT NULL AND form != ''").distinct()
    least = forms.groupBy("form").agg(F.min("id").alias("least"))
    return connected_components(forms.join(least, "form").select("id", "least"))


def merge_identities(users: DataFrame, orders: DataFrame, latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``latest``, one row per user id, without the accounts that are given up, and ``orders`` with the surviving ids."""
    survivors = surviving_ids(users)
    given_up = survivors.where("node != component").select(F.col("node").alias("old_id"), F.col("component").alias("survivor"))
    moved = orders.join(given_up, F.col("user_id") == F.col("old_id"), "left").withColumn("user_id", F.coalesce("survivor", "user_id"))
    return latest.join(given_up, F.col("id") == F.col("old_id"), "left_anti"), moved.select(orders.columns)


def user_identity_merge(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Merge accounts that share an email address into the one with the least id, which takes over all orders.

    Users and orders become current in one switch, so a failed merge leaves both as they were. Returns the new orders.
    """
    users = config.read_table(spark, tables_dir, "app_users")
    orders = config.read_table(spark, tables_dir, "shop_orders").select(*ORDER_TABLE_COLUMNS)
    kept, moved = merge_identities(users, orders, users_dedup_latest(spark, tables_dir))
    root = warehouse_root or f"{config.fresh_dir(spark, 'identities')}/warehouse"
    return warehouse.publish_together({"users": kept, "orders": moved}, root)["orders"]
