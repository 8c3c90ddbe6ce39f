"""Checks of the lake, against SQL on the tables and on rows made up for these tests."""

from datetime import datetime

import pytest

from tidewater.operators.history import value_changes
from tidewater.plans import lake_checks as L
from tests.oracle import assert_same

CASES = [
    (L.order_status_transitions, L.ORDER_STATUS_TRANSITIONS_SQL),
    (L.lake_snapshot_drift, L.LAKE_SNAPSHOT_DRIFT_SQL),
    (L.snapshot_delivery_check, L.SNAPSHOT_DELIVERY_CHECK_SQL),
    (L.lake_retention_plan, L.LAKE_RETENTION_PLAN_SQL),
    (L.snapshot_orphan_orders, L.SNAPSHOT_ORPHAN_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_matches_sql(spark, odd_dir, small_dir, job, sql, which):
    tables = odd_dir if which == "odd" else small_dir
    assert assert_same(job(spark, tables), tables, sql) > 0


def test_changes_skip_gaps_and_start_anew_on_a_return(spark):
    rows = [(1, 1, "new"), (1, 3, "new"), (1, 7, "paid"), (1, 8, None), (1, 9, None), (1, 12, "new"), (2, 1, None), (2, 2, None), (3, 5, "paid")]
    found = value_changes(spark.createDataFrame(rows, "id int, day int, status string"), "id", "day", "status")
    assert sorted(found.collect(), key=lambda r: r.changed_at) == [(1, "new", "paid", 1, 7), (1, "paid", None, 7, 8), (1, None, "new", 8, 12)]


def test_drift_in_one_column_and_in_the_combination_only(spark):
    source = [(1, "a", 1), (1, "a", 1), (2, "a", 1), (3, "a", 1), (3, "b", 2), (4, None, 1), (5, "a", 1), (7, "a", 1), (7, "b", 1), (None, "a", 1)]
    copy = [(1, "a", 1), (2, "a ", 1), (3, "a", 2), (3, "b", 1), (4, None, 1), (4, None, 1), (6, "a", 1), (7, "a", 1), (None, "b", 1)]
    later = [(1, None, 2), (2, "a", 1)]
    rows = [("mon", *r) for r in copy] + [("tue", *r) for r in later]
    found = L.drifted_rows(
        spark.createDataFrame(rows, "day string, id int, x string, y int"), spark.createDataFrame(source, "id int, x string, y int"), "day", "id", ("y", "x")
    )
    assert sorted(tuple(r) for r in found.collect()) == [("mon", 2, ["x"]), ("mon", 3, []), ("mon", 7, ["x"]), ("tue", 1, ["x", "y"])]


def test_both_kinds_of_missing_deliveries(spark):
    day = lambda n: datetime(2025, 1, n)
    runs = [("shop_orders_daily", day(1), "success"), ("shop_orders_daily", day(2), "success"), ("shop_orders_daily", day(3), "failed"),
            ("shop_users_daily", day(1), "failed"), ("shop_orders_daily", day(6), "success")]  # made-up runs
    path = "lake/{0}/2025-01-0{1} 00:00:00/{0}__{2}".format
    objects = [path("shop_orders", 1, "0.json"), path("shop_orders", 1, "1.json"), path("shop_orders", 3, "0.json"), path("shop_users", 4, "0.json"),
               path("shop_orders", 6, "manifest.txt"), path("shop_users", 5, "manifest.txt")]
    found = L.undelivered(
        spark.createDataFrame(runs, "pipeline_id string, interval_start timestamp_ntz, status string"), spark.createDataFrame([(o,) for o in objects], "object_path string")
    )
    assert sorted((r.table_name, r.interval_label[:10], r.status, r.finding) for r in found.collect()) == [
        ("shop_orders", "2025-01-02", "success", "no_folder"),
        ("shop_orders", "2025-01-03", "failed", "no_success"),
        ("shop_orders", "2025-01-06", "success", "no_folder"),
        ("shop_users", "2025-01-04", None, "no_success"),
    ]


def test_a_second_plan_drops_nothing_and_no_month_is_lost(spark):
    days = [datetime(2024, m, d) for m in (11, 12) for d in (3, 4, 30)] + [datetime(2025, 1, d) for d in range(1, 20)]
    folders = spark.createDataFrame([(t, d) for t in ("a", "b") for d in days], "table_name string, interval_start timestamp_ntz")
    for cutoff in (datetime(2025, 1, 10), datetime(2030, 1, 1)):
        plan = L.plan_retention(folders, cutoff)
        kept = plan.where("keep").select(folders.columns)
        assert L.plan_retention(kept, cutoff).where("NOT keep").count() == 0
        assert kept.selectExpr("table_name", "trunc(interval_start, 'month')").distinct().count() == 6
    assert plan.where("keep").count() == 6


def test_objects_to_drop_are_listed(spark, small_dir, scratch):
    plan = L.lake_retention_plan(spark, small_dir, output_dir=scratch)
    listed = spark.read.parquet(f"{scratch}/objects_to_drop")
    assert listed.distinct().count() == listed.count() == plan.where("NOT keep").agg({"objects": "sum"}).first()[0]


def test_orphans_heal_only_after_their_last_day(spark):
    orders = [(d, 1, 7) for d in (1, 2, 3, 5, 5)] + [(1, 2, 8), (2, 2, 8), (4, 3, 9), (1, 4, 7), (9, 5, 5)]
    users = [(1, 7), (3, 7), (5, 7), (5, 7), (1, 8)]
    found = L.orphaned_pairs(
        spark.createDataFrame(orders, "interval_start int, id int, user_id int"),
        spark.createDataFrame(users, "interval_start int, user_id int"),
        spark.createDataFrame([(d,) for d in (1, 2, 3, 4, 5)], "interval_start int"),
    )
    assert sorted(tuple(r) for r in found.collect()) == [(1, 7, 2, 2, 1, 3), (2, 8, 2, 2, 1, None), (3, 9, 4, 4, 1, None)]
