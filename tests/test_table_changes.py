from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidewater.plans import table_changes as C
from tests.oracle import assert_same

CASES = [
    (C.users_upsert_merge, C.USERS_UPSERT_MERGE_SQL),
    (C.orders_upsert_merge, C.ORDERS_UPSERT_MERGE_SQL),
    (C.assign_serial_ids, C.ASSIGN_SERIAL_IDS_SQL),
    (C.fill_timestamp_defaults, C.FILL_TIMESTAMP_DEFAULTS_SQL),
    (C.insert_orders_batch, C.INSERT_ORDERS_BATCH_SQL),
    (C.cascade_delete_users, C.CASCADE_DELETE_USERS_SQL),
    (C.table_reset, C.TABLE_RESET_SQL),
    (C.users_dedup_latest, C.USERS_DEDUP_LATEST_SQL),
    (C.snapshot_change_capture, C.SNAPSHOT_CHANGE_CAPTURE_SQL),
    (C.users_scd2_history, C.USERS_SCD2_HISTORY_SQL),
    (C.user_order_totals, C.USER_ORDER_TOTALS_SQL),
    (C.order_status_totals, C.ORDER_STATUS_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_matches_sql(spark, odd_dir, small_dir, job, sql, which):
    tables = odd_dir if which == "odd" else small_dir
    assert_same(job(spark, tables), tables, sql)


def test_serial_ids_do_not_depend_on_partitioning(spark):
    rows = [(f"p{i % 3}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "object_path string, line_no int")
    one = {(r.object_path, r.line_no): r.new_id for r in C.assign_ids(df.coalesce(1), ["object_path", "line_no"], 10).collect()}
    many = {(r.object_path, r.line_no): r.new_id for r in C.assign_ids(df.repartition(8), ["object_path", "line_no"], 10).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(11, 211))


def test_defaults_fill_only_omitted_fields(spark):
    from tidewater.functions import json_lines as J

    as_of = datetime(2025, 2, 4)
    lines = ['{"id": 1}', '{"id": 2, "created_at": null}', '{"id": 3, "created_at": "2025-01-01T01:02:03.000004"}']
    df = spark.createDataFrame([(x,) for x in lines], "line string").select(J.parse(F.col("line")).alias("v"))
    got = [r.c for r in df.select(C.with_default(F.col("v"), "created_at", as_of).alias("c")).collect()]
    assert got == [as_of, None, datetime(2025, 1, 1, 1, 2, 3, 4)]


def test_cascade_keeps_existing_orphans(spark):
    users = spark.createDataFrame([(10,), (11,), (10,)], "id bigint")
    orders = spark.createDataFrame([(1, 10), (2, 11), (3, 99), (4, None)], "id bigint, user_id bigint")
    u, o = C.cascade_delete(users, orders, F.col("id") % 10 == 0)
    assert sorted(r.id for r in u.collect()) == [11]
    assert sorted(r.id for r in o.collect()) == [2, 3, 4]


def test_insert_accepts_a_clean_batch(spark, scratch):
    # Made-up lake folder with two clean order lines and an existing user.
    lake_rows = [
        ("lake/shop_orders/2025-02-03 00:00:00/shop_orders__0.json", datetime(2025, 2, 3), 1,
         '{"id": 1, "amount": 10.5, "status": "PENDING", "user_id": 7, "created_at": null}'),
        ("lake/shop_orders/2025-02-03 00:00:00/shop_orders__0.json", datetime(2025, 2, 3), 2,
         '{"id": 2, "amount": 3, "status": "CANCELED", "user_id": 7}'),
    ]
    spark.createDataFrame(lake_rows, "object_path string, written_at timestamp_ntz, line_no int, line string") \
        .write.parquet(f"{scratch}/lake_objects.parquet")
    spark.createDataFrame([(7, "n", "e", None, None)], "id bigint, name string, email string, created_at timestamp_ntz, updated_at timestamp_ntz") \
        .write.parquet(f"{scratch}/app_users.parquet")
    spark.createDataFrame([(40, 7, None, "PENDING", None, None)], "id bigint, user_id bigint, amount decimal(10,2), status string, created_at timestamp_ntz, updated_at timestamp_ntz") \
        .write.parquet(f"{scratch}/shop_orders.parquet")
    out = C.insert_orders_batch(spark, scratch, output_dir=f"{scratch}/out")
    got = sorted((r.id, r.status, r.created_at) for r in out.collect())
    assert got == [(40, "PENDING", None), (41, "PENDING", None), (42, "CANCELED", C.DEFAULT_AS_OF)]
    assert spark.read.parquet(f"{scratch}/out/rejections").count() == 0


def test_rejected_batch_reports_rules(spark, odd_dir, scratch):
    out = C.insert_orders_batch(spark, odd_dir, output_dir=f"{scratch}/out")
    before = spark.read.parquet(f"{odd_dir}/shop_orders.parquet").count()
    rejections = {r.rule: r.rows for r in spark.read.parquet(f"{scratch}/out/rejections").collect()}
    assert rejections["user_missing"] > 0
    assert out.count() == before


def test_row_sets_with_nulls_compare_equal(spark):
    from tidewater.operators.history import changes

    # Made-up snapshots: id 1 unchanged with a null field, id 2 changed, id 3 gone, id 4 new.
    rows = [("a", 1, None, "x"), ("a", 2, 5, "y"), ("a", 3, 1, "z"),
            ("b", 1, None, "x"), ("b", 2, 6, "y"), ("b", 4, 1, "w")]
    df = spark.createDataFrame(rows, "snap string, id int, v int, t string")
    got = {(r.snap, r.id): r.change for r in changes(df.select("snap"), df, "snap", "id", ["v", "t"]).collect()}
    assert got == {("b", 2): "update", ("b", 3): "delete", ("b", 4): "insert"}


def test_changes_match_set_comparison_with_a_hot_key(spark):
    import random

    from tidewater.operators.history import changes

    rnd = random.Random(7)
    labels = ["d1", "d2", "d3", "d4", "d5"]
    rows = []
    for snap in labels:
        if snap == "d3":
            continue  # an empty snapshot between full ones
        for _ in range(300):
            # Key 0 holds about a third of the rows; values repeat and may be null.
            key = 0 if rnd.random() < 0.34 else rnd.randint(1, 40)
            rows.append((snap, key, rnd.choice([None, 1, 2]), rnd.choice([None, "p", "q"])))
    df = spark.createDataFrame(rows, "snap string, id int, v int, t string")
    snaps = spark.createDataFrame([(s,) for s in labels], "snap string")
    got = {(r.snap, r.id): r.change for r in changes(snaps, df, "snap", "id", ["v", "t"]).collect()}

    sets = {s: {} for s in labels}
    for snap, key, v, t in rows:
        sets[snap].setdefault(key, set()).add((v, t))
    expected = {}
    for before, now in zip(labels, labels[1:]):
        for key in sets[before].keys() | sets[now].keys():
            if key not in sets[before]:
                expected[(now, key)] = "insert"
            elif key not in sets[now]:
                expected[(now, key)] = "delete"
            elif sets[before][key] != sets[now][key]:
                expected[(now, key)] = "update"
    assert got == expected
    assert ("d3", 0) in got and ("d4", 0) in got
