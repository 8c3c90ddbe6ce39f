from collections import Counter

import pytest

from tidewater.plans import validation as V
from tests.oracle import assert_same

CASES = [
    (V.check_not_null, V.CHECK_NOT_NULL_SQL),
    (V.check_amount_positive, V.CHECK_AMOUNT_POSITIVE_SQL),
    (V.check_status_enum, V.CHECK_STATUS_ENUM_SQL),
    (V.check_text_length, V.CHECK_TEXT_LENGTH_SQL),
    (V.check_primary_key, V.CHECK_PRIMARY_KEY_SQL),
    (V.check_unique_email, V.CHECK_UNIQUE_EMAIL_SQL),
    (V.check_orphan_orders, V.CHECK_ORPHAN_ORDERS_SQL),
    (V.email_case_collisions, V.EMAIL_CASE_COLLISIONS_SQL),
    (V.orders_violation_report, V.ORDER_RULES_SQL),
    (V.users_violation_report, V.USER_RULES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_small_tables(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,table", [(V.orders_violation_report, "shop_orders"), (V.users_violation_report, "app_users")])
def test_reports_split_the_table(spark, odd_dir, scratch, job, table):
    report = job(spark, odd_dir, output_dir=scratch)
    source = spark.read.parquet(f"{odd_dir}/{table}.parquet")
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    clean = spark.read.parquet(f"{scratch}/clean")
    assert Counter(map(tuple, quarantine.unionByName(clean).collect())) == Counter(map(tuple, source.collect()))
    flagged = {r.id for r in report.select("id").distinct().collect()}
    assert flagged and not flagged & {r.id for r in clean.select("id").collect()}
    assert {r.id for r in quarantine.select("id").collect()} == flagged
