import os
from datetime import datetime

import pytest

from tidewater.functions.timezones import retention_cutoff, subtract_months
from tidewater.plans import retention as R
from tidewater.plans import snapshots as N
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["odd", "small"])
def test_snapshots_equal_their_source(spark, odd_dir, small_dir, which):
    tables = odd_dir if which == "odd" else small_dir
    assert_same(N.orders_snapshot(spark, tables, max_lines=100), tables, N.ORDERS_SNAPSHOT_SQL)
    assert_same(N.users_snapshot(spark, tables), tables, N.USERS_SNAPSHOT_SQL)


def test_cutoff_rules():
    assert subtract_months(datetime(2025, 3, 31, 10, 11, 12), 1) == datetime(2025, 2, 28, 10, 11, 12)
    assert subtract_months(datetime(2024, 3, 31, 10, 11, 12), 1) == datetime(2024, 2, 29, 10, 11, 12)
    # Local 2025-03-01 00:00 in Jakarta is 2025-02-28 17:00 UTC.
    assert retention_cutoff(datetime(2025, 2, 28, 17, 0)) == datetime(2025, 1, 31, 17, 0)
    assert retention_cutoff(R.DEFAULT_AS_OF) == datetime(2025, 5, 14, 17, 0)


@pytest.mark.parametrize("which", ["odd", "small"])
def test_purge_matches_sql_and_second_run_purges_nothing(spark, odd_dir, small_dir, scratch, which):
    tables = odd_dir if which == "odd" else small_dir
    root = f"{scratch}/wh"
    assert_same(R.retention_purge(spark, tables, warehouse_root=root), tables, R.RETENTION_PURGE_SQL)
    again = R.retention_purge(spark, tables, warehouse_root=root).collect()
    assert all(r.rows_purged == 0 for r in again)


@pytest.mark.parametrize("which", ["odd", "small"])
def test_age_profile(spark, odd_dir, small_dir, which):
    tables = odd_dir if which == "odd" else small_dir
    assert_same(R.retention_age_profile(spark, tables), tables, R.RETENTION_AGE_PROFILE_SQL)
