"""Cohorts and merged accounts, against SQL on the tables and on rows made up for these tests."""

import pytest

from tidewater.plans import user_accounts as U
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [(U.user_cohort_retention, U.USER_COHORT_RETENTION_SQL), (U.user_identity_merge, U.USER_IDENTITY_MERGE_SQL)])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_matches_sql(spark, odd_dir, small_dir, job, sql, which):
    tables = odd_dir if which == "odd" else small_dir
    assert assert_same(job(spark, tables), tables, sql) > 0


def test_accounts_merge_over_chains_of_shared_emails(spark):
    # Made-up addresses: ids 9 to 3 form one chain, as each shares an address with the next.
    rows = [(i, f"a{i}@x.example") for i in range(3, 10)] + [(i, f" A{i - 1}@X.example ") for i in range(4, 10)]
    rows += [(20, None), (21, None), (22, " "), (23, ""), (30, "c@x.example"), (31, "C@x.example"), (31, "C@x.example")]
    users = spark.createDataFrame(rows, "id bigint, email string")
    orders = spark.createDataFrame([(1, 9), (1, 9), (2, 31), (3, 20), (4, 77), (5, None)], "id bigint, user_id bigint")
    kept, moved = U.merge_identities(users, orders, users.dropDuplicates(["id"]))
    assert sorted((r.id, r.user_id) for r in moved.collect()) == [(1, 3), (1, 3), (2, 30), (3, 20), (4, 77), (5, None)]
    assert sorted(r.id for r in kept.collect()) == [3, 20, 21, 22, 23, 30]
