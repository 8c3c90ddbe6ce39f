import math

import pytest

from tidewater.plans import approximate as Q
from tests.oracle import assert_same, duck


@pytest.fixture(params=["odd", "sf0.01"])
def tables(request, odd_dir, small_dir):
    import os

    return odd_dir if request.param == "odd" else f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def test_quantiles_within_rank_error(spark, tables):
    got = {r.pipeline_id: r for r in Q.approx_duration_quantiles(spark, tables).collect()}
    _, rows = duck(tables, """
        SELECT pipeline_id, list_sort(list(duration_s)) FROM (
          SELECT DISTINCT event_id, pipeline_id, duration_s FROM task_runs
          WHERE state = 'success' AND duration_s IS NOT NULL) GROUP BY pipeline_id""")
    assert len(rows) == len(got) > 0
    for pipeline, values in rows:
        n = len(values)
        r = got[pipeline]
        assert r.runs == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            allowed = 0 if n <= 100 else math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (pipeline, q, v)
            assert any(abs(k - target) <= allowed for k in ranks), (pipeline, q, n, ranks[:3], target)


def test_distinct_runs_within_five_percent(spark, tables):
    got = {(r.pipeline_id, r.month): r.approx_runs for r in Q.approx_distinct_runs(spark, tables).collect()}
    _, rows = duck(tables, """
        SELECT pipeline_id, CAST(date_trunc('month', ts) AS DATE), count(DISTINCT run_id) FROM task_runs GROUP BY ALL""")
    assert len(rows) == len(got)
    for pipeline, month, exact in rows:
        est = got[(pipeline, month)]
        if exact <= 100:
            assert est == exact, (pipeline, month, est, exact)
        else:
            assert abs(est - exact) <= 0.05 * exact


def test_top_signatures_match_exact_counts(spark, tables):
    assert_same(Q.approx_top_error_signatures(spark, tables), tables, Q.APPROX_TOP_ERROR_SIGNATURES_SQL)
