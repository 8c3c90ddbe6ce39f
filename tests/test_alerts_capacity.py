import json

import pytest

from tidewater.plans import alerts as A
from tidewater.plans import capacity as K
from tidewater.plans.task_history import task_runs
from tests.oracle import assert_same

CASES = [
    (A.failure_alerts, A.FAILURE_ALERTS_SQL),
    (A.success_alerts, A.SUCCESS_ALERTS_SQL),
    (A.owner_failure_digest, A.OWNER_FAILURE_DIGEST_SQL),
    (K.backlog_worker_capacity, K.BACKLOG_WORKER_CAPACITY_SQL),
    (K.backlog_trigger_capacity, K.BACKLOG_TRIGGER_CAPACITY_SQL),
    (K.backlog_hourly, K.BACKLOG_HOURLY_SQL),
    (K.log_event_counts, K.LOG_EVENT_COUNTS_SQL),
    (K.log_extra_fields, K.LOG_EXTRA_FIELDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_matches_sql(spark, odd_dir, small_dir, job, sql, which):
    tables = odd_dir if which == "odd" else small_dir
    assert_same(job(spark, tables), tables, sql, json_columns=("payload",))


def test_message_is_cut_at_140_code_points(spark):
    from pyspark.sql import functions as F

    from tidewater.functions.alerts import failure_message

    rows = [("é" * 140,), ("é" * 141,), (None,), ("a\tb\nc",)]
    df = spark.createDataFrame(rows, "error string").select(failure_message(F.col("error")).alias("m"))
    got = [r.m for r in df.collect()]
    assert [len(m) for m in got] == [140, 143, 0, 5]
    assert got[1].endswith("...")


def test_payload_shape(spark, odd_dir):
    row = A.failure_alerts(spark, odd_dir).limit(1).collect()[0]
    body = json.loads(row.payload)
    fields = body["attachments"][0]["fields"]
    assert [f["title"] for f in fields] == ["DAG ID:", "Task ID:", "DAG Owner:", "Retry Count:", "Message:"]
    assert [f["short"] for f in fields] == [True, True, True, True, False]


def test_empty_table_sizes_to_zero(spark, scratch, small_dir):
    empty = task_runs(spark, small_dir).limit(0)
    empty.write.parquet(f"{scratch}/task_runs.parquet")
    assert K.backlog_worker_capacity(spark, scratch).collect()[0].asDict() == {"open_tasks": 0, "workers": 0}
    assert K.backlog_trigger_capacity(spark, scratch).collect()[0].asDict() == {"rows": 0, "triggerers": 0}
