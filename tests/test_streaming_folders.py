"""Streams over tables that are folders of part files, as Spark writes them."""

import pytest
from pyspark.sql import functions as F

from tidewater.streaming import jobs as St

CASES = [
    (St.stalled_task_alerts, "event_id", [2]),
    (St.streaming_backlog_windows, "open_tasks", [1]),
    (St.streaming_failure_alerts, "event_id", [1]),
    (St.streaming_orders_merge, "status", ["CANCELED", "PENDING"]),
    (St.streaming_task_state, "event_id", [2, 3]),
]


def _write(spark, path, schema, rows):
    names = list(rows[0])
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], names)
    columns = (c.strip().split(" ", 1) for c in schema.split(", "))
    frame.select(*[(F.col(c) if c in names else F.lit(None)).cast(kind).alias(c) for c, kind in columns]).repartition(2).write.parquet(path)


@pytest.mark.parametrize("job,column,expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_all_part_files_are_streamed(spark, scratch, job, column, expected):
    # Made-up events and orders.
    event = lambda i, time, task, state: {
        "event_id": i, "ts": f"2024-03-01 {time}:00", "pipeline_id": "p", "task_id": task, "run_id": "r", "interval_start": "2024-03-01 00:00:00", "state": state
    }
    events = [event(1, "01:00", "a", "failed"), event(2, "01:05", "a", "running"), event(3, "09:00", "b", "success")]
    _write(spark, f"{scratch}/task_runs.parquet", St.TASK_RUNS_SCHEMA, events)
    order = lambda i, status, day: {"id": i, "status": status, "updated_at": f"2024-03-0{day} 00:00:00"}
    orders = [order(1, "PENDING", 1), order(1, "CANCELED", 2), order(2, "PENDING", 1)]
    _write(spark, f"{scratch}/shop_orders.parquet", St.SHOP_ORDERS_SCHEMA, orders)
    assert sorted(r[column] for r in job(spark, scratch).collect()) == expected


STREAMS = [
    (St.failure_alert_stream, "task_runs", St.TASK_RUNS_SCHEMA),
    (St.task_state_stream, "task_runs", St.TASK_RUNS_SCHEMA),
    (St.backlog_window_stream, "task_runs", St.TASK_RUNS_SCHEMA),
    (St.orders_merge_stream, "shop_orders", St.SHOP_ORDERS_SCHEMA),
]


@pytest.mark.parametrize("start,table,schema", STREAMS, ids=[s[0].__name__ for s in STREAMS])
def test_state_is_not_held_on_the_heap(spark, scratch, start, table, schema):
    # A made-up row.
    _write(spark, f"{scratch}/{table}.parquet", schema, [{"event_id" if table == "task_runs" else "id": 1}])
    query = start(St.file_stream(spark, scratch, f"{table}.parquet", schema), f"{scratch}/out", f"{scratch}/checkpoint")
    query.awaitTermination()
    operators = [o for p in query.recentProgress for o in p["stateOperators"]]
    assert operators and all(any(m.startswith("rocksdb") for m in o["customMetrics"]) for o in operators)
    assert spark.conf.get(St.STATE_STORE_CONF, None) is None
