import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.plans import alerts, lake_reports, task_history
from tidewater.streaming import jobs as St
from tests.oracle import assert_same

CASES = [
    (St.streaming_failure_alerts, alerts.FAILURE_ALERTS_SQL, ("payload",)),
    (St.streaming_task_state, task_history.TASK_LATEST_STATE_SQL, ()),
    (St.streaming_backlog_windows, St.STREAMING_BACKLOG_WINDOWS_SQL, ()),
    (St.streaming_orders_merge, St.STREAMING_ORDERS_MERGE_SQL, ()),
    (St.streaming_lake_ingest, lake_reports.SNAPSHOT_HISTORY_SCAN_SQL, ()),
    (St.stalled_task_alerts, St.STALLED_TASK_ALERTS_SQL, ()),
]


@pytest.mark.parametrize("job,sql,js", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql, js):
    assert_same(job(spark, odd_dir), odd_dir, sql, json_columns=js)


def _split_feed(spark, source, folder, name, parts, order):
    """Write ``source`` as ``parts`` files named in arrival order."""
    os.makedirs(folder, exist_ok=True)
    ranked = source.withColumn("__part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        staging = f"{folder}_staging_{name}_{i}"
        ranked.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(staging)
        [f] = [p for p in os.listdir(staging) if p.endswith(".parquet")]
        shutil.move(f"{staging}/{f}", f"{folder}/{name}_{i:03d}.parquet")


def test_restart_and_redelivery_give_the_batch_result(spark, odd_dir, scratch):
    events = spark.read.parquet(f"{odd_dir}/task_runs.parquet")
    feed = f"{scratch}/feed"
    # Arrival in event_id order: half the events in three files, then every event again in three more,
    # so the second run sees re-delivered events and late arrivals.
    _split_feed(spark, events.filter(F.col("event_id") % 2 == 0), feed, "task_runs_a", 3, "event_id")
    work = f"{scratch}/work"
    St.streaming_task_state(spark, feed, work, max_files_per_trigger=1)
    St.streaming_failure_alerts(spark, feed, f"{scratch}/alerts", max_files_per_trigger=1)
    _split_feed(spark, events, feed, "task_runs_b", 3, "event_id")
    state = St.streaming_task_state(spark, feed, work, max_files_per_trigger=1)
    expected = task_history.latest_states(events)
    assert sorted(state.collect()) == sorted(expected.select(*state.columns).collect())
    sent = St.streaming_failure_alerts(spark, feed, f"{scratch}/alerts", max_files_per_trigger=2)
    assert sorted(sent.collect()) == sorted(alerts.failure_alerts(spark, odd_dir).select(*sent.columns).collect())


def test_compacted_log_reads_the_same(spark, odd_dir, scratch):
    events = spark.read.parquet(f"{odd_dir}/task_runs.parquet")
    feed, work = f"{scratch}/feed", f"{scratch}/work"
    _split_feed(spark, events.filter(F.col("event_id") % 3 == 0), feed, "task_runs_a", 2, "event_id")
    St.streaming_task_state(spark, feed, work, max_files_per_trigger=1)
    assert St.compact_upsert_log(spark, f"{work}/state", St.STATE_KEYS, St.STATE_VALUES) >= 0
    _split_feed(spark, events, feed, "task_runs_b", 2, "event_id")
    state = St.streaming_task_state(spark, feed, work, max_files_per_trigger=1)
    expected = task_history.latest_states(events)
    assert sorted(state.collect()) == sorted(expected.select(*state.columns).collect())


def _event_feed(spark, scratch, name, batches):
    """Write each list of ``(event_id, "HH:MM", state)`` rows as one feed file of one task
    interval; the files are taken one per micro-batch."""
    feed = f"{scratch}/{name}_feed"
    os.makedirs(feed, exist_ok=True)
    given = {
        "event_id": F.col("event_id"),
        "ts": F.col("ts").cast("timestamp_ntz"),
        "state": F.col("state"),
        "pipeline_id": F.lit("p1"),
        "task_id": F.lit("t1"),
        "interval_start": F.lit("2024-03-01 00:00:00").cast("timestamp_ntz"),
    }
    for number, rows in enumerate(batches, start=1):
        staging = f"{scratch}/{name}_staging_{number}"
        frame = spark.createDataFrame(
            [(i, f"2024-03-01 {hm}:00", state) for i, hm, state in rows], "event_id bigint, ts string, state string"
        )
        columns = (f.strip().split(" ", 1) for f in St.TASK_RUNS_SCHEMA.split(","))
        full = frame.select(*[given.get(c, F.lit(None)).cast(ty).alias(c) for c, ty in columns])
        full.coalesce(1).write.parquet(staging)
        [f] = [p for p in os.listdir(staging) if p.endswith(".parquet")]
        shutil.move(f"{staging}/{f}", f"{feed}/task_runs_{number}.parquet")
    return feed


def test_events_that_arrive_late_for_the_first_time_are_alerted_once(spark, scratch):
    # Made-up failed events; event 3 arrives long after later ones, and event 1 twice.
    first = [(1, "10:00", "failed"), (2, "12:00", "failed"), (1, "10:00", "failed")]
    second = [(2, "12:00", "failed"), (4, "12:30", "failed")]
    third = [(3, "01:00", "failed"), (5, "12:45", "failed"), (1, "10:00", "failed")]
    feed = _event_feed(spark, scratch, "late", [first, second, third])
    sent = St.streaming_failure_alerts(spark, feed, f"{scratch}/late_work", max_files_per_trigger=1)
    assert sorted(r.event_id for r in sent.collect()) == [1, 2, 3, 4, 5]


def test_task_state_counts_late_events_and_no_repeats(spark, scratch):
    # Made-up events of one task interval.
    first = [(1, "10:00", "queued"), (2, "12:00", "running")]
    second = [(2, "12:00", "running"), (4, "12:30", "failed")]
    third = [(3, "09:00", "queued"), (5, "12:45", "success")]
    feed = _event_feed(spark, scratch, "late_state", [first, second, third])
    [row] = St.streaming_task_state(spark, feed, f"{scratch}/late_state_work", max_files_per_trigger=1).collect()
    assert (row.latest_state, row.event_id, row.events) == ("success", 5, 5)


def test_objects_delivered_again_in_another_file_add_no_rows(spark, small_dir, scratch):
    feed = f"{scratch}/again_feed"
    os.makedirs(feed)
    for number in (1, 2):
        shutil.copy(f"{small_dir}/lake_objects.parquet", f"{feed}/lake_objects_{number}.parquet")
    taken = St.streaming_lake_ingest(spark, feed, f"{scratch}/again_work", max_files_per_trigger=1)
    assert taken.count() == lake_reports.snapshot_history_scan(spark, small_dir).count()


def test_stalls_are_alerted_by_other_events_and_withdrawn_by_late_ones(spark, scratch):
    # Made-up events: task b only moves the clock on.
    def run(step, *events):
        rows = [(i, f"2024-03-01 {hm}:00", task, state) for i, hm, task, state in events]
        frame = spark.createDataFrame(rows, "event_id bigint, ts string, task_id string, state string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
        columns = [c.strip().split(" ", 1) for c in St.TASK_RUNS_SCHEMA.split(",")]
        given = {**{c: F.col(c) for c in frame.columns}, "pipeline_id": F.lit("p"), "run_id": F.lit("r")}
        frame.select(*[given.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in columns]).coalesce(1).write.parquet(f"{scratch}/staging_{step}")
        os.makedirs(f"{scratch}/feed", exist_ok=True)
        [f] = [p for p in os.listdir(f"{scratch}/staging_{step}") if p.endswith(".parquet")]
        shutil.move(f"{scratch}/staging_{step}/{f}", f"{scratch}/feed/task_runs_{step}.parquet")
        found = St.stalled_task_alerts(spark, f"{scratch}/feed", f"{scratch}/work")
        return sorted((r.event_id, r.due_at.hour, r.resumed_at and r.resumed_at.hour) for r in found.collect())

    assert run(1, (1, "01:00", "a", "running"), (2, "07:00", "b", "success")) == []
    assert run(2, (3, "07:01", "b", "success")) == [(1, 7, None)]
    assert run(3, (4, "09:00", "a", "queued"), (1, "01:00", "a", "running")) == [(1, 7, 9)]
    # A late event fills the gap; another one stalls in its place, up to the queued one.
    assert run(4, (5, "02:00", "a", None), (6, "02:30", "a", "running"), (7, "23:00", "b", "failed")) == [(4, 15, None), (6, 8, 9)]
