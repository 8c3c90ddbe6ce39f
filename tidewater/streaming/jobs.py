"""Continuous jobs on Structured Streaming.

Sources are folders of Parquet files read with a file stream; the checkpoint records which
files were taken, so a restarted query resumes without gaps or repeats. Keyed state tables are
kept as an upsert log: each micro-batch of an ``update``-mode aggregation writes its changed keys
to ``<sink>/updates/batch=<id>`` with overwrite, so a replayed batch rewrites the same folder and
never duplicates. The current table is each key's row from the newest batch that emitted it.
Re-delivered events are dropped by streaming deduplication on ``event_id``, whose state lives in
the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater import config
from tidewater.functions import json_lines as J
from tidewater.operators.latest import latest_per_key
from tidewater.plans.alerts import failure_alert_rows
from tidewater.plans.lake_reports import ORDERS, USERS, parsed_history
from tidewater.sources import files, warehouse
from tidewater.sources import staged as S

STATE_KEYS = ["pipeline_id", "task_id", "interval_start"]
STATE_VALUES = ["latest_state", "latest_ts", "try_number", "event_id", "events"]
ORDER_COLUMNS = ["id", "user_id", "amount", "status", "created_at", "updated_at"]


def file_stream(
    spark: SparkSession, folder: str, file_glob: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``file_glob``, oldest first.

    A match can also be a folder, as Spark writes tables: then all files in it are streamed.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


def _upsert_log(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/updates/batch={batch_id}")

    return write


def _base_cover(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    if not warehouse.committed_versions(spark, path, "base"):
        return None, -1
    base = warehouse.read_table(spark, path, "base")
    row = base.select("batch").limit(1).collect()
    return base, (row[0][0] if row else -1)


def read_upsert_log(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current content of an upsert-log table: each key's row from its newest batch.

    When the log has been compacted, the base version stands for every batch up to the one it
    covers, and only newer batch folders are read (the ``batch`` filter prunes the others).
    """
    base, covered = _base_cover(spark, path)
    log = spark.read.parquet(f"{path}/updates").filter(F.col("batch") > covered)
    if base is not None:
        log = log.select(*keys, *values, "batch").unionByName(base.select(*keys, *values, "batch"))
    return latest_per_key(log, keys, ["batch"], values)


def compact_upsert_log(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> int:
    """Write the current content as a new base version covering every batch written so far.

    Returns the last batch id covered. Batch folders are kept; readers skip the covered ones.
    """
    batches = [int(n.split("=", 1)[1]) for n in files.list_dirs(spark, f"{path}/updates") if n.startswith("batch=")]
    if not batches:
        return -1
    last = max(batches)
    current = read_upsert_log(spark, path, keys, values)
    warehouse.publish(current.withColumn("batch", F.lit(last)), path, "base")
    return last


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(spark: SparkSession, df_writer, checkpoint: str, once: bool) -> StreamingQuery:
    """Start a stream whose state lies in RocksDB, on disk, unless the session names another store.

    Spark's default store holds every key on the executors' heaps, and keeps them for a while after the stream has ended. A
    stream copies the settings when it starts, so the session gets its own back at once.
    """
    writer = df_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    if spark.conf.get(STATE_STORE_CONF, None):
        return writer.start()
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE_CONF)


def distinct_events(events: DataFrame) -> DataFrame:
    """Drop re-delivered events by ``event_id``.

    Every id ever seen stays in the state, since events may arrive, or arrive again, weeks late.
    """
    return events.dropDuplicates(["event_id"])


def failure_alert_stream(events: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append one alert per distinct failed event to a Parquet sink (exactly once through the
    sink's commit log and the checkpoint).
    """
    failed = distinct_events(events.filter(F.col("state") == "failed"))
    writer = failure_alert_rows(failed).writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(events.sparkSession, writer, checkpoint, once)


def task_state_stream(events: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the latest state of every task interval; a late event with an older ``(ts, event_id)``
    never replaces a newer one, because the state keeps the maximum.
    """
    stated = events.filter(F.col("state").isNotNull() & F.col("interval_start").isNotNull())
    state = (
        distinct_events(stated)
        .groupBy(*STATE_KEYS)
        .agg(F.max(F.struct("ts", "event_id", "state", "try_number")).alias("l"), F.count(F.lit(1)).alias("events"))
        .select(
            *STATE_KEYS,
            F.col("l.state").alias("latest_state"),
            F.col("l.ts").alias("latest_ts"),
            F.col("l.try_number").alias("try_number"),
            F.col("l.event_id").alias("event_id"),
            "events",
        )
    )
    return _start(events.sparkSession, state.writeStream.outputMode("update").foreachBatch(_upsert_log(sink)), checkpoint, once)


RUN_KEYS = ["pipeline_id", "task_id", "run_id"]
STALL_HOURS = 6


def stalled_task_stream(events: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the queued or running events of every task run that no other event follows in time.

    The state holds the short columns of each run's distinct events, so late and repeated ones find their place. A changed
    run is written as a whole: its newest row lacks the stalls that late events have disproved.
    """
    seen = F.array_sort(F.collect_set(F.struct("ts", "event_id", "state")))
    runs = events.groupBy(*RUN_KEYS).agg(seen.alias("seen"))
    followed = F.transform(
        "seen", lambda e, i: F.struct(e["event_id"].alias("event_id"), e["state"].alias("state"), e["ts"].alias("ts"), F.get("seen", i + 1)["ts"].alias("resumed_at"))
    )
    overdue = lambda e: F.coalesce(e["resumed_at"] > e["ts"] + F.make_dt_interval(hours=F.lit(STALL_HOURS)), F.lit(True))
    stalls = F.filter(followed, lambda e: e["state"].isin("queued", "running") & overdue(e))
    shaped = runs.select(*RUN_KEYS, F.element_at("seen", -1)["ts"].alias("last_ts"), stalls.alias("stalls"))
    return _start(events.sparkSession, shaped.writeStream.outputMode("update").foreachBatch(_upsert_log(sink)), checkpoint, once)


def read_stalled_tasks(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts that hold now: stalls that ended late, and open ones that are due by the newest event of any task."""
    runs = read_upsert_log(spark, sink, RUN_KEYS, ["last_ts", "stalls"])
    now = runs.agg(F.max("last_ts")).first()[0]
    due_at = F.col("stall.ts") + F.make_dt_interval(hours=F.lit(STALL_HOURS))
    stalls = runs.select(*RUN_KEYS, F.explode("stalls").alias("stall")).withColumn("due_at", due_at)
    due = stalls.where(F.col("stall.resumed_at").isNotNull() | (F.col("due_at") < F.lit(now).cast("timestamp_ntz")))
    return due.select("stall.event_id", *RUN_KEYS, "stall.state", "due_at", "stall.resumed_at")


def backlog_window_stream(events: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Open task events per queue in ten-minute event-time windows, counting late events too."""
    open_events = events.filter(F.col("state").isin("queued", "running")).dropDuplicates(["event_id"])
    counts = open_events.groupBy(F.window("ts", "10 minutes"), "queue").agg(F.count(F.lit(1)).alias("open_tasks"))
    shaped = counts.select(F.col("window.start").alias("window_start"), "queue", "open_tasks")
    return _start(events.sparkSession, shaped.writeStream.outputMode("update").foreachBatch(_upsert_log(sink)), checkpoint, once)


def orders_merge_stream(changes: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Current orders by id: the version with the greatest ``updated_at``, then ``created_at``,
    ``status``, ``amount``, ``user_id`` (nulls lowest), whatever the arrival order."""
    newest = changes.groupBy("id").agg(
        F.max(F.struct("updated_at", "created_at", "status", "amount", "user_id")).alias("v")
    )
    current = newest.select("id", *[F.col(f"v.{c}").alias(c) for c in ORDER_COLUMNS if c != "id"])
    return _start(changes.sparkSession, current.writeStream.outputMode("update").foreachBatch(_upsert_log(sink)), checkpoint, once)


def _ingest_batch(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.filter(F.col("line").isNotNull() & S.is_json_object_path(F.col("object_path")))
        parsed = S.with_parsed(lines).persist()
        try:
            orders = parsed_history(parsed.filter(S.is_shard_of(F.col("object_path"), ORDERS)))
            orders.write.mode("overwrite").parquet(f"{root}/raw_orders/batch={batch_id}")
            users = parsed.filter(F.col("is_object") & S.is_shard_of(F.col("object_path"), USERS)).select(
                "object_path",
                "line_no",
                *J.user_columns(F.col("value")),
                S.interval_start(F.col("object_path")).alias("interval_start"),
            )
            users.write.mode("overwrite").parquet(f"{root}/raw_users/batch={batch_id}")
            parsed.filter(~F.col("is_object")).select("object_path", "line_no", "line").write.mode("overwrite").parquet(
                f"{root}/quarantine/batch={batch_id}"
            )
        finally:
            parsed.unpersist()

    return write


def lake_ingest_stream(objects: DataFrame, sink_root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Ingest staged objects into raw orders and users tables and a quarantine of bad lines.

    Each line of an object is taken once, also when the object is delivered again in another file; each
    micro-batch rewrites only its own folders, so a replay after a restart leaves no duplicates.
    Manifests and other non-``.json`` objects are skipped.
    """
    once_each = objects.dropDuplicates(["object_path", "line_no"])
    return _start(objects.sparkSession, once_each.writeStream.foreachBatch(_ingest_batch(sink_root)), checkpoint, once)


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch")


# Declared schemas of the streamed tables.
TASK_RUNS_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, pipeline_id string, task_id string, run_id string, "
    "interval_start timestamp_ntz, state string, try_number int, queue string, hostname string, "
    "owner string, duration_s double, log_url string, error string"
)
SHOP_ORDERS_SCHEMA = (
    "id bigint, user_id bigint, amount decimal(10,2), status string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)
LAKE_OBJECTS_SCHEMA = "object_path string, written_at timestamp_ntz, line_no int, line string"


def _work(spark: SparkSession, work_dir: str | None, purpose: str) -> str:
    return work_dir or config.fresh_dir(spark, purpose)


def streaming_failure_alerts(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the failure-alert stream over ``task_runs`` until it has caught up; returns the sink."""
    work = _work(spark, work_dir, "alert-stream")
    events = file_stream(spark, tables_dir, "task_runs*.parquet", TASK_RUNS_SCHEMA, max_files_per_trigger)
    failure_alert_stream(events, f"{work}/alerts", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/alerts")


def streaming_task_state(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the task-state stream over ``task_runs`` until it has caught up; returns the state table."""
    work = _work(spark, work_dir, "state-stream")
    events = file_stream(spark, tables_dir, "task_runs*.parquet", TASK_RUNS_SCHEMA, max_files_per_trigger)
    task_state_stream(events, f"{work}/state", f"{work}/checkpoint").awaitTermination()
    return read_upsert_log(spark, f"{work}/state", STATE_KEYS, STATE_VALUES)


STALLED_TASK_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, pipeline_id, task_id, run_id, state, ts FROM task_runs),
n AS (SELECT *, lead(ts) OVER (PARTITION BY pipeline_id, task_id, run_id ORDER BY ts, event_id) AS resumed_at, max(ts) OVER () AS now FROM e)
SELECT event_id, pipeline_id, task_id, run_id, state, ts + INTERVAL 6 HOUR AS due_at, resumed_at
FROM n WHERE state IN ('queued', 'running') AND coalesce(resumed_at, now) > ts + INTERVAL 6 HOUR
"""


def stalled_task_alerts(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Alert when a queued or running task has shown no further event for six hours, and tell when it went on.

    Runs the stream over ``task_runs`` until it has caught up. An alert does not wait for the task's next event: events of
    other tasks show that its time is up.
    """
    work = _work(spark, work_dir, "stall-stream")
    events = file_stream(spark, tables_dir, "task_runs*.parquet", TASK_RUNS_SCHEMA, max_files_per_trigger)
    stalled_task_stream(events, f"{work}/stalls", f"{work}/checkpoint").awaitTermination()
    return read_stalled_tasks(spark, f"{work}/stalls")


def streaming_backlog_windows(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the backlog-window stream over ``task_runs`` until it has caught up; returns the counts."""
    work = _work(spark, work_dir, "backlog-stream")
    events = file_stream(spark, tables_dir, "task_runs*.parquet", TASK_RUNS_SCHEMA, max_files_per_trigger)
    backlog_window_stream(events, f"{work}/windows", f"{work}/checkpoint").awaitTermination()
    return read_upsert_log(spark, f"{work}/windows", ["window_start", "queue"], ["open_tasks"])


def streaming_orders_merge(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the orders merge stream over ``shop_orders`` change rows; returns the current orders."""
    work = _work(spark, work_dir, "orders-stream")
    changes = file_stream(spark, tables_dir, "shop_orders*.parquet", SHOP_ORDERS_SCHEMA, max_files_per_trigger)
    orders_merge_stream(changes, f"{work}/orders", f"{work}/checkpoint").awaitTermination()
    current = read_upsert_log(spark, f"{work}/orders", ["id"], [c for c in ORDER_COLUMNS if c != "id"])
    return current.select(*ORDER_COLUMNS)


RAW_ORDERS_SCHEMA = (
    "interval_start timestamp_ntz, object_path string, line_no int, id bigint, amount decimal(10,2), "
    "status string, user_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz"
)


def streaming_lake_ingest(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the lake ingest stream over ``lake_objects``; returns the raw orders table."""
    work = _work(spark, work_dir, "ingest-stream")
    objects = file_stream(spark, tables_dir, "lake_objects*.parquet", LAKE_OBJECTS_SCHEMA, max_files_per_trigger)
    lake_ingest_stream(objects, f"{work}/raw", f"{work}/checkpoint").awaitTermination()
    return _read_batches(spark, f"{work}/raw/raw_orders", RAW_ORDERS_SCHEMA)


STREAMING_BACKLOG_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, queue, count(*) AS open_tasks
FROM (SELECT DISTINCT event_id, ts, queue FROM task_runs WHERE state IN ('queued', 'running'))
GROUP BY ALL
"""

STREAMING_ORDERS_MERGE_SQL = """
SELECT id, user_id, amount, status, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
                               status DESC NULLS LAST, amount DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
  FROM shop_orders)
WHERE rn = 1
"""
