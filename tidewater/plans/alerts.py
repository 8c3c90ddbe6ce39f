"""Chat alerts and digests built from task outcomes, one record per distinct event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import alerts as A
from tidewater.functions import timezones as Z
from tidewater.functions.text import MESSAGE_LIMIT
from tidewater.operators.latest import distinct_events
from tidewater.plans.task_history import EPOCH, task_runs

FAILURE_ALERTS_SQL = """
WITH f AS (SELECT DISTINCT * FROM task_runs WHERE state = 'failed'),
m AS (SELECT *, CASE WHEN length(coalesce(error, '')) > 140 THEN substr(coalesce(error, ''), 1, 140) || '...'
                     ELSE coalesce(error, '') END AS message FROM f)
SELECT event_id, pipeline_id, message,
  json_object('text', ':alert: *Task Failure Alert!*', 'attachments', json_array(json_object(
    'color', '#B22222',
    'fields', json_array(
      json_object('title', 'DAG ID:', 'value', coalesce(pipeline_id, ''), 'short', true),
      json_object('title', 'Task ID:', 'value', '_<' || coalesce(log_url, '') || '|' || coalesce(task_id, '') || '>_', 'short', true),
      json_object('title', 'DAG Owner:', 'value', coalesce(owner, ''), 'short', true),
      json_object('title', 'Retry Count:', 'value', coalesce(CAST(try_number - 1 AS VARCHAR), ''), 'short', true),
      json_object('title', 'Message:', 'value', message, 'short', false)),
    'footer', 'Run ID: ' || coalesce(run_id, '')))) AS payload
FROM m
"""


def failure_alert_rows(events: DataFrame) -> DataFrame:
    """``(event_id, pipeline_id, message, payload)`` for events whose state is exactly ``failed``."""
    return events.filter(F.col("state") == "failed").select(
        "event_id",
        "pipeline_id",
        A.failure_message(F.col("error")).alias("message"),
        A.failure_payload(
            F.col("pipeline_id"),
            F.col("task_id"),
            F.col("log_url"),
            F.col("owner"),
            F.col("try_number"),
            F.col("error"),
            F.col("run_id"),
        ).alias("payload"),
    )


def failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One failure alert per distinct failed task event."""
    failed = task_runs(spark, tables_dir).filter(F.col("state") == "failed")
    # One character more than a message keeps still tells that the text was longer.
    short = F.substring("error", 1, MESSAGE_LIMIT + 1).alias("error")
    columns = ["event_id", "state", "pipeline_id", "task_id", "log_url", "owner", "try_number", "run_id"]
    return failure_alert_rows(distinct_events(failed.select(*columns, short)))


SUCCESS_ALERTS_SQL = """
SELECT event_id, pipeline_id,
  json_object('text', ':alert_green: *Task Success Notification!*', 'attachments', json_array(json_object(
    'color', '#2ECC40',
    'fields', json_array(
      json_object('title', 'DAG ID:', 'value', coalesce(pipeline_id, ''), 'short', true),
      json_object('title', 'DAG Owner:', 'value', coalesce(owner, ''), 'short', true),
      json_object('title', 'Message:', 'value', 'Flawless execution! Your DAG has successfully completed its tasks.', 'short', false)),
    'footer', 'Run ID: ' || coalesce(run_id, '')))) AS payload
FROM (SELECT DISTINCT * FROM task_runs WHERE state = 'success')
"""


def success_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One success notice per distinct successful task event."""
    ok = task_runs(spark, tables_dir).filter(F.col("state") == "success")
    ok = distinct_events(ok.select("event_id", "pipeline_id", "owner", "run_id"))
    return ok.select(
        "event_id",
        "pipeline_id",
        A.success_payload(F.col("pipeline_id"), F.col("owner"), F.col("run_id")).alias("payload"),
    )


OWNER_FAILURE_DIGEST_SQL = """
SELECT owner, CAST(ts + INTERVAL 7 HOUR AS DATE) AS local_day, count(DISTINCT event_id) AS failures,
       list_sort(list(DISTINCT pipeline_id)) AS pipelines
FROM task_runs WHERE state = 'failed' GROUP BY ALL
"""


def owner_failure_digest(spark: SparkSession, tables_dir: str, zone: str = Z.JAKARTA) -> DataFrame:
    """Per owner and local day: failures and the sorted distinct pipelines that failed."""
    failed = task_runs(spark, tables_dir).filter(F.col("state") == "failed")
    failed = distinct_events(failed.select("event_id", "ts", "owner", "pipeline_id"))
    return failed.groupBy("owner", Z.local_date(F.col("ts"), zone).alias("local_day")).agg(
        F.count(F.lit(1)).alias("failures"), F.sort_array(F.collect_set("pipeline_id")).alias("pipelines")
    )


FAILURE_INCIDENTS_SQL = """
WITH f AS (SELECT DISTINCT event_id, ts, pipeline_id, task_id FROM task_runs WHERE state = 'failed'),
b AS (SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 1 HOUR THEN 0 ELSE 1 END AS begins
      FROM f WINDOW w AS (PARTITION BY pipeline_id ORDER BY ts, event_id)),
i AS (SELECT *, sum(begins) OVER (PARTITION BY pipeline_id ORDER BY ts, event_id) AS incident FROM b)
SELECT pipeline_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS failures,
       list_sort(list(DISTINCT task_id)) AS tasks, arg_min(event_id, (ts, event_id)) AS alert_event_id
FROM i GROUP BY pipeline_id, incident
"""


def merge_failures(failures: DataFrame) -> DataFrame:
    """One row per incident: a pipeline's failures that each follow the one before by less than an hour.

    Failures of the same clock hour always belong together, so they are folded first. A pipeline that fails all the time
    then has one row an hour, and session windows as long as what they hold merge these into incidents.
    """
    micros = F.timestamp_diff("MICROSECOND", Z.ntz(EPOCH), F.col("ts"))
    hourly = failures.groupBy("pipeline_id", F.floor(micros / 3_600_000_000).alias("hour")).agg(
        F.min("ts").alias("first_at"),
        F.max("ts").alias("last_at"),
        F.count(F.lit(1)).alias("n"),
        F.collect_set("task_id").alias("some_tasks"),
        F.min(F.struct("ts", "event_id")).alias("first"),
    )
    # Windows that touch are joined, so they stay open a microsecond less than an hour.
    open_for = F.timestamp_diff("MICROSECOND", F.col("first_at"), F.col("last_at")) + (3_600_000_000 - 1)
    incident = F.session_window("first_at", F.concat(open_for.cast("string"), F.lit(" microseconds")))
    return (
        hourly.groupBy("pipeline_id", incident)
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("n").alias("failures"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("some_tasks")))).alias("tasks"),
            F.min("first")["event_id"].alias("alert_event_id"),
        )
        .drop("session_window")
    )


def failure_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A pipeline's failures in quick succession as one incident, with the event whose alert is to be sent."""
    failed = task_runs(spark, tables_dir).filter(F.col("state") == "failed")
    return merge_failures(distinct_events(failed.select("event_id", "ts", "pipeline_id", "task_id")))
