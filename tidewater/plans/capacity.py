"""Capacity sizing from open work, and reports over the operational log (``run_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import config
from tidewater.functions import json_lines as J
from tidewater.functions import timezones as Z
from tidewater.operators.latest import distinct_events
from tidewater.operators.positions import running_total
from tidewater.plans.task_history import EPOCH, OPEN_STATES, task_runs

WORKER_SLOTS = 16
TRIGGER_CAPACITY = 1000
EXCLUDED_QUEUE = "kubernetes"


def _open_rows(events: DataFrame) -> DataFrame:
    q = F.col("queue")
    return events.filter(F.col("state").isin(*OPEN_STATES) & q.isNotNull() & (q != EXCLUDED_QUEUE))


def _ceil_div(c, n: int):
    return F.ceil(c / F.lit(n)).cast("bigint")


BACKLOG_WORKER_CAPACITY_SQL = """
SELECT count(*) AS open_tasks, CAST(ceil(count(*) / 16) AS BIGINT) AS workers FROM task_runs
WHERE state IN ('queued', 'running') AND queue IS NOT NULL AND queue <> 'kubernetes'
"""


def backlog_worker_capacity(spark: SparkSession, tables_dir: str, slots: int = WORKER_SLOTS) -> DataFrame:
    """Open task rows outside the excluded queue and the workers of ``slots`` slots they need."""
    counted = _open_rows(task_runs(spark, tables_dir)).agg(F.count(F.lit(1)).alias("open_tasks"))
    return counted.select("open_tasks", _ceil_div(F.col("open_tasks"), slots).alias("workers"))


BACKLOG_TRIGGER_CAPACITY_SQL = """
SELECT count(*) AS rows, CAST(ceil(count(*) / 1000) AS BIGINT) AS triggerers FROM task_runs
"""


def backlog_trigger_capacity(spark: SparkSession, tables_dir: str, capacity: int = TRIGGER_CAPACITY) -> DataFrame:
    """All task rows and the trigger instances of ``capacity`` rows each they need."""
    counted = task_runs(spark, tables_dir).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("rows", _ceil_div(F.col("rows"), capacity).alias("triggerers"))


BACKLOG_HOURLY_SQL = """
SELECT date_trunc('hour', ts) AS hour, count(*) AS open_tasks, CAST(ceil(count(*) / 16) AS BIGINT) AS workers
FROM (SELECT DISTINCT event_id, ts FROM task_runs
      WHERE state IN ('queued', 'running') AND queue IS NOT NULL AND queue <> 'kubernetes')
GROUP BY ALL
"""


def backlog_hourly(spark: SparkSession, tables_dir: str, slots: int = WORKER_SLOTS) -> DataFrame:
    """Open task events per UTC hour and the workers they would need."""
    events = distinct_events(_open_rows(task_runs(spark, tables_dir)).select("event_id", "ts"))
    counted = events.groupBy(Z.floor_minutes(F.col("ts"), 60).alias("hour")).agg(F.count(F.lit(1)).alias("open_tasks"))
    return counted.withColumn("workers", _ceil_div(F.col("open_tasks"), slots))


ENDED_TRIES = ("success", "failed", "up_for_retry")

PEAK_TASK_CONCURRENCY_SQL = """
WITH t AS (
  SELECT ts AS stop, ts - to_microseconds(CAST(round(duration_s * 1e6) AS BIGINT)) AS start
  FROM (SELECT DISTINCT event_id, ts, duration_s FROM task_runs
        WHERE state IN ('success', 'failed', 'up_for_retry') AND duration_s > 0 AND queue <> 'kubernetes')),
midnights AS (
  SELECT unnest(generate_series(date_trunc('day', start) + INTERVAL 1 DAY, stop - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS moment FROM t),
c AS (SELECT moment, sum(change) AS change FROM (
        SELECT start AS moment, 1 AS change FROM t UNION ALL SELECT stop, -1 FROM t UNION ALL SELECT moment, 0 FROM midnights)
      GROUP BY moment),
r AS (SELECT moment, CAST(moment AS DATE) AS day, sum(change) OVER (ORDER BY moment) AS running FROM c)
SELECT day, CAST(max(running) AS BIGINT) AS peak, arg_max(moment, (running, -epoch_us(moment))) AS peak_at,
       CAST(ceil(max(running) / 16) AS BIGINT) AS workers
FROM r GROUP BY day HAVING max(running) > 0
"""


def busiest_moments(tries: DataFrame, slots: int = WORKER_SLOTS) -> DataFrame:
    """``(day, peak, peak_at, workers)`` of tries that run from ``start`` up to, but not including, ``stop``.

    Every start counts one up and every stop one down; the running sum over all moments, cut into time ranges, is the
    number of tries running. A midnight that a try runs through is a moment too, so days without a start or stop count.
    """
    spans = tries.where("start < stop").groupBy("start", "stop").agg(F.count(F.lit(1)).alias("n"))
    one_day = F.expr("INTERVAL 1 DAY")
    first = F.to_date("start").cast("timestamp_ntz") + one_day
    # Few different pairs of days, however many tries there are.
    over_night = spans.select(first.alias("first"), F.to_date(F.col("stop") - F.expr("INTERVAL 1 MICROSECOND")).cast("timestamp_ntz").alias("last"))
    midnights = over_night.where("first <= last").distinct().select(F.explode(F.sequence("first", "last", one_day)).alias("at"), F.lit(0).alias("n"))
    moments = spans.select(F.col("start").alias("at"), "n").unionAll(spans.select("stop", -F.col("n"))).unionAll(midnights)
    running = running_total(moments.groupBy("at").agg(F.sum("n").alias("change")), "at", "change", "running")
    # The greatest count, and of equal ones the earliest.
    top = F.max(F.struct("running", (Z.ntz(EPOCH) - F.col("at")).alias("back"), "at"))
    busiest = running.groupBy(F.to_date("at").alias("day")).agg(top.alias("top")).where("top.running > 0")
    peak = F.col("top.running")
    return busiest.select("day", peak.alias("peak"), F.col("top.at").alias("peak_at"), _ceil_div(peak, slots).alias("workers"))


def peak_task_concurrency(spark: SparkSession, tables_dir: str, slots: int = WORKER_SLOTS) -> DataFrame:
    """The most task tries running at the same moment of each UTC day, and the workers they needed."""
    queue = F.col("queue")
    ended = task_runs(spark, tables_dir).filter(
        F.col("state").isin(*ENDED_TRIES) & (F.col("duration_s") > 0) & queue.isNotNull() & (queue != EXCLUDED_QUEUE)
    )
    tries = distinct_events(ended.select("event_id", "ts", "duration_s"))
    micros = F.round(F.col("duration_s") * 1_000_000).cast("long")
    return busiest_moments(tries.select(F.timestamp_add("MICROSECOND", -micros, F.col("ts")).alias("start"), F.col("ts").alias("stop")), slots)


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return config.read_table(spark, tables_dir, "run_log")


LOG_EVENT_COUNTS_SQL = """
SELECT pipeline_id, event, CAST(dttm + INTERVAL 7 HOUR AS DATE) AS local_day, count(*) AS rows
FROM run_log GROUP BY ALL
"""


def log_event_counts(spark: SparkSession, tables_dir: str, zone: str = Z.JAKARTA) -> DataFrame:
    """Log entries per pipeline, event code and local day."""
    return run_log(spark, tables_dir).groupBy(
        "pipeline_id", "event", Z.local_date(F.col("dttm"), zone).alias("local_day")
    ).agg(F.count(F.lit(1)).alias("rows"))


LOG_EXTRA_FIELDS_SQL = """
WITH v AS (SELECT id, CASE WHEN json_valid(extra) THEN extra END AS j FROM run_log),
p AS (SELECT id, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM v)
SELECT id, o IS NOT NULL AS parsed,
  CASE WHEN json_type(o, '$.host_name') = 'VARCHAR' THEN o ->> '$.host_name' END AS host_name,
  CASE WHEN json_type(o, '$.full_command') = 'VARCHAR' THEN o ->> '$.full_command' END AS full_command
FROM p
"""


def _string_field(value, name: str):
    return F.when(J.field_type(value, name) == "STRING", J.typed(value, name, "string"))


def log_extra_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worker host and command from each log entry's JSON ``extra`` text."""
    logs = run_log(spark, tables_dir).select("id", J.parse(F.col("extra")).alias("value"))
    parsed = J.is_object(F.col("value"))
    return logs.select(
        "id",
        parsed.alias("parsed"),
        F.when(parsed, _string_field(F.col("value"), "host_name")).alias("host_name"),
        F.when(parsed, _string_field(F.col("value"), "full_command")).alias("full_command"),
    )
