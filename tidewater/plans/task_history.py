"""Reports over the scheduler's task-event history (``task_runs``).

``task_runs`` holds one row per state change of one task try. Rows sharing an ``event_id`` are
delivered copies of one event; ``ts`` is UTC; ``interval_start`` is the local wall-clock start of
the data interval a run was for. Local days and months are Asia/Jakarta unless stated otherwise.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import config
from tidewater.functions import timezones as Z
from tidewater.functions.text import error_signature
from tidewater.operators.latest import distinct_events, latest_struct
from tidewater.operators.positions import exact_percentiles, with_ranges

FINISHED = ("success", "failed")
OPEN_STATES = ("queued", "running")
EPOCH = datetime(1970, 1, 1)


def task_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return config.read_table(spark, tables_dir, "task_runs")


ASSIGN_LOCAL_DAY_SQL = """
SELECT event_id, CAST(ts + INTERVAL 7 HOUR AS DATE) AS local_day,
       CAST(CAST(ts + INTERVAL 7 HOUR AS DATE) AS TIMESTAMP) - INTERVAL 7 HOUR AS day_start_utc,
       CAST(CAST(ts + INTERVAL 7 HOUR AS DATE) AS TIMESTAMP) - INTERVAL 7 HOUR + INTERVAL 24 HOUR AS day_end_utc
FROM (SELECT DISTINCT event_id, ts FROM task_runs)
"""


def assign_local_day(spark: SparkSession, tables_dir: str, zone: str = Z.JAKARTA) -> DataFrame:
    """Each event's local calendar day and that day's ``[start, end)`` as UTC instants."""
    events = distinct_events(task_runs(spark, tables_dir).select("event_id", "ts"))
    day = Z.local_date(F.col("ts"), zone)
    start = Z.day_start_utc(day, zone)
    return events.select(
        "event_id",
        day.alias("local_day"),
        start.alias("day_start_utc"),
        (start + F.expr("INTERVAL 24 HOURS")).alias("day_end_utc"),
    )


TASK_LATEST_STATE_SQL = """
WITH e AS (SELECT DISTINCT * FROM task_runs WHERE state IS NOT NULL AND interval_start IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pipeline_id, task_id, interval_start
                               ORDER BY ts DESC, event_id DESC) AS rn FROM e),
counts AS (
  SELECT pipeline_id, task_id, interval_start, count(DISTINCT event_id) AS events FROM e GROUP BY ALL)
SELECT r.pipeline_id, r.task_id, r.interval_start, r.state AS latest_state, r.ts AS latest_ts,
       r.try_number, r.event_id, c.events
FROM ranked r JOIN counts c USING (pipeline_id, task_id, interval_start) WHERE rn = 1
"""


def latest_states(events: DataFrame) -> DataFrame:
    """Latest event per ``(pipeline_id, task_id, interval_start)`` by ``(ts, event_id)``."""
    stated = events.filter(F.col("state").isNotNull() & F.col("interval_start").isNotNull())
    agg = stated.groupBy("pipeline_id", "task_id", "interval_start").agg(
        latest_struct(["ts", "event_id"], ["state", "ts", "try_number", "event_id"]).alias("l"),
        F.count_distinct("event_id").alias("events"),
    )
    return agg.select(
        "pipeline_id",
        "task_id",
        "interval_start",
        F.col("l.state").alias("latest_state"),
        F.col("l.ts").alias("latest_ts"),
        F.col("l.try_number").alias("try_number"),
        F.col("l.event_id").alias("event_id"),
        "events",
    )


def task_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every task interval: its latest recorded event across all runs."""
    return latest_states(task_runs(spark, tables_dir))


INTERVAL_ROLLUP_STATUS_SQL = f"""
WITH l AS ({TASK_LATEST_STATE_SQL})
SELECT pipeline_id, interval_start,
  CASE WHEN bool_or(latest_state IN ('failed', 'upstream_failed')) THEN 'failed'
       WHEN bool_or(latest_state IN ('queued', 'running', 'up_for_retry')) THEN 'running'
       WHEN bool_and(latest_state IN ('success', 'skipped')) THEN 'success'
       ELSE 'unknown' END AS status,
  count(*) AS tasks, count(*) FILTER (WHERE latest_state = 'failed') AS failed_tasks
FROM l GROUP BY pipeline_id, interval_start
"""


def rollup_status(latest: DataFrame) -> DataFrame:
    """One status per pipeline interval from its tasks' latest states."""
    s = F.col("latest_state")
    return (
        latest.groupBy("pipeline_id", "interval_start")
        .agg(
            F.bool_or(s.isin("failed", "upstream_failed")).alias("any_failed"),
            F.bool_or(s.isin("queued", "running", "up_for_retry")).alias("any_open"),
            F.bool_and(s.isin("success", "skipped")).alias("all_done"),
            F.count(F.lit(1)).alias("tasks"),
            F.count(F.when(s == "failed", 1)).alias("failed_tasks"),
        )
        .select(
            "pipeline_id",
            "interval_start",
            F.when(F.col("any_failed"), "failed")
            .when(F.col("any_open"), "running")
            .when(F.col("all_done"), "success")
            .otherwise("unknown")
            .alias("status"),
            "tasks",
            "failed_tasks",
        )
    )


def interval_rollup_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll task states up to one status per pipeline interval."""
    return rollup_status(task_latest_state(spark, tables_dir))


DAILY_FAILURE_COUNTS_SQL = """
SELECT pipeline_id, CAST(ts + INTERVAL 7 HOUR AS DATE) AS local_day,
       count(DISTINCT event_id) AS failures, count(DISTINCT task_id) AS failed_tasks
FROM task_runs WHERE state = 'failed' GROUP BY ALL
"""


def daily_failure_counts(spark: SparkSession, tables_dir: str, zone: str = Z.JAKARTA) -> DataFrame:
    """Failures and distinct failed tasks per pipeline and local day."""
    failed = task_runs(spark, tables_dir).filter(F.col("state") == "failed")
    failed = distinct_events(failed.select("event_id", "ts", "pipeline_id", "task_id"))
    return failed.groupBy("pipeline_id", Z.local_date(F.col("ts"), zone).alias("local_day")).agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("task_id").alias("failed_tasks")
    )


MONTHLY_SUCCESS_RATE_SQL = f"""
WITH l AS ({TASK_LATEST_STATE_SQL})
SELECT pipeline_id, CAST(date_trunc('month', interval_start) AS DATE) AS month,
       count(*) AS finished, count(*) FILTER (WHERE latest_state = 'success') AS succeeded,
       count(*) FILTER (WHERE latest_state = 'success') / count(*) AS success_rate
FROM l WHERE latest_state IN ('success', 'failed') GROUP BY ALL
"""


def monthly_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of finished task intervals that succeeded, per pipeline and interval month."""
    latest = task_latest_state(spark, tables_dir).filter(F.col("latest_state").isin(*FINISHED))
    month = F.trunc(F.to_date("interval_start"), "month")
    return (
        latest.groupBy("pipeline_id", month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("finished"),
            F.count(F.when(F.col("latest_state") == "success", 1)).alias("succeeded"),
        )
        .withColumn("success_rate", F.col("succeeded") / F.col("finished"))
    )


RETRY_DISTRIBUTION_SQL = """
SELECT pipeline_id, tries, count(*) AS instances FROM (
  SELECT pipeline_id, task_id, run_id, max(try_number) AS tries FROM task_runs GROUP BY ALL)
GROUP BY ALL
"""


def retry_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of task runs per pipeline that needed each number of tries."""
    runs = task_runs(spark, tables_dir).groupBy("pipeline_id", "task_id", "run_id").agg(
        F.max("try_number").alias("tries")
    )
    return runs.groupBy("pipeline_id", "tries").agg(F.count(F.lit(1)).alias("instances"))


FLAKY_TASK_REPORT_SQL = """
WITH e AS (SELECT DISTINCT * FROM task_runs),
latest AS (
  SELECT pipeline_id, task_id, run_id, state, try_number,
         row_number() OVER (PARTITION BY pipeline_id, task_id, run_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM e WHERE state IS NOT NULL),
bad AS (
  SELECT pipeline_id, task_id, run_id, count(DISTINCT event_id) AS failures FROM e
  WHERE state IN ('failed', 'up_for_retry') GROUP BY ALL)
SELECT l.pipeline_id, l.task_id, l.run_id, b.failures, l.try_number AS final_try
FROM latest l JOIN bad b USING (pipeline_id, task_id, run_id)
WHERE l.rn = 1 AND l.state = 'success'
"""


def flaky_task_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task runs that failed or were retried and still ended in success."""
    events = task_runs(spark, tables_dir)
    bad = F.col("state").isin("failed", "up_for_retry")
    runs = events.groupBy("pipeline_id", "task_id", "run_id").agg(
        latest_struct(["ts", "event_id"], ["state", "try_number"], F.col("state").isNotNull()).alias("l"),
        F.count_distinct(F.when(bad, F.col("event_id"))).alias("failures"),
    )
    return runs.filter((F.col("l.state") == "success") & (F.col("failures") > 0)).select(
        "pipeline_id", "task_id", "run_id", "failures", F.col("l.try_number").alias("final_try")
    )


TASK_DURATION_PERCENTILES_SQL = """
SELECT pipeline_id, task_id, count(*) AS runs,
       quantile_cont(duration_s, 0.5) AS p50, quantile_cont(duration_s, 0.95) AS p95,
       max(duration_s) AS max_s
FROM (SELECT DISTINCT event_id, pipeline_id, task_id, duration_s FROM task_runs
      WHERE state = 'success' AND duration_s IS NOT NULL)
GROUP BY ALL
"""


def successful_durations(events: DataFrame) -> DataFrame:
    ok = events.filter((F.col("state") == "success") & F.col("duration_s").isNotNull())
    return distinct_events(ok.select("event_id", "pipeline_id", "task_id", "duration_s"))


def task_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact p50 and p95 run times of successful tries, per pipeline and task."""
    values = successful_durations(task_runs(spark, tables_dir))
    wanted = {"p50": 0.5, "p95": 0.95, "max_s": 1.0}
    return exact_percentiles(values, ["pipeline_id", "task_id"], "duration_s", wanted).withColumnRenamed("n", "runs")


ERROR_SIGNATURE_COUNTS_SQL = r"""
WITH e AS (
  SELECT DISTINCT event_id, ts, pipeline_id, error FROM task_runs
  WHERE state IN ('failed', 'up_for_retry') AND error IS NOT NULL),
s AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(
      list_filter(string_split(error, chr(10)),
                  lambda x: regexp_replace(x, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g') <> '')[-1],
      '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g'),
      '[0-9]+', '#', 'g'), '[\t\n\x0B\f\r\x{85}\pZ]+', ' ', 'g') AS signature
  FROM e)
SELECT signature, count(*) AS events, count(DISTINCT pipeline_id) AS pipelines,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM s WHERE signature IS NOT NULL GROUP BY signature
"""


def signed_errors(events: DataFrame) -> DataFrame:
    """Distinct failed or retried events with their error signature (events without one dropped)."""
    errs = events.filter(F.col("state").isin("failed", "up_for_retry") & F.col("error").isNotNull())
    signed = errs.select("event_id", "ts", "pipeline_id", error_signature(F.col("error")).alias("signature"))
    return distinct_events(signed).filter(F.col("signature").isNotNull())


def error_signature_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task errors grouped by normalised signature, with spread and first and last sighting."""
    return signed_errors(task_runs(spark, tables_dir)).groupBy("signature").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("pipeline_id").alias("pipelines"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


LATE_EVENT_REPORT_SQL = """
WITH e AS (SELECT DISTINCT event_id, ts FROM task_runs),
p AS (SELECT event_id, ts, max(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts FROM e)
SELECT event_id, ts, max_prior_ts, epoch_us(max_prior_ts - ts) / 1e6 AS lateness_s
FROM p WHERE epoch_us(max_prior_ts - ts) > 3600 * 1e6
"""

def prior_max(events: DataFrame, order: str, value: str, ranges: int | None = None) -> DataFrame:
    """Add ``max_prior``: the greatest ``value`` over rows with a smaller ``order`` key.

    ``order`` is a unique key. Rows are cut into key ranges of similar size, as many as there are shuffle
    partitions; each is scanned by its own window, and the running maximum of earlier ranges comes from a
    table of one row per range, however sparse the keys are.
    """
    placed = with_ranges(events, [order], ranges)
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.groupBy("__range")
        .agg(F.max(value).alias("__max"))
        .select("__range", F.max("__max").over(earlier).alias("__before"))
    )
    within = Window.partitionBy("__range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("__inside", F.max(value).over(within))
        .join(F.broadcast(before), "__range")
        .withColumn("max_prior", F.greatest("__inside", "__before"))
        .drop("__range", "__inside", "__before")
    )


def seconds_between(start, end):
    """Seconds from one zone-free timestamp to another, the same in every session zone."""
    return (end - start).cast("interval second").cast("decimal(20,6)").cast("double")


def late_event_report(spark: SparkSession, tables_dir: str, threshold_s: float = 3600.0) -> DataFrame:
    """Events that arrived more than ``threshold_s`` after a later-happening event had arrived."""
    events = distinct_events(task_runs(spark, tables_dir).select("event_id", "ts"))
    with_prior = prior_max(events, "event_id", "ts").withColumnRenamed("max_prior", "max_prior_ts")
    lateness = seconds_between(F.col("ts"), F.col("max_prior_ts"))
    return with_prior.select("event_id", "ts", "max_prior_ts", lateness.alias("lateness_s")).filter(
        F.col("lateness_s") > threshold_s
    )


DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, count(*) AS copies FROM task_runs GROUP BY event_id HAVING count(*) >= 2
"""


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered more than once, with the number of copies."""
    return (
        task_runs(spark, tables_dir)
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


FIRST_SUCCESS_DELAY_SQL = """
WITH r AS (SELECT * FROM task_runs WHERE run_id LIKE 'scheduled\\_\\_%' ESCAPE '\\'),
tasks AS (
  SELECT pipeline_id, run_id, task_id, min(ts) FILTER (WHERE state = 'success') AS first_ok
  FROM r GROUP BY ALL),
runs AS (
  SELECT pipeline_id, run_id, count(*) AS tasks, count(first_ok) AS ok_tasks, max(first_ok) AS completed_at
  FROM tasks GROUP BY ALL),
starts AS (
  SELECT pipeline_id, run_id, min(interval_start) AS interval_start FROM r GROUP BY ALL
  HAVING min(interval_start) IS NOT NULL)
SELECT u.pipeline_id, u.run_id, s.interval_start, u.completed_at,
       epoch_us(u.completed_at - (s.interval_start - to_hours(
         CASE p.timezone WHEN 'Asia/Jakarta' THEN 7 WHEN 'Asia/Singapore' THEN 8
                         WHEN 'Asia/Tokyo' THEN 9 ELSE 0 END))) / 1e6 AS delay_s
FROM runs u JOIN starts s USING (pipeline_id, run_id) JOIN pipelines p USING (pipeline_id)
WHERE u.tasks = u.ok_tasks
"""


def completed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete scheduled runs with their delay and ``last_task``, the task that succeeded last.

    Among tasks that succeeded at the same moment it is the least by code point.
    """
    events = task_runs(spark, tables_dir).filter(F.col("run_id").startswith("scheduled__"))
    per_task = events.groupBy("pipeline_id", "run_id", "task_id").agg(
        F.min(F.when(F.col("state") == "success", F.col("ts"))).alias("first_ok"),
        F.min("interval_start").alias("start"),
    )
    runs = (
        per_task.groupBy("pipeline_id", "run_id")
        .agg(
            F.count(F.lit(1)).alias("tasks"),
            F.count("first_ok").alias("ok_tasks"),
            F.max("first_ok").alias("completed_at"),
            F.min(F.struct((Z.ntz(EPOCH) - F.col("first_ok")).alias("back"), "task_id"))["task_id"].alias("last_task"),
            F.min("start").alias("interval_start"),
        )
        .filter((F.col("tasks") == F.col("ok_tasks")) & F.col("interval_start").isNotNull())
    )
    zones = config.read_table(spark, tables_dir, "pipelines").select("pipeline_id", "timezone")
    joined = runs.join(zones, "pipeline_id")
    start_utc = F.convert_timezone(F.col("timezone"), F.lit("UTC"), F.col("interval_start"))
    return joined.select(
        "pipeline_id",
        "run_id",
        "interval_start",
        "completed_at",
        seconds_between(start_utc, F.col("completed_at")).alias("delay_s"),
        "last_task",
    )


def first_success_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each complete scheduled run, when its last task first succeeded and how long after
    the interval began (interval starts are local to the pipeline's zone)."""
    return completed_runs(spark, tables_dir).drop("last_task")


PIPELINE_SLA_BREACHES_SQL = f"""
WITH d AS ({FIRST_SUCCESS_DELAY_SQL}),
f AS (SELECT pipeline_id, run_id, task_id, min(ts) AS completed_at FROM task_runs WHERE state = 'success' GROUP BY ALL)
SELECT pipeline_id, run_id, min(task_id) AS task_id, interval_start, completed_at, delay_s, max_delay_s
FROM d JOIN f USING (pipeline_id, run_id, completed_at) JOIN pipeline_limits USING (pipeline_id)
WHERE delay_s > max_delay_s GROUP BY ALL
"""


def pipeline_sla_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled runs that succeeded later than their pipeline's limit allows, with the task that finished last.

    A pipeline without a limit, or with a null one, has no breaches.
    """
    limits = config.read_table(spark, tables_dir, "pipeline_limits").select("pipeline_id", "max_delay_s")
    late = completed_runs(spark, tables_dir).join(limits, "pipeline_id").filter(F.col("delay_s") > F.col("max_delay_s"))
    return late.select(
        "pipeline_id",
        "run_id",
        F.col("last_task").alias("task_id"),
        "interval_start",
        "completed_at",
        "delay_s",
        F.col("max_delay_s").cast("long").alias("max_delay_s"),
    )


DURATION_OUTLIERS_SQL = """
WITH v AS (SELECT DISTINCT event_id, pipeline_id, task_id, duration_s FROM task_runs
           WHERE state = 'success' AND duration_s IS NOT NULL),
g AS (SELECT pipeline_id, task_id, avg(duration_s) AS mean, stddev_samp(duration_s) AS sd, count(*) AS n
      FROM v GROUP BY ALL)
SELECT v.event_id, v.pipeline_id, v.task_id, v.duration_s, (v.duration_s - g.mean) / g.sd AS zscore
FROM v JOIN g USING (pipeline_id, task_id)
WHERE g.n >= 30 AND g.sd > 0 AND v.duration_s > g.mean + 3 * g.sd
"""


def duration_outliers(spark: SparkSession, tables_dir: str, min_values: int = 30, sigmas: float = 3.0) -> DataFrame:
    """Successful tries slower than their task's mean by more than ``sigmas`` sample deviations."""
    values = successful_durations(task_runs(spark, tables_dir))
    stats = (
        values.groupBy("pipeline_id", "task_id")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("duration_s").alias("mean"), F.stddev_samp("duration_s").alias("sd"))
        .filter((F.col("n") >= min_values) & (F.col("sd") > 0))
    )
    joined = values.join(stats, ["pipeline_id", "task_id"])
    return joined.filter(F.col("duration_s") > F.col("mean") + sigmas * F.col("sd")).select(
        "event_id",
        "pipeline_id",
        "task_id",
        "duration_s",
        ((F.col("duration_s") - F.col("mean")) / F.col("sd")).alias("zscore"),
    )


QUEUE_WAIT_TIMES_SQL = """
WITH t AS (
  SELECT pipeline_id, task_id, run_id, try_number,
         min(ts) FILTER (WHERE state = 'queued') AS queued_at, min(ts) FILTER (WHERE state = 'running') AS started_at
  FROM task_runs GROUP BY ALL),
w AS (
  SELECT pipeline_id, CAST(queued_at + INTERVAL 7 HOUR AS DATE) AS local_day,
         epoch_us(started_at - queued_at) / 1e6 AS wait_s
  FROM t WHERE queued_at IS NOT NULL AND started_at IS NOT NULL AND started_at >= queued_at)
SELECT pipeline_id, local_day, count(*) AS tries, quantile_cont(wait_s, 0.5) AS p50_wait_s,
       quantile_cont(wait_s, 0.95) AS p95_wait_s, max(wait_s) AS max_wait_s
FROM w GROUP BY ALL
"""


def queue_wait_times(spark: SparkSession, tables_dir: str, zone: str = Z.JAKARTA) -> DataFrame:
    """How long task tries waited in the queue before they started, per pipeline and local day.

    A try is ``(pipeline_id, task_id, run_id, try_number)``; its wait runs from its first
    ``queued`` event to its first ``running`` event. Tries without both, or that started before
    they were queued, are left out. Percentiles are exact (linear interpolation).
    """
    events = task_runs(spark, tables_dir).filter(F.col("state").isin("queued", "running"))
    tries = events.groupBy("pipeline_id", "task_id", "run_id", "try_number").agg(
        F.min(F.when(F.col("state") == "queued", F.col("ts"))).alias("queued_at"),
        F.min(F.when(F.col("state") == "running", F.col("ts"))).alias("started_at"),
    )
    waits = tries.filter(F.col("started_at") >= F.col("queued_at")).select(
        "pipeline_id",
        Z.local_date(F.col("queued_at"), zone).alias("local_day"),
        seconds_between(F.col("queued_at"), F.col("started_at")).alias("wait_s"),
    )
    wanted = {"p50_wait_s": 0.5, "p95_wait_s": 0.95, "max_wait_s": 1.0}
    return exact_percentiles(waits, ["pipeline_id", "local_day"], "wait_s", wanted).withColumnRenamed("n", "tries")


STUCK_AS_OF = datetime(2025, 6, 30, 0, 0)
STUCK_AFTER_HOURS = 6

STUCK_TASK_REPORT_SQL = f"""
WITH l AS ({TASK_LATEST_STATE_SQL})
SELECT pipeline_id, task_id, interval_start, latest_state, latest_ts,
       epoch_us(TIMESTAMP '{STUCK_AS_OF}' - latest_ts) / 3.6e9 AS hours_stuck
FROM l
WHERE latest_state IN ('queued', 'running') AND latest_ts <= TIMESTAMP '{STUCK_AS_OF}' - INTERVAL {STUCK_AFTER_HOURS} HOUR
"""


def stuck_task_report(
    spark: SparkSession, tables_dir: str, as_of: datetime = STUCK_AS_OF, after_hours: float = STUCK_AFTER_HOURS
) -> DataFrame:
    """Task intervals still queued or running whose latest event is at least ``after_hours`` old
    at ``as_of`` (UTC): candidates for a zombie-task sweep or an operator page."""
    latest = task_latest_state(spark, tables_dir).filter(F.col("latest_state").isin(*OPEN_STATES))
    limit = as_of - timedelta(hours=after_hours)
    return latest.filter(F.col("latest_ts") <= Z.ntz(limit)).select(
        "pipeline_id",
        "task_id",
        "interval_start",
        "latest_state",
        "latest_ts",
        (seconds_between(F.col("latest_ts"), Z.ntz(as_of)) / 3600).alias("hours_stuck"),
    )


HOST_HOURLY_LOAD_SQL = """
SELECT hostname, date_trunc('hour', ts) AS hour,
       count(DISTINCT (pipeline_id, task_id, run_id, try_number)) AS tries, count(DISTINCT pipeline_id) AS pipelines
FROM task_runs WHERE state = 'running' AND hostname IS NOT NULL GROUP BY ALL
"""


def host_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct task tries reported running on each worker host per UTC hour, and how many
    pipelines they belong to: a per-host view of the load the backlog figures size."""
    running = task_runs(spark, tables_dir).filter((F.col("state") == "running") & F.col("hostname").isNotNull())
    tries = running.select(
        "hostname", Z.floor_minutes(F.col("ts"), 60).alias("hour"), "pipeline_id", "task_id", "run_id", "try_number"
    ).distinct()
    return tries.groupBy("hostname", "hour").agg(
        F.count(F.lit(1)).alias("tries"), F.count_distinct("pipeline_id").alias("pipelines")
    )


PIPELINE_RUN_SUMMARY_SQL = """
WITH r AS (
  SELECT pipeline_id, run_id, min(ts) AS started_at, max(ts) AS ended_at,
         count(DISTINCT task_id) AS tasks, count(DISTINCT event_id) AS events
  FROM task_runs GROUP BY ALL),
l AS (
  SELECT pipeline_id, run_id, task_id, state,
         row_number() OVER (PARTITION BY pipeline_id, run_id, task_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM task_runs WHERE state IS NOT NULL)),
s AS (
  SELECT pipeline_id, run_id,
    CASE WHEN bool_or(state IN ('failed', 'upstream_failed')) THEN 'failed'
         WHEN bool_or(state IN ('queued', 'running', 'up_for_retry')) THEN 'running'
         WHEN bool_and(state IN ('success', 'skipped')) THEN 'success' ELSE 'unknown' END AS status
  FROM l WHERE rn = 1 GROUP BY ALL)
SELECT r.pipeline_id, r.run_id, r.started_at, r.ended_at, epoch_us(r.ended_at - r.started_at) / 1e6 AS span_s,
       r.tasks, r.events, coalesce(s.status, 'unknown') AS status
FROM r LEFT JOIN s USING (pipeline_id, run_id)
"""


def pipeline_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pipeline run: first and last event, span, tasks, events, and a status rolled up
    from each task's latest state in the run (failed, running, success, else unknown)."""
    events = task_runs(spark, tables_dir)
    spans = events.groupBy("pipeline_id", "run_id").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count_distinct("task_id").alias("tasks"),
        F.count_distinct("event_id").alias("events"),
    )
    per_task = events.filter(F.col("state").isNotNull()).groupBy("pipeline_id", "run_id", "task_id").agg(
        latest_struct(["ts", "event_id"], ["state"]).alias("l")
    )
    statuses = rollup_status(
        per_task.select("pipeline_id", F.col("run_id").alias("interval_start"), F.col("l.state").alias("latest_state"))
    ).select("pipeline_id", F.col("interval_start").alias("run_id"), "status")
    return spans.join(statuses, ["pipeline_id", "run_id"], "left").select(
        "pipeline_id",
        "run_id",
        "started_at",
        "ended_at",
        seconds_between(F.col("started_at"), F.col("ended_at")).alias("span_s"),
        "tasks",
        "events",
        F.coalesce(F.col("status"), F.lit("unknown")).alias("status"),
    )
