"""How pipelines that wait on each other delay one another."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import config
from tidewater.functions.timezones import ntz
from tidewater.operators.graph import chain_ends
from tidewater.plans.task_history import EPOCH, FIRST_SUCCESS_DELAY_SQL, first_success_delay, task_runs

DELAY_ROOT_CAUSE_SQL = f"""
WITH RECURSIVE f AS (
  SELECT pipeline_id, CAST(interval_start AS DATE) AS day, max(completed_at) AS finished_at
  FROM ({FIRST_SUCCESS_DELAY_SQL}) GROUP BY ALL),
e AS (SELECT DISTINCT pipeline_id, unnest(upstream) AS up FROM pipelines),
b AS (
  SELECT f.pipeline_id, f.day, u.pipeline_id AS blocker_id,
         row_number() OVER (PARTITION BY f.pipeline_id, f.day ORDER BY u.finished_at DESC, u.pipeline_id) AS rn
  FROM f JOIN e USING (pipeline_id) JOIN f u ON u.pipeline_id = e.up AND u.day = f.day AND u.finished_at < f.finished_at),
l AS (SELECT f.*, b.blocker_id FROM f LEFT JOIN b ON b.pipeline_id = f.pipeline_id AND b.day = f.day AND b.rn = 1),
walk(pipeline_id, day, here, depth) AS (
  SELECT pipeline_id, day, pipeline_id, 0 FROM l
  UNION ALL
  SELECT w.pipeline_id, w.day, l.blocker_id, w.depth + 1
  FROM walk w JOIN l ON l.pipeline_id = w.here AND l.day = w.day WHERE l.blocker_id IS NOT NULL)
SELECT l.pipeline_id, l.day AS interval_day, l.finished_at, l.blocker_id, r.pipeline_id AS root_id,
       r.finished_at AS root_finished_at, CAST(w.depth AS INTEGER) AS depth
FROM walk w JOIN l USING (pipeline_id, day) JOIN l r ON r.pipeline_id = w.here AND r.day = w.day
WHERE r.blocker_id IS NULL
"""


def trace_delays(finishes: DataFrame, upstream: DataFrame) -> DataFrame:
    """Where each pipeline's delay began.

    ``finishes`` has one ``finished_at`` per ``pipeline_id`` and ``interval_day``, ``upstream`` the pipelines (``up``)
    that a ``pipeline_id`` waits on. A pipeline's blocker is the upstream one that finished last on the same day, yet before
    it; of equals, the least id. The chain of blockers leads to the root.
    """
    config.shared_dir(finishes.sparkSession)
    finishes = finishes.select("pipeline_id", "interval_day", "finished_at").checkpoint()
    earlier = finishes.select(F.col("pipeline_id").alias("up"), "interval_day", F.col("finished_at").alias("up_at"))
    last = F.min(F.struct((ntz(EPOCH) - F.col("up_at")).alias("back"), "up"))["up"]
    blockers = (
        finishes.join(upstream.distinct(), "pipeline_id")
        .join(earlier, ["up", "interval_day"])
        .where("up_at < finished_at")
        .groupBy("pipeline_id", "interval_day")
        .agg(last.alias("blocker_id"))
    )
    node = lambda pipeline: F.struct(F.col(pipeline).alias("pipeline_id"), "interval_day")
    linked = finishes.join(blockers, ["pipeline_id", "interval_day"], "left")
    next_one = F.when(F.col("blocker_id").isNotNull(), node("blocker_id"))
    ends = chain_ends(linked.select(node("pipeline_id").alias("node"), next_one.alias("next")))
    roots = finishes.select(F.col("pipeline_id").alias("root_id"), "interval_day", F.col("finished_at").alias("root_finished_at"))
    found = ends.select("node.*", F.col("end.pipeline_id").alias("root_id"), F.col("steps").cast("int").alias("depth"))
    return (
        linked.join(found, ["pipeline_id", "interval_day"])
        .join(roots, ["root_id", "interval_day"])
        .select("pipeline_id", "interval_day", "finished_at", "blocker_id", "root_id", "root_finished_at", "depth")
    )


def delay_root_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pipeline and day, the upstream pipeline in which its delay began, over chains of any length."""
    complete = first_success_delay(spark, tables_dir)
    finishes = complete.groupBy("pipeline_id", F.to_date("interval_start").alias("interval_day")).agg(
        F.max("completed_at").alias("finished_at")
    )
    upstream = config.read_table(spark, tables_dir, "pipelines").select("pipeline_id", F.explode("upstream").alias("up"))
    return trace_delays(finishes, upstream)


STALE_PIPELINE_DAYS_SQL = """
WITH RECURSIVE f AS (
  SELECT pipeline_id, CAST(interval_start AS DATE) AS day, max(ts) AS refreshed_at
  FROM task_runs WHERE state = 'success' AND interval_start IS NOT NULL GROUP BY ALL),
e AS (
  SELECT f.pipeline_id, f.day, u.pipeline_id AS up, u.refreshed_at > f.refreshed_at AS later
  FROM f JOIN (SELECT DISTINCT pipeline_id, unnest(upstream) AS up FROM pipelines) p USING (pipeline_id)
  JOIN f u ON u.pipeline_id = p.up AND u.day = f.day),
s(pipeline_id, day) AS (
  SELECT pipeline_id, day FROM e WHERE later UNION SELECT e.pipeline_id, e.day FROM s JOIN e ON e.up = s.pipeline_id AND e.day = s.day),
w(pipeline_id, day, wave) AS (
  SELECT pipeline_id, day, 1 FROM s
  UNION
  SELECT e.pipeline_id, e.day, w.wave + 1 FROM w JOIN e ON e.up = w.pipeline_id AND e.day = w.day JOIN s ON s.pipeline_id = e.pipeline_id AND s.day = e.day
  WHERE w.wave <= (SELECT count(*) FROM pipelines))
SELECT pipeline_id, day AS interval_day, refreshed_at, CASE WHEN max(wave) <= (SELECT count(*) FROM pipelines) THEN max(wave) END AS wave
FROM w JOIN f USING (pipeline_id, day) GROUP BY ALL
"""


def rerun_waves(upstream: dict[str, list[str]], outdated: set[str]) -> dict[str, int | None]:
    """The wave in which each stale pipeline can run again; None if it waits on a cycle.

    ``outdated`` pipelines were built on results that have been replaced; those that wait on them are stale as well.
    """
    downstream: dict[str, list[str]] = {}
    for pipeline, ups in upstream.items():
        for up in ups:
            downstream.setdefault(up, []).append(pipeline)
    waves: dict[str, int | None] = dict.fromkeys(outdated)
    reached = list(outdated)
    for pipeline in reached:
        new = [d for d in downstream.get(pipeline, []) if d not in waves]
        waves.update(dict.fromkeys(new))
        reached += new
    waiting = {p: sum(up in waves for up in upstream[p]) for p in waves}
    ready, wave = [p for p, n in waiting.items() if not n], 1
    while ready:
        freed = []
        for pipeline in ready:
            waves[pipeline] = wave
            for d in downstream.get(pipeline, []):
                waiting[d] -= 1
                if not waiting[d]:
                    freed.append(d)
        ready, wave = freed, wave + 1
    return waves


def stale_days(refreshed: DataFrame, upstream: DataFrame) -> DataFrame:
    """Pipeline days built on upstream results that were replaced later, with the wave in which to rerun them.

    ``refreshed`` has one ``refreshed_at`` per ``pipeline_id`` and ``interval_day``, ``upstream`` the pipelines (``up``) that a
    ``pipeline_id`` waits on. A task follows the chains of one day at a time, which has at most one row per pipeline.
    """
    ups = refreshed.select(F.col("pipeline_id").alias("up"), "interval_day", F.col("refreshed_at").alias("up_at"))
    linked = refreshed.join(upstream.distinct(), "pipeline_id").join(ups, ["up", "interval_day"])
    daily = linked.groupBy("pipeline_id", "interval_day", "refreshed_at").agg(
        F.collect_list("up").alias("ups"), F.bool_or(F.col("up_at") > F.col("refreshed_at")).alias("outdated")
    )

    def order(day: pa.Table) -> pa.Table:
        ids = day["pipeline_id"].to_pylist()
        outdated = {p for p, late in zip(ids, day["outdated"].to_pylist()) if late}
        waves = rerun_waves(dict(zip(ids, day["ups"].to_pylist())), outdated)
        stale = day.append_column("wave", pa.array(map(waves.get, ids), pa.int32())).filter(pa.array([p in waves for p in ids]))
        return stale.select(["pipeline_id", "interval_day", "refreshed_at", "wave"])

    return daily.groupBy("interval_day").applyInArrow(order, "pipeline_id string, interval_day date, refreshed_at timestamp_ntz, wave int")


def stale_pipeline_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After backfills: the pipeline days whose upstream results have since been replaced, in the order of their reruns."""
    done = task_runs(spark, tables_dir).where("state = 'success' AND interval_start IS NOT NULL")
    refreshed = done.groupBy("pipeline_id", F.to_date("interval_start").alias("interval_day")).agg(F.max("ts").alias("refreshed_at"))
    upstream = config.read_table(spark, tables_dir, "pipelines").select("pipeline_id", F.explode("upstream").alias("up"))
    return stale_days(refreshed, upstream)
