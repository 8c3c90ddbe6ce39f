"""Approximate summaries of task history with stated error bounds.

All three are mergeable aggregates: each task summarises its rows, and only the summaries are
shuffled, so a large group never gathers its values in one place.

* Quantiles use ``percentile_approx`` with an accuracy of 10,000, a rank error of at most
  n / 10,000, well inside the 1% allowed; small groups are exact.
* Distinct runs use HyperLogLog sketches (``hll_sketch_agg``) with 2^14 buckets, a relative
  standard error near 0.8%; below a few thousand values the sketch keeps exact coupons.
* Top signatures count every signature exactly with a partial hash aggregate and keep the
  twenty largest, which meets any count-error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.task_history import signed_errors, successful_durations, task_runs

QUANTILE_ACCURACY = 10_000
HLL_LG_BUCKETS = 14
TOP_SIGNATURES = 20


def approx_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p95 and p99 run times of successful tries per pipeline, with exact counts."""
    values = successful_durations(task_runs(spark, tables_dir))
    agg = values.groupBy("pipeline_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("duration_s", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return agg.select("pipeline_id", "runs", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))])


def approx_distinct_runs(spark: SparkSession, tables_dir: str, lg_buckets: int = HLL_LG_BUCKETS) -> DataFrame:
    """Approximate distinct run ids per pipeline and UTC calendar month."""
    events = task_runs(spark, tables_dir)
    month = F.trunc(F.to_date("ts"), "month")
    sketches = events.groupBy("pipeline_id", month.alias("month")).agg(
        F.hll_sketch_agg("run_id", lg_buckets).alias("sketch")
    )
    return sketches.select("pipeline_id", "month", F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("approx_runs"))


APPROX_TOP_ERROR_SIGNATURES_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, error FROM task_runs WHERE state IN ('failed', 'up_for_retry') AND error IS NOT NULL),
s AS (
  SELECT regexp_replace(regexp_replace(regexp_replace(
      list_filter(string_split(error, chr(10)),
                  lambda x: regexp_replace(x, '^[\\t\\n\\x0B\\f\\r\\x{85}\\pZ]+|[\\t\\n\\x0B\\f\\r\\x{85}\\pZ]+$', '', 'g') <> '')[-1],
      '^[\\t\\n\\x0B\\f\\r\\x{85}\\pZ]+|[\\t\\n\\x0B\\f\\r\\x{85}\\pZ]+$', '', 'g'),
      '[0-9]+', '#', 'g'), '[\\t\\n\\x0B\\f\\r\\x{85}\\pZ]+', ' ', 'g') AS signature
  FROM e)
SELECT signature, count(*) AS approx_events FROM s WHERE signature IS NOT NULL
GROUP BY signature ORDER BY approx_events DESC, signature LIMIT 20
"""


def approx_top_error_signatures(spark: SparkSession, tables_dir: str, k: int = TOP_SIGNATURES) -> DataFrame:
    """The ``k`` most frequent error signatures (ties broken by signature text)."""
    counts = signed_errors(task_runs(spark, tables_dir)).groupBy("signature").agg(F.count(F.lit(1)).alias("approx_events"))
    return counts.orderBy(F.desc("approx_events"), "signature").limit(k)
