import pytest

from tidewater.plans import task_history as T
from tests.oracle import assert_same

CASES = [
    (T.assign_local_day, T.ASSIGN_LOCAL_DAY_SQL),
    (T.task_latest_state, T.TASK_LATEST_STATE_SQL),
    (T.interval_rollup_status, T.INTERVAL_ROLLUP_STATUS_SQL),
    (T.daily_failure_counts, T.DAILY_FAILURE_COUNTS_SQL),
    (T.monthly_success_rate, T.MONTHLY_SUCCESS_RATE_SQL),
    (T.retry_distribution, T.RETRY_DISTRIBUTION_SQL),
    (T.flaky_task_report, T.FLAKY_TASK_REPORT_SQL),
    (T.task_duration_percentiles, T.TASK_DURATION_PERCENTILES_SQL),
    (T.error_signature_counts, T.ERROR_SIGNATURE_COUNTS_SQL),
    (T.late_event_report, T.LATE_EVENT_REPORT_SQL),
    (T.duplicate_event_report, T.DUPLICATE_EVENT_REPORT_SQL),
    (T.first_success_delay, T.FIRST_SUCCESS_DELAY_SQL),
    (T.pipeline_sla_breaches, T.PIPELINE_SLA_BREACHES_SQL),
    (T.duration_outliers, T.DURATION_OUTLIERS_SQL),
    (T.queue_wait_times, T.QUEUE_WAIT_TIMES_SQL),
    (T.stuck_task_report, T.STUCK_TASK_REPORT_SQL),
    (T.host_hourly_load, T.HOST_HOURLY_LOAD_SQL),
    (T.pipeline_run_summary, T.PIPELINE_RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_small_tables(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)
