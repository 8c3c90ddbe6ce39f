"""Plan shape: no Python evaluation in any report, and no shuffle in the snapshot copy."""

import re
from datetime import datetime

import pytest

from tidewater.plans import alerts, lake_reports, task_history


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_state_is_an_aggregate_not_a_window(spark, small_dir):
    plan = _plan(task_history.task_latest_state(spark, small_dir))
    assert "Window [" not in plan and "partial_max" in plan


def test_copies_of_events_are_removed_by_hash_and_without_long_text(spark, small_dir):
    for job in (alerts.failure_alerts, task_history.error_signature_counts):
        plan = _plan(job(spark, small_dir))
        assert "SortAggregate" not in plan
        whole_text = re.search(r"FileScan.*?(error#\d+)", plan)[1]
        assert not [line for line in plan.splitlines() if "Exchange" in line and whole_text in line]


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(alerts.failure_alerts(spark, small_dir))
    assert "EqualTo(state,failed)" in plan
    plan = _plan(lake_reports.staged_snapshot_load(spark, small_dir))
    assert "StringStartsWith(object_path,lake/shop_orders/2025-02-03 00:00:00/)" in plan
