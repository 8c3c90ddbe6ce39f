"""Failures merged into incidents, against SQL on the tables and a plain loop over rows made up for this test."""

import random
from datetime import datetime, timedelta

import pytest

from tidewater.plans import alerts
from tests.oracle import assert_same

HOUR = timedelta(hours=1)


@pytest.mark.parametrize("which", ["odd", "small"])
def test_matches_sql(spark, odd_dir, small_dir, which):
    tables = odd_dir if which == "odd" else small_dir
    assert assert_same(alerts.failure_incidents(spark, tables), tables, alerts.FAILURE_INCIDENTS_SQL) > 0


def _incidents(failures):
    found = []
    for pipeline in {f[2] for f in failures}:
        last = None
        for event_id, ts, _, task in sorted((f for f in failures if f[2] == pipeline), key=lambda f: (f[1], f[0])):
            if last is None or ts - last >= HOUR:
                found.append([pipeline, ts, ts, 0, set(), event_id])
            found[-1][2], last = ts, ts
            found[-1][3] += 1
            found[-1][4].add(task)
    return sorted((p, a, b, n, tuple(sorted(tasks)), e) for p, a, b, n, tasks, e in found)


def test_merging_equals_a_plain_loop(spark):
    chance = random.Random(7)
    gaps = [timedelta(0), timedelta(minutes=1), timedelta(minutes=59), HOUR - timedelta(microseconds=1), HOUR, HOUR + timedelta(microseconds=1), 5 * HOUR]
    failures = []
    for pipeline in ("a", "b"):
        at = datetime(1969, 12, 31, 20, 30) if pipeline == "b" else datetime(2025, 1, 1, 0, 30)
        for _ in range(200):
            at += chance.choice(gaps)
            failures.append((len(failures) * 7 % 1000, at, pipeline, f"task{chance.randrange(9)}"))
    chance.shuffle(failures)
    rows = spark.createDataFrame(failures, "event_id long, ts timestamp_ntz, pipeline_id string, task_id string").repartition(5)
    found = sorted((r.pipeline_id, r.started_at, r.ended_at, r.failures, tuple(r.tasks), r.alert_event_id) for r in alerts.merge_failures(rows).collect())
    assert found == _incidents(failures)
