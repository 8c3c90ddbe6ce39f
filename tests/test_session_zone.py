"""Results that must not depend on the session's time zone, and lines that hold more than one object."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tidewater.functions import json_lines, timezones
from tidewater.plans.lake_reports import infer_field_types
from tidewater.plans.task_history import seconds_between


@pytest.fixture(params=["Africa/Cairo", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_labels_and_spans_cross_clock_changes(spark, zone):
    ntz = lambda text: F.lit(text).cast("timestamp_ntz")
    row = spark.range(1).select(
        timezones.interval_label(ntz("2024-04-26 00:00:00")).alias("label"),
        seconds_between(ntz("2024-03-10 02:30:00"), ntz("2024-03-10 03:30:00")).alias("s"),
    ).first()
    assert (row.label, row.s) == ("2024-04-26 00:00:00", 3600.0)


# Deliberately damaged lines, made up for this test.
@pytest.mark.parametrize(
    ("line", "single"),
    [
        ('{"id": 1}', True), (' {"id": {"a": [1]}}\t', True), ('{"id": 1} x', False), ('{"id": 1}]', False), ('{"id": 1}}', False),
        ('{"id": 1}{"id": 2}', False), ('{"id": 1},{"id": 2}', False), ('{"id": 1},"e":0}', False), ("", False), ("[1]", False),
    ],
)
def test_only_a_single_object_is_accepted(spark, line, single):
    row = spark.createDataFrame([(line,)], "line string").select(json_lines.is_object(json_lines.parse(F.col("line"))).alias("ok"))
    assert row.first().ok is single
