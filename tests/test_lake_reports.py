import pytest

from tidewater.plans import lake_reports as L
from tests.oracle import assert_same

CASES = [
    (L.staged_snapshot_load, L.STAGED_SNAPSHOT_LOAD_SQL),
    (L.snapshot_history_scan, L.SNAPSHOT_HISTORY_SCAN_SQL),
    (L.snapshot_history_counts, L.SNAPSHOT_HISTORY_COUNTS_SQL),
    (L.stale_shard_report, L.STALE_SHARD_REPORT_SQL),
    (L.malformed_line_quarantine, L.MALFORMED_LINE_QUARANTINE_SQL),
    (L.coerce_amount, L.COERCE_AMOUNT_SQL),
    (L.inferred_snapshot_schema, L.INFERRED_SNAPSHOT_SCHEMA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_matches_sql(spark, odd_dir, small_dir, job, sql, which):
    tables = odd_dir if which == "odd" else small_dir
    assert_same(job(spark, tables), tables, sql)


def test_load_fails_on_malformed_line(spark, odd_dir):
    with pytest.raises(ValueError, match="malformed line"):
        L.staged_snapshot_load(spark, odd_dir, label="2025-01-26 00:00:00")


def test_load_fails_on_missing_folder(spark, odd_dir):
    with pytest.raises(FileNotFoundError):
        L.staged_snapshot_load(spark, odd_dir, label="2031-01-01 00:00:00")


def test_amount_rounding_and_verdicts(spark):
    from pyspark.sql import functions as F

    from tidewater.functions import json_lines as J

    lines = [
        '{"amount": 0.004}', '{"amount": 0.005}', '{"amount": 99999999.995}', '{"amount": 1e9}',
        '{"amount": "12.00"}', '{"amount": -3}', '{"amount": null}', '{"id": 1}', '{"amount": 99999999.99}',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string").select(J.parse(F.col("line")).alias("v"))
    got = [(str(r.a) if r.a is not None else None, r.verdict) for r in
           df.select(J.amount(F.col("v")).alias("a"), J.amount_verdict(F.col("v")).alias("verdict")).collect()]
    assert got == [
        ("0.00", "not_positive"), ("0.01", "ok"), (None, "overflow"), (None, "overflow"),
        (None, "not_number"), ("-3.00", "not_positive"), (None, "missing"), (None, "missing"),
        ("99999999.99", "ok"),
    ]


def test_integers_beyond_64_bits_are_doubles(spark):
    lines = ['{"small": 9223372036854775807, "large": 9223372036854775808, "mixed": 1}', '{"small": -9223372036854775808, "large": 1, "mixed": 1e2}']
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.field: r.inferred_type for r in L.infer_field_types(rows).collect()} == {"small": "bigint", "large": "double", "mixed": "double"}
