"""Column expressions checked against plain-Python statements of the same rules."""

import re
import unicodedata
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.text import error_signature, shorten
from tidewater.functions.timezones import retention_cutoff, subtract_months

WHITE = {"\t", "\n", "\x0b", "\x0c", "\r", "\x85"} | {
    chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) in ("Zs", "Zl", "Zp")
}
WHITE_CLASS = "[" + "".join(re.escape(c) for c in sorted(WHITE)) + "]"


def strip_white(s: str) -> str:
    return re.sub(f"^{WHITE_CLASS}+|{WHITE_CLASS}+$", "", s)


def expected_signature(error: str):
    lines = [line for line in error.split("\n") if strip_white(line) != ""]
    if not lines:
        return None
    text = re.sub("[0-9]+", "#", strip_white(lines[-1]))
    return re.sub(f"{WHITE_CLASS}+", " ", text)


ALPHABET = st.sampled_from(list("ab9 0\t\r\n.:é😀  　​X"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=60)


@settings(max_examples=6, deadline=None)
@given(TEXTS)
def test_error_signature_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, e string")
    got = {r.i: r.s for r in df.select("i", error_signature(F.col("e")).alias("s")).collect()}
    assert got == {i: expected_signature(t) for i, t in enumerate(texts)}


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, min_size=135, max_size=146), min_size=1, max_size=30))
def test_shorten_counts_code_points(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, e string")
    got = {r.i: r.s for r in df.select("i", shorten(F.col("e")).alias("s")).collect()}
    assert got == {i: (t[:140] + "...") if len(t) > 140 else t for i, t in enumerate(texts)}


def test_subtract_months_clamps_like_a_calendar():
    start = datetime(2023, 1, 1, 10, 11, 12)
    for n in range(0, 900, 7):
        moment = start + timedelta(days=n)
        back = subtract_months(moment, 1)
        assert back.time() == moment.time()
        assert (back.year * 12 + back.month) == (moment.year * 12 + moment.month) - 1
        assert back.day == min(moment.day, [31, 29 if back.year % 4 == 0 else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][back.month - 1])


def test_cutoff_is_before_as_of_by_about_a_month():
    for n in range(0, 700, 13):
        as_of = datetime(2024, 1, 1) + timedelta(days=n, hours=n % 24)
        gap = as_of - retention_cutoff(as_of)
        assert timedelta(days=28) <= gap <= timedelta(days=31)


def test_labels_and_local_days(spark):
    from datetime import date

    from tidewater.functions import timezones as Z

    assert Z.folder_label(date(2025, 1, 25)) == "2025-01-25T00-00-00"
    assert Z.display_label(datetime(2025, 1, 25, 7, 8, 9)) == "2025-01-25 07:08:09"
    rows = [(datetime(2025, 1, 24, 16, 59, 59, 999999),), (datetime(2025, 1, 24, 17, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    out = df.select(
        Z.local_date(F.col("ts")).alias("day"),
        Z.interval_label(Z.to_local(F.col("ts"))).alias("label"),
        Z.day_start_utc(Z.local_date(F.col("ts"))).alias("start"),
        Z.floor_minutes(F.col("ts"), 10).alias("ten"),
    ).collect()
    assert [r.day for r in out] == [date(2025, 1, 24), date(2025, 1, 25)]
    assert [r.label for r in out] == ["2025-01-24 23:59:59", "2025-01-25 00:00:00"]
    assert [r.start for r in out] == [datetime(2025, 1, 23, 17), datetime(2025, 1, 24, 17)]
    assert [r.ten for r in out] == [datetime(2025, 1, 24, 16, 50), datetime(2025, 1, 24, 17, 0)]
