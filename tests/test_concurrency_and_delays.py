"""Overlapping task tries and chains of delays, on rows made up for these tests and on the tables."""

import random
from datetime import date, datetime, timedelta

import pytest

from tidewater.operators.graph import chain_ends
from tidewater.operators.positions import running_total
from tidewater.plans import capacity, dependencies
from tests.oracle import assert_same

CASES = [
    (capacity.peak_task_concurrency, capacity.PEAK_TASK_CONCURRENCY_SQL),
    (dependencies.delay_root_cause, dependencies.DELAY_ROOT_CAUSE_SQL),
    (dependencies.stale_pipeline_days, dependencies.STALE_PIPELINE_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_matches_sql(spark, odd_dir, small_dir, job, sql, which):
    tables = odd_dir if which == "odd" else small_dir
    assert assert_same(job(spark, tables), tables, sql) > 0


def _busiest(tries):
    """The busiest moments by looking at every start and midnight."""
    days = {}
    for start, stop in tries:
        midnight = datetime(start.year, start.month, start.day) + timedelta(days=1)
        moments = [start]
        while midnight < stop:
            moments.append(midnight)
            midnight += timedelta(days=1)
        for at in moments:
            running = sum(a <= at < b for a, b in tries)
            best = days.get(at.date(), (0, at))
            days[at.date()] = max(best, (running, at), key=lambda x: (x[0], -x[1].timestamp()))
    return {day: (n, at, -(-n // 16)) for day, (n, at) in days.items()}


@pytest.mark.parametrize("seed", range(3))
def test_busiest_moments_equal_looking_at_each(spark, seed):
    chance = random.Random(seed)
    start = datetime(2025, 1, 1)
    tries = []
    for _ in range(300):
        # Round times, so that many tries end just when others start; some run for days.
        begun = start + timedelta(hours=chance.randrange(240))
        tries.append((begun, begun + timedelta(hours=chance.choice([1, 2, 5, 24, 80]))))
    tries.append((start + timedelta(days=40), start + timedelta(days=45)))
    rows = spark.createDataFrame(tries, "start timestamp_ntz, stop timestamp_ntz")
    found = {r.day: (r.peak, r.peak_at, r.workers) for r in capacity.busiest_moments(rows).collect()}
    assert found == _busiest(tries)


def test_running_total_crosses_ranges(spark):
    rows = [(i * i, (-1) ** i * i) for i in range(500)]
    totals = running_total(spark.createDataFrame(rows, "k long, v long").repartition(5), "k", "v", ranges=7)
    expected, so_far = {}, 0
    for k, v in rows:
        so_far += v
        expected[k] = so_far
    assert {r.k: r.total for r in totals.collect()} == expected
    assert running_total(spark.createDataFrame([], "k long, v long"), "k", "v").count() == 0


@pytest.mark.parametrize("length", [1, 2, 37, 64])
def test_chains_of_any_length_are_followed_to_the_end(spark, length):
    links = [(i, i + 1 if i + 1 < length else None) for i in range(length)] + [(100, 0), (101, None)]
    found = {r.node: (r.end, r.steps) for r in chain_ends(spark.createDataFrame(links, "node long, next long")).collect()}
    assert found == {**{i: (length - 1, length - 1 - i) for i in range(length)}, 100: (length - 1, length), 101: (101, 0)}


def test_a_cycle_is_an_error(spark):
    with pytest.raises(ValueError, match="cycle"):
        chain_ends(spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "node long, next long"))


def test_delays_lead_back_to_the_pipeline_where_they_began(spark):
    day, other = date(2025, 1, 1), date(2025, 1, 2)
    at = lambda hour: datetime(2025, 1, 3, hour)
    # c waits on a and b, which finished at the same moment; d waits on c and on z, which finished after it.
    finishes = [("a", day, at(1)), ("b", day, at(1)), ("c", day, at(2)), ("d", day, at(3)), ("z", day, at(9)), ("d", other, at(4))]
    upstream = [("c", "b"), ("c", "a"), ("c", "a"), ("d", "c"), ("d", "z"), ("d", "gone"), ("a", "d")]
    found = dependencies.trace_delays(
        spark.createDataFrame(finishes, "pipeline_id string, interval_day date, finished_at timestamp_ntz"),
        spark.createDataFrame(upstream, "pipeline_id string, up string"),
    )
    assert {(r.pipeline_id, r.interval_day): (r.blocker_id, r.root_id, r.root_finished_at, r.depth) for r in found.collect()} == {
        ("a", day): (None, "a", at(1), 0),
        ("b", day): (None, "b", at(1), 0),
        ("c", day): ("a", "a", at(1), 1),
        ("d", day): ("c", "a", at(1), 2),
        ("z", day): (None, "z", at(9), 0),
        ("d", other): (None, "d", at(4), 0),
    }


def test_reruns_follow_chains_of_any_length_and_stop_at_cycles(spark):
    day = datetime(2025, 1, 1).date()
    at = lambda hour: datetime(2025, 1, 2, hour)
    chain = [(f"p{i:03}", day, at(5)) for i in range(300)]
    links = [(f"p{i + 1:03}", f"p{i:03}") for i in range(299)] * 2 + [("p200", "p000"), ("p299", "gone")]
    # "a" was refreshed after the first of the chain; "x" and "y" wait on each other, "z" on them.
    refreshed = chain + [("a", day, at(6)), ("x", day, at(1)), ("y", day, at(2)), ("z", day, at(9)), ("b", day, at(6)), ("a", datetime(2025, 1, 3).date(), at(7))]
    links += [("p000", "a"), ("b", "a"), ("x", "y"), ("y", "x"), ("z", "y")]
    found = dependencies.stale_days(
        spark.createDataFrame(refreshed, "pipeline_id string, interval_day date, refreshed_at timestamp_ntz"), spark.createDataFrame(links, "pipeline_id string, up string")
    )
    waves = {r.pipeline_id: r.wave for r in found.collect()}
    assert waves == {**{f"p{i:03}": i + 1 for i in range(300)}, "x": None, "y": None, "z": None}
