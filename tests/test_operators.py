"""Distributed operators against brute force, with a hot group that spans many partitions."""

import random

from pyspark.sql import functions as F

from tidewater.operators.latest import latest_per_key
from tidewater.operators.positions import exact_percentiles, with_positions
from tidewater.plans.task_history import prior_max


def _interp(values, q):
    values = sorted(values)
    h = 1 + q * (len(values) - 1)
    lo = int(h)
    frac = h - lo
    hi = min(lo + 1, len(values)) if frac else lo
    return values[lo - 1] + frac * (values[hi - 1] - values[lo - 1])


def test_percentiles_of_a_hot_group(spark):
    rnd = random.Random(7)
    # Made-up values: group "hot" holds most rows; others are tiny, one has a single value.
    rows = [("hot", rnd.random() * 100) for _ in range(3000)]
    rows += [(f"g{i}", float(rnd.randint(0, 5))) for i in range(40) for _ in range(rnd.randint(1, 4))]
    rows += [("one", 42.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    got = {r.g: (r.n, r.p50, r.p95) for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        n, p50, p95 = got[g]
        assert n == len(vals)
        assert abs(p50 - _interp(vals, 0.5)) < 1e-9 and abs(p95 - _interp(vals, 0.95)) < 1e-9


def test_percentiles_where_most_values_are_equal(spark):
    rows = [("a", 0.0)] * 900 + [("a", float(i)) for i in range(1, 101)] + [("b", 5.0)] * 3
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    out = exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95, "top": 1.0})
    got = {r.g: tuple(r)[1:] for r in out.collect()}
    p95 = _interp([v for g, v in rows if g == "a"], 0.95)
    assert got["b"] == (3, 5.0, 5.0, 5.0)
    assert got["a"][:2] == (1000, 0.0) and abs(got["a"][2] - p95) < 1e-9 and got["a"][3] == 100.0


def test_positions_are_dense_across_partitions(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("k")).repartition(13)
    out = with_positions(df, ["k"], partitions=6)
    assert sorted((r.k, r.position) for r in out.collect()) == [(k, k + 1) for k in range(5000)]


def test_prior_max_over_many_blocks(spark):
    rnd = random.Random(3)
    # Sparse keys: the last ones are far from all others.
    rows = [(i if i < 500 else i << 40, rnd.randint(0, 10_000)) for i in range(0, 600, 2)]
    df = spark.createDataFrame(rows, "event_id bigint, ts bigint")
    got = {r.event_id: r.max_prior for r in prior_max(df, "event_id", "ts", ranges=7).collect()}
    best = None
    for event_id, ts in rows:
        assert got[event_id] == best
        best = ts if best is None else max(best, ts)


def test_latest_per_key_with_a_hot_key_and_nulls(spark):
    rows = [(1, i % 50, None if i % 7 == 0 else i, f"v{i}") for i in range(2000)] + [(2, None, None, "only")]
    df = spark.createDataFrame(rows, "k int, a int, b int, v string").repartition(8)
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["a", "b"], ["v"]).collect()}
    expected = max((r for r in rows if r[0] == 1), key=lambda r: (r[1], -1 if r[2] is None else r[2]))
    assert got == {1: expected[3], 2: "only"}


def test_percentiles_keep_a_null_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 2.0)], "g string, v double")
    got = {r.g: (r.n, r.p50) for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5}).collect()}
    assert got == {None: (2, 2.0), "a": (1, 2.0)}
