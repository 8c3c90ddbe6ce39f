"""Mixtures against the Poisson distribution, on rows made up for these tests."""

from collections import Counter
from math import exp, factorial

import pytest

from tidewater.llm import source_mix


def test_rows_without_ids_are_drawn_one_by_one(spark):
    rows = [(None, f"text {i:05}", "unnamed") for i in range(3000)] + [(i, f"text {i:05}", "named") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(docs, {"unnamed": 1.0, "named": 3.0})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["unnamed"] == pytest.approx(1500, rel=0.1) and counts["named"] == pytest.approx(4500, rel=0.1)


def test_repeated_rows_are_drawn_one_by_one(spark):
    rows = [(1, "same", "a", i, "x") for i in range(3000)] + [(i, f"t{i:02}", "b", i, "x") for i in range(100, 3100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int, __at string").repartition(4)
    mixed = source_mix.mix_sources(docs, {"a": 1.0, "b": 1.0}, copy=None)
    assert mixed.columns == docs.columns
    copies = Counter(r.copy for r in mixed.where("source = 'a'").collect())
    rate = {r.source: r.rate for r in source_mix.source_rates(docs, {"a": 1.0, "b": 1.0}).collect()}["a"]
    # As many rows as the distribution says occur never, once, twice and three times.
    for k in range(4):
        expected = 3000 * exp(-rate) * rate**k / factorial(k)
        assert sum(copies[i] == k for i in range(3000)) == pytest.approx(expected, abs=4 * expected**0.5 + 1)


def test_the_draw_does_not_depend_on_the_splits(spark):
    docs = spark.createDataFrame([(i, f"t{i}", "a") for i in range(500)], "doc_id long, text string, source string")
    one, many = (source_mix.mix_sources(docs.repartition(n), growth=1.5) for n in (1, 7))
    assert sorted(one.collect()) == sorted(many.collect())
