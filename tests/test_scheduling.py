import pytest


def test_reachability_with_cycle(spark):
    from tidewater.operators.graph import reachable

    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("x", "y")], "src string, dst string")
    seeds = spark.createDataFrame([("a",)], "node string")
    got = {r.node: r.depth for r in reachable(seeds, edges).collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 3}
