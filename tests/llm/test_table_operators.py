"""Vector links, components, shards, mixtures and the pipeline, on small rows made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidewater.llm import balanced_shards, source_mix, vector_forest
from tidewater.operators.components import connected_components


def test_components_of_chains_cycles_and_single_nodes(spark):
    links = [(i, i + 1) for i in range(50)] + [(60, 61), (61, 62), (62, 60), (70, 70), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, 60: 60, 61: 60, 62: 60}


@pytest.mark.parametrize("block", [4000, 60])
def test_vector_links_match_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_forest, "LEAF_ROWS", 100)
    monkeypatch.setattr(vector_forest, "BLOCK_ROWS", block)
    random = np.random.default_rng(2)
    vectors = random.standard_normal((600, 16))
    vectors[:150] = vectors[0] + 0.05 * random.standard_normal((150, 16))
    vectors[200:260] = np.repeat(vectors[200:220], 3, axis=0) + 0.1 * random.standard_normal((60, 16))
    vectors[300] = vectors[301]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0])]
    found = {r.vec_id: r for r in vector_forest.linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = np.array([found[i].n_links for i in range(600)])
    assert (links <= near.sum(axis=1) - 1).all()
    assert links.sum() >= 0.95 * (near.sum() - 600)
    assert {found[i].component_id for i in range(150)} == {0}
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    # A third of the rows share one key.
    rows = [(i, 7 if i % 3 == 0 else i * 7919, 10 + i % 90) for i in range(3000)] + [(None, None, None), (5, 7, 100), (5, 7, 100)]
    records = spark.createDataFrame(rows, "doc_id long, k long, size long").withColumn("part", F.lit(1))
    placed = balanced_shards.assign_shards(records, "k", "doc_id", "size", 8).collect()
    assert len(placed) == len(rows)
    for shard in range(8):
        own = [r for r in placed if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] or 0 for r in own) - sum(r[2] or 0 for r in rows) / 8) <= 200
    assert balanced_shards.assign_shards(records.limit(0), "k", "doc_id", "size", 8).count() == 0


def test_mixture_reaches_its_weights_and_repeats_exactly(spark):
    rows = [(i, "x" * 99, "big" if i % 10 else "small", i) for i in range(4000)] + [(-1, None, None, 0), (None, "y", "big", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, rate long")
    mixed = source_mix.mix_sources(docs, {"small": 3.0, "big": 1.0}).cache()
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(3000, rel=0.1) and counts["big"] == pytest.approx(1000, rel=0.15)
    again = source_mix.mix_sources(docs.repartition(7), {"small": 3.0, "big": 1.0})
    assert mixed.exceptAll(again).count() == 0 and mixed.count() == again.count()
    assert source_mix.mix_sources(docs.limit(0)).count() == 0
