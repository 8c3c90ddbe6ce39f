"""Deep forests still bring near vectors together, on vectors made up for this test."""

import numpy as np
import pytest

from tidewater.llm import vector_forest


def test_deep_trees_part_hardly_any_pair_that_comparing_all_would_link():
    random = np.random.default_rng(4)
    table = random.standard_normal((20_000, 32))
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    # The first 2,000 vectors get a partner each, at a cosine of 0.9 to 0.92.
    noise = random.standard_normal((2000, 32))
    noise -= (noise * table[:2000]).sum(axis=1, keepdims=True) * table[:2000]
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    cosine = random.uniform(0.9001, 0.92, (2000, 1))
    table[2000:4000] = cosine * table[:2000] + np.sqrt(1 - cosine**2) * noise
    query, other = np.nonzero(table[:2000] @ table.T >= 0.9)
    query, other = query[query != other], other[query != other]
    assert len(query) >= 2000

    forest = vector_forest.grow_forest(table, 20, 0.9)
    assert len(forest[0].directions) >= 8
    found = np.zeros(len(query), dtype=bool)
    for tree in forest:
        found |= vector_forest._together(tree, table[query], table[other])
    assert (~found).mean() <= 0.001


@pytest.mark.parametrize("size", [1_500, 5_000])
def test_links_of_a_table_with_several_leaves_equal_comparing_all_pairs(spark, size):
    random = np.random.default_rng(size)
    table = random.standard_normal((size, 16))
    # Pairs, a crowd and a few copies among vectors that are mostly far apart.
    table[: size // 4] = table[size // 4 : size // 4 * 2] + 0.35 * random.standard_normal((size // 4, 16))
    table[-200:] = table[-1] + 0.1 * random.standard_normal((200, 16))
    table[-300:-290] = table[-300]
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vector_forest.linked_vectors(rows).collect()}
    links = np.array([found[i] for i in range(size)])
    assert (links <= near.sum(axis=1)).all()
    assert links.sum() >= 0.999 * near.sum()


def test_an_empty_table_has_no_links(spark):
    assert vector_forest.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).collect() == []
