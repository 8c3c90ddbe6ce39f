"""Vector codes against a plain search in whole numbers, on vectors made up for this test."""

import hashlib
import math

import numpy as np
import pytest

from tidewater.llm import jobs, vector_codes


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Every part compared with every entry in each round, by the definition."""
    sound = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    vectors = [[math.floor(4096 * x) for x in v] for _, v, _ in sound]
    width = len(vectors[0]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    first = [v for _, v in sorted((r[0], v) for r, v in zip(sound, vectors))][:entries]
    books = [[cut(v, p) for v in first] for p in range(parts)]
    far = lambda x, e: sum((a - b) ** 2 for a, b in zip(x, e))
    nearest = lambda v, p: min((far(cut(v, p), e), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        found = [[nearest(v, p)[1] for p in range(parts)] for v in vectors]
        for p in range(parts):
            for i in range(len(books[p])):
                own = [cut(v, p) for v, codes in zip(vectors, found) if codes[p] == i]
                if own:
                    books[p][i] = [sum(c) // len(own) for c in zip(*own)]
    last = [[nearest(v, p) for p in range(parts)] for v in vectors]
    coded = [(r[0], r[2], bytes(i for _, i in x), sum(d for d, _ in x)) for r, x in zip(sound, last)]
    return coded, books


def made_up(size, kind):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((size, 16)) / 4
    if kind == "ties":
        vectors = random.integers(-2, 3, (size, 16)) / 4096
    if kind == "large":
        vectors = vectors * 3000
    rows = [(i * 3 % size, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)]
    odd = [None, [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [0.0] * 16]
    return rows + rows[:5] + [(size + i, v, 1) for i, v in enumerate(odd)]


@pytest.mark.parametrize("size, kind", [(400, "usual"), (400, "ties"), (200, "large"), (5, "few")])
def test_codes_and_codebooks_equal_a_plain_search(spark, size, kind):
    rows = made_up(size, kind)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    coded, books = vector_codes.encode_vectors(table)
    expected, plain_books = plain_codes(rows)
    assert books.tolist() == plain_books
    key = lambda r: (r[0], r[1] or 0, r[2])
    assert sorted(((r.vec_id, r.label, bytes(r.codes), r.error) for r in coded.collect()), key=key) == sorted(expected, key=key)


def test_decoded_vectors_are_as_far_as_the_error_says(spark):
    table = spark.createDataFrame(made_up(100, "usual")[:100], "vec_id long, embedding array<double>, label int")
    coded, books = vector_codes.encode_vectors(table)
    for row in vector_codes.decode_vectors(coded, books).join(table, "vec_id").collect():
        whole = np.floor(np.array(row.embedding) * 4096)
        assert ((whole - np.array(row.vector) * 4096) ** 2).sum() == row.error


def test_query_reports_errors_by_label_and_takes_odd_tables(spark, scratch):
    rows = made_up(60, "usual")
    schema = "vec_id long, embedding array<float>, label int, codes string"
    spark.createDataFrame([(*r, "x") for r in rows], schema).write.parquet(f"{scratch}/embeddings.parquet")
    found = jobs.compress_vectors(spark, scratch).collect()
    single = [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    expected, books = plain_codes(single)
    by_label = {}
    for _, label, _, error in expected:
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    assert sorted(tuple(r) for r in found) == sorted((i, c.hex(), e, by_label[label], digest) for i, label, c, e in expected)

    spark.createDataFrame([], schema).write.parquet(f"{scratch}/empty/embeddings.parquet")
    assert jobs.compress_vectors(spark, f"{scratch}/empty").collect() == []
    # No codebook fits vectors of seven parts, or of another length than most.
    odd = spark.createDataFrame([(1, [1.0] * 7, 1)], "vec_id long, embedding array<double>, label int")
    assert vector_codes.encode_vectors(odd)[0].collect() == []
