"""The manifest against a plain recursive one, on rows made up for this test."""

import hashlib
import zlib

import numpy as np
import pytest

from tidewater.llm import jobs, merkle_manifest as M

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, seen string"


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    values = [doc_id, source, lang, n_chars, text]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(digests):
    """The root, and the siblings of every leaf with the side they are on."""
    paths, groups = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        up, merged = [], []
        for i in range(0, len(digests), 2):
            pair = digests[i : i + 2]
            for side, group in enumerate(groups[i : i + 2]):
                for one in group:
                    paths[one].append((pair[: side], pair[side + 1 :]))
            up.append(h(*pair))
            merged.append([one for group in groups[i : i + 2] for one in group])
        digests, groups = up, merged
    return digests[0], paths


def fold(at, path):
    for left, right in path:
        at = h(*left, at, *right)
    return at


def plain_manifest(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0], leaf(r))) for lang in langs]
    built = [climb([leaf(r) for r in tree]) for tree in trees]
    root, above = climb([subroot for subroot, _ in built])
    found = []
    for tree, (subroot, paths), top in zip(trees, built, above):
        for row, path in zip(tree, paths):
            path = path + top
            seen = list(row)
            if zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[4] is not None:
                seen[4] += 1
            folded = fold(leaf(seen), path)
            proof = h(*[x for left, right in path for x in left + right])
            found.append((row[0], leaf(row), subroot, root, proof, folded, folded == root))
    return sorted(found)


def made_up(size):
    langs = ["en"] * 6 + ["de", None, "é", "", "x"]
    rows = [(i * 7, f"text {i}" * (i % 5), langs[i % 11] if i % 50 else f"lone {i}", "web", i, "x") for i in range(size)]
    return rows + [(7, None, None, None, None, None), (14, "ünï", "en", None, 3, None)] + rows[3:6]


@pytest.mark.parametrize("tier", [2, 12])
def test_every_row_is_proven_as_by_a_plain_tree(spark, scratch, monkeypatch, tier):
    monkeypatch.setattr(M, "TIER", tier)
    rows = made_up(150)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    found = sorted(tuple(r) for r in jobs.verify_documents(spark, scratch).collect())
    assert found == plain_manifest(rows)
    assert {r[-1] for r in found} == {True, False}


@pytest.mark.parametrize("size", [0, 1, 2])
def test_very_small_tables(spark, scratch, size):
    rows = [(i, "a", "en", "web", 1, None) for i in range(size)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert [tuple(r) for r in jobs.verify_documents(spark, scratch).orderBy("doc_id").collect()] == (plain_manifest(rows) if rows else [])


def test_some_leaves_are_proven_with_the_fewest_nodes(spark):
    random = np.random.default_rng(1)
    for size in (2, 3, 9, 64, 77):
        chosen = np.flatnonzero(random.random(size) < 0.3)
        levels = M.missing_nodes(chosen, size)
        for level, fetched in enumerate(levels):
            own = set((chosen >> level).tolist())
            width = -(-size // 2**level)
            assert set(fetched.tolist()) == {at ^ 1 for at in own if at ^ 1 < width} - own
    rows = spark.createDataFrame([(i, "a", h(str(i))) for i in range(77)], "k long, g string, d string")
    manifest = M.build_manifest(rows, "g", "k", "d")
    some = manifest.proofs(manifest.leaves.where("at % 9 = 4 or at = 76"))
    assert some.count() == 9
    assert {r[0] for r in some.select(M.folded(some.d, some.steps)).collect()} == {manifest.root}
