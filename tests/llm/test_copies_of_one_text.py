"""Copies of one text that resemble that text, but not each other."""

import heapq

import numpy as np

from tidewater.llm import overlap_join


def test_a_few_searches_find_the_common_text(monkeypatch):
    random = np.random.default_rng(3)
    base = np.unique(random.integers(0, 1 << 63, 80, dtype=np.uint64))
    copies = [np.unique(np.append(random.choice(base, 74, replace=False), random.integers(0, 1 << 63, 6, dtype=np.uint64))) for _ in range(600)]
    other = np.unique(np.append(base[:40], random.integers(0, 1 << 63, 40, dtype=np.uint64)))
    searches = []
    merge = heapq.merge
    monkeypatch.setattr(overlap_join.heapq, "merge", lambda *runs: searches.append(1) or merge(*runs))
    assert not overlap_join._similar(copies[0], copies[1], 85)
    assert overlap_join.linked_groups([*copies[:400], base, *copies[400:], other], 85) == [0] * 601 + [601]
    assert len(searches) < 20


def test_members_of_a_large_cluster_follow_their_common_text(spark, monkeypatch):
    # Made-up words; each copy replaces two separate ones, so two copies share fewer shingles than the limit.
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(110)]
    rows = [(500, " ".join(words))]
    for i in range(300):
        copy = list(words)
        for at in random.choice(np.arange(5, 95, 10), 2, replace=False):
            copy[at] = f"x{i}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(overlap_join, "BLOCK_SHINGLES", 3000)
    met = []
    meetings = overlap_join._meetings
    monkeypatch.setattr(overlap_join, "_meetings", lambda followers: met.append(followers) or meetings(followers))
    found = overlap_join.similar_documents(docs, 4, 85).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 301
    assert met[0].where("leader is null").count() == 0
