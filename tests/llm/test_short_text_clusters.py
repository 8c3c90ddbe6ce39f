"""Short sets at the similarity threshold, made up for this test, end up in one cluster."""

import numpy as np

from tidewater.llm import overlap_join


def test_short_sets_at_the_threshold_share_a_cluster():
    rng = np.random.default_rng(6)
    for size in (30, 32, 36, 40, 60, 80, 100):
        for _ in range(2000):
            both = -(-size * 80 // 100)
            half = both + (size - both) // 2
            members = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
            pair = [np.sort(members[:half]), np.sort(np.delete(members, slice(both, half)))]
            assert np.intersect1d(*(overlap_join.signatures(s, 80) for s in pair)).size
            bits = np.array([overlap_join.sketch(s) for s in pair])
            assert overlap_join.cluster_links(np.array([1, 2]), bits, np.array([len(s) for s in pair]))


def test_rows_that_stand_for_others_give_the_same_clusters():
    # Made-up sketches: near copies of three texts and short texts, all with one of two signatures.
    random = np.random.default_rng(6)
    base = random.integers(0, 1 << 63, 3, dtype=np.int64)
    doc, key = random.permutation(6000), random.integers(0, 2, 6000)
    flips = np.where(random.random((6000, 2)) < 0.3, 1 << random.integers(0, 40, (6000, 2)), 0)
    bits = base[random.integers(0, 3, 6000)] ^ flips[:, 0] ^ flips[:, 1]
    size = random.choice([5, 39, 60, 79, 80, 500], 6000, p=[0.01, 0.01, 0.03, 0.05, 0.1, 0.8])

    def clusters(rows, links):
        groups = overlap_join._Groups(6000)
        for k in (0, 1):
            own = rows[key[rows] == k]
            links = links + overlap_join.cluster_links(doc[own], bits[own].view(np.uint64), size[own])
        for a, b in links:
            groups.join(a, b)
        return [groups.find(i) for i in range(6000)]

    kept, stands_in = overlap_join.thinned(key, doc, bits, size)
    assert len(kept) < 3000
    assert clusters(kept, list(zip(doc.tolist(), stands_in.tolist()))) == clusters(np.arange(6000), [])
