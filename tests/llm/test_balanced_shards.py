"""Groups of equal keys in shards, on rows made up for this test."""

import zlib
from collections import defaultdict

import numpy as np

from tidewater.llm import balanced_shards, jobs


def test_only_a_key_too_large_for_one_shard_is_cut(spark):
    # Key 5000 has a third of the bytes and key 20 half a shard; all others have four records each.
    rows = [(i, i // 4, 10 + i % 7) for i in range(40_000)]
    rows += [(100_000 + i, 5000, 13) for i in range(20_000)] + [(200_000 + i, 20, 13) for i in range(750)]
    records = spark.createDataFrame(rows, "doc_id long, k long, size long").repartition(5)
    placed = balanced_shards.assign_shards(records, "k", "doc_id", "size", 40).collect()
    shards, sizes, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    for r in placed:
        shards[r.k].add(r.shard)
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(placed) == len(rows)
    assert [k for k, s in shards.items() if len(s) > 1] == [5000]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    share = sum(r[2] for r in rows) / 40
    assert len(sizes) == 40 and all(abs(s - share) <= 0.02 * share for s in sizes.values())


def test_records_without_size_keep_their_groups(spark):
    rows = [(i, i % 3 if i % 2 else i, 0 if i % 2 else 10) for i in range(6000)]
    records = spark.createDataFrame(rows, "doc_id long, k long, size long")
    shards = defaultdict(set)
    for r in balanced_shards.assign_shards(records, "k", "doc_id", "size", 8).collect():
        shards[r.k].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_query_balances_bytes_of_few_and_of_very_long_texts(spark, scratch):
    # Made-up texts of very different lengths, some of them repeated; one is longer than a shard should be.
    random = np.random.default_rng(2)
    texts = ["é" * int(n) for n in random.lognormal(6, 1.3, 1500)]
    texts += [t for t in texts[:40] for _ in range(5)] + ["x" * 100_000, None, None, ""]
    random.shuffle(texts)
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, shard int").write.parquet(f"{scratch}/documents.parquet")
    found = jobs.shard_documents(spark, scratch).collect()
    shards, slots, sizes = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        shards[texts[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    assert all(len(s) == 1 for s in shards.values()) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    *usual, largest = sorted(sizes.values())
    assert largest == 100_016 and len(usual) == 39 and max(usual) <= 1.03 * min(usual)

    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/empty/documents.parquet")
    assert jobs.shard_documents(spark, f"{scratch}/empty").collect() == []
