"""Packing against the tokenizer itself and a plain best fit, on rows made up for this test."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import jobs, sequence_packing as P
from tidewater.llm import token_records


def plain_best_fit(sizes, length):
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= size]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= size
        else:
            rooms.append(length - size)
    return len(rooms)


def assert_gapless(rows, length):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length or 0))
    for spans in sequences.values():
        end = 0
        for offset, size in sorted(spans):
            assert offset == end
            end += size
        assert end <= length
    return len(sequences)


@pytest.mark.parametrize("group_rows", [100_000, 300])
def test_few_sequences_without_gaps(spark, monkeypatch, group_rows):
    monkeypatch.setattr(P, "GROUP_ROWS", group_rows)
    random = np.random.default_rng(5)
    sizes = np.minimum(random.lognormal(4.5, 1.2, 3000).astype(int) + 1, 1000).tolist()
    rows = [(i, s, "x", 1) for i, s in enumerate(sizes)] + [(1, None, None, None), (2, 0, "x", 1), (3, 1000, "x", 1), (3, 1000, "x", 1)]
    pieces = spark.createDataFrame(rows, "k long, length int, row string, offset int").repartition(6)
    packed = P.pack_pieces(pieces, 1000).collect()
    assert sorted((r.k, r.length or 0) for r in packed) == sorted((r[0], r[1] or 0) for r in rows)
    assert assert_gapless(packed, 1000) <= 1.005 * plain_best_fit([r[1] or 0 for r in rows], 1000) + 1


def test_pieces_that_never_fit_together_end_the_rounds(spark, monkeypatch):
    monkeypatch.setattr(P, "GROUP_ROWS", 50)
    packed = P.pack_pieces(spark.range(400).select(F.lit(6).alias("length")), 10)
    assert packed.select("sequence_id").distinct().count() == 400
    assert P.pack_pieces(spark.range(0).select(F.lit(6).alias("length")), 10).count() == 0
    with pytest.raises(ValueError):
        P.best_fit(np.array([11]), 10)


def made_up_texts():
    words = ["alpha", "Beta,", "gamma.\n", "1234", "naïve", "漢字", " ", "<|endoftext|>"]
    texts = [" ".join(words[(i * j) % 8] for j in range(i * 9)) for i in range(60)]
    return texts + [None, "", "word " * 9000, texts[5]]


def test_query_places_the_ids_of_whole_texts(spark, scratch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    rows = jobs.pack_documents(spark, scratch).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        assert r.piece == 0 or r.length == 2048
        found.setdefault(r.doc_id, []).extend(own)
    assert [found[i] for i in range(len(texts))] == ids
    assert assert_gapless(rows, 2048) <= sum(map(len, ids)) // 2048 + 2

    pieces = P.cut_documents(docs, 300)
    whole = P.join_sequences(P.pack_pieces(pieces, 300)).select(F.octet_length("ids").alias("n")).collect()
    assert sum(r.n for r in whole) == 4 * sum(map(len, ids)) and max(r.n for r in whole) <= 1200


def test_records_hold_the_ids_of_whole_texts_and_keep_missing_ids(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_records, "RECORDS_PER_FILE", 7)
    texts = made_up_texts()
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, "same id", 2)]
    spark.createDataFrame(rows, "doc_id long, text string, bytes int").write.parquet(f"{scratch}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ids = [np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4") for r in rows]
    found = jobs.record_documents(spark, scratch).collect()
    key = lambda r: (r[0] is not None, r[0], r[1:])
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in found), key=key) == sorted(
        ((r[0], len(x), zlib.crc32(x.tobytes())) for r, x in zip(rows, ids)), key=key
    )
    end = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == end
        end += r.n_tokens
    assert [r.doc_id for r in sorted(found, key=lambda r: r.start)] == [None, 0, 1, 2, 3, 3, *range(4, len(texts))]
    assert len({r.path for r in found}) > 5
