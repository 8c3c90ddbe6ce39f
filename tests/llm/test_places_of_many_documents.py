"""Texts meet the places of clustered documents in a shuffle when there are too many places to send around."""

import random

from tidewater.llm import overlap_join


def _docs(spark):
    # Made-up words: 40 pairs of near copies among 2,000 texts that resemble nothing.
    draw = random.Random(5)
    texts = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(60)) for _ in range(2000)]
    rows = list(enumerate(texts)) + [(5000 + i, texts[i] + " end") for i in range(40)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


def test_a_shuffle_finds_the_same_groups_and_moves_few_texts(spark, monkeypatch):
    docs = _docs(spark)
    moved = []
    likely = overlap_join._likely_among

    def watched(ids, count):
        among = likely(ids, count)
        moved.append((docs.where(among).count(), docs.where(among).join(ids, "doc_id").count(), ids.count()))
        return among

    monkeypatch.setattr(overlap_join, "BROADCAST_PLACES", 0)
    monkeypatch.setattr(overlap_join, "_likely_among", watched)
    found = {r.doc_id: r.component_id for r in overlap_join.similar_documents(docs).collect()}
    assert found == {**{i: i for i in range(2000)}, **{5000 + i: i for i in range(40)}}
    [(sent, joined, places)] = moved
    assert joined == places == 80 and sent < 600
