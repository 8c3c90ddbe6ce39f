"""Text operators against plain versions of themselves, on small rows made up for these tests."""

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from math import log2

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tidewater.llm import (
    cross_entropy,
    lexicon_fingerprint,
    license_index,
    overlap_join,
    prefix_bpe,
    quality_trees,
    text_hashing,
    token_records,
)


def _texts() -> list[str | None]:
    random.seed(5)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", "  \n\t", "one", "One", "a b c", "a b c d", "é　ß x", "x\x00 y  z "]
    for _ in range(25):
        base = random.choices(words, k=random.choice([6, 12, 40, 200]))
        texts.append(" ".join(base))
        for _ in range(3):
            near = list(base)
            near[random.randrange(len(near))] = "changed"
            texts.append("\n".join(near).upper())
    return [*texts, texts[-1], " ".join(words * 50)]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns carry names that the operators use themselves.
    rows = [(i, t, i % 3, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n int, component string").repartition(3)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _plain_groups(texts: list[str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_match_comparing_all_pairs(docs, words, percent):
    found = overlap_join.similar_documents(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _plain_groups(_texts(), words, percent)


def test_long_texts_at_the_threshold_share_signatures():
    rng = np.random.default_rng(8)
    for size in (300, 420, 480, 560, 900, 5000):
        for percent in (80, 85, 95):
            for _ in range(40):
                both = -(-size * percent // 100)
                a = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
                # Half of what differs is only in the one set, half only in the other.
                one, other = np.sort(a[: both + (size - both) // 2]), np.sort(np.delete(a, slice(both, both + (size - both) // 2)))
                assert np.intersect1d(overlap_join.signatures(one, percent), overlap_join.signatures(other, percent)).size
                apart = np.bitwise_count(overlap_join.sketch(one) ^ overlap_join.sketch(other))
                assert apart <= overlap_join._NEAR


@pytest.mark.parametrize(("block", "exact"), [(300, False), (300, True), (2000, True)])
def test_large_clusters_are_searched_in_parts(docs, monkeypatch, block, exact):
    monkeypatch.setattr(overlap_join, "BLOCK_SHINGLES", block)
    found = overlap_join.similar_documents(docs, 4, 85, exact=exact).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _plain_groups(_texts(), 4, 85)


def test_leaders_settle_most_of_a_large_cluster(spark, monkeypatch):
    monkeypatch.setattr(overlap_join, "BLOCK_SHINGLES", 3000)
    random.seed(9)
    base = [f"w{i}" for i in range(120)]
    texts = []
    # Texts drift away from the first one, so that some are linked only over others.
    for i in range(300):
        near = list(base)
        for at in random.sample(range(0, 120, 6), k=i % 7 if i < 280 else 0):
            near[at] = f"x{i}"
        texts.append(" ".join(near if i < 280 else near[: 120 - 4 * (i - 279)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = overlap_join.similar_documents(docs, 5, 80, exact=True).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _plain_groups(texts, 5, 80)


def test_rows_without_id_and_empty_tables_join_nothing(spark, docs):
    rows = spark.createDataFrame([(None, "a b c d e"), (1, "a b c d e")], "doc_id long, text string")
    assert sorted(map(tuple, overlap_join.similar_documents(rows).collect()), key=str) == [(1, 1, 1), (None, 1, None)]
    assert overlap_join.similar_documents(rows.limit(0)).count() == 0


def test_encoding_matches_the_reference_tokenizer_and_decodes(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], prefix_bpe.RANKS_FILE)
    with open(path, "rb") as f:
        vocabulary = prefix_bpe.Vocabulary.parse(f.read())
    plain = tiktoken.Encoding("t", pat_str=prefix_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in prefix_bpe.encode_documents(docs).collect()}
    assert ids == {i: plain.encode_ordinary(t or "") for i, t in enumerate(_texts())}
    digests = {r.doc_id: r.decoded_sha256 for r in prefix_bpe.digest_round_trip(docs).collect()}
    assert digests == {i: sha256((t or "").encode()).hexdigest() for i, t in enumerate(_texts())}

    encoding = prefix_bpe.PrefixEncoding(vocabulary, b"the quick brown fox jumps over the lazy dog " * 20)
    anew = encoding.replace(100, 103, b"something else")
    encoding.append(b" and more")
    assert encoding.ids() == prefix_bpe.PrefixEncoding(vocabulary, encoding.data).ids()
    assert anew < 150


def test_token_records_round_trip_and_detect_damage(spark, docs, tmp_path):
    width = token_records.write_token_records(docs, f"{tmp_path}/records")
    index = token_records.write_index(spark, f"{tmp_path}/records", f"{tmp_path}/index", width)
    rows = index.orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(_texts())))
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    wanted = token_records.fetch_records(spark, index.where("doc_id in (0, 7)"), width).collect()
    for r in wanted:
        packed = np.array(r.ids, "<u4").tobytes()
        assert zlib.crc32(packed) == rows[r.doc_id].ids_crc32
    assert {r.doc_id: r.ids for r in wanted}[0] == [0]
    record = bytearray(token_records.frame(b"payload"))
    record[14] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_records.unframe(bytes(record))


def test_licences_are_found_where_their_phrases_stand(spark):
    texts = [None, "", "Released under the MIT License. Under the mit-license!", "Apache License, Version 2.0", "under the mit", "CC BY-NC 4.0 é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index = license_index.LicenseIndex(license_index.document_counts(docs))
    found = {r.doc_id: r for r in license_index.scan_licenses(docs, index).collect()}
    assert [found[i].base_labels for i in range(6)] == ["", "", "mit", "apache-2", "", "cc-by-nc"]
    assert (found[2].n_words, found[2].n_base, found[2].first_word, found[2].last_word) == (9, 2, 1, 5)
    assert found[0].first_word is None and found[0].score == 0


def test_fingerprints_follow_the_text(docs):
    band = lexicon_fingerprint.lexicon_band(docs)
    texts = [t or "" for t in _texts()]
    rows = sorted(lexicon_fingerprint.compare_with_edits(docs, band, 4).collect())
    for i, (row, text) in enumerate(zip(rows, texts)):
        half, following = len(text) // 2, texts[(i + 1) % len(texts)]
        edited = text[: len(text) - half] + following[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1
        assert all(row.fingerprint == r.fingerprint for r, t in zip(rows, texts) if t == text)
    named = lexicon_fingerprint.fingerprint_documents(docs, band)
    assert {r.doc_id: r.fingerprint for r in named.collect()} == {r.doc_id: r.fingerprint for r in rows}


def test_the_band_holds_the_terms_of_middle_frequency(docs):
    texts = [_lower(t) for t in _texts()]
    terms = [set(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in texts]
    shared = Counter(w for t in terms for w in t)
    wanted = [w for w, n in shared.items() if max(2, 0.05 * len(texts)) <= n <= 0.1 * len(texts)]
    hashes = np.sort(text_hashing.words_of(pa.array(wanted)).hashes)
    assert 0 < len(wanted) < len(shared)
    assert lexicon_fingerprint.lexicon_band(docs, rare=0.05, common=0.1).tolist() == hashes.tolist()


def test_fingerprints_keep_rows_without_ids(spark):
    rows = [(None, "a b c"), (None, "d e f"), (None, None)]
    for docs in (spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*rows, (4, "x"), (4, "y z")], "doc_id long, text string")):
        found = lexicon_fingerprint.compare_with_edits(docs, lexicon_fingerprint.lexicon_band(docs), 4)
        assert sorted(r.n_chars for r in found.collect()) == sorted(len(r.text or "") for r in docs.collect())
        empty = docs.limit(0)
        assert lexicon_fingerprint.compare_with_edits(empty, lexicon_fingerprint.lexicon_band(empty), 4).count() == 0


def _plain_losses(texts: list[str | None], target: list[str | None]) -> list[tuple[float, float] | None]:
    models = []
    for corpus in (target, texts):
        single, pairs, after = Counter(), Counter(), Counter()
        for text in corpus:
            words = ["<s>", *_lower(text).split()]
            single.update(words[1:])
            pairs.update(zip(words, words[1:]))
            after.update(words if len(words) > 1 else [])
        models.append((single, pairs, after))
    everywhere = models[1][0]

    def loss(words: list[str], model: tuple[Counter, Counter, Counter]) -> float:
        single, pairs, after = model
        bits = 0.0
        for a, b in zip(["<s>", *words], words):
            share = everywhere[b] / everywhere.total()
            p = 0.1 * share + 0.9 * (single[b] / single.total() if single else share)
            bits -= log2((pairs[a, b] + 8 * p) / (after[a] + 8))
        return bits / len(words)

    split = [_lower(t).split() for t in texts]
    return [(loss(w, models[0]), loss(w, models[1])) if w else None for w in split]


@pytest.mark.parametrize("share", [0, 2])
def test_losses_match_plain_bigram_models(spark, share):
    random.seed(3)
    draw = lambda i: random.choices("abcdefgh" if i % 2 else "efghijkl", k=random.choice([1, 5, 300]))
    texts = [None, "", " \n", *(" ".join(draw(i)).upper() for i in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    target = docs.where(f"doc_id % 2 = 0 and {share} > 0")
    plain = _plain_losses(texts, texts[::2] if share else [])
    found = cross_entropy.score_texts(docs, target).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for r in found:
        if plain[r.doc_id] is None:
            assert (r.n_tokens, r.target_loss, r.difference) == (0, None, None)
        else:
            assert (r.target_loss, r.background_loss) == pytest.approx(plain[r.doc_id])
            assert r.difference == pytest.approx(r.target_loss - r.background_loss)
    assert cross_entropy.score_texts(docs.limit(0), target).count() == 0


@pytest.mark.parametrize("n,shift", [(0, 0), (1, 0), (1000, 0), (200_000, 0), (200_000, 30)])
def test_places_of_ngrams(n, shift):
    # Made-up keys; in the last case many differ only in their lowest bits.
    keys = np.random.default_rng(5).integers(0, 1 << 48 - shift, n, dtype=np.uint64)
    known, at = cross_entropy._places(keys)
    assert (known == np.unique(keys)).all()
    assert (known[at] == keys).all()


def test_quality_trees_learn_from_the_text_alone(spark):
    random.seed(1)
    good = lambda: " ".join("".join(random.choices("abcdefgh", k=random.randint(2, 8))) for _ in range(60))
    rows = [(i, good() if i % 2 else "SPAM!! " * random.randint(5, 50)) for i in range(300)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 200)] + [(250, None)], "doc_id long, quality int")
    model = quality_trees.train_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in quality_trees.score_quality(docs, model).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 1) for i in range(200, 300))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 302
    untrained = quality_trees.train_quality_model(docs, labels.limit(0))
    assert {r.score for r in quality_trees.score_quality(docs, untrained).collect()} == {0.5}


def test_word_hashes_do_not_depend_on_the_neighbours():
    long = "q" * (text_hashing._WINDOW + 5)
    together = text_hashing.words_of(pa.array(["A b", None, f"b {long} a", "b"]))
    assert together.first.tolist() == [0, 2, 2, 5, 6]
    a, b, b2, q, a2, b3 = together.hashes.tolist()
    assert (a, b, b) == (a2, b2, b3) and len({a, b, q}) == 3
    assert text_hashing.words_of(pa.array([long])).hashes.tolist() == [q]


def test_a_large_group_of_near_sketches_makes_one_link_for_each_document():
    rng = np.random.default_rng(5)
    # Made-up sketches, each a few bits from a common one, and one far from all.
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 8, replace=False)) for _ in range(500)], dtype=np.uint64)
    bits = np.append(flips ^ np.uint64(0x1234567890ABCDEF), ~np.uint64(0x1234567890ABCDEF))
    doc = rng.permutation(501)
    links = overlap_join.cluster_links(doc, bits, np.full(501, 100))
    least = doc[:500].min()
    assert sorted(links) == sorted((int(d), int(least)) for d in doc[:500] if d != least)
