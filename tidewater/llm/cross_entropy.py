"""Score texts by how much better a target model predicts them than a background model.

Both models are word bigram models with the same smoothing over one vocabulary, that of all scored texts.
Their counts grow with the corpus, so they stay distributed: texts are dealt into blocks, each block sends its
distinct n-grams once to the range that owns them, and gets back how often they occur in all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import text_hashing

BLOCK_BYTES = 8 << 20
"""Text bytes in a block, and about the memory that one n-gram range needs."""
PRIOR_SHARE, PRIOR_COUNT = 0.1, 8.0
"""Share of the common vocabulary in a model's word shares, and imagined occurrences of these after each word."""
_START, _TOTAL = np.uint64(0x5DEECE66D1CE4E5B), np.uint64(0xB5026F5AA96619E9)
_STEP = np.uint64(0x9FB21C651E98DF25)
_NAMES = ["doc_id", "n_tokens", "target_loss", "background_loss", "difference"]
_COUNTS = "range long, block long, grams binary, n binary"


def _ngrams(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, then of all bigrams, the text starts and the total; and how many words each text has."""
    parts = [text_hashing.words_of(p.column("text")) for b in batches for p in text_hashing.slices(b, "text")]
    words = np.concatenate([p.hashes for p in parts] or [np.zeros(0, np.uint64)])
    lengths = np.concatenate([np.diff(p.first) for p in parts] or [np.zeros(0, np.int64)])
    starts = (np.cumsum(lengths) - lengths)[lengths > 0]
    before = np.concatenate(([_START], words[:-1])) if len(words) else words
    before[starts] = _START
    pairs = text_hashing.mix(before * _STEP + words)
    # 48 bits tell a million million n-grams apart but for a few in a thousand.
    return np.concatenate((words, pairs, np.full(len(starts), _START), [_TOTAL])) >> np.uint64(16), lengths


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 48-bit keys in ascending order, and the place of each key among them.

    As ``np.unique`` with ``return_inverse``, but sorts single integers, each a key with its index below it, which takes a
    third of the time. Where both don't fit 64 bits, the lowest bits of the keys are left out, and the few keys that then
    stand in a wrong order are sorted afterwards.
    """
    bits = len(keys).bit_length()
    packed = keys >> np.uint64(max(bits - 16, 0)) << np.uint64(bits) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & np.uint64((1 << bits) - 1)).astype(np.int64)
    ranked = keys[order]
    if (ranked[1:] < ranked[:-1]).any():
        order = order[np.argsort(ranked, kind="stable")]
        ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    at = np.empty(len(keys), np.int64)
    at[order] = np.cumsum(new) - 1
    return ranked[new], at


def _packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The 8-byte ``values``, cut before each index of ``first``. Bytes of the same rank lie together, so they compress well."""
    pieces = (values[i:j] for i, j in zip(first.tolist(), [*first[1:].tolist(), len(values)]))
    return pa.array([p.view(np.uint8).reshape(-1, 8).T.tobytes() for p in pieces], pa.binary())


def _unpacked(pieces: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(p.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for p in pieces]


def _count(batches: list[pa.RecordBatch], block: int | None, ranges: int) -> pa.RecordBatch:
    keys, lengths = _ngrams(batches)
    grams, n = np.unique(keys, return_counts=True)
    n[np.searchsorted(grams, _TOTAL >> np.uint64(16))] = lengths.sum()
    owner = ((grams >> np.uint64(16)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    columns = [pa.array(owner[first]), pa.array([block] * len(first), pa.int64()), _packed(grams, first), _packed(n, first)]
    return pa.RecordBatch.from_arrays(columns, ["range", "block", "grams", "n"])


def _total(table: pa.Table) -> pa.Table:
    """For each block's n-grams of one range, in their order, the occurrences in all texts and in the target."""
    blocks = table["block"].to_pylist()
    grams, n = _unpacked(table["grams"]), _unpacked(table["n"])
    lengths = np.array([len(g) for g in grams])
    known, at = _places(np.concatenate(grams).view(np.uint64))
    counts, scored = np.concatenate(n), np.repeat([b is not None for b in blocks], lengths)
    sums = [np.bincount(at, counts * mask, len(known)).astype(np.int64)[at[scored]] for mask in (scored, ~scored)]
    own = [i for i, b in enumerate(blocks) if b is not None]
    first = np.cumsum(lengths[own]) - lengths[own]
    kept = table.select(["block", "range"]).take(pa.array(own, pa.int64()))
    for name, values in zip(("everywhere", "target"), sums):
        kept = kept.append_column(name, _packed(values, first))
    return kept


def _losses(counts: np.ndarray, share: np.ndarray, total: int, word: np.ndarray, pair: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Bits that a model needs for each word after the one before it."""
    single = PRIOR_SHARE * share + (1 - PRIOR_SHARE) * (counts / total if total else share)
    return -np.log2((counts[pair] + PRIOR_COUNT * single[word]) / (counts[before] + PRIOR_COUNT))


def _score(docs: pa.Table, totals: pa.Table) -> pa.Table:
    keys, lengths = _ngrams(docs.to_batches())
    grams, at = _places(keys)
    totals = totals.sort_by("range")
    everywhere, target = (np.concatenate(_unpacked(totals[name])).astype(np.float64) for name in ("everywhere", "target"))
    n = int(lengths.sum())
    word, pair, last = at[:n], at[n : 2 * n], at[-1]
    before = np.concatenate((word[:1], word[:-1]))
    ends = np.cumsum(lengths)
    starts = ends - lengths
    if n:
        before[starts[lengths > 0]] = np.searchsorted(grams, _START >> np.uint64(16))
    share = everywhere / max(everywhere[last], 1)
    means = []
    for counts in (target, everywhere):
        sums = np.concatenate(([0.0], np.cumsum(_losses(counts, share, counts[last], word, pair, before))))
        means.append((sums[ends] - sums[starts]) / np.maximum(lengths, 1))
    columns = [pa.array(m, mask=lengths == 0) for m in (*means, means[0] - means[1])]
    return pa.table([docs["doc_id"], pa.array(lengths, pa.int64()), *columns], _NAMES)


def score_texts(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``difference``, in bits per word.

    The target model is counted over the texts of ``target``, the background model over those of ``docs``. A lower
    difference means closer to the target. Words are split at white space, with A-Z taken as a-z. Null and blank
    texts have no tokens and null losses; without any target text both models agree on word shares alone. Every
    row of ``docs`` is scored, also those with a null or repeated id.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    wanted = target.select(F.col(text).alias("text"))
    size = rows.select("text").union(wanted).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BLOCK_BYTES)
    placed = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def count_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_count(table.to_batches(), key[0].as_py(), blocks)])

    def count_target(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in text_hashing.slices(batch, "text"):
                held.append(part)
                size += part.nbytes
                if size > BLOCK_BYTES:
                    yield _count(held, None, blocks)
                    held, size = [], 0
        if held:
            yield _count(held, None, blocks)

    counts = placed.groupBy("block").applyInArrow(count_block, _COUNTS).union(wanted.mapInArrow(count_target, _COUNTS))
    totals = counts.groupBy("range").applyInArrow(_total, "block long, range long, everywhere binary, target binary")
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, target_loss double, background_loss double, difference double"
    return placed.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(_score, schema)
