"""Document fingerprints from the terms of a middle frequency band.

Very common terms say little about a document and very rare ones change with every typo, so only
terms within a band of inverse document frequency count. The band's lexicon is also thinned to many random
subsets, and a fingerprint has one hash of a document's sorted distinct terms for each: two
documents are as alike as the share of these hashes that agree. Sparse subsets survive large edits of
long texts, dense ones tell short texts apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater import config
from tidewater.llm import text_hashing

HELD_TERMS = 4_000_000
"""Terms that a task gathers before it sends their counts on."""
LEVELS, CELLS = 8, 8
SUBSETS = LEVELS * CELLS
"""Each level deals the lexicon over twice as many random cells as the one before, from 8 on, and keeps 8 of them."""
RARE, COMMON = 1e-3, 0.2
"""Least and greatest share of the documents that hold a term of the band."""
_HEX = 4


def _distinct_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct term hashes of each text, end to end, and where each text's terms start."""
    words = text_hashing.words_of(column)
    found = [np.unique(words.hashes[a:b]) for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
    first = np.concatenate(([0], np.cumsum([len(f) for f in found], dtype=np.int64)))
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), first


def lexicon_band(docs: DataFrame, text: str = "text", rare: float = RARE, common: float = COMMON) -> np.ndarray:
    """Sorted hashes of the terms in the band, from the exact document frequencies of all terms.

    A band term is in at least ``rare`` of the documents, and in two of them, so there are at most as many as a document
    has distinct terms on average, divided by ``rare``, however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in text_hashing.slices(batch, text):
                held.append(_distinct_terms(part.column(0))[0])
                size += len(held[-1])
                if size > HELD_TERMS:
                    yield _counted(held)
                    held, size = [], 0
        if held:
            yield _counted(held)

    rows = docs.select(text)
    total = rows.count()
    frequencies = rows.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = frequencies.where(F.col("n").between(max(2, rare * total), max(2, common * total))).select("term").toArrow()
    return np.sort(found["term"].to_numpy().view(np.uint64))


def _counted(terms: list[np.ndarray]) -> pa.RecordBatch:
    term, n = np.unique(np.concatenate(terms), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n, pa.int64())], ["term", "n"])


def fingerprints(column: pa.Array, band: np.ndarray) -> np.ndarray:
    """One row of ``SUBSETS`` hashes per text; 0 where a text has no term of the subset.

    A text without any term of the band is fingerprinted by all its terms, and one without words by its bytes.
    """
    terms, first = _distinct_terms(column)
    inside = band[np.minimum(np.searchsorted(band, terms), len(band) - 1)] == terms if len(band) else np.zeros(len(terms), bool)
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    inside |= np.bincount(owner, inside, n)[owner] == 0
    terms, owner = terms[inside], owner[inside]
    sums = np.zeros(n * SUBSETS, dtype=np.uint64)
    for level in range(LEVELS):
        keyed = text_hashing.mix(terms + np.uint64((level + 1) * 0x632BE59BD9B4E019 & (1 << 64) - 1))
        cell = (keyed >> np.uint64(61 - level)).astype(np.int64)
        chosen = np.flatnonzero(cell < CELLS)
        # Sums of mixed hashes: equal for equal sets of terms, whatever their number.
        np.add.at(sums, owner[chosen] * SUBSETS + level * CELLS + cell[chosen], text_hashing.mix(keyed[chosen]))
    hashes = text_hashing.mix(sums) >> np.uint64(64 - 4 * _HEX) | np.uint64(1)
    out = np.where(sums == 0, np.uint64(0), hashes).reshape(n, SUBSETS)
    for i in np.flatnonzero(np.diff(first) == 0).tolist():
        out[i] = int.from_bytes(sha256((column[i].as_py() or "").encode()).digest()[:_HEX // 2], "big") | 1
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the subsets with a term in either text whose hashes agree, row by row."""
    used = (a != 0) | (b != 0)
    return ((a == b) & used).sum(axis=1) / np.maximum(used.sum(axis=1), 1)


def _as_text(prints: np.ndarray) -> pa.Array:
    return pa.array(["".join([f"{h:0{_HEX}x}" for h in row]) for row in prints.tolist()], pa.string())


def fingerprint_documents(docs: DataFrame, band: np.ndarray, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every whole text as hexadecimal text; a null text counts as empty.

    Other columns are kept; one named like ``name`` is replaced.
    """
    kept = docs.drop(name)
    at = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_hashing.slices(batch, text):
                made = _as_text(fingerprints(part.column(at), band))
                yield pa.RecordBatch.from_arrays([*part.columns, made], [*part.schema.names, name])

    return kept.mapInArrow(run, kept.withColumn(name, F.lit("")).schema)


def with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) range by range in ascending id order, each range followed by the next one's first row.

    ``follows`` marks these extra rows; the last range is followed by the very first row. Only the
    ids of the ranges' first rows are gathered, one for each range.
    """
    config.shared_dir(docs.sparkSession)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10_000)).first()[0] if ranges > 1 else []
    cuts = sorted(set(cuts or []))
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("doc_id"))) if cuts else F.lit(0)
    placed = docs.withColumn("part", part)
    # An empty range passes its place on: the range before it is followed by the next that has rows.
    heads = placed.groupBy("part").agg(F.min("doc_id").alias("head"))
    around = Window.orderBy("part")
    last = F.max("part").over(Window.partitionBy())
    heads = heads.select("head", F.coalesce(F.lag("part").over(around), last).alias("previous"))
    extra = placed.join(F.broadcast(heads), F.col("doc_id") == F.col("head"))
    both = placed.withColumn("follows", F.lit(False)).unionByName(
        extra.select("doc_id", "text", F.col("previous").alias("part"), F.lit(True).alias("follows"))
    )
    return both.repartitionById(len(cuts) + 1, F.col("part").cast("int")).sortWithinPartitions("follows", "doc_id")


def compare_with_edits(docs: DataFrame, band: np.ndarray, ranges: int) -> DataFrame:
    """Fingerprints of every text and of an edited text, with their likeness.

    The edit replaces the last half of a text by the start of the next document's. Rows with a null id come first, and
    those that share an id follow each other in any order; if no row has an id, the first follows the last. Texts are
    handled a few at a time, in id order.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def report(ids: list[int], texts: list[str], following: str) -> pa.RecordBatch:
        after = [*texts[1:], following]
        halves = [len(t) // 2 for t in texts]
        edited = [t[: len(t) - h] + a[:h] for t, a, h in zip(texts, after, halves)]
        own = fingerprints(pa.array([*texts, following], pa.large_string()), band)
        changed = fingerprints(pa.array(edited, pa.large_string()), band)
        columns = [
            pa.array(ids, pa.int64()),
            pa.array(map(len, texts), pa.int64()),
            pa.array([sha256(e.encode()).hexdigest() for e in edited]),
            _as_text(own[:-1]),
            _as_text(changed),
            pa.array(likeness(own[:-1], changed)),
            pa.array(likeness(own[:-1], own[1:])),
        ]
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        texts: list[str] = []
        size, first = 0, None
        for batch in batches:
            for doc_id, text, follows in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                first = text if first is None else first
                if texts and (follows or size > 1 << 20):
                    yield report(ids, texts, text)
                    ids, texts, size = [], [], 0
                if not follows:
                    ids.append(doc_id)
                    texts.append(text)
                    size += len(text)
        if texts:
            yield report(ids, texts, first)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs.select("doc_id", "text"), ranges).select("doc_id", "text", "follows").mapInArrow(run, schema)
