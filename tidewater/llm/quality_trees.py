"""Document quality by gradient-boosted trees over text statistics.

Statistics are binned into at most 64 levels, so a tree level is found from histograms. Fitted trees
are complete and stored level by level in flat arrays: scoring moves all documents of a batch down
one level with a few vectorised steps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import text_hashing

TRAINING_ROWS = 12_000
"""Labelled rows that a model is fitted on at most; the fit runs on the driver."""
BINS = 64

FEATURES = (
    "log_bytes", "log_words", "word_length", "longest_word", "distinct_words", "repeated_pairs", "upper", "lower",
    "digit", "punctuation", "symbol", "pipe", "non_ascii", "white_space", "words_per_line", "distinct_lines", "packed",
)

_CLASSES = np.zeros(256, dtype=np.uint8)
_CLASSES[65:91] = 1
_CLASSES[97:123] = 2
_CLASSES[48:58] = 3
_CLASSES[[ord(c) for c in ".,;:'\"?-()"]] = 4
_CLASSES[[ord(c) for c in "!#$%&*+/<=>@[]\\^_`{}~"]] = 5
_CLASSES[ord("|")] = 6
_CLASSES[128:] = 7
_CLASSES[[9, 10, 11, 12, 13, 32]] = 8
_PACKED_BLOCK = 1 << 16


def _packed_share(data: bytes) -> float:
    """Compressed over plain size, block by block, so that it means the same for any length."""
    packed = sum(len(zlib.compress(data[i : i + _PACKED_BLOCK], 1)) for i in range(0, len(data), _PACKED_BLOCK))
    return packed / len(data)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text, from the whole text; null and empty texts have zeros."""
    data, offsets = text_hashing.buffers(column)
    out = np.zeros((len(column), len(FEATURES)))
    classes = _CLASSES[data]
    starts, ends = text_hashing.word_spans(data, offsets, text_hashing.word_bytes(text_hashing.WHITE_SPACE))
    hashes = text_hashing.span_hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets).tolist()
    sizes = ends - starts
    pairs = hashes[:-1] * np.uint64(3) + hashes[1:]
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        n = b - a
        if not n:
            continue
        raw = data[a:b].tobytes()
        share = np.bincount(classes[a:b], minlength=9) / n
        lines = raw.split(b"\n")
        w0, w1 = first[i], first[i + 1]
        words = w1 - w0
        row = [np.log(n), np.log1p(words), 0.0, 0.0, 1.0, 0.0]
        if words:
            row[2:5] = sizes[w0:w1].mean(), np.log(sizes[w0:w1].max()), len(np.unique(hashes[w0:w1])) / words
        if words > 1:
            row[5] = 1 - len(np.unique(pairs[w0 : w1 - 1])) / (words - 1)
        out[i] = [*row, *share[1:9], words / len(lines), len(set(lines)) / len(lines), _packed_share(raw)]
    return out


@dataclass(frozen=True)
class QualityTrees:
    """Complete trees of equal depth: node ``k`` has the children ``2k + 1`` and ``2k + 2``."""

    depth: int
    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The chance, 0 to 1, that each row is of good quality."""
        rows = np.arange(len(statistics))
        total = np.full(len(statistics), self.base)
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(statistics), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (statistics[rows, feature[node]] > threshold[node])
            total += leaf[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(
    statistics: np.ndarray, good: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.15, ridge: float = 2.0
) -> QualityTrees:
    """Boost ``trees`` trees on binary labels by Newton steps over histograms.

    Without rows, or with labels of one kind, the model gives every text the smoothed share of good ones.
    """
    n, width = statistics.shape
    share = (good.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    out = QualityTrees(
        depth, base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves))
    )
    if not n or good.min() == good.max():
        return out
    cuts = [np.unique(np.quantile(statistics[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
    bins = np.stack([np.searchsorted(c, statistics[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    column = np.arange(width) * BINS
    margin = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = good - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            nodes = 2**level
            at = (node[:, None] * (width * BINS) + column + bins).ravel()
            sums = [
                np.bincount(at, np.repeat(x, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2)
                for x in (gradient, curvature)
            ]
            g, h = sums
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain[(h < 1) | (h_all - h < 1)] = 0
            for f, c in enumerate(cuts):
                gain[:, f, len(c) :] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            feature, cut = best // BINS, best % BINS
            splits = gain.reshape(nodes, -1).max(axis=1) > 1e-6
            for k in np.flatnonzero(splits):
                out.feature[t, nodes - 1 + k] = feature[k]
                out.threshold[t, nodes - 1 + k] = cuts[feature[k]][cut[k]]
            right = splits[node] & (bins[np.arange(n), feature[node]] > cut[node])
            node = 2 * node + right
        step = rate * np.bincount(node, gradient, leaves) / (np.bincount(node, curvature, leaves) + ridge)
        out.leaf[t] = step
        margin += step[node]
    return out


def _statistics_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for part in text_hashing.slices(batch, "text"):
            yield part, text_statistics(part.column(part.schema.get_field_index("text")))


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityTrees:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with nulls are left out. Only texts are
    looked at, so no other column of ``docs`` can influence a score.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("good"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, statistics in _statistics_rows(batches):
            packed = pa.array([row.tobytes() for row in statistics], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), packed], ["good", "packed"])

    # At most ``rows`` ids are broadcast and as many rows of statistics come back.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text")
    found = labelled.mapInArrow(run, "good int, packed binary").toPandas().sort_values(["packed", "good"])
    statistics = np.frombuffer(b"".join(found["packed"]), dtype=np.float64).reshape(-1, len(FEATURES))
    return fit_trees(statistics, found["good"].to_numpy(dtype=np.float64))


def score_quality(docs: DataFrame, model: QualityTrees, score: str = "score") -> DataFrame:
    """Add column ``score``, from 0 to 1: the chance that the whole text is of good quality.

    Null and empty texts are scored as texts without words. Other columns are kept; one named like
    ``score`` is replaced.
    """
    kept = docs.drop(score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, statistics in _statistics_rows(batches):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(statistics))], [*part.schema.names, score])

    return kept.mapInArrow(run, kept.withColumn(score, F.lit(0.0)).schema)
