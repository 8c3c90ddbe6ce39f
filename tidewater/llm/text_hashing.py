"""Vectorised word and shingle hashes over Arrow text columns.

A batch of texts is one byte buffer. Word hashes come from running sums of a polynomial over that
buffer, so no Python object is made per word. Hashes are 64 bits wide and the same in every
process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15
_WINDOW = 1 << 17
_LOWER = np.arange(256, dtype=np.uint64) + 1
_LOWER[65:91] += 32


class Words(NamedTuple):
    """All words of a batch: their hashes, and for each text the index of its first word.

    ``first`` has one more entry than there are texts, so text ``i`` owns ``first[i]:first[i + 1]``.
    """

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(_WINDOW, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every maximal run of word bytes; a run ends with its text."""
    inside = word_byte[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte span, with A-Z taken as a-z. Works through the buffer in windows."""
    out = np.empty(len(starts), dtype=np.uint64)
    power, inverse = _powers()
    i = 0
    while i < len(starts):
        origin = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, origin + _WINDOW, side="right")))
        if ends[j - 1] - origin > _WINDOW:
            # One word longer than a window: fold its pieces.
            total = np.uint64(0)
            for at in range(int(origin), int(ends[i]), _WINDOW):
                piece = _LOWER[data[at : min(at + _WINDOW, int(ends[i]))]]
                total = mix(np.array([total], np.uint64))[0] + (piece * power[: len(piece)]).sum(dtype=np.uint64)
            out[i] = total
        else:
            values = _LOWER[data[origin : ends[j - 1]]]
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * power[: len(values)], dtype=np.uint64)))
            a, b = starts[i:j] - origin, ends[i:j] - origin
            out[i:j] = (sums[b] - sums[a]) * inverse[a]
        i = j
    return mix(out + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


@lru_cache(maxsize=8)
def word_bytes(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def slices(batch: pa.RecordBatch, text: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in row ranges of about ``size`` text bytes, so that working arrays stay small."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def words_of(column: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE) -> Words:
    """Hashes of all words of a text column; words are runs of bytes outside ``separators``."""
    data, offsets = buffers(column)
    starts, ends = word_spans(data, offsets, word_bytes(separators))
    return Words(span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word runs.

    A text with fewer words has one shingle, its whole word sequence; a text without words has none.
    """
    h, first = words
    step = np.uint64(0x9FB21C651E98DF25)
    n = len(h) - size + 1
    rolled = np.zeros(max(n, 0), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            rolled = rolled * step + h[k : k + len(rolled)]
        rolled = mix(rolled)
        out = []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                s = np.sort(rolled[a : b - size + 1])
                keep = np.ones(len(s), dtype=bool)
                np.not_equal(s[1:], s[:-1], out=keep[1:])
                out.append(s[keep])
            elif b > a:
                short = np.uint64(b - a)
                for w in h[a:b]:
                    short = short * step + w
                out.append(mix(np.array([short], dtype=np.uint64)))
            else:
                out.append(np.zeros(0, dtype=np.uint64))
    return out
