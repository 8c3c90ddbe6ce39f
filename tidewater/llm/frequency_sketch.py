"""Document frequencies of hashed terms, counted over all documents in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = 1 << 15


def bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Each hash's place in a table of ``2 ** bits`` counters."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def count_buckets(rows: DataFrame, places: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """How often ``places`` names each of ``size`` counters over all rows.

    Every task sums its rows first and sends its table in segments; the segments are then summed as
    they stream by, so no task holds more than its own share of the table. The result has a fixed size.
    """
    parts = -(-size // SEGMENT)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(parts * SEGMENT, dtype=np.int64)
        for batch in batches:
            np.add.at(total, places(batch), 1)
        yield from _segments((i, total[i * SEGMENT : (i + 1) * SEGMENT]) for i in range(parts))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                more = np.frombuffer(packed, dtype=np.int64)
                sums[i] = sums[i] + more if i in sums else more
        yield from _segments(sums.items())

    schema = "segment int, counts binary"
    summed = rows.mapInArrow(count, schema).repartition("segment").mapInArrow(add, schema)
    out = np.zeros(parts * SEGMENT, dtype=np.int64)
    for row in summed.select("segment", F.col("counts")).toLocalIterator():
        out[row.segment * SEGMENT : (row.segment + 1) * SEGMENT] = np.frombuffer(bytes(row.counts), dtype=np.int64)
    return out[:size]


def _segments(found) -> Iterator[pa.RecordBatch]:
    for i, counts in found:
        if counts.any():
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([counts.tobytes()])], ["segment", "counts"])
