"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a small codebook.

The codebooks are fitted to all vectors in rounds of assigning and averaging, in whole numbers, so that every
run gives the same ones. A part remembers the exact distance to its entry. As long as that entry has not moved,
no other unmoved entry can have become nearer, so the part is compared with the moved entries only; parts
whose entry has moved are compared with all. Vectors stay where they are: each round sends one sum for each
entry and task, and only the new codebooks pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 4096
LARGEST = 1 << 27
"""Scaled components are clipped to this size, so that squared distances fit 64 bits."""
_EXACT_IN_DOUBLE = 1 << 22
_STATE = "vec_id long, label {label}, vector binary, codes binary, distances binary"


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` are whole-numbered vectors; ``moved`` marks those changed in the last update."""

    entries: np.ndarray
    moved: np.ndarray


def assign(parts: np.ndarray, books: Codebooks, codes: np.ndarray, distances: np.ndarray) -> None:
    """Bring ``codes`` and ``distances`` (vector, part) up to date with the nearest entries; ties go to the lower index.

    They must be right for the codebooks before the last update; for new vectors, all entries must be marked as moved.
    """
    # Doubles hold every product and sum of small components exactly, and multiply faster.
    large = max(np.abs(parts).max(initial=0), np.abs(books.entries).max(initial=0)) >= _EXACT_IN_DOUBLE
    kind = np.int64 if large else np.float64
    for p, entries in enumerate(books.entries.astype(kind)):
        moved = np.flatnonzero(books.moved[p])
        lost = books.moved[p][codes[:, p]]
        for rows, among in ((np.flatnonzero(lost), np.arange(len(entries))), (np.flatnonzero(~lost), moved)):
            if not len(rows) or not len(among):
                continue
            x, e = parts[rows, p].astype(kind), entries[among]
            far = (x * x).sum(axis=1)[:, None] - 2 * (x @ e.T) + (e * e).sum(axis=1)
            best = far.argmin(axis=1)
            code, distance = among[best], far[np.arange(len(rows)), best].astype(np.int64)
            if among is moved:
                held, old = codes[rows, p], distances[rows, p]
                nearer = (distance < old) | ((distance == old) & (code < held))
                rows, code, distance = rows[nearer], code[nearer], distance[nearer]
            codes[rows, p], distances[rows, p] = code, distance


def _array(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), *shape)


def _binary(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def _assigned(state: DataFrame, books: Codebooks) -> DataFrame:
    shape = books.entries.shape[0], books.entries.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _array(batch.column(3), np.uint8, shape[0]).copy()
            distances = _array(batch.column(4), np.int64, shape[0]).copy()
            assign(_array(batch.column(2), np.int32, *shape), books, codes, distances)
            columns = [*batch.columns[:3], _binary(codes), _binary(distances)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return state.mapInArrow(run, state.schema)


def _updated(state: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry moved to the mean of its parts, rounded down; an entry without parts stays."""
    n_parts, n_entries, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts * n_entries, width), np.int64)
        counts = np.zeros(n_parts * n_entries, np.int64)
        for batch in batches:
            at = _array(batch.column(1), np.uint8, n_parts) + np.arange(n_parts) * n_entries
            np.add.at(sums, at, _array(batch.column(0), np.int32, n_parts, width))
            counts += np.bincount(at.ravel(), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], names)

    names = ["entry", "n", "sums"]
    partial = state.select("vector", "codes").mapInArrow(run, "entry long, n long, sums array<long>")
    # A whole number of any size, should a very large table need it.
    totals = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width)]
    entries = books.entries.reshape(-1, width).copy()
    for row in partial.groupBy("entry").agg(F.sum("n").alias("n"), F.array(*totals).alias("sums")).collect():
        entries[row.entry] = [int(total) // row.n for total in row.sums]
    entries = entries.reshape(books.entries.shape)
    return Codebooks(entries, (entries != books.entries).any(axis=2))


def encode_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``codes`` (one byte for each part) and ``error`` of every sound vector, and the codebooks.

    Components are multiplied by 4096 and rounded down. The codebooks, an array by part, entry and place within the
    part, start as the parts of the vectors with the least ids (repeated ids: the least vectors). ``error`` is the
    squared distance between a vector and what its codes stand for. Null vectors and those with null or non-finite
    components are left out. So are vectors whose length is not the most common one, and all of them if
    that length cannot be cut into ``parts`` equal parts, as no codebook fits them. With fewer vectors than ``entries`` there are
    fewer entries. Repeated rows count each, other columns are ignored. The result is kept on the
    executors' disks until it is unpersisted; a lost part is computed again from ``vectors``.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code of one byte needs 1 to 256 entries")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    rows = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite))
    common = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = common["n"] if common and common["n"] % parts == 0 else 0
    whole = rows.where(F.size(vector) == length).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), scaled.cast("array<int>").alias("v")
    )
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries).select("v").collect()
    start = np.array([r.v for r in first], np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    books = Codebooks(start, np.ones(start.shape[:2], dtype=bool))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(2).flatten().to_numpy().astype(np.int32).reshape(len(batch), length)
            blank = [_binary(np.zeros((len(batch), parts), kind)) for kind in (np.uint8, np.int64)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _binary(values), *blank], names)

    names = ["vec_id", "label", "vector", "codes", "distances"]
    schema = _STATE.format(label=whole.schema["label"].dataType.simpleString())
    state = whole.mapInArrow(pack, schema)
    if not first:
        return _with_error(state, parts), start
    for _ in range(rounds):
        before, state = state, _assigned(state, books).persist()
        books = _updated(state, books)
        before.unpersist()
    return _with_error(_assigned(state, books).persist(), parts), books.entries


def _with_error(state: DataFrame, parts: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            error = pa.array(_array(batch.column(3), np.int64, parts).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], error], ["vec_id", "label", "codes", "error"])

    label = state.schema["label"].dataType.simpleString()
    return state.select("vec_id", "label", "codes", "distances").mapInArrow(run, f"vec_id long, label {label}, codes binary, error long")


def decode_vectors(coded: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``coded`` with ``vector``: the components that its codes stand for."""
    table = F.array(*[F.array(*[F.array(*[F.lit(int(x)) for x in entry]) for entry in part]) for part in codebooks])
    digits = F.hex("codes")
    code = lambda p: F.conv(F.substring(digits, p * 2 + 1, 2), 16, 10).cast("int")
    whole = F.concat(*[table[p][code(p)] for p in range(len(codebooks))])
    return coded.withColumn("vector", F.transform(whole, lambda x: x / F.lit(float(SCALE))))
