"""Token ids as framed binary records, with an offset index for shuffled reads.

A record is ``length (8 bytes) | masked checksum of the length (4) | payload | masked checksum of
the payload (4) | line feed``, all integers little-endian. The payload is the document id (8 bytes)
and its token ids (2 bytes each, or 4 for vocabularies over 65,536). Files are written through
Spark's text writer, whose row terminator is the closing line feed: an executor lost during the write
leaves no partial file behind, and any file system that Spark writes to will do.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from struct import pack, unpack_from

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.chunked_text import PieceEncoder

TOKENIZER_FILE = "byte_bpe_50k.json"
_HEAD, _TAIL, _ID = "<QI", "<I", "<q"
_MASK = 0xA282EAD8
FRAME_BYTES = 8 + 4 + 4 + 1
RECORDS_PER_FILE = 50_000
"""A file is read back as one value, which Spark limits to 2 GB: more than this many usual documents need."""
_NO_ID = -(1 << 63)
_NEW_WORD = re.compile(r"[ \n]\S").match


def masked(data: bytes) -> int:
    """CRC-32, rotated and offset, so that checksums of data holding checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(8, "little")
    return b"".join((length, pack(_TAIL, masked(length)), payload, pack(_TAIL, masked(payload)), b"\n"))


def unframe(data: bytes | memoryview, at: int = 0) -> bytes:
    """The payload of the record that starts at byte ``at``; raises ValueError if it is damaged."""
    length, check = unpack_from(_HEAD, data, at)
    start = at + 12
    if check != masked(bytes(data[at : at + 8])) or start + length + 4 > len(data):
        raise ValueError(f"damaged record length at byte {at}")
    payload = bytes(data[start : start + length])
    if unpack_from(_TAIL, data, start + length)[0] != masked(payload):
        raise ValueError(f"damaged record at byte {at}")
    return payload


@lru_cache(maxsize=2)
def token_encoder(content: str) -> tuple[PieceEncoder, int]:
    """Packs token ids of texts by a tokenizer file's content, each as so many bytes, little-endian."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    # A byte-level token has one character for each of its bytes.
    lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
    for token, rank in vocabulary.items():
        lengths[rank] = len(token)
    wide = len(lengths) > 1 << 16

    kind, width = ("<u4", 4) if wide else ("<u2", 2)

    def encode(parts: list[str]) -> list[bytes]:
        # One call for many pieces: joined, they encode as they do alone, and byte counts tell them apart.
        # Pieces that do not start with one space or line break could merge with the one before, so they go alone.
        alone = [i for i, p in enumerate(parts) if not _NEW_WORD(p)]
        found = [array("I" if wide else "H", tokenizer.encode(parts[i], add_special_tokens=False).ids).tobytes() for i in alone]
        joined = list(parts)
        for i in alone:
            joined[i] = ""
        text = "".join(joined)
        if not text:
            return found
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)
        data = np.frombuffer(text.encode(), np.uint8)
        starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # of the characters, in bytes
        ends = starts[np.cumsum(np.fromiter(map(len, joined), np.int64, len(joined)))]
        cuts = (np.searchsorted(np.cumsum(lengths[ids]), ends, side="right") * width).tolist()
        packed = ids.astype(kind).tobytes()
        many = [packed[a:b] for a, b in pairwise([0, *cuts])]
        for i, own in zip(alone, found):
            many[i] = own
        return many

    return PieceEncoder(encode), width


def write_token_records(
    docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text", tokenizer_file: str | None = None, end_id: int = 0
) -> int:
    """Encode every whole text, append ``end_id``, and write the records in ascending id order.

    Returns the number of bytes of each token id in the files. A null text is an empty one and has
    only the end id. Rows without an id sort first and are
    read back without one; rows with equal ids are separate records. Other columns are ignored. The tokenizer file is read on the driver
    and sent along; by default it lies in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        text_of_file = f.read()
    content = docs.sparkSession.sparkContext.broadcast(text_of_file)
    width = token_encoder(text_of_file)[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = token_encoder(content.value)
        end = end_id.to_bytes(width, "little")
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = part.column(0).to_pylist()
                framed = [
                    # The writer adds the closing line feed.
                    frame(pack(_ID, i) + tokens + end)[:-1]
                    for i, tokens in zip(ids, encoder(part.column(1).to_pylist()))
                ]
                yield pa.RecordBatch.from_arrays([pa.array(framed, pa.binary())], ["record"])

    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text).alias("text"))
    # The texts cross the shuffle rather than the ids, which take more room.
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    ordered.mapInArrow(run, "record binary").select(F.col("record").cast("string")).write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)
    return width


def read_token_records(spark: SparkSession, folder: str, width: int = 2) -> DataFrame:
    """One row per record, read back and verified: its place, number of ids and their checksum.

    ``path``, ``offset`` and ``bytes`` locate the record; ``ids_crc32`` is the CRC-32 of the ids as
    little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = memoryview(content.as_buffer())
                rows, at = [], 0
                while at < len(data):
                    payload = unframe(data, at)
                    ids = np.frombuffer(payload, dtype=f"<u{width}", offset=8)
                    size = len(payload) + FRAME_BYTES
                    rows.append((path, unpack_from(_ID, payload)[0], at, size, len(ids), zlib.crc32(ids.astype("<u4"))))
                    at += size
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    names = ["path", "doc_id", "offset", "bytes", "n_tokens", "ids_crc32"]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    found = files.mapInArrow(run, "path string, doc_id long, offset long, bytes long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def write_index(spark: SparkSession, folder: str, index_folder: str, width: int = 2) -> DataFrame:
    """Write and return the offset index: each record's place and ``start``, the ids before it.

    ``start`` needs only running sums within each file and one row per file for the files before.
    """
    read_token_records(spark, folder, width).write.parquet(index_folder)
    index = spark.read.parquet(index_folder)
    files = index.groupBy("path").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("least", "most", "path").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("path", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("path").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum("n_tokens").over(within) - F.col("n_tokens")
    return index.join(F.broadcast(before), "path").select(*index.columns, (F.col("before") + running).alias("start"))


def fetch_records(spark: SparkSession, wanted: DataFrame, width: int = 2) -> DataFrame:
    """``doc_id`` and ``ids`` of the records that ``wanted``, rows of the index, points at."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for content, offsets in zip(batch.column(0), batch.column(1).to_pylist()):
                data = memoryview(content.as_buffer())
                for at in offsets:
                    payload = unframe(data, at)
                    found.append((unpack_from(_ID, payload)[0], np.frombuffer(payload, f"<u{width}", offset=8).tolist()))
            ids = [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(ids, ["doc_id", "ids"])

    places = wanted.groupBy("path").agg(F.collect_list("offset").alias("offsets"))
    paths = [row.path for row in places.select("path").collect()]
    if not paths:
        return spark.createDataFrame([], "doc_id long, ids array<long>")
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    found = files.join(places, "path").select("content", "offsets").mapInArrow(run, "doc_id long, ids array<long>")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))
