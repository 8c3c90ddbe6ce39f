"""Pack token sequences of many lengths into as few training sequences of one length as possible.

Pieces are packed by best fit, longest first, in groups of a bounded size. Nearly full sequences are done. The others go on
as single items into fewer groups, where they fill each other up, and so on until one group is left or
nothing fits together any more. A piece is one row throughout, so no task ever holds more than a group.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import config
from tidewater.llm.token_records import TOKENIZER_FILE, token_encoder

GROUP_ROWS = 100_000
"""Pieces packed by one task at once."""
NEARLY_FULL = 0.998
"""Share of its length from which a sequence is done."""
FEWEST_MERGED = 0.001
"""Packing ends when a round closes a smaller share of its open sequences, by filling or joining them."""


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item: longest items first, each into the fullest bin that still has room."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    if sizes.max(initial=0) > length:
        raise ValueError(f"a piece of {sizes.max()} does not fit into {length}")
    # Bins by the room they have left, and a whole number with a bit set for each room that occurs.
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = count = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = length, count, count + 1
        bins[item], offsets[item] = chosen, length - room
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins, offsets


def pack_pieces(pieces: DataFrame, length: int, size: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their sequence and their place in it, without gaps.

    No size may exceed ``length``; a null one counts as 0. Repeated rows are separate pieces, and columns named like the new ones
    are replaced. An empty table stays empty. The number of sequences hardly depends on how the rows are split.
    """
    spark = pieces.sparkSession
    folder = config.fresh_dir(spark, "packing")
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    start = pieces.select(
        F.struct(*columns).alias("row"),
        F.coalesce(F.col(size), F.lit(0)).cast("int").alias("size"),
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("int").alias("offset"),
    )
    enough = int(length * NEARLY_FULL)
    start.withColumn("done", F.col("size") >= enough).write.parquet(f"{folder}/round-0")

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, item = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)
        sizes = np.bincount(item, weights=table["size"].to_numpy()).astype(np.int64)
        bins, offsets = best_fit(sizes, length)
        # A sequence is named after one of its items, which no other group has.
        names = np.zeros(len(ids), np.int64)
        names[bins] = ids
        filled = np.bincount(bins, weights=sizes, minlength=len(ids))
        places = pa.array((table["offset"].to_numpy() + offsets[item]).astype(np.int32))
        packed = [table["row"], table["size"], pa.array(names[bins][item]), places, pa.array(filled[bins][item] >= enough)]
        return pa.Table.from_arrays(packed, ["row", "size", "sequence_id", "offset", "done"])

    written = [f"{folder}/round-0"]
    schema = spark.read.parquet(written[0]).schema
    groups = None
    while True:
        left = spark.read.schema(schema).parquet(written[-1]).where("not done")
        n_rows, n_open = left.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        if not n_open or groups == 1 or (groups and n_open > (1 - FEWEST_MERGED) * before):
            break
        # As many groups as the open pieces need: fewer each round, or as many with other members if few were filled.
        groups, before = -(-n_rows // GROUP_ROWS), n_open
        group = F.pmod(F.xxhash64("sequence_id", F.lit(len(written))), F.lit(groups))
        written.append(f"{folder}/round-{len(written)}")
        left.select("row", "size", "sequence_id", "offset", group.alias("group")).groupBy("group").applyInArrow(pack, schema).write.parquet(written[-1])
    done = spark.read.schema(schema).parquet(*written[:-1]).where("done") if len(written) > 1 else None
    last = spark.read.schema(schema).parquet(written[-1])
    return (done.union(last) if done else last).select("row.*", "sequence_id", "offset")


def cut_documents(docs: DataFrame, length: int, doc_id: str = "doc_id", text: str = "text", tokenizer_file: str | None = None, end_id: int = 0) -> DataFrame:
    """Token ids of every whole text and ``end_id``, in pieces of at most ``length`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and ``ids``, packed as little-endian
    unsigned 32-bit integers. Only documents that are too long are cut, and then only their first piece may be
    shorter. A null text is an empty one; null and repeated ids stay as they are, and other columns are ignored. The tokenizer
    file is read on the driver and sent along; by default it lies in the folder ``TOKENIZER_DIR``.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = token_encoder(content.value)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                found = []
                for i, packed in zip(part.column(0).to_pylist(), encoder(part.column(1).to_pylist())):
                    ids = np.append(np.frombuffer(packed, f"<u{width}").astype("<u4"), np.uint32(end_id))
                    cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                    found += [(i, n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    names = ["doc_id", "piece", "start", "length", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    slim = docs.select(F.col(doc_id).cast("long"), F.col(text))
    return slim.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def join_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids``: the whole sequences, from packed pieces that kept their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.unhex(F.array_join(F.transform(parts, lambda p: F.hex(p["ids"])), ""))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
