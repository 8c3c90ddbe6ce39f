"""Byte-level BPE by dynamic programming over prefixes.

BPE gives every byte prefix exactly one last token. It is the token that ends the prefix and that
merging would also have left standing next to the last token of what comes before it. Storing the last
token of every prefix makes appending exact and cheap, and limits re-encoding after an edit to the
bytes near it.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.chunked_text import PieceEncoder

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


class Vocabulary:
    """Tokens with their ranks, and the two tokens that each one is merged from."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # Lengths of the tokens with a given three-byte ending, longest first: most prefixes need few looks.
        sizes: dict[bytes, set[int]] = {}
        for token in ranks:
            if len(token) > 2:
                sizes.setdefault(token[-3:], set()).add(len(token))
        self.sizes = {tail: (*sorted(found, reverse=True), 2, 1) for tail, found in sizes.items()}
        self._beside: dict[int, bool] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            if len(token) > 1 and (halves := self._split(token, rank)):
                self._halves[rank] = halves
                self._merged[halves] = rank

    @classmethod
    def parse(cls, content: bytes) -> Vocabulary:
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token})

    def _split(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """The last merge that builds ``token`` from tokens of lower rank, by plain merging."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [self.ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            least = min(joined)
            if least >= rank:
                return None
            at = joined.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def beside(self, left: int, right: int) -> bool:
        """Whether merging keeps ``left`` and ``right`` apart when they follow each other.

        Undo the merges of both tokens from the latest back. The border holds unless some pair
        across it would have merged before the merge that took one of the pair away.
        """
        a, b, limit, holds = left, right, 1 << 62, True
        while True:
            rank = self._merged.get((a, b))
            if rank is not None and rank < limit:
                holds = False
                break
            # Take the later merge apart; ties go to the left, which merged first.
            undo_left = a > b
            first, second = (a, b) if undo_left else (b, a)
            if first in self._halves:
                pass
            elif second in self._halves:
                undo_left, first = not undo_left, second
            else:
                break
            if undo_left:
                limit, a = first, self._halves[first][1]
            else:
                limit, b = first + 1, self._halves[first][0]
        if len(self._beside) > 500_000:
            self._beside.clear()
        self._beside[left << 32 | right] = holds
        return holds


    def extend(self, data: bytes, last: list[int], size: list[int], until: int) -> None:
        """Append the last token of each prefix of ``data``, and its length, up to ``until`` bytes."""
        ranks, sizes, known, short = self.ranks, self.sizes, self._beside, (2, 1)
        for end in range(len(last) + 1, until + 1):
            for n in sizes.get(data[end - 3 : end], short) if end > 2 else short:
                if n > end:
                    continue
                token = ranks.get(data[end - n : end])
                if token is None:
                    continue
                if n < end:
                    left = last[end - n - 1]
                    holds = known.get(left << 32 | token)
                    if not (self.beside(left, token) if holds is None else holds):
                        continue
                last.append(token)
                size.append(n)
                break
            else:
                raise ValueError("the vocabulary lacks a single byte")


def trace(last: list[int], size: list[int]) -> list[int]:
    """The tokens of the longest prefix, followed back from its last one."""
    out, end = [], len(last)
    while end:
        out.append(last[end - 1])
        end -= size[end - 1]
    return out[::-1]


class PrefixEncoding:
    """The encoding of a growing or edited byte string, as the last token of every prefix."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary = vocabulary
        self.data = b""
        self._last: list[int] = []
        self._size: list[int] = []
        self.append(data)

    def append(self, more: bytes) -> None:
        self.data += more
        self._vocabulary.extend(self.data, self._last, self._size, len(self.data))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start:stop``; returns how many prefixes were encoded anew.

        Work stops once as many prefixes as the longest token has bytes agree with the old ones:
        later prefixes depend on nothing else.
        """
        old_last, old_size = self._last[stop:], self._size[stop:]
        self.data = self.data[:start] + new + self.data[stop:]
        del self._last[start:], self._size[start:]
        agreed = 0
        for end in range(start + 1, len(self.data) + 1):
            at = end - 1 - start - len(new)
            if agreed >= self._vocabulary.longest:
                self._last += old_last[at:]
                self._size += old_size[at:]
                return end - 1 - start
            self._vocabulary.extend(self.data, self._last, self._size, end)
            same = at >= 0 and (self._last[-1], self._size[-1]) == (old_last[at], old_size[at])
            agreed = agreed + 1 if same else 0
        return len(self.data) - start

    def ids(self) -> list[int]:
        return trace(self._last, self._size)


class Codec:
    """Encoder and decoder of whole texts. Remembers the ids of up to ``words`` split matches."""

    def __init__(self, vocabulary: Vocabulary, words: int = 250_000):
        self.vocabulary = vocabulary
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._words: dict[str, bytes] = {}
        self._limit = words
        self.encode = PieceEncoder(self._encode_pieces, 400_000)

    def _encode_pieces(self, parts: list[str]) -> Iterator[bytes]:
        words, split, extend = self._words, self._split, self.vocabulary.extend
        if len(words) > self._limit:
            words.clear()
        for part in parts:
            found = []
            for match in split(part):
                ids = words.get(match)
                if ids is None:
                    data = match.encode()
                    last: list[int] = []
                    size: list[int] = []
                    extend(data, last, size, len(data))
                    ids = words[match] = array("I", trace(last, size)).tobytes()
                found.append(ids)
            yield found[0] if len(found) == 1 else b"".join(found)

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.vocabulary.tokens.__getitem__, array("I", packed)))


@lru_cache(maxsize=2)
def codec(content: bytes) -> Codec:
    """The codec of a rank file's content, made once per Python process."""
    return Codec(Vocabulary.parse(content))


def _sent(spark: SparkSession, ranks_file: str | None) -> Broadcast:
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, text: str = "text", ranks_file: str | None = None, ids: str = "ids") -> DataFrame:
    """Add column ``ids``: token ids of the whole text as little-endian unsigned 32-bit integers.

    Each match of the split pattern is encoded on its own, without special tokens. A null or empty
    text has no ids. Other columns are kept; one named like ``ids`` is replaced. ``ranks_file``
    is read on the driver and sent along; by default it lies in the folder ``TOKENIZER_DIR``.
    """
    content = _sent(docs.sparkSession, ranks_file)
    kept = docs.drop(ids)
    at = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(content.value).encode
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                packed = pa.array(encode(part.column(at).to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, packed], [*part.schema.names, ids])

    return kept.mapInArrow(run, kept.withColumn(ids, F.lit(b"")).schema)


def digest_round_trip(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", ranks_file: str | None = None) -> DataFrame:
    """Encode every whole text and decode its ids again, returning only digests of both.

    One row per document: its id, number of token ids, and SHA-256 digests of the packed ids and of
    the decoded bytes. Ids are made and digested in one step, since they take more room than the text.
    """
    content = _sent(docs.sparkSession, ranks_file)
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(content.value)
        for batch in batches:
            rows = []
            for start in range(0, len(batch), 500):
                for packed in own.encode(batch.column(1).slice(start, 500).to_pylist()):
                    rows.append((len(packed) // 4, sha256(packed).hexdigest(), sha256(own.decode(packed)).hexdigest()))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(doc_id, text).mapInArrow(run, schema)
