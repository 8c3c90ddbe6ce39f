"""Similarity join of texts on their word shingles.

Two sets that overlap enough differ in few members. Cutting the hash range into more slices than that
leaves some slice in which both agree. Large sets would need many slices: they take bands of min-hashes
instead. Documents that agree in a slice or band, and in enough bits of a 64-bit min-hash sketch, form
clusters; the sketch keeps texts apart that merely share a passage. One changed shingle can flip several bits
of a short text's sketch, so short texts need only agree in a slice. Bands and sketch each part a pair at
the threshold with a chance of about one in 100,000 or less; an exact join does without both. Within a cluster every
document looks for partners by T-occurrence search: its short inverted lists are merged, and its long ones only probed
for the candidates found. The members of a large cluster are first compared with a few leaders. Those that follow the
most common leaders are known to be linked, so only the others still look for partners among all.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Generator, Iterator
from functools import lru_cache
from itertools import groupby
from math import ceil, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater import config
from tidewater.llm import text_hashing
from tidewater.operators.components import connected_components

BLOCK_SHINGLES = 500_000
"""Shingles that one search holds at a time, 8 bytes each; larger clusters are searched in pairs of parts."""
BROADCAST_PLACES = 500_000
"""Clustered documents up to which their places are sent to the texts; for more, the join shuffles both sides."""
_BITS_PER_ID = 8
"""Size of the bitmap that keeps most texts without a place out of that shuffle: it lets one in nine of them through."""
_LEADERS = 8
_COVERED, _NEAR = 4, 22
"""Differing sketch bits up to which one document stands for another, and up to which they share a cluster."""
_PLAIN, _SKETCHED = 80, 40
"""Sets below the first size are clustered without sketches, those from the second on with them.

A pair of sets on both sides of the first size needs sketches of both, so the second is at most the least similarity times the first."""
_BORDERS = np.arange(64, dtype=np.uint64) << np.uint64(58)
_BANDS, _MISSED = 24, 1e-5

_EDGES = [1]
while _EDGES[-1] < 1 << 40:
    _EDGES.append(max(_EDGES[-1] + 1, _EDGES[-1] * 3 // 2))


@lru_cache(maxsize=256)
def _slices(size_class: int, percent: int) -> tuple[np.ndarray, int]:
    """Inner borders of the hash slices for a class of set sizes, and how many may be empty."""
    low, high = _EDGES[size_class], _EDGES[size_class + 1] - 1
    differ = (high + high * 100 // percent) * (100 - percent) // (100 + percent)
    empty = (differ + 1) * exp(-low / (differ + 1))
    spare = ceil(empty + 3 * sqrt(empty)) if empty > 0.02 else 0
    n = differ + 1 + spare
    return np.array([(i << 64) // n for i in range(1, n)], dtype=np.uint64), spare


@lru_cache
def _band_borders(percent: int) -> np.ndarray:
    """Borders of the hash ranges whose least hashes form the bands, as long as hardly any pair is missed."""
    rows = 0
    while (1 - (percent / 100) ** (rows + 1)) ** _BANDS < _MISSED and rows < 8:
        rows += 1
    return np.array([(i << 64) // (_BANDS * rows) for i in range(_BANDS * rows)], dtype=np.uint64)


def _bands(shingles: np.ndarray, borders: np.ndarray) -> np.ndarray:
    least = text_hashing.mix(shingles[np.searchsorted(shingles, borders) % len(shingles)]).reshape(_BANDS, -1)
    return text_hashing.mix(text_hashing.mix(least + np.arange(least.shape[1], dtype=np.uint64)).sum(axis=1) + np.arange(_BANDS, dtype=np.uint64))


def signatures(shingles: np.ndarray, percent: int, exact: bool = False) -> np.ndarray:
    """Hashes of which any two sets that reach ``percent`` similarity have one in common, large ones almost surely.

    With ``exact`` large ones surely do too, but their signatures then grow in number with the set.
    """
    n = len(shingles)
    bands = np.zeros(0, np.uint64) if exact else _band_borders(percent)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(text_hashing.mix(shingles), dtype=np.uint64)))
    out = []
    # The smaller set of a pair decides the slices, so a set also takes those of its smallest partners.
    for c in range(bisect_right(_EDGES, -(-n * percent // 100)) - 1, bisect_right(_EDGES, n)):
        if len(bands) and _EDGES[c] >= 4 * len(bands):
            out.append(_bands(shingles, bands))
            break
        borders, spare = _slices(c, percent)
        cut = np.concatenate(([0], np.searchsorted(shingles, borders), [n]))
        full = np.flatnonzero(cut[1:] > cut[:-1])
        values = sums[cut[full + 1]] - sums[cut[full]] + (full.astype(np.uint64) << np.uint64(8)) + np.uint64(c)
        if len(cut) - 1 - len(full) > spare:
            # So few members that two such sets could agree in empty slices alone.
            values = np.append(values, np.uint64(c))
        out.append(text_hashing.mix(values))
    return np.concatenate(out)


def sketch(shingles: np.ndarray) -> np.uint64:
    """One bit of the least hash in each 64th of the hash range; an empty one takes the next hash."""
    least = shingles[np.searchsorted(shingles, _BORDERS) % len(shingles)]
    return ((text_hashing.mix(least) & np.uint64(1)) << np.arange(64, dtype=np.uint64)).sum(dtype=np.uint64)


def cluster_links(doc: np.ndarray, bits: np.ndarray, size: np.ndarray) -> list[tuple[int, int]]:
    """Links that put each pair of ``doc`` with near sketches, and all small sets, into one cluster.

    Every document is linked to the least of its cluster only, so large groups make few links.
    """
    order = np.argsort(doc)
    doc, bits, size = doc[order], bits[order], size[order]
    small = doc[size < _PLAIN]
    found = [(d, small[0]) for d in small.tolist() if d != small[0]]
    doc, bits = doc[size >= _SKETCHED], bits[size >= _SKETCHED]
    cluster = np.arange(len(doc))
    open_ = np.ones(len(doc), dtype=bool)
    while open_.any() and cluster.any():
        apart = np.bitwise_count(bits ^ bits[open_.argmax()])
        joined = np.unique(cluster[apart <= _NEAR])
        renamed = np.arange(len(doc))
        renamed[joined] = joined[0]
        cluster = renamed[cluster]
        open_ &= apart > _COVERED
    return found + [(d, least) for d, least in zip(doc.tolist(), doc[cluster].tolist()) if d != least]


def thinned(key: np.ndarray, doc: np.ndarray, bits: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows that stand for all with their signature, and for every row the document that stands for it.

    Rows that share a cluster whatever else holds the signature need only one of them: those with equal sketches, and
    all that are too small to need a sketch.
    """
    kind = (size >= _SKETCHED).astype(np.int8) + (size >= _PLAIN)
    told = np.where(kind > 0, bits, 0)
    order = np.lexsort((doc, told, kind, key))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(key[order]) != 0) | (np.diff(kind[order]) != 0) | (np.diff(told[order]) != 0)
    first = order[new]
    stands_in = np.empty_like(doc)
    stands_in[order] = doc[first][np.cumsum(new) - 1]
    return first, stands_in


class _Groups:
    """Disjoint groups of 0 ... n - 1, named by their least member."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        a, b = sorted((self.find(i), self.find(j)))
        self.parent[b] = a


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    place = np.minimum(np.searchsorted(b, a), len(b) - 1)
    both = int((b[place] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def linked_groups(sets: list[np.ndarray], percent: int, settled: int = 0) -> list[int]:
    """For each set the least index that it reaches over links of ``percent`` similarity or more.

    The first ``settled`` sets are known to reach each other.
    """
    n = len(sets)
    groups = _Groups(n)
    for i in range(1, settled):
        groups.join(0, i)
    leaders: list[int] = []
    for i in range(settled, n):
        # Large groups of copies mostly resemble one of a few members: their other pairs need no search.
        for leader in leaders:
            if _similar(sets[i], sets[leader], percent):
                groups.join(i, leader)
                break
        else:
            if len(leaders) < _LEADERS:
                leaders.append(i)
    roots = np.array([groups.find(i) for i in range(n)])
    main = 0 if settled else int(np.bincount(roots).argmax())
    queries = np.flatnonzero(roots != main).tolist()
    if not queries:
        return roots.tolist()

    sizes = np.array([len(s) for s in sets])
    members = np.concatenate(sets)
    order = np.argsort(members, kind="stable")
    terms, first = np.unique(members[order], return_index=True)
    holders = np.repeat(np.arange(n), sizes)[order]
    keyed = np.repeat(np.arange(len(terms)), np.diff(np.append(first, len(members)))) * n + holders
    first = np.append(first, len(members))

    def join_partners(x: int) -> list[int]:
        """Join ``x`` with all that are similar to it, and return those that were in other groups."""
        lists = np.searchsorted(terms, sets[x])
        lists = lists[np.argsort(first[lists + 1] - first[lists], kind="stable")]
        # A partner misses at most this many of the lists, so it is in one of the shortest ones.
        short = len(lists) - -(-len(lists) * percent // 100) + 1
        runs = [holders[first[t] : first[t + 1]].tolist() for t in lists[:short].tolist() if first[t + 1] - first[t] > 1]
        found = [(y, len(list(same))) for y, same in groupby(heapq.merge(*runs))]
        mine = groups.find(x)
        # Sets of unlike size can't be similar; without them the probes are few, whatever else shares a passage.
        low, high = sizes[x] * percent, sizes[x] * 100
        found = [(y, seen) for y, seen in found if low <= 100 * sizes[y] and percent * sizes[y] <= high and groups.find(y) != mine]
        if not found:
            return []
        candidates = np.array([y for y, _ in found])
        probes = (lists[short:, None] * n + candidates).ravel()
        place = np.minimum(np.searchsorted(keyed, probes), len(keyed) - 1)
        both = (keyed[place] == probes).reshape(-1, len(candidates)).sum(axis=0) + [seen for _, seen in found]
        partners = candidates[100 * both >= percent * (sizes[x] + sizes[candidates] - both)].tolist()
        for y in partners:
            groups.join(x, y)
        return partners

    if len(queries) > _LEADERS**2:
        # Copies of one text often resemble that text only: a few searches show which it is.
        votes = Counter(y for x in queries[:: len(queries) // _LEADERS] for y in join_partners(x))
        for hub, _ in votes.most_common(1):
            for x in queries:
                if _similar(sets[x], sets[hub], percent):
                    groups.join(x, hub)
        main = 0 if settled else int(np.bincount([groups.find(i) for i in range(n)]).argmax())
    for x in range(n):
        # Whatever is outside the largest group looks for partners everywhere, so those inside need not.
        if groups.find(x) != groups.find(main):
            join_partners(x)
    return [groups.find(i) for i in range(n)]


def _sets(part: pa.RecordBatch, words: int) -> list[np.ndarray]:
    return text_hashing.shingle_sets(text_hashing.words_of(part.column(part.schema.get_field_index("text"))), words)


_NAMES = ["key", "doc", "other", "n", "digest"]
_SCHEMA = ", ".join(f"{name} long" for name in _NAMES)


def _table(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.asarray(c), pa.int64()) for c in columns], _NAMES)


def _candidates(docs: DataFrame, words: int, percent: int, exact: bool) -> DataFrame:
    """Rows ``(doc, other, n, digest)``. Where ``n`` is not negative it is a set's size, and equal sets agree in
    ``other``, ``n`` and ``digest``; else ``doc`` and ``other`` have a signature and most of a sketch in common."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in text_hashing.slices(batch, "text"):
                ids = part.column(0).to_numpy()
                sets = _sets(part, words)
                # Without sketches all sets with a common signature are near.
                bits = np.array([sketch(s) if len(s) and not exact else 0 for s in sets], np.uint64).view(np.int64)
                digests = np.array([text_hashing.mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                sizes = np.array([len(s) for s in sets])
                # Each row has a key of its own, so repeated rows stay apart.
                yield _table(text_hashing.mix(np.arange(rows, rows + len(ids), dtype=np.uint64)).view(np.int64), ids, bits, sizes, digests)
                rows += len(ids)
                # Copies that lie together are signed once, for the least of their ids.
                signed, new = set(), []
                for i in np.argsort(ids, kind="stable").tolist():
                    same = (digests[i], bits[i], sizes[i])
                    if sizes[i] and same not in signed:
                        signed.add(same)
                        new.append(i)
                if new:
                    keys = [signatures(sets[i], percent, exact) for i in new]
                    at = np.repeat(new, [len(k) for k in keys])
                    yield _table(np.concatenate(keys).view(np.int64), ids[at], bits[at], -1 - sizes[at], digests[at])

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed = yield from split(batches)
        key, doc, bits, n, _ = signed
        kept, stands_in = thinned(key, doc, bits, -1 - n)
        # Digests have done their work; left out, they take no room in the next shuffle.
        yield _table(*signed[:4, kept], np.zeros(len(kept)))
        links = np.unique(np.stack((doc, stands_in))[:, doc != stands_in], axis=1)
        if links.size:
            yield _table(links[0], *links, np.full(links.shape[1], -1), links[0])

    def split(batches: Iterator[pa.RecordBatch]) -> Generator[pa.RecordBatch, None, np.ndarray]:
        """Pass on sizes and links, and return the signatures, whose ``n`` is below -1."""
        signed = [np.zeros((5, 0), np.int64)]
        for batch in batches:
            columns = np.stack([c.to_numpy() for c in batch.columns])
            done = columns[3] >= -1
            if done.any():
                yield _table(*columns[:, done])
            signed.append(columns[:, ~done])
        return np.concatenate(signed, axis=1)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, doc, bits, n, _ = yield from split(batches)
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([True], np.diff(key[order]) != 0, [True]))
        start = np.flatnonzero(new)
        held = np.diff(start)
        # Most signatures with company are shared by two documents: those are compared all at once.
        a, b = order[start[:-1][held == 2]], order[start[:-1][held == 2] + 1]
        size = -1 - n
        near = np.bitwise_count(bits[a].view(np.uint64) ^ bits[b].view(np.uint64)) <= _NEAR
        near &= np.minimum(size[a], size[b]) >= _SKETCHED
        near |= np.maximum(size[a], size[b]) < _PLAIN
        links = set(zip(np.maximum(doc[a], doc[b])[near].tolist(), np.minimum(doc[a], doc[b])[near].tolist()))
        for a, b in zip(start[:-1][held > 2].tolist(), start[1:][held > 2].tolist()):
            same = order[a:b]
            links.update(cluster_links(doc[same], bits[same].view(np.uint64), size[same]))
        if links:
            a, b = np.array(list(links), dtype=np.int64).T
            yield _table(a, a, b, np.full(len(a), -1), a)

    # Equal sets count once from here on, however many there are.
    once = docs.mapInArrow(sign, _SCHEMA).groupBy("key", "other", "n", "digest").agg(F.min("doc").alias("doc"))
    # A common signature's rows still lie in many tasks here: each sends on only those that stand for others.
    return once.select(_NAMES).mapInArrow(thin, _SCHEMA).repartition("key").mapInArrow(link, _SCHEMA).drop("key")


def _likely_among(ids: DataFrame, count: int) -> Column:
    """Whether ``doc_id`` is one of about ``count`` ``ids``: true for all of them, and for a few others."""
    size = 64 * (count * _BITS_PER_ID // 64 + 1)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(size))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    words = ids.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(size // 64, np.int64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy()
    marked = ids.sparkSession.sparkContext.broadcast(marks)

    @F.arrow_udf("boolean")
    def among(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((marked.value[at >> 6] >> (at & 63)) & 1 == 1)

    return among(place)


def _with_texts(rows: DataFrame, placed: DataFrame, places: int) -> DataFrame:
    """The columns of ``placed``, with the ``text`` of each ``doc_id``; ``places`` is about how many there are.

    Texts are shuffled, not their shingles: those take several times the room, since hashes can't be compressed.
    """
    if places <= BROADCAST_PLACES:
        return rows.join(F.broadcast(placed), "doc_id")
    return rows.where(_likely_among(placed, places)).join(placed, "doc_id")


def _table_sets(table: pa.Table, words: int) -> list[np.ndarray]:
    return [s for batch in table.to_batches() for part in text_hashing.slices(batch, "text") for s in _sets(part, words)]


def _parts(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_SHINGLES * 2).cast("int")


def _follow_leaders(rows: DataFrame, members: DataFrame, leaders: DataFrame, words: int, percent: int, places: int) -> DataFrame:
    """``component``, ``doc``, its set size ``n`` and ``leader``, which it reaches over links, or null.

    Both ``members`` and ``leaders``, a few for each large cluster, have a ``doc_id``, ``component`` and ``weight``. Leaders
    go to all parts of their cluster, so the parts can be compared with them in any task. ``typical`` tells how much a
    member resembles what most leaders have in common.
    """
    own = F.array(F.pmod(F.xxhash64("doc_id"), _parts(F.col("weight"))).cast("int"))
    placed = members.select("doc_id", "component", F.lit(False).alias("leads"), own.alias("parts")).unionByName(
        leaders.select("doc_id", "component", F.lit(True).alias("leads"), F.sequence(F.lit(0), _parts(F.col("weight")) - 1).alias("parts"))
    )

    def follow(table: pa.Table) -> pa.Table:
        sets, ids = _table_sets(table, words), table["doc_id"].to_numpy()
        leads = table["leads"].to_numpy()
        # Every part sees the leaders in the same order.
        ahead = sorted(np.flatnonzero(leads).tolist(), key=lambda i: (ids[i], sets[i].tobytes()))
        groups = _Groups(len(ahead))
        for i, a in enumerate(ahead):
            for j, b in enumerate(ahead[:i]):
                if _similar(sets[a], sets[b], percent):
                    groups.join(i, j)
        shared, held = np.unique(np.concatenate([sets[i] for i in ahead]), return_counts=True)
        shared = shared[2 * held > len(ahead)]
        behind = np.flatnonzero(~leads)
        found = [next((k for k, a in enumerate(ahead) if _similar(sets[i], sets[a], percent)), None) for i in behind]
        leader = [None if k is None else int(ids[ahead[groups.find(k)]]) for k in found]
        both = [len(np.intersect1d(sets[i], shared, assume_unique=True)) for i in behind]
        typical = [k / (len(sets[i]) + len(shared) - k) for i, k in zip(behind, both)]
        columns = [table["component"].take(behind), table["doc_id"].take(behind), pa.array([len(sets[i]) for i in behind], pa.int64())]
        return pa.table([*columns, pa.array(leader, pa.int64()), pa.array(typical, pa.float64())], ["component", "doc", "n", "leader", "typical"])

    dealt = _with_texts(rows, placed, places).withColumn("part", F.explode("parts")).drop("parts")
    return dealt.groupBy("component", "part").applyInArrow(follow, "component long, doc long, n long, leader long, typical double")


def _followers(rows: DataFrame, members: DataFrame, words: int, percent: int, places: int) -> DataFrame:
    """The members of large clusters with the leaders that they follow, first of all members drawn by hash.

    Copies of one text may resemble that text only. Where many do not follow the most common leader, the most typical
    member leads too.
    """
    drawn = F.xxhash64("doc_id", F.lit(1))
    leaders = members.groupBy("component", "weight", F.pmod(drawn, F.lit(_LEADERS))).agg(F.min_by("doc_id", drawn).alias("doc_id"))
    leaders = leaders.select("component", "weight", "doc_id")
    found = _follow_leaders(rows, members, leaders, words, percent, places).checkpoint()
    led = found.groupBy("component", "leader").agg(F.sum("n").alias("n"))
    most = F.coalesce(F.max(F.when(F.col("leader").isNotNull(), F.col("n"))), F.lit(0))
    astray = led.groupBy("component").agg((F.sum("n") - most).alias("n")).where(F.col("n") > 4 * BLOCK_SHINGLES).select("component")
    # For fewer, meeting all others costs less than comparing the cluster once more.
    if not astray.head(1):
        return found
    typical = found.groupBy("component").agg(F.max_by("doc", F.struct("typical", "doc")).alias("doc_id"))
    typical = leaders.select("component", "weight").distinct().join(typical, "component")
    leaders = leaders.union(typical).distinct().join(astray, "component", "left_semi")
    again = _follow_leaders(rows, members.join(astray, "component", "left_semi"), leaders, words, percent, places)
    return found.join(astray, "component", "left_anti").unionByName(again).checkpoint()


def _meetings(followers: DataFrame) -> DataFrame:
    """Where the members of large clusters meet: each that does not follow the most common leader meets all others."""
    counts = followers.where("leader is not null").groupBy("component", "leader").count()
    common = counts.groupBy("component").agg(F.max_by("leader", F.struct("count", "leader")).alias("common"))
    # Rows that repeat an id are settled only together.
    follows = F.coalesce(F.col("leader") == F.col("common"), F.lit(False))
    known = followers.join(common, "component", "left").groupBy("component", "doc").agg(F.every(follows).alias("settled"), F.sum("n").alias("n"))
    weight = lambda settled: F.coalesce(F.sum(F.when(F.col("settled") == settled, F.col("n"))), F.lit(0))
    sizes = known.groupBy("component").agg(_parts(weight(False)).alias("open"), _parts(weight(True)).alias("closed"))
    hashed = F.xxhash64("doc")
    part = F.when(F.col("settled"), F.col("open") + F.pmod(hashed, F.greatest("closed", F.lit(1)))).otherwise(F.pmod(hashed, F.col("open"))).cast("int")
    others = F.when(F.col("settled"), F.col("open")).otherwise(F.col("open") + F.col("closed"))
    pair = lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high"))
    return known.join(sizes.where("open > 0"), "component").withColumn("part", part).select(
        F.col("doc").alias("doc_id"),
        "component",
        "settled",
        F.col("component").alias("large"),
        F.lit(None).cast("long").alias("bin"),
        F.transform(F.sequence(F.lit(0), others - 1), pair).alias("pairs"),
    )


def similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text", exact: bool = False
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id reachable over similar texts.

    Texts are similar if their sets of ``words``-word shingles have a Jaccard similarity of ``percent``
    or more; A-Z count as a-z and white space only separates. A text with fewer words is one shingle, and
    a null or blank one has none and is similar to nothing. Ids must be integers; rows without an id are
    returned with a null component. ``exact`` finds every link for certain; it costs long texts many more
    signatures, and texts that share a passage more comparisons.
    """
    config.shared_dir(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = _candidates(rows.where("doc_id is not null"), words, percent, exact).checkpoint()
    sizes = found.where("n >= 0")
    clusters = connected_components(found.where("n < 0").select("doc", "other"))
    equal = ["other", "n", "digest"]
    firsts = sizes.where("n > 0").groupBy(equal).agg(F.min("doc").alias("first"))

    # Where to search: small clusters share a task, large ones are split into parts that meet in pairs.
    sized = clusters.join(sizes.select(F.col("doc").alias("node"), "n"), "node")
    weights = sized.groupBy("component").agg(F.sum("n").alias("weight"))
    members = clusters.join(weights, "component").withColumnRenamed("node", "doc_id").checkpoint()
    total, most = members.dropDuplicates(["component"]).agg(F.sum("weight"), F.max("weight")).first()
    places = members.count()
    placed = members.where(F.col("weight") <= BLOCK_SHINGLES).select(
        "doc_id",
        "component",
        F.lit(False).alias("settled"),
        F.lit(None).cast("long").alias("large"),
        F.pmod(F.xxhash64("component"), F.lit(4 * (total or 0) // BLOCK_SHINGLES + 12)).alias("bin"),
        F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high"))).alias("pairs"),
    )
    followers = None
    if (most or 0) > BLOCK_SHINGLES:
        followers = _followers(rows, members.where(F.col("weight") > BLOCK_SHINGLES), words, percent, places)
        placed = placed.unionByName(_meetings(followers))
    texts = _with_texts(rows, placed, places).withColumn("pair", F.explode("pairs"))
    texts = texts.select("large", "bin", "pair.low", "pair.high", "component", "settled", "doc_id", "text")

    def search(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        cluster, settled = table["component"].to_numpy(), table["settled"].to_numpy()
        sets = _table_sets(table, words)
        order = np.lexsort((ids, ~settled, cluster))
        a, b = [], []
        for _, same in groupby(order.tolist(), key=cluster.__getitem__):
            at = list(same)
            for i, root in enumerate(linked_groups([sets[i] for i in at], percent, int(settled[at].sum()))):
                if i != root:
                    a.append(ids[at[i]])
                    b.append(ids[at[root]])
        return pa.table({"doc": pa.array(a, pa.int64()), "other": pa.array(b, pa.int64())})

    links = texts.groupBy("large", "bin", "low", "high").applyInArrow(search, "doc long, other long")
    if followers is not None:
        links = links.unionByName(followers.where("leader is not null").select("doc", F.col("leader").alias("other")))
    groups = connected_components(links)
    # A set's component is that of the first document with an equal one.
    out = sizes.join(firsts, equal, "left").join(groups, F.col("first") == F.col("node"), "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "doc").alias("component_id")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_hashing.slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(map(len, _sets(chunk, words)), pa.int64())], ["n_shingles"])

    unnamed = rows.where("doc_id is null").select("text").mapInArrow(count, "n_shingles long")
    return out.unionByName(unnamed, allowMissingColumns=True)
