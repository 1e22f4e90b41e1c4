"""Near-duplicate passages shared by different documents.

A text is a sequence of hashed word shingles. Under a hash function, the
Cartesian tree of the sequence gives its compact windows: stretches in which
every passage around the least hash has that hash as its min-hash. Such a cell
stands for all passages with one min-hash, its signature. Cells whose signature
no other text has are dropped. Two passages meet where several hash functions
agree on them: in each text, cells of two functions that have a passage in common
join into a meeting point, and texts with a meeting point in common are compared
on the shingles themselves. Short common phrases rarely give a meeting point.

At a meeting point every text is compared with one of them only, so that copies
cost one comparison each. Where texts turn out to be in different classes, the point
is split by the words on either side of it: a line that many texts have in common
falls apart there, while a passage keeps most of its neighbourhood whatever word of
it is changed. Where texts of different classes still meet, one text of each class is
compared with one text of the first, so comparisons grow with the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routeflow.llm.components import connected_components
from routeflow.llm.decontamination import FOLD
from routeflow.llm.frames import cut_lineage, packed, raw_texts, slices, stored, unpacked, with_python_columns
from routeflow.llm.repeats import string_hashes

SHINGLE = 5
BLOCK = 4096  # shingles of one tree; trees of a long text overlap by two passages
# Passages at a similarity of 0.8 agree under two or more of the three with a chance of 0.9.
SEEDS = (0x2545F4914F6CDD1D, 0x9FB21C651E98DF25, 0xD1342543DE82EF95)
MEMBERS = 512  # texts compared with one other in a task, about
BLOCKS = 8  # parts of the least passage that tell its neighbourhood
PLACES = 1 << 12  # points split at once; each gives over a hundred, held in several arrays
ORDERS = 8  # texts that stand for a class in turn, at most
KEY_BITS = 1 << 26  # of the bitmap that tells which texts take part in a join: 8 MB at most
MAP_BITS = 1 << 15  # of one row of it
CELL = "signature bigint, seed tinyint, key bigint, first int, centre int, end int"


def shingles(raw: bytes) -> np.ndarray:
    """Hashes of the runs of ``SHINGLE`` words of a text."""
    data = np.frombuffer(raw.translate(FOLD), np.uint8)
    word = np.concatenate(([False], data != 32, [False]))
    edges = np.flatnonzero(word[1:] != word[:-1])
    words = string_hashes(data, edges[::2], edges[1::2])
    n = len(words) - SHINGLE + 1
    if n < 1:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(SHINGLE):
        out = (out ^ words[j:n + j]) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


def compact_windows(hashes: np.ndarray, low: np.ndarray, high: np.ndarray, least: int) -> list[np.ndarray]:
    """First, centre and end of the compact windows of ``least`` or more
    hashes, and the number of the segment (``low`` to ``high``) each lies in.

    All segments' Cartesian trees are built a level at a time: the least hash
    of a segment is a node, and the parts on either side are its children.
    """
    place = np.uint64((1 << (len(hashes) + 1).bit_length()) - 1)
    keys = hashes & ~place | np.arange(len(hashes), dtype=np.uint64)
    out, segment = [], np.arange(len(low))
    while True:
        wide = high - low >= least
        low, high, segment = low[wide], high[wide], segment[wide]
        if not len(low):
            return [np.concatenate([level[i] for level in out]) if out else np.empty(0, np.int64) for i in range(4)]
        starts = np.concatenate(([0], np.cumsum(high - low)))
        inside = np.arange(starts[-1]) + np.repeat(low - starts[:-1], high - low)
        centre = (np.minimum.reduceat(keys[inside], starts[:-1]) & place).astype(np.int64)
        out.append((low, centre, high, segment))
        low, high, segment = np.append(low, centre + 1), np.append(centre, high), np.append(segment, segment)


def cells(texts: list[bytes], least: int) -> tuple[np.ndarray, ...]:
    """Signature, hash function, text, first shingle, least one and end of the
    texts' cells, but for those inside another with their signature."""
    own = [shingles(raw) for raw in texts]
    base = np.concatenate(([0], np.cumsum([len(x) for x in own])))
    every = np.concatenate([*own, np.empty(0, np.uint64)])
    cuts = [(i, base[i] + a, min(base[i] + a + BLOCK, base[i + 1])) for i, x in enumerate(own)
            for a in range(0, max(1, len(x) - 2 * least), BLOCK - 2 * least) if len(x) >= least]
    text, low, high = np.array(cuts, np.int64).reshape(-1, 3).T
    found = []
    for number, seed in enumerate(SEEDS):
        mixed = (every ^ np.uint64(seed)) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(33)
        mixed *= np.uint64(0xC4CEB9FE1A85EC53)
        first, centre, end, segment = compact_windows(mixed, low, high, least)
        found.append((mixed[centre], np.full(len(first), number, np.int8), text[segment], first, centre, end))
    signature, seed, owner, first, centre, end = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((-end, first, signature, owner))
    signature, seed, owner, first, centre, end = (c[order] for c in (signature, seed, owner, first, centre, end))
    fresh = np.append(True, (owner[1:] != owner[:-1]) | (signature[1:] != signature[:-1]))[:len(owner)]
    reach = np.maximum.accumulate(np.cumsum(fresh) * (len(every) + 1) + end)
    kept = np.flatnonzero(np.append(True, reach[1:] > reach[:-1])[:len(owner)])
    owner = owner[kept]
    return signature[kept].view(np.int64), seed[kept], owner, *(c[kept] - base[owner] for c in (first, centre, end))


def corpus_cells(texts: DataFrame, least: int) -> DataFrame:
    """The cells of all texts (``text`` and its ``key``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                signature, seed, owner, *places = cells([raw or b"" for raw in raw_texts(part, "text")], least)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signature), pa.array(seed), part.column("key").take(pa.array(owner)),
                     *(pa.array(c.astype(np.int32)) for c in places)],
                    names=["signature", "seed", "key", "first", "centre", "end"])

    return texts.select("text", "key").mapInArrow(run, CELL)


def meeting_points(hits: DataFrame, least: int) -> DataFrame:
    """``point`` and ``key`` for every two cells of a text, of different hash
    functions, that have a passage of ``least`` shingles in common. The point is
    ``at`` the least shingle of one of them."""

    def points(seed: np.ndarray, signature: np.ndarray, first: np.ndarray, centre: np.ndarray,
               end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, at = [np.empty(0, np.uint64)], [np.empty(0, np.int32)]
        # cells are in order of their start, so partners of each follow it until one starts too late
        ahead = np.minimum(np.searchsorted(first, end - least, side="right"), np.searchsorted(first, centre, side="right"))
        for step in range(1, int((ahead - np.arange(len(first))).max(initial=0))):
            i = np.flatnonzero(np.arange(len(first)) + step < ahead)
            j = i + step
            both = (np.minimum(end[i], end[j]) - first[j] >= least) & (seed[i] != seed[j]) & (centre[j] < end[i])
            i, j = i[both], j[both]
            low, high = np.minimum(signature[i], signature[j]), np.maximum(signature[i], signature[j])
            found.append((low * np.uint64(0xD6E8FEB86659FD93)) ^ (high >> np.uint64(7)) ^ high << np.uint64(9))
            at.append(np.where(signature[i] < signature[j], centre[i], centre[j]))
        each, own = np.unique(np.concatenate(found), return_index=True)
        return each, np.concatenate(at)[own]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []

        def closed(table: pa.Table) -> pa.RecordBatch:
            key, seed, signature, *places = (table.column(c).to_numpy() for c in ("key", "seed", "signature", "first", "centre", "end"))
            cuts = np.flatnonzero(np.diff(key)) + 1
            out = [(k[0], *points(*own)) for k, *own in zip(*(np.split(c, cuts) for c in (
                key, seed, signature.view(np.uint64), *places)), strict=True) if len(k)]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([p for _, p, _ in out] or [np.empty(0, np.uint64)]).view(np.int64)),
                 pa.array(np.repeat(np.array([k for k, _, _ in out], np.int64), [len(p) for _, p, _ in out])),
                 pa.array(np.concatenate([at for _, _, at in out] or [np.empty(0, np.int32)]))], names=["point", "key", "at"])

        for batch in batches:
            if not batch.num_rows:
                continue
            last = batch.column("key").to_numpy()
            cut = int(np.searchsorted(last, last[-1]))  # the last text may go on in the next batch
            if cut or rest and rest[-1].column("key")[0].as_py() != last[0]:
                yield closed(pa.Table.from_batches([*rest, batch.slice(0, cut)]))
                rest = []
            rest.append(batch.slice(cut))
        if rest:
            yield closed(pa.Table.from_batches(rest))

    return (hits.repartition("key").sortWithinPartitions("key", "first").select("key", "seed", "signature", "first", "centre", "end")
            .mapInArrow(run, "point bigint, key bigint, at int"))


def split_places(own: list[np.ndarray], at: list[np.ndarray], least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Points around the places ``at`` of some texts' shingles, and the number of
    the text of each, for ``PLACES`` places at a time. See ``split_points``."""
    size = max(1, (least + 1) // (BLOCKS + 1))
    # (start, end) of the blocks on either side of those left out
    sides = {((a, a + i), (a + i + 2, a + BLOCKS)) for a in range(-BLOCKS, 1) for i in range(1, BLOCKS - 2)}
    sides |= {((a, a + BLOCKS - 2),) * 2 for a in range(-BLOCKS, 3)}
    odd = 0xD6E8FEB86659FD93
    ends = np.cumsum([len(x) for x in own])
    every = np.concatenate(own)
    power, back = (np.cumprod(np.full(len(every) + 1, x, np.uint64)) for x in (odd, pow(odd, -1, 1 << 64)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(every * power[:-1])))

    def run(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the shingles from start to end, wherever they stand."""
        return (sums[end] - sums[start]) * back[start]

    def split(place: np.ndarray, low: np.ndarray, high: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Points around some places, and the text of each, which goes from low to high."""
        found, owner = [], []
        for number, (before, after) in enumerate(sorted(sides)):
            for more in (0, 1, 2) if before != after else (0,):
                ahead = more if after[0] > 0 else 0  # the part without the point moves
                a, b, c, d = (place + size * x for x in (*before, *after))
                a, b, c, d = a - more + ahead, b - more + ahead, c + ahead, d + ahead
                inside = (a >= low) & (d <= high)
                mixed = (run(a[inside], b[inside]) ^ every[place[inside]]) * np.uint64(0xFF51AFD7ED558CCD)
                mixed ^= mixed >> np.uint64(32)
                found.append((mixed + run(c[inside], d[inside]) + np.uint64(number)) * np.uint64(0x9FB21C651E98DF25))
                owner.append(text[inside])
        point, owner = np.concatenate(found), np.concatenate(owner)
        _, own = np.unique(point ^ owner.astype(np.uint64) * np.uint64(odd), return_index=True)
        return point[own], owner[own]

    # a shingle may recur: each place counts
    places = [np.flatnonzero(np.isin(x, x[i])) for x, i in zip(own, at, strict=True)]
    text = np.repeat(np.arange(len(own)), [len(x) for x in places])
    low = (ends - [len(x) for x in own])[text]
    place = np.concatenate(places) + low
    for i in range(0, len(place), PLACES):
        now = slice(i, i + PLACES)
        yield split(place[now], low[now], ends[text[now]], text[now])


def split_points(texts: DataFrame, points: DataFrame, least: int) -> DataFrame:
    """The meeting points of each text (``key``, ``at`` and what else goes with the
    key) split by their neighbourhood: a ``point`` for each way to leave out two
    neighbours of ``BLOCKS`` blocks of shingles around it.

    A passage of ``least`` shingles around a point reaches over that many blocks in a
    row, and a changed word spoils no more than two, side by side. So texts with such
    a passage in common meet again, while those that share a line of less than six
    tenths of its length do not. The blocks beyond the changed word may be one or two
    further on, for words put in.
    """
    named = [c for c in points.columns if c not in ("point", "at")]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                own = [shingles(raw) for raw in raw_texts(part, "text")]
                for point, owner in split_places(own, [at.values.to_numpy() for at in part.column("places")], least):
                    yield pa.RecordBatch.from_arrays([pa.array(point.view(np.int64)), *(part.column(c).take(pa.array(owner)) for c in named)],
                                                     names=["point", *named])

    places = stored(points.groupBy(*named).agg(F.collect_set("at").alias("places")), "places")
    return (texts.join(places, "key").select(*named, "places", "text")
            .mapInArrow(each, ", ".join(["point bigint", *(f"{c} bigint" for c in named)])))


def narrowed(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is among ``keys``, and a few others.

    A bitmap of bounded size tells them, so a join with ``keys`` does not shuffle
    the texts that have no part in it."""
    place = F.pmod(F.col("key"), F.lit(KEY_BITS))
    maps = (keys.select(F.floor(place / MAP_BITS).alias("map"), (place % MAP_BITS).alias("bit"))
            .groupBy("map").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bit = (place % MAP_BITS).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(maps), F.floor(place / MAP_BITS) == F.col("map"))
            .where(F.getbit(byte, bit % 8) == 1).select(*rows.columns))


def pairs_of_classes(points: DataFrame) -> DataFrame:
    """Where texts of several classes have a ``point`` in common, one text of each class
    (``key``) with one text of the first (``head``). Who stands for a class differs
    between points, as a text may be like some texts of a class only."""
    there = Window.partitionBy("point").orderBy("class", F.xxhash64("key", F.pmod("point", F.lit(ORDERS))))
    return (points.select("key", "class", F.first("key").over(there).alias("head"), F.first("class").over(there).alias("its"),
                          F.lag("class").over(there).alias("before"))
            .where("class != its and class != before")
            .select(F.least("head", "key").alias("head"), F.greatest("head", "key").alias("key")).distinct())


def widest(met: np.ndarray, cost: float, least: int) -> tuple[int, int] | None:
    """The longest stretch of ``least`` or more places in which those not
    ``met``, at ``cost`` each, do not outweigh the others. It starts and ends
    with a place that is met, where that leaves it long enough."""
    total = np.concatenate(([0], np.cumsum(np.where(met, 1.0, -cost))))
    ahead = np.maximum.accumulate(total[::-1])[::-1]
    ends = np.searchsorted(-ahead, -total, side="right") - 1
    first = int((ends - np.arange(len(total))).argmax())
    end = int(ends[first])
    if end - first < least:
        return None
    inner = np.flatnonzero(met[first:end]) + first
    low, high = int(inner[0]), int(inner[-1]) + 1
    end = min(end, max(high, low + least))
    return min(low, end - least), end


def similar_runs(own: np.ndarray, here: tuple[int, int], other: np.ndarray, low: int, high: int, least: int,
                 similarity: float, cost: float) -> tuple[int, int] | None:
    """The stretch of ``other``, between ``low`` and ``high``, that the stretch
    ``here`` of ``own`` is nearly equal to, or None. Shingles are ``numbered``."""
    told, seen = np.zeros((2, max(own.max(), other.max()) + 1), bool)
    told[own[here[0]:here[1]]] = True
    known = np.count_nonzero(told)
    part = other[low:high]
    met = told[part]
    if np.count_nonzero(met) >= similarity * known and (there := widest(met, cost, least)):
        seen[part[there[0]:there[1]]] = True
        both = np.count_nonzero(told & seen)
        if both >= similarity * (known + np.count_nonzero(seen) - both):
            return low + there[0], low + there[1]
    return None


def numbered(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both texts with small numbers for shingles, the same for equal ones."""
    _, number = np.unique(np.concatenate([own, other]), return_inverse=True)
    return number[:len(own)], number[len(own):]


def shared_stretch(own: np.ndarray, other: np.ndarray, least: int, similarity: float,
                   place: np.ndarray | None = None) -> tuple[int, int, int, int] | None:
    """The longest stretch of ``own`` that is nearly a stretch of ``other``: both
    as (first, end), or None below ``least`` shingles or ``similarity``. With a
    ``place`` for each shingle of ``own``, both are ``numbered`` already."""
    if place is None:
        own, other = numbered(own, other)
    place = places(own, other) if place is None else place
    met = place >= 0
    # a changed shingle may be missing on one side or on both; the last price leaves equal stretches only
    for price in (1, 1.5, 2, len(own) + 1):
        cost = similarity / (1 - similarity) * price
        if not (here := widest(met, cost, least)):
            return None
        inside = np.flatnonzero(met[here[0]:here[1]]) + here[0]
        middle = int(inside[len(inside) // 2])
        shift = int(place[middle]) - middle
        room = (here[1] - here[0]) // 4 + SHINGLE
        near = max(0, here[0] + shift - room), min(len(other), here[1] + shift + room)
        for low, high in dict.fromkeys((near, (0, len(other)))):  # most lie where they should
            if there := similar_runs(own, here, other, low, high, least, similarity, cost):
                return *here, *there
    return None


def places(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Where each of the ``numbered`` shingles of ``own`` first occurs in ``other``; -1 if nowhere."""
    first = np.full(max(own.max(initial=0), other.max(initial=0)) + 1, -1)
    first[other[::-1]] = np.arange(len(other))[::-1]
    return first[own]


def shared_stretches(own: np.ndarray, other: np.ndarray, least: int, similarity: float,
                     parts: list[tuple[int, int]] | None = None) -> Iterator[tuple[int, int, int, int]]:
    """All stretches of ``own``, or of some ``parts`` of it, that are nearly
    stretches of ``other``: both as (first, end). Shingles are ``numbered``."""
    place = places(own, other)
    total = np.concatenate(([0], np.cumsum(place >= 0)))
    parts = [(0, len(own))] if parts is None else parts
    while parts:
        low, high = parts.pop()
        if high - low < least:
            continue
        # a stretch has a run of the least length with few enough shingles missing
        runs = total[low + least:high + 1] - total[low:high + 1 - least]
        if runs.max() < (2 * similarity - 1) * least:
            continue
        if found := shared_stretch(own[low:high], other, least, similarity, place[low:high]):
            yield low + found[0], low + found[1], *found[2:]
            parts += [(low, low + found[0]), (low + found[1], high)]


def passages_of_both(own: np.ndarray, other: np.ndarray, least: int, similarity: float) -> tuple[list[dict], list[dict]]:
    """The stretches of ``own`` that are nearly stretches of ``other``, and the reverse."""
    own, other = numbered(own, other)
    found = list(shared_stretches(own, other, least, similarity))
    there = sorted((c, d) for _, _, c, d in found)
    if found:  # what is left of the other may hold a passage once more
        ends = np.maximum.accumulate([0, *(d for _, d in there)]).tolist()
        rest = [(a, b) for a, b in zip(ends, [*(c for c, _ in there), len(other)], strict=True) if b - a >= least]
        there += [(a, b) for a, b, _, _ in shared_stretches(other, own, least, similarity, rest)] if rest else []
    return [{"first": a, "end": b} for a, b, _, _ in found], [{"first": a, "end": b} for a, b in there]


def compared(texts: DataFrame, pairs: DataFrame, least: int, similarity: float) -> DataFrame:
    """The pairs (``head``, ``key``) that share passages, with the passages in each
    as spans of shingles.

    A head's text is sent once for about ``MEMBERS`` texts that it is compared
    with, ahead of them, so a task holds one text's shingles at a time.
    """
    parts = pairs.groupBy("head").agg(F.ceil(F.count("*") / MEMBERS).alias("parts"))
    dealt = pairs.join(parts, "head").select("head", "key", F.pmod(F.xxhash64("key"), "parts").alias("part"), F.lit(1).alias("rank"))
    heads = parts.select("head", F.col("head").alias("key"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"),
                         F.lit(0).alias("rank"))
    sent = texts.join(stored(dealt.unionByName(heads), "dealt"), "key")
    span = "array<struct<first:int,end:int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.empty(0, np.uint64)
        for batch in unpacked(batches):
            for part in slices(batch):
                rows = []
                for name, key, rank, raw in zip(*(part.column(c).to_pylist() for c in ("head", "key", "rank")),
                                                raw_texts(part, "text"), strict=True):
                    own = shingles(raw)
                    if rank == 0:
                        head = own
                        continue
                    in_key, in_head = passages_of_both(own, head, least, similarity)
                    if in_key:
                        rows.append({"head": name, "key": key, "in_head": in_head, "in_key": in_key})
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    schema = StructType.fromDDL(f"head bigint, key bigint, in_head {span}, in_key {span}")
    arrow = to_arrow_schema(schema)
    return (sent.repartition("head", "part").sortWithinPartitions("head", "part", "rank")
            .select("head", "key", "rank", "text").mapInArrow(run, schema))


def shared_passages(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = 50,
                    similarity: float = 0.8) -> DataFrame:
    """One row per document that shares a passage with another document.

    ``passages`` are runs of words (start, end exclusive, from 0) of ``words``
    or more that are found elsewhere with a Jaccard similarity of five-word
    shingles of at least ``similarity``; ``class_id`` is the smallest document
    id that shared passages lead to, ``n_links`` the number of its passages.
    Words are runs of letters and digits, ASCII case aside. A passage that recurs
    only within its own document does not count. Null, empty and short texts share
    nothing; repeated rows share their whole text.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("key"))
    least = words - SHINGLE + 1
    ids = rows.select("doc_id", "key", F.octet_length("text").alias("size"))
    # tables joined with the texts are stored, so that Spark knows their size: while small, they spare the texts a shuffle
    repeated = stored(ids.groupBy("key").count().where("count > 1").select("key"), "repeated")

    def different(texts: DataFrame) -> DataFrame:
        """Each different text once."""
        return texts.join(repeated, "key", "left_anti").unionByName(texts.join(repeated, "key", "left_semi").dropDuplicates(["key"]))

    texts = rows.select("text", "key")
    points = meeting_points(of_several(corpus_cells(different(texts), least), "signature", "key"), least)
    met = stored(met_texts(points), "points")
    pairs = stored(met.select("head", "key").distinct(), "pairs")
    found = stored(compared(packed(different(narrowed(texts, both_keys(pairs)))), pairs, least, similarity), "links")
    classes = stored(connected_components(found.select(F.col("key").alias("src"), F.col("head").alias("dst"))), "classes")

    # texts that met but were not compared with each other, and are in different classes so far
    known = with_class(met.where("crowded").select("point", "key", "at"), classes)
    mixed = stored(of_several(known, "point", "class"), "mixed")
    split = split_points(different(narrowed(texts, mixed)), mixed, least)
    more = pairs_of_classes(split).join(pairs, ["head", "key"], "left_anti")
    more = stored(more, "pairs")
    found = found.unionByName(stored(compared(packed(different(narrowed(texts, both_keys(more)))), more, least, similarity), "links"))
    classes = connected_components(found.select(F.col("key").alias("src"), F.col("head").alias("dst")))

    whole = with_python_columns(texts.join(repeated, "key", "left_semi"), "end int",
                                lambda part: {"end": [len(shingles(raw or b"")) for raw in raw_texts(part, "text")]})
    whole = whole.where(F.col("end") >= least).groupBy("key").agg(F.lit(0).alias("first"), F.max("end").alias("end"))
    spans = (found.select("key", F.inline("in_key")).unionByName(found.select(F.col("head").alias("key"), F.inline("in_head")))
             .unionByName(whole))
    spans = spans.groupBy("key").agg(merged_spans(F.collect_set(
        F.struct(F.col("first").cast("bigint").alias("start"), (F.col("end") + SHINGLE - 1).cast("bigint").alias("end")))).alias("passages"))
    spans = spans.join(classes.select(F.col("node").alias("key"), "head"), "key", "left").withColumn("head", F.coalesce("head", "key"))
    marked = cut_lineage(ids.join(spans, "key"))
    first = marked.groupBy("head").agg(F.min("doc_id").alias("class_id"))
    return marked.join(first, "head").select(F.col("doc_id").alias(doc_id), "class_id", F.size("passages").cast("bigint").alias("n_links"), "passages")


def of_several(rows: DataFrame, group: str, value: str) -> DataFrame:
    """The rows of each ``group`` that has more than one ``value``."""
    there = Window.partitionBy(group)
    return (rows.select("*", F.min(value).over(there).alias("least"), F.max(value).over(there).alias("most"))
            .where("least != most").drop("least", "most"))


def met_texts(points: DataFrame) -> DataFrame:
    """Every text at a ``point`` but the first, which is its ``head`` there. A point
    is ``crowded`` if that leaves several, which a comparison with the head does
    not compare with each other."""
    there = Window.partitionBy("point")
    return (points.select("*", F.min("key").over(there).alias("head"), F.max("key").over(there).alias("last")).where("key != head")
            .select("point", "key", "at", "head", (F.min("key").over(there) != F.col("last")).alias("crowded")))


def both_keys(pairs: DataFrame) -> DataFrame:
    """The ``key`` of every text in the pairs."""
    return pairs.select("key").unionByName(pairs.select(F.col("head").alias("key")))


def with_class(points: DataFrame, classes: DataFrame) -> DataFrame:
    """``points`` with the ``class`` of each text, its own key if it is in none."""
    return (points.join(classes.select(F.col("node").alias("key"), F.col("head").alias("class")), "key", "left")
            .withColumn("class", F.coalesce("class", "key")))


def merged_spans(spans: Column) -> Column:
    """The union of (start, end) spans, in order."""
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return F.aggregate(F.array_sort(spans), empty, lambda done, s: F.when(
        (F.size(done) > 0) & (s["start"] <= F.element_at(done, -1)["end"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
