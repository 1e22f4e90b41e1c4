"""Packing documents into training sequences of a fixed number of tokens.

A grouping genetic algorithm works on whole sequences: a crossover injects
well-filled sequences of one packing into another, removes the sequences that
hold the same documents, and best-fits the documents left over. Documents are
dealt to shards of bounded size; several islands evolve packings of each shard
as separate tasks, and after every round the best packing of an island
migrates to the next one.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm.frames import cut_lineage, slices
from routeflow.llm.tokens import TextEncoder

SHARD_PIECES = 4096
ISLANDS = 2
ROUNDS = 2
END_OF_TEXT = b"\0\0\0\0"

ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of a file, loaded once in each Python worker."""
    if path not in ENCODERS:
        ENCODERS[path] = TextEncoder(path)
    return ENCODERS[path]


def token_pieces(documents: DataFrame, tokenizer: str, *, doc_id: str, text: str, length: int) -> DataFrame:
    """Each document's tokens and an end mark (id 0), cut into pieces of
    ``length`` tokens; a rest makes the first piece."""
    schema = f"key bigint, `{doc_id}` {documents.schema[doc_id].dataType.simpleString()}, piece int, " \
             "start bigint, length bigint, ids_crc32 bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, key = encoder(tokenizer).encode, TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch):
                rows: list[tuple] = []
                for own, words in zip(part.column(0), part.column(1).to_pylist(), strict=True):
                    ids = encode(words or "") + END_OF_TEXT
                    cuts = [0, *range(len(ids) % (4 * length) or 4 * length, len(ids) + 1, 4 * length)]
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append((key, own, i, a // 4, (b - a) // 4, zlib.crc32(ids[a:b])))
                        key += 1
                columns = list(zip(*rows, strict=True))
                types = [pa.int64(), part.schema.types[0], pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.as_py() for x in c] if i == 1 else c, t)
                     for i, (c, t) in enumerate(zip(columns, types, strict=True))],
                    names=["key", doc_id, "piece", "start", "length", "ids_crc32"])

    return documents.select(doc_id, text).mapInArrow(run, schema)


class Packing:
    """Items by sequence, with the room left in each."""

    def __init__(self, sizes: list[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.bins: list[list[int]] = []
        self.room: list[int] = []

    def add(self, items: list[int]) -> None:
        self.bins.append(items)
        self.room.append(self.capacity - sum(self.sizes[i] for i in items))

    def best_fit(self, items: list[int]) -> None:
        """Put each item where it leaves the least room, else into a new bin."""
        by_room: dict[int, list[int]] = {}
        some = 0  # bit r is set while a bin with room r is listed
        for b, room in enumerate(self.room):
            by_room.setdefault(room, []).append(b)
            some |= 1 << room
        for i in items:
            size = self.sizes[i]
            fitting = some >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                b = by_room[room].pop()
                if not by_room[room]:
                    some ^= 1 << room
                self.bins[b].append(i)
            else:
                b, room = len(self.bins), self.capacity
                self.bins.append([i])
                self.room.append(room)
            self.room[b] = room - size
            by_room.setdefault(room - size, []).append(b)
            some |= 1 << (room - size)

    def worth(self) -> tuple[int, int]:
        """Fewer bins first, then room gathered in few of them."""
        return -len(self.bins), sum(r * r for r in self.room)

    def cross(self, other: Packing, rng: random.Random) -> Packing:
        """This packing with some of the fullest bins of ``other`` injected."""
        fullest = sorted(range(len(other.bins)), key=other.room.__getitem__)
        fullest = fullest[:max(1, len(fullest) // 2)]
        injected = rng.sample(fullest, max(1, len(fullest) // 2))
        taken = {i for b in injected for i in other.bins[b]}
        child, displaced = Packing(self.sizes, self.capacity), []
        for b in injected:
            child.add(list(other.bins[b]))
        loose = rng.random() * 0.1  # some ill-filled bins are opened as well
        for items, room in zip(self.bins, self.room, strict=True):
            if taken.isdisjoint(items) and (not room or rng.random() > loose):
                child.bins.append(list(items))
                child.room.append(room)
            else:
                displaced += [i for i in items if i not in taken]
        child.best_fit(sorted(displaced, key=self.sizes.__getitem__, reverse=True))
        return child


def evolve(sizes: list[int], capacity: int, seeds: list[list[int]], seed: int, *, population: int = 4,
           generations: int = 12) -> list[int]:
    """The bin of each item in the best packing found; ``seeds`` are packings to
    start from. Evolution stops when no packing can have fewer bins."""
    rng = random.Random(seed)
    least = -(-sum(sizes) // capacity)
    pool = []
    for bins in seeds:
        packing, groups = Packing(sizes, capacity), {}
        for i, b in enumerate(bins):
            groups.setdefault(b, []).append(i)
        for items in groups.values():
            packing.add(items)
        pool.append(packing)
    while len(pool) < population and not any(len(p.bins) == least for p in pool):
        noise = 0.02 * len(pool)
        order = sorted(range(len(sizes)), key=lambda i: -sizes[i] * (1 + noise * rng.random()))
        packing = Packing(sizes, capacity)
        packing.best_fit(order)
        pool.append(packing)
    for _ in range(generations):
        pool.sort(key=Packing.worth, reverse=True)
        if len(pool[0].bins) == least:
            break
        mother, father = pool[0], rng.choice(pool[1:])
        pool[-1] = (mother.cross(father, rng) if rng.random() < 0.5 else father.cross(mother, rng))
    best = max(pool, key=Packing.worth)
    out = [0] * len(sizes)
    for b, items in enumerate(best.bins):
        for i in items:
            out[i] = b
    return out


ISLAND = "shard bigint, island int, keys array<bigint>, sizes array<int>, bins array<int>, used int"


def pack_documents(documents: DataFrame, tokenizer: str, *, doc_id: str = "doc_id", text: str = "text",
                   length: int = 2048) -> DataFrame:
    """One row per piece of a document with its place in a sequence.

    ``piece`` counts from 0, ``start`` is the number of the document's tokens
    before it, ``length`` its tokens, ``ids_crc32`` the checksum of its ids as
    little-endian 32-bit numbers; ``sequence_id`` and ``offset`` say where it
    goes. Only documents longer than ``length`` are cut. A null or empty text
    is one piece with just the end mark; repeated rows and null ids are packed
    like any other. ``tokenizer`` is a byte-level BPE file that every executor
    can read.
    """
    pieces = cut_lineage(token_pieces(documents, tokenizer, doc_id=doc_id, text=text, length=length))
    open_pieces = pieces.where(F.col("length") < length)
    shards = 1 + open_pieces.count() // SHARD_PIECES

    def first(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        return packed(keys, rows["key"].tolist(), rows["length"].tolist(), [])

    def later(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("used")
        return packed(keys, rows["keys"].iloc[0].tolist(), rows["sizes"].iloc[0].tolist(),
                      [b.tolist() for b in rows["bins"]])

    def packed(keys: tuple, own: list[int], sizes: list[int], seeds: list[list[int]]) -> pd.DataFrame:
        bins = evolve(sizes, length, seeds, zlib.crc32(repr((keys, len(seeds))).encode()))
        return pd.DataFrame({"shard": [keys[0]], "island": [keys[1]], "keys": [own], "sizes": [sizes],
                             "bins": [bins], "used": [max(bins) + 1]})

    elites = (open_pieces.select("key", "length", F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"),
                                 F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"))
              .groupBy("shard", "island").applyInPandas(first, ISLAND))
    for _ in range(ROUNDS - 1):
        elites = cut_lineage(elites)
        migrants = elites.withColumn("island", ((F.col("island") + 1) % ISLANDS).cast("int"))
        elites = elites.unionByName(migrants).groupBy("shard", "island").applyInPandas(later, ISLAND)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                free = [0] * row["used"]
                offsets = []
                for b, size in zip(row["bins"], row["sizes"], strict=True):
                    offsets.append(free[b])
                    free[b] += size
                ids = [row["shard"] << 32 | b for b in row["bins"]]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (row["keys"], ids, offsets)],
                                                 names=["key", "sequence_id", "offset"])

    best = elites.groupBy("shard").agg(F.min_by(F.struct("keys", "sizes", "bins", "used"), F.struct("used", "island"))
                                       .alias("best")).select("shard", "best.*")
    placed = best.mapInArrow(places, "key bigint, sequence_id bigint, offset bigint")
    # a full piece is a sequence of its own, numbered below zero
    return pieces.join(placed, "key", "left").select(
        doc_id, "piece", "start", "length", "ids_crc32",
        F.coalesce("sequence_id", -1 - F.col("key")).alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).alias("offset"))
