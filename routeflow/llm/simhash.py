"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked at a
small Hamming distance and joined into components.

Documents with one fingerprint collapse first. Two fingerprints that differ in
at most ``r`` bits agree on at least one of ``r + 1`` groups of bits, so each
fingerprint goes to ``r + 1`` shards, one for each group's value. A shard is
searched with a BK-tree, whose children are keyed by their Hamming distance to
the parent: a query follows only the edges within the radius. A shard hands on
a spanning forest of its links, never all pairs, and a crowded shard is split
by further bits before it is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeflow.llm.components import connected_components
from routeflow.llm.frames import cut_lineage, passing_through, raw_texts, with_python_columns

SHARD_ROWS = 20_000
SEED = 42


def fingerprint(raw: bytes | None, shingle: int = 3) -> int:
    """Bits set in more than half the shingles' hashes; 0 without words."""
    words = raw.lower().split() if raw else []
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        block = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def with_fingerprint(documents: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``documents`` with the column ``simhash``, the fingerprint as a signed long."""

    def compute(part: pa.RecordBatch) -> dict[str, list]:
        found = np.array([fingerprint(raw, shingle) for raw in raw_texts(part, text)], np.uint64)
        return {"simhash": found.view(np.int64)}

    return with_python_columns(documents, "simhash bigint", compute)


def bit_groups(fixed: int, parts: int) -> list[int]:
    """``fixed`` joined with each of ``parts`` groups of the bits it lacks."""
    free = [b for b in range(64) if not fixed >> b & 1]
    return [fixed | sum(1 << b for b in group.tolist()) for group in np.array_split(free, parts) if len(group)]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def tree_links(values: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct ``values``, the index of its cluster's head,
    clusters being joined by distances of at most ``radius``.

    A BK-tree walked for all queries at once: a node passes a query on to the
    children whose key differs from the query's distance by no more than the
    radius. A value is a query only at nodes inserted before it.
    """
    heads = np.arange(len(values))
    stack = [(heads.copy(), heads.copy())]
    while stack:
        members, queries = stack.pop()
        node, members = members[0], members[1:]
        queries = queries[queries > node]
        if not len(queries):
            continue
        away = np.bitwise_count(values[queries] ^ values[node]).astype(np.int8)
        met = heads[queries[away <= radius]]
        for other in np.unique(met[met != heads[node]]).tolist():
            low, high = sorted((int(heads[node]), other))
            heads[heads == high] = low
        if len(members):
            keys = np.bitwise_count(values[members] ^ values[node]).astype(np.int8)
            for key in np.unique(keys).tolist():
                stack.append((members[keys == key], queries[np.abs(away - key) <= radius]))
    return heads


def shard_links(shards: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) that join the near fingerprints of each shard."""

    def links(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        heads = tree_links(values.view(np.uint64), radius)
        tied = np.flatnonzero(heads != np.arange(len(heads)))
        return values[tied], values[heads[tied]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] = []  # of a shard that the next batch may go on with
        last = None

        def closed(groups: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            found = [links(g) for g in groups if len(g) > 1]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([f[i] for f in found])) for i in (0, 1)], names=["src", "dst"])

        for batch in batches:
            if not batch.num_rows:
                continue
            mask, value, node = (batch.column(i).to_numpy() for i in range(3))
            cuts = np.flatnonzero((mask[1:] != mask[:-1]) | (value[1:] != value[:-1])) + 1
            groups = np.split(node, cuts)
            if last == (mask[0], value[0]):
                groups[0] = np.concatenate([*rest, groups[0]])
            elif rest:
                groups.insert(0, np.concatenate(rest))
            rest, last = [groups.pop()], (mask[-1], value[-1])
            yield from closed(groups)
        if rest:
            yield from closed([np.concatenate(rest)])

    return (shards.repartition("mask", "value").sortWithinPartitions("mask", "value", "node")
            .select("mask", "value", "node").mapInArrow(run, "src bigint, dst bigint"))


def near_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links that join all fingerprints ``node`` within ``radius`` bits."""
    level = bit_groups(0, radius + 1)
    shards = nodes.select("node", F.explode(F.array(*[F.lit(signed(m)) for m in level])).alias("mask"))
    out = None
    while True:
        shards = shards.withColumn("value", F.col("node").bitwiseAND(F.col("mask")))
        crowded = shards.groupBy("mask", "value").count().where(F.col("count") > SHARD_ROWS).drop("count")
        crowded = cut_lineage(crowded)
        if crowded.isEmpty():
            found = shard_links(shards, radius)
            return found if out is None else out.unionByName(found)
        found = shard_links(shards.join(crowded, ["mask", "value"], "left_anti"), radius)
        out = found if out is None else out.unionByName(found)
        finer = {m: bit_groups(m, radius + 1) for m in level}
        table = F.create_map(*[x for m, own in finer.items()
                               for x in (F.lit(signed(m)), F.array(*[F.lit(signed(o)) for o in own]))])
        shards = (shards.join(crowded, ["mask", "value"], "left_semi")
                  .select("node", F.explode(table[F.col("mask")]).alias("mask")))
        level = sorted({o for own in finer.values() for o in own})


def simhash_components(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                       shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: its id, ``simhash`` and ``component_id``.

    Documents are linked where their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest document id that
    links reach. A text without words, null included, has fingerprint 0 and is
    linked like any other. Repeated rows stay repeated. A null id takes part
    but is smallest only where its component has no other.
    """
    marked = cut_lineage(with_fingerprint(
        documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle).drop("text"))
    return marked.join(component_of(marked, max_distance), "simhash").select(
        F.col("doc_id").alias(doc_id), "simhash", "component_id")


def component_of(marked: DataFrame, max_distance: int) -> DataFrame:
    """``head`` (one of its fingerprints) and ``component_id`` of the component of
    each distinct ``simhash`` among rows with ``doc_id``."""
    nodes = cut_lineage(marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")))
    heads = connected_components(near_links(nodes.select(F.col("simhash").alias("node")), max_distance))
    nodes = nodes.join(heads.select(F.col("node").alias("simhash"), "head"), "simhash", "left")
    nodes = nodes.withColumn("head", F.coalesce("head", "simhash"))
    first = nodes.groupBy("head").agg(F.min("first_id").alias("component_id"))
    return nodes.join(first, "head").select("simhash", "head", "component_id")


def keep_one_per_component(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                           shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``documents`` with one row of each SimHash component, that of the
    smallest id (a null id counts as larger than any other)."""
    def first_ones(rows: DataFrame) -> DataFrame:
        """Rows are chosen by their ids, fingerprints and a hash of the text alone."""
        rows = rows.withColumn("mark", F.xxhash64(text))
        narrow = cut_lineage(with_fingerprint(rows.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), "mark"), "text", shingle)
                             .drop("text"))
        same = F.struct("simhash", "mark")
        keep = (narrow.join(component_of(narrow, max_distance), "simhash").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
                .groupBy("head", "component_id", "simhash", "mark").agg(F.count("*").alias("n"))
                .groupBy("head", "component_id").agg(F.min_by(F.struct("mark", "n"), same).alias("kept"))
                .select(F.col("component_id").alias("kept_id"), F.col("kept.mark").alias("kept_mark"), F.col("kept.n").alias("n_rows")))
        keep = cut_lineage(keep)

        def kept(which: Column) -> DataFrame:
            own = F.col(doc_id).eqNullSafe(F.col("kept_id")) & F.col("mark").eqNullSafe(F.col("kept_mark"))
            return rows.join(keep.where(which), own, "left_semi")

        repeated = F.col("n_rows") > 1
        return kept(~repeated).unionByName(kept(repeated).dropDuplicates([doc_id, "mark"]))

    return passing_through(documents, ["mark", "kept_id", "kept_mark", "n_rows"], first_ones)
