"""Approximate nearest neighbours by stable projections.

Vectors are projected to a few dimensions with Gaussian weights, which keep
distances in distribution: the squared projected distance of two vectors,
divided by their squared distance, follows a chi-square law. A kd-tree hands
out projected neighbours from near to far; each is measured on the original
vectors, until the law says that a closer one would almost surely have come up
already. Trees cover bounded runs of rows, queries go out in bounded blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeflow.llm.frames import cut_lineage

PROJECTED = 8  # an even number, for which the chi-square law has a closed form
TREE_ROWS = 16_384
QUERY_ROWS = 8_192
LEAF_ROWS = 32
CERTAINTY = 0.99


def chi_square(x: float) -> float:
    """Share of the chi-square law with ``PROJECTED`` degrees below ``x``."""
    half = x / 2
    return 1 - math.exp(-half) * sum(half ** i / math.factorial(i) for i in range(PROJECTED // 2))


class ProjectedTree:
    """A kd-tree over the projections of some vectors, its leaves as boxes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.weights = np.random.default_rng(vectors.shape[1]).normal(size=(vectors.shape[1], PROJECTED))
        low = vectors @ self.weights
        leaves, stack = [], [np.arange(len(ids))]
        while stack:
            rows = stack.pop()
            if len(rows) <= LEAF_ROWS:
                leaves.append(rows)
                continue
            axis = np.ptp(low[rows], axis=0).argmax()
            split = np.argpartition(low[rows, axis], len(rows) // 2)
            stack += [rows[split[:len(rows) // 2]], rows[split[len(rows) // 2:]]]
        order = np.concatenate(leaves)
        self.ids, self.vectors = ids[order], vectors[order]
        self.ends = np.cumsum([len(leaf) for leaf in leaves])
        self.floor = np.stack([low[leaf].min(0) for leaf in leaves])
        self.roof = np.stack([low[leaf].max(0) for leaf in leaves])

    def search(self, own: int, query: np.ndarray, k: int, step: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest found, own id left out."""
        at = query @ self.weights
        away = np.linalg.norm(np.maximum(0, np.maximum(self.floor - at, at - self.roof)), axis=1)
        order = np.argsort(away, kind="stable")
        ids, far = np.empty(0, np.int64), np.empty(0)
        for i in range(0, len(order), step):
            if len(far) == k and (far[-1] == 0 and away[order[i]] > 0
                                  or far[-1] > 0 and chi_square((away[order[i]] / far[-1]) ** 2) >= CERTAINTY):
                break
            rows = np.concatenate([np.arange(self.ends[b - 1] if b else 0, self.ends[b]) for b in order[i:i + step].tolist()])
            rows = rows[self.ids[rows] != own]
            found = np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))
            ids, far = np.concatenate([ids, self.ids[rows]]), np.concatenate([far, found])
            best = np.lexsort((ids, far))[:k]
            ids, far = ids[best], far[best]
        return ids, far


def usable(vec_id: Column, vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vec_id.isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: Column, *, vec_id: str = "vec_id",
                       vector: str = "embedding", k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each row that ``queries`` selects.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance in double precision; equal distances go to the smaller
    id. Rows with the query's id are not its candidates. Vectors that are
    null, all zero or hold a null or non-finite value take no part, nor do
    rows without an id; vectors of different lengths are never compared.
    Repeated rows count once.
    """
    rows = vectors.where(usable(F.col(vec_id), F.col(vector)))
    asked = cut_lineage(rows.where(queries).select(F.col(vec_id).cast("bigint").alias("id"),
                                                   F.col(vector).cast("array<double>").alias("v")).distinct())
    blocks = 1 + asked.count() // QUERY_ROWS
    stored = rows.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("id", "v"), F.lit(blocks)) == block).collect()
        sent = vectors.sparkSession.sparkContext.broadcast([(r.id, np.array(r.v)) for r in own])
        part = stored.mapInArrow(searcher(sent, k), "query long, query_id long, vec_id long, score double")
        part = part.withColumn("block", F.lit(block))
        found = part if found is None else found.unionByName(part)
    # one row for each candidate, however often its row is repeated
    found = found.groupBy("block", "query", "query_id", "vec_id").agg(F.min("score").alias("score"))
    near = Window.partitionBy("block", "query").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def searcher(sent, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}  # ids and vectors by length of the vectors

        def searched(size: int) -> Iterator[pa.RecordBatch]:
            ids, rows = (np.concatenate(x) for x in held.pop(size))
            _, first = np.unique(np.column_stack([ids, np.ascontiguousarray(rows).view(np.int64)]), axis=0, return_index=True)
            tree = ProjectedTree(ids[first], rows[first])
            out: list[list] = [[], [], [], []]
            for number, (own, query) in enumerate(sent.value):
                if len(query) == size:
                    near, far = tree.search(own, query, k)
                    for column, values in zip(out, ([number] * len(near), [own] * len(near), near, far), strict=True):
                        column.extend(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(out, [pa.int64()] * 3 + [pa.float64()], strict=True)],
                names=["query", "query_id", "vec_id", "score"])

        for batch in batches:
            for start in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(start, TREE_ROWS)
                ids, lists = part.column(0).to_numpy(), part.column(1)
                sizes = lists.value_lengths().to_numpy()
                for size in np.unique(sizes).tolist():
                    own = np.flatnonzero(sizes == size)
                    values = lists.take(pa.array(own)).flatten().to_numpy().reshape(-1, size)
                    kept = held.setdefault(size, ([], []))
                    kept[0].append(ids[own])
                    kept[1].append(values)
                    if sum(map(len, kept[0])) >= TREE_ROWS:
                        yield from searched(size)
        for size in list(held):
            yield from searched(size)

    return run
