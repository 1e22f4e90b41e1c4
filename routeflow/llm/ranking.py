"""Ranked lexical search: the best documents for every item of a query table.

The documents of a slice are indexed by Bloom signatures kept bit-sliced: one
bitmap over the documents for each bit of a signature. A term may be present
where the bitmaps of all its bits are set, which can be too often but never too
seldom, so the weighted sum of these bitmaps is an upper bound of each
document's score. Terms used two and four times have bits of their own, which
keeps the bound close. Only documents whose bound reaches the item's k-th best
score so far are scored exactly.

Scores are integers and do not depend on how the documents are split. A task
hands on k documents an item at most, whatever it reads.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from routeflow.llm.decontamination import words_of
from routeflow.llm.frames import raw_texts, slices

# Bytes of item texts searched for in one pass over the documents.
BLOCK_BYTES = 16 << 20
PANEL_ITEMS = 256  # items whose weights form one matrix
USES = (1, 2, 4)  # uses of a term in a document from which it has further bits
BITS_PER_TERM = 16
# Two bits for a term at each level; odd factors spread its hash differently.
FACTORS = np.random.default_rng(0).integers(1 << 62, 1 << 63, (len(USES), 2), np.uint64) | np.uint64(1)


def saturation(uses: int, norm: int) -> int:
    """What ``uses`` of a term in a document of length norm ``norm`` are worth."""
    return 1_000_000_000 * uses // (1000 * uses + 8 * norm)


def hashes(terms) -> np.ndarray:
    """Hashes of words, comparable within one process."""
    return np.fromiter(map(hash, terms), np.int64, len(terms)).view(np.uint64)


class Signatures:
    """Bit-sliced signatures of 2 ** ``width`` bits of the documents ``counts``."""

    def __init__(self, counts: list[Counter], width: int):
        self.size, self.shift = len(counts), np.uint64(64 - width)
        self.bitmaps = np.zeros((1 << width, -(-self.size // 8)), np.uint8)
        for i, own in enumerate(counts):
            terms, uses = hashes(own), np.fromiter(own.values(), np.int64, len(own))
            for level, least in enumerate(USES):
                for factor in FACTORS[level]:
                    self.bitmaps[(terms[uses >= least] * factor) >> self.shift, i >> 3] |= np.uint8(1 << (i & 7))

    def maybe(self, terms: np.ndarray, level: int) -> np.ndarray:
        """For each hashed term and document, 1 if it may be used that often."""
        first, second = ((terms * factor) >> self.shift for factor in FACTORS[level])
        return np.unpackbits(self.bitmaps[first] & self.bitmaps[second], axis=1, count=self.size, bitorder="little")


class Panel:
    """Some items, their terms' weights, and the best documents of each so far."""

    def __init__(self, items: list[tuple[int, list[tuple[bytes, int]]]], k: int):
        self.items, self.k = items, k
        self.best: list[list[tuple]] = [[] for _ in items]
        terms = {t: i for i, t in enumerate(dict.fromkeys(t for _, own in items for t, _ in own))}
        self.terms = hashes(terms)
        self.weights = np.zeros((len(items), len(terms)))
        for row, (_, own) in zip(self.weights, items, strict=True):
            row[[terms[t] for t, _ in own]] = [w for _, w in own]

    def bounds(self, signatures: Signatures, counts: list[Counter], norms: list[int]) -> np.ndarray:
        """No document scores higher for an item than its bound."""
        most = [[saturation(u, m) for m in norms] for u in (USES[1] - 1, USES[2] - 1)]
        most.append([saturation(max(own.values(), default=1), m) for own, m in zip(counts, norms, strict=True)])
        out, before = np.zeros((len(self.items), len(counts))), np.zeros(len(counts))
        for level, worth in enumerate(np.array(most, float)):
            worth = np.maximum(worth, before)
            out += (self.weights @ signatures.maybe(self.terms, level)) * (worth - before)
            before = worth
        return out

    def search(self, signatures: Signatures, ids: list, counts: list[Counter], norms: list[int]) -> None:
        bounds = self.bounds(signatures, counts, norms)
        order = np.argsort(-bounds, axis=1)
        for (_, terms), best, bound, ranked in zip(self.items, self.best, bounds, order, strict=True):
            for start in range(0, len(ranked), self.k):
                near = ranked[start:start + self.k]
                near = near[bound[near] >= max(1, -best[-1][0] if len(best) == self.k else 1)].tolist()
                if not near:
                    break
                for i in near:
                    own, norm = counts[i], norms[i]
                    score = sum(w * saturation(own[t], norm) for t, w in terms if t in own)
                    if score:
                        best.append((-score, ids[i] is not None, ids[i]))
                best.sort()
                del best[self.k:]


def term_statistics(texts: DataFrame, wanted: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Texts with a term, terms of all texts, and the texts holding each of
    ``wanted``; every task sends one row a term."""
    sent = texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        filled = length = 0
        for batch in batches:
            for raw in raw_texts(batch, batch.schema.names[0]):
                words = words_of(raw)
                filled += bool(words)
                length += len(words)
                held.update(sent.value.intersection(words))
        names, numbers = [None, b"", *held], [filled, length, *held.values()]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(numbers, pa.int64())], names=["term", "n"])

    rows = texts.mapInArrow(run, "term binary, n bigint").groupBy("term").agg(F.sum("n")).collect()
    found = {None if r[0] is None else bytes(r[0]): r[1] for r in rows}
    return found.pop(None, 0), found.pop(b"", 0), found


def rank_documents(documents: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``, only scores above 0.

    Every text is read whole and every document competes. An item is searched
    by its distinct terms; rows with one id are one item, and a null id is an
    id of its own. Rarer terms weigh more, further uses of a term count less,
    and long documents are held to more uses. Equal scores rank by ascending id,
    null first. Repeated documents rank one after the other. A null text has no
    terms: such a document is never found and such an item finds nothing, as
    with empty tables. Other columns play no part.
    """
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    asked = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where(F.length("text") > 0)
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        part = rank_block(docs, own, k)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("item_id").alias(item_id), "rank", F.col("doc_id").alias(doc_id), "score")


def rank_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    terms: dict = {}
    for item, text in items.collect():
        terms.setdefault(item, {}).update(dict.fromkeys(words_of(text.encode())))
    texts, length, held = term_statistics(docs.select("text"), {t for own in terms.values() for t in own})
    weight = {t: math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for t, n in held.items()}
    ids = list(terms)
    rows = [(i, [(t, weight[t]) for t in own if weight.get(t)]) for i, own in enumerate(terms.values())]
    sent = docs.sparkSession.sparkContext.broadcast([row for row in rows if row[1]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        panels = [Panel(sent.value[i:i + PANEL_ITEMS], k) for i in range(0, len(sent.value), PANEL_ITEMS)]
        kind = None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for part in slices(batch):
                sized: dict[int, list] = {}  # documents of about one size share a width
                for doc, raw in zip(part.column("doc_id").to_pylist(), raw_texts(part, "text"), strict=True):
                    words = words_of(raw)
                    if words:
                        own = Counter(words)
                        norm = 10 + 90 * len(words) * texts // length
                        sized.setdefault((BITS_PER_TERM * len(own)).bit_length(), []).append((doc, own, norm))
                for width, group in sized.items():
                    names, counts, norms = zip(*group, strict=True)
                    signatures = Signatures(counts, width)
                    for panel in panels:
                        panel.search(signatures, names, counts, norms)
        best = [(i, doc, -score) for panel in panels for (i, _), own in zip(panel.items, panel.best, strict=True)
                for score, _, doc in own]
        if best:
            item, doc, score = zip(*best, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc, kind), pa.array(score, pa.int64())],
                                             names=["item", "doc_id", "score"])

    schema = StructType.fromDDL("item int, score bigint")
    schema = StructType([schema["item"], StructField("doc_id", docs.schema["doc_id"].dataType), schema["score"]])
    top = docs.mapInArrow(run, schema)
    # first within shares of the documents, so that no task gets an item's rows from all tasks
    for by in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(256))], ["item"]):
        ordered = Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id")
        top = top.withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame(list(enumerate(ids)), StructType(
        [schema["item"], StructField("item_id", items.schema["item_id"].dataType)]))
    return top.join(names, "item").select("item_id", "rank", "doc_id", "score")
