"""Benchmark decontamination: find test passages inside training documents.

The word windows of the benchmark are broadcast as a hash set, in blocks of a
fixed number of bytes; documents are scanned once per block. A window of a
document is hashed only where all its words occur in the benchmark, and every
hash hit is verified on the words themselves.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm.frames import cut_lineage, passing_through, raw_texts, with_python_columns

# Bytes of benchmark windows held by one broadcast; a larger benchmark is
# searched in several passes.
BLOCK_BYTES = 64 << 20

# Lower-case ASCII letters; a byte of no word becomes a space. Words are runs
# of ASCII letters, digits and non-ASCII characters.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
             for b in range(256))

MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(raw: bytes | None) -> list[bytes]:
    return raw.translate(FOLD).split() if raw else []


def item_windows(items: DataFrame, item_id: str, text: str, n: int) -> DataFrame:
    """Distinct (words, item) pairs: each window of ``n`` words of an item, or
    all words of a shorter one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, raw in zip(batch.column(0).to_pylist(), raw_texts(batch, "text"), strict=True):
                words = words_of(raw)
                found = {b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} - {b""}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.binary()), pa.array([item] * len(found), pa.string())],
                    names=["words", "item"])

    return (items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
            .mapInArrow(run, "words binary, item string").distinct())


class Windows:
    """Windows of one block, searchable in a list of words."""

    def __init__(self, pairs: list[tuple[bytes, str | None]]):
        self.items: dict[bytes, list[str]] = {}
        for words, item in pairs:
            self.items.setdefault(words, []).extend([] if item is None else [item])
        self.ids: dict[bytes, int] = {}
        keys: dict[int, list[np.ndarray]] = {}
        for window in self.items:
            words = window.split(b" ")
            coded = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words], np.int64)
            keys.setdefault(len(words), []).append(coded)
        self.keys = {n: np.unique(self.key(np.stack(rows), n)) for n, rows in keys.items()}

    @staticmethod
    def key(coded: np.ndarray, n: int) -> np.ndarray:
        out = np.zeros(len(coded), np.uint64)
        for j in range(n):
            out = (out ^ coded[:, j].astype(np.uint64)) * MIX
            out ^= out >> np.uint64(29)
        return out

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans covered by windows, merged and in order, and their items."""
        get = self.ids.get
        coded = np.fromiter((get(w, 0) for w in words), np.int64, len(words))
        outside = np.concatenate(([0], np.cumsum(coded == 0)))
        hits, items = [], set()
        for n, keys in self.keys.items():
            if len(words) < n:
                continue
            starts = np.flatnonzero(outside[n:] == outside[:-n])
            if not len(starts):
                continue
            found = self.key(np.lib.stride_tricks.sliding_window_view(coded, n)[starts], n)
            for i in starts[np.isin(found, keys)].tolist():
                owners = self.items.get(b" ".join(words[i:i + n]))
                if owners is not None:
                    hits.append((i, i + n))
                    items.update(owners)
        return merged(hits), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def mark_benchmark_passages(documents: DataFrame, items: DataFrame, *, text: str = "text",
                            item_id: str = "item_id", item_text: str = "text",
                            window: int = 10) -> DataFrame:
    """``documents`` with three columns on the benchmark passages they hold.

    ``leak_words`` is the number of words of the text, ``leak_spans`` the runs
    of words covered by windows of items (start, end exclusive, from 0), and
    ``leak_items`` the ids of those items as sorted strings. A null or empty
    text has no words and no hits. An item without words matches nothing; one
    without an id marks words but is not listed. Repeated rows and items
    change nothing. Other columns pass through; columns with the names of the
    three are replaced.
    """
    windows = item_windows(items, item_id, item_text, window)
    windows = cut_lineage(windows)
    size = windows.agg(F.sum(F.length("words") + F.coalesce(F.length("item"), F.lit(0)) + 100)).first()[0]
    blocks = 1 + (size or 0) // BLOCK_BYTES
    spark = documents.sparkSession
    out = documents.drop("leak_words", "leak_spans", "leak_items")
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("words", "item"), F.lit(blocks)) == block)
        pairs = spark.sparkContext.broadcast([(bytes(r[0]), r[1]) for r in own.collect()])
        if block:  # one block's windows at a time in an executor's memory
            out = cut_lineage(out)
        out = with_python_columns(
            out.withColumnsRenamed({"leak_spans": "leak_spans_before", "leak_items": "leak_items_before"}),
            "leak_words bigint, leak_spans array<struct<start:int,end:int>>, leak_items array<string>",
            scanner(pairs, text)).drop("leak_spans_before", "leak_items_before")
    return out


def drop_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``documents`` without those that hold a benchmark passage; the options
    are those of :func:`mark_benchmark_passages`."""
    return passing_through(documents, ["leak_words", "leak_spans", "leak_items"],
                           lambda rows: mark_benchmark_passages(rows, items, **options).where(F.size("leak_spans") == 0))


LOADED: dict[str, Windows] = {}


def loaded(name: str, pairs) -> Windows:
    """The searchable form of a broadcast, built once in each Python worker."""
    if name not in LOADED:
        LOADED.clear()
        LOADED[name] = Windows(pairs.value)
    return LOADED[name]


def scanner(pairs, text: str):
    name = uuid.uuid4().hex

    def compute(part: pa.RecordBatch) -> dict[str, list]:
        windows = loaded(name, pairs)
        before = "leak_spans_before" in part.schema.names
        out: dict[str, list] = {"leak_words": [], "leak_spans": [], "leak_items": []}
        for i, raw in enumerate(raw_texts(part, text)):
            words = words_of(raw)
            spans, found = windows.search(words)
            if before:
                spans = merged(spans + [(s["start"], s["end"]) for s in part.column("leak_spans_before")[i].as_py()])
                found |= set(part.column("leak_items_before")[i].as_py())
            out["leak_words"].append(len(words))
            out["leak_spans"].append([{"start": s, "end": e} for s, e in spans])
            out["leak_items"].append(sorted(found))
        return out

    return compute
