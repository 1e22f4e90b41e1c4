"""Exact removal of long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes has one anchor, the ``ANCHOR``-byte string
with the smallest hash inside it, so equal strings have equal anchors. Starts
that follow one another and share an anchor form a stretch. Only anchors that
occur twice can matter. Where all stretches of an anchor are equal, they are
repeated as a whole. The others are gathered by anchor, each distinct stretch
once, and a run-length index finds how far they match each other. An anchor
with very many different stretches is settled by counting its strings instead,
which spreads over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm.frames import cut_lineage, raw_texts, slices, with_python_columns
from routeflow.llm.runindex import repeated_starts

ANCHOR = 48
BLOCK = 1 << 20  # starts hashed at once
INDEX_BYTES = 1 << 20
CROWD = 2000  # different stretches of one anchor that are still indexed together

BASE = 0x9E3779B97F4A7C15
POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, at least ``n``."""
    if base not in POWERS or len(POWERS[base]) < n:
        steps = np.full(1 << max(14, (n - 1).bit_length()), base, np.uint64)
        steps[0] = 1
        POWERS[base] = np.multiply.accumulate(steps)
    return POWERS[base]


def string_hashes(data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of the strings from ``starts`` to ``ends``, equal for equal strings."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data))[:len(data)], out=sums[1:])
    back = powers(pow(BASE, -1, 1 << 64), len(data) + 1)[:len(data) + 1]
    mixed = (sums[ends] - sums[starts]) * back[starts]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(raw: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, content hash, first start and number of starts of each
    stretch of a text."""
    place = np.uint64((1 << 21) - 1)
    for begin in range(0, len(raw) - length + 1, BLOCK):
        data = np.frombuffer(raw, np.uint8, min(len(raw) - begin, BLOCK + length - 1), begin)
        count = len(data) - ANCHOR + 1
        hashes = string_hashes(data, slice(0, count), slice(ANCHOR, None))
        # equal anchors in one string are told apart by their order
        least = window_least(hashes & ~place | np.arange(count, dtype=np.uint64), length - ANCHOR + 1)
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        width = np.diff(np.append(first, len(least)))
        content = string_hashes(data, first, first + width + length - 1)
        yield hashes[(least[first] & place).astype(np.int64)], content, first + begin, width


def text_key(raw: bytes) -> int:
    return xxhash.xxh64_intdigest(raw) - (1 << 63)


def corpus_stretches(texts: DataFrame, length: int) -> DataFrame:
    """All stretches with their text's hash and size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found: list[tuple] = []
                for raw in raw_texts(part, "text"):
                    for anchor, content, first, width in stretches(raw, length) if raw else ():
                        n = len(first)
                        found.append((anchor.view(np.int64), content.view(np.int64), np.full(n, text_key(raw)),
                                      np.full(n, len(raw)), first, width))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                                     names=["anchor", "content", "key", "size", "first", "width"])

    return texts.select("text").mapInArrow(
        run, "anchor bigint, content bigint, key bigint, size bigint, first bigint, width bigint")


def keyed(rows: DataFrame) -> DataFrame:
    """``rows`` with the hash and size of each text, and the text compressed:
    whole texts are shuffled, and they are most of what moves."""

    def compute(part: pa.RecordBatch) -> dict[str, list]:
        raws = [raw or b"" for raw in raw_texts(part, "text")]
        return {"key": [text_key(raw) for raw in raws], "size": [len(raw) for raw in raws],
                "packed": [pa.compress(raw, "zstd", asbytes=True) for raw in raws]}

    return with_python_columns(rows, "key bigint, size bigint, packed binary", compute).drop("text")


def unpacked(part: pa.RecordBatch) -> Iterator[bytes]:
    for packed, size in zip(part.column("packed").to_pylist(), part.column("size").to_pylist(), strict=True):
        yield pa.decompress(packed, size, "zstd", asbytes=True)


def stretch_bytes(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted stretches, one row for each."""
    by_text = wanted.groupBy("key", "size").agg(F.collect_list(F.struct("anchor", "content", "first", "width")).alias("own"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = [(s["anchor"], s["content"], s["width"], raw[s["first"]:s["first"] + s["width"] + length - 1])
                        for raw, own in zip(unpacked(part), part.column("own").to_pylist(), strict=True) for s in own]
                columns = list(zip(*rows, strict=True)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()], strict=True)],
                    names=["anchor", "content", "width", "bytes"])

    return (keyed(texts.select("text")).join(by_text, ["key", "size"]).select("packed", "size", "own")
            .mapInArrow(run, "anchor bigint, content bigint, width bigint, bytes binary")
            .dropDuplicates(["anchor", "content"]))


def indexed_repeats(parts: DataFrame, length: int) -> DataFrame:
    """Repeated starts within the stretches of each anchor, as ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, list[bytes]]] = []
        size = 0

        def searched(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            anchor, content = (np.concatenate([r[i] for r in rows]) for i in (0, 1))
            texts = [t for r in rows for t in r[2]]
            if texts:
                number, low, high = repeated_starts(texts, np.unique(anchor, return_inverse=True)[1], length)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchor[number], content[number], low, high)],
                                                 names=["anchor", "content", "low", "high"])

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                anchor, content, texts = part.column(0).to_numpy(), part.column(1).to_numpy(), part.column(2).to_pylist()
                if size >= INDEX_BYTES:  # cut where a new anchor starts
                    same = int((np.cumsum(anchor != held[-1][0][-1]) == 0).sum())
                    held.append((anchor[:same], content[:same], texts[:same]))
                    if same == len(anchor):
                        continue
                    yield from searched(held)
                    held, size = [], 0
                    anchor, content, texts = anchor[same:], content[same:], texts[same:]
                held.append((anchor, content, texts))
                size += sum(map(len, texts))
        if held:
            yield from searched(held)

    return (parts.repartition("anchor").sortWithinPartitions("anchor").select("anchor", "content", "bytes")
            .mapInArrow(run, "anchor bigint, content bigint, low bigint, high bigint"))


def counted_repeats(parts: DataFrame, length: int) -> DataFrame:
    """The same by counting every string of the stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                for anchor, content, width, raw in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    digests = [hashlib.blake2b(raw[i:i + length], digest_size=16).digest() for i in range(width)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(digests, pa.binary()), pa.array([anchor] * width), pa.array([content] * width),
                         pa.array(np.arange(width))], names=["string", "anchor", "content", "low"])

    strings = parts.select("anchor", "content", "width", "bytes").mapInArrow(
        run, "string binary, anchor bigint, content bigint, low bigint")
    twice = strings.groupBy("string").count().where("count > 1").select("string")
    return strings.join(twice, "string").select("anchor", "content", "low", (F.col("low") + 1).alias("high"))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Spans of repeated bytes of each text: ``key``, ``size`` and an array of
    (start, end), which may overlap. Texts without any are left out."""
    every = corpus_stretches(texts, length)
    shared = cut_lineage(every.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("a"), F.max("content").alias("b"))
                         .where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("mixed")))
    hits = cut_lineage(every.join(shared, "anchor"))
    kinds = cut_lineage(hits.where("mixed").groupBy("anchor", "content")
                        .agg(F.count("*").alias("n"), F.min(F.struct("key", "size", "first", "width")).alias("at")))
    crowds = kinds.groupBy("anchor").agg((F.count("*") > CROWD).alias("crowd"))
    parts = stretch_bytes(texts, kinds.select("anchor", "content", "at.*"), length).join(crowds, "anchor")
    parts = cut_lineage(parts)
    open_ends = indexed_repeats(parts.where("not crowd"), length).unionByName(counted_repeats(parts.where("crowd"), length))
    whole = kinds.where("n > 1").select("anchor", "content", F.lit(0).cast("bigint").alias("low"), F.col("at.width").alias("high"))
    ranges = open_ends.unionByName(whole)
    spans = hits.where("not mixed").select("key", "size", F.col("first").alias("start"),
                                           (F.col("first") + F.col("width") + length - 1).alias("end"))
    spans = spans.unionByName(hits.where("mixed").join(ranges, ["anchor", "content"]).select(
        "key", "size", (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + length - 1).alias("end")))
    return spans.distinct().groupBy("key", "size").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``removed`` (the runs of bytes
    taken out, as start and end) and ``kept``, the bytes left.

    A byte goes if a string of ``length`` bytes that covers it starts anywhere
    else too, in another document or in the same one; every copy goes. Texts
    are judged as UTF-8 bytes and matches never cross documents. A null text
    counts as empty; texts shorter than ``length`` stay whole; a repeated row
    is another copy of its text.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def compute(part: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {"n_bytes": [], "removed": [], "kept": []}
        for raw, spans in zip(unpacked(part), part.column("spans").to_pylist(), strict=True):
            runs: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end)
                else:
                    runs.append([start, end])
            free, kept = 0, []
            for start, end in runs:
                kept.append(raw[free:start])
                free = end
            out["n_bytes"].append(len(raw))
            out["removed"].append([{"start": s, "end": e} for s, e in runs])
            out["kept"].append(b"".join([*kept, raw[free:]]))
        return out

    marked = keyed(rows).join(repeated_spans(rows, length), ["key", "size"], "left").select("doc_id", "packed", "size", "spans")
    done = with_python_columns(marked, "n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary", compute)
    return done.select(F.col("doc_id").alias(doc_id), "n_bytes", "removed", "kept")
