"""The jobs over whole tables, and the pipeline, against plain versions of their rules."""

import hashlib
import re

import pytest
import xxhash

import corpus_pipeline
from routeflow.llm import jobs
from tests.helpers import tables


def texts(spark, name, table="documents", key="doc_id"):
    return [tuple(r) for r in spark.read.parquet(f"{tables(name)}/{table}.parquet").select(key, "text").collect()]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_benchmark_leaks(spark, name):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in texts(spark, name, "benchmark", "item_id"):
        own = word.findall(lower(text))
        for i in range(max(1, len(own) - 9)):
            if own:
                windows.setdefault(tuple(own[i:i + 10]), set()).update([] if item is None else [str(item)])
    sizes, expected = {len(w) for w in windows}, []
    for doc, text in texts(spark, name):
        own, hit, items = word.findall(lower(text)), set(), set()
        for n in sizes:
            for i in range(len(own) - n + 1):
                if (found := windows.get(tuple(own[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    items |= found
        expected.append((doc, len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    assert sorted(map(tuple, jobs.benchmark_leaks(spark, tables(name)).collect()), key=repr) == sorted(expected, key=repr)


def test_near_duplicates(spark):
    marks = {}
    for doc, text in texts(spark, "sf0.001"):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        marks[doc] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if hashes else 0
    head = {doc: doc for doc in marks}
    for a in sorted(marks):
        for b in marks:
            if a < b and (marks[a] ^ marks[b]).bit_count() <= 3 and head[a] != head[b]:
                low, high = sorted((head[a], head[b]))
                head = {doc: low if h == high else h for doc, h in head.items()}
    expected = sorted((doc, f"{mark:016x}", head[doc]) for doc, mark in marks.items())
    assert sorted(map(tuple, jobs.near_duplicates(spark, tables("sf0.001")).collect())) == expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pipeline_packs_documents_of_the_table(spark, name):
    pieces = corpus_pipeline.run(spark, tables(name)).collect()
    assert {r.doc_id for r in pieces} <= {doc for doc, _ in texts(spark, name)}
    used = {}
    for r in pieces:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in used.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 2048
