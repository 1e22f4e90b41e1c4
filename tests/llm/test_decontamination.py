"""Benchmark passages against a brute-force search over all word windows."""

import re

import pytest

from routeflow.llm import decontamination
from routeflow.llm.decontamination import mark_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONG = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [(1, LONG), (2, "Short Item"), (3, "..."), (4, None), (5, LONG), (None, "naïve été"),
         (10, "one two three four five six seven eight nine ten")]
TEXTS = [(1, "x " + LONG.upper() + "! y"), (2, "a short, item. short"), (3, None), (4, ""), (5, "clean text here"),
         (6, "NAïVE-été"), (7, "one two three four five six seven eight nine"), (1, "x " + LONG.upper() + "! y"),
         (None, "short item " * 3000), (8, "One. " + LONG)]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, n=10):
    own, marked, found = words(text), set(), set()
    for item, other in ITEMS:
        w = words(other)
        for i in range(max(1, len(w) - n + 1)) if w else ():
            part = w[i:i + n]
            for j in range(len(own) - len(part) + 1):
                if own[j:j + len(part)] == part:
                    marked.update(range(j, j + len(part)))
                    found |= {str(item)} if item is not None else set()
    return len(own), len(marked), sorted(found)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 500])
def test_marks_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame([(i, t, "own", 7) for i, t in TEXTS], "doc_id long, text string, words string, leak_words int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = mark_benchmark_passages(docs, items).collect()
    got = sorted((r.text or "", r.leak_words, sum(s.end - s.start for s in r.leak_spans), r.leak_items) for r in rows)
    assert got == sorted((t or "", *brute(t)) for _, t in TEXTS)
    assert {r.words for r in rows} == {"own"}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, LONG)], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert mark_benchmark_passages(docs, items.limit(0)).first().leak_spans == []
    assert mark_benchmark_passages(docs.limit(0), items).count() == 0
