"""Removed bytes against a count of all strings, on random repetitive texts."""

import random
from collections import Counter

import numpy as np
import pytest

from routeflow.llm import repeats
from routeflow.llm.repeats import remove_repeats
from routeflow.llm.runindex import repeated_starts
from tests.helpers import tables


def plain(texts, length):
    """The bytes left of each text."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append(bytes(np.frombuffer(t, np.uint8)[~gone]))
    return out


def repetitive(rng, n):
    pool = ["".join(rng.choice("abcd é") for _ in range(rng.randint(100, 500))) for _ in range(8)]
    texts = ["".join(rng.choice(pool)[rng.randint(0, 60):rng.randint(150, 500)] + rng.choice(["", "x", str(rng.random())])
                     for _ in range(rng.randint(1, 5))) for _ in range(n)]
    return [*texts, "ab" * 400, "z" * 199, "q" * 200, "q" * 201, texts[0], texts[0], ""]


def test_index_finds_repeats_within_groups():
    rng = random.Random(0)
    texts = [t.encode() for t in repetitive(rng, 40)[:40]]
    groups = np.array([i % 3 for i in range(40)])
    marked = {(int(t), i) for t, a, b in zip(*repeated_starts(texts, groups, 60), strict=True) for i in range(a, b)}
    seen = Counter((groups[k], t[i:i + 60]) for k, t in enumerate(texts) for i in range(len(t) - 59))
    assert marked == {(k, i) for k, t in enumerate(texts) for i in range(len(t) - 59) if seen[groups[k], t[i:i + 60]] > 1}


@pytest.mark.parametrize("crowd,block", [(repeats.CROWD, repeats.BLOCK), (3, 300)])
def test_kept_bytes_match_a_plain_count(spark, monkeypatch, crowd, block):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = repetitive(random.Random(crowd), 60)
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, None)]
    frame = spark.createDataFrame([(*r, "own", 1) for r in rows], "doc_id long, text string, spans string, key int")
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(frame).collect()}
    assert got == {**dict(enumerate(plain([t.encode() for t in texts], 200))), None: b""}


def test_long_texts_in_blocks(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 300)
    raw = "".join(repetitive(random.Random(5), 9)).encode()
    starts = [(f, w) for _, _, first, width in repeats.stretches(raw, 200) for f, w in zip(first, width, strict=True)]
    assert sum(w for _, w in starts) == len(raw) - 199 and all(a + w == b for (a, w), (b, _) in zip(starts, starts[1:]))


def test_documents_table(spark):
    docs = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet")
    rows = docs.collect()
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs).collect()}
    assert got == dict(zip([r.doc_id for r in rows], plain([(r.text or "").encode() for r in rows], 200), strict=True))
    assert remove_repeats(docs.limit(0)).count() == 0
