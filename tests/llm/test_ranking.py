"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import pytest

from routeflow.llm.jobs import benchmark_sources
from routeflow.llm.ranking import Panel, Signatures, rank_documents
from tests.helpers import tables

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(documents, items, k=10):
    counts = [(doc, Counter(terms_of(text))) for doc, text in documents]
    texts = sum(bool(own) for _, own in counts)
    length = sum(own.total() for _, own in counts)
    held = Counter(t for _, own in counts for t in own)
    out = []
    for item, text in items:
        found = []
        for doc, own in counts:
            score = 0
            for t in set(terms_of(text)) & own.keys():
                w = math.floor(1000 * math.log((2 * texts + 2) / (2 * held[t] + 1)))
                score += w * ((10**9 * own[t]) // (1000 * own[t] + 8 * (10 + 90 * own.total() * texts // length)))
            if score:
                found.append((-score, doc is not None, doc))
        out += [(item, n, doc, -score) for n, (score, _, doc) in enumerate(sorted(found)[:k], 1)]
    return out


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ranking_of_whole_tables(spark, name):
    read = lambda t, *c: [tuple(r) for r in spark.read.parquet(f"{tables(name)}/{t}.parquet").select(*c).collect()]
    items = {}
    for item, text in read("benchmark", "item_id", "text"):
        items[item] = f"{items.get(item, '')} {text or ''}"
    expected = plain_ranking(read("documents", "doc_id", "text"), items.items())
    got = benchmark_sources(spark, tables(name))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows(got) == sorted(expected, key=repr)


def test_ties_nulls_and_repeated_rows(spark):
    texts = [(5, "alpha beta"), (3, "alpha beta"), (3, "alpha beta"), (None, "ALPHA beta"), (7, None), (8, ""), (9, "?!"),
             (10, "gamma " * 30_000 + "delta"), (11, "alpha alpha alpha é-é")]
    asked = [(1, "beta, alpha"), (2, None), (3, "é delta"), (None, "gamma"), (1, "alpha"), (4, "unknown")]
    documents = spark.createDataFrame([(*r, 0) for r in texts], "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame([(*r, 0) for r in asked], "item_id long, text string, rank int")
    for k in (1, 3, 10):
        expected = plain_ranking(texts, [(1, "beta alpha"), (3, "é delta"), (None, "gamma")], k)
        assert rows(rank_documents(documents, items, k=k)) == sorted(expected, key=repr)
    assert rows(rank_documents(documents.limit(0), items)) == rows(rank_documents(documents, items.limit(0))) == []


def test_bounds_are_never_below_a_score():
    counts = [Counter({b"w%d" % (i * j % 97): 1 + i * j % 7 for j in range(1, 40)}) for i in range(1, 50)]
    norms = [10 + 7 * i for i in range(len(counts))]
    items = [(i, [(b"w%d" % (i + j), 100 * j + 1) for j in range(9)]) for i in range(30)]
    panel = Panel(items, 10)
    bounds = panel.bounds(Signatures(counts, 6), counts, norms)  # narrow signatures: many false hits
    for (i, terms), row in zip(items, bounds):
        for own, norm, bound in zip(counts, norms, row):
            assert bound >= sum(w * (10**9 * own[t] // (1000 * own[t] + 8 * norm)) for t, w in terms if t in own)
