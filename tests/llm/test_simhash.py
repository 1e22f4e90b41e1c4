"""Fingerprints and components against brute force."""

import random

import numpy as np
import pytest
import xxhash

from routeflow.llm import simhash
from routeflow.llm.components import connected_components
from routeflow.llm.simhash import fingerprint, keep_one_per_component, simhash_components, tree_links


def slow_fingerprint(text, n=3):
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    parts = [b" ".join(w[i:i + n]) for i in range(max(1, len(w) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_heads(ids, prints, radius):
    """The smallest id reachable from each row, by repeated relaxation."""
    heads = list(ids)
    while True:
        new = [min(heads[j] for j in range(len(ids)) if (prints[i] ^ prints[j]).bit_count() <= radius)
               for i in range(len(ids))]
        if new == heads:
            return heads
        heads = new


def near(rng, value, bits):
    for b in rng.sample(range(64), bits):
        value ^= 1 << b
    return value


def clustered(rng, n):
    out = [rng.getrandbits(64) for _ in range(n // 4)]
    while len(out) < n:
        out.append(near(rng, rng.choice(out), rng.randint(0, 4)))
    return out


def test_tree_links_match_brute_force():
    rng = random.Random(1)
    values = sorted(set(clustered(rng, 300)))
    got = tree_links(np.array(values, np.uint64), 3)
    assert got.tolist() == brute_heads(list(range(len(values))), values, 3)


def test_fingerprint_matches_plain_reading():
    rng = random.Random(2)
    texts = ["", None, " \t\n", "one", "One two", "a b c", "É a\x0bB c", "x " * 70_000,
             " ".join(rng.choice("abcde") for _ in range(500))]
    for text in texts:
        assert fingerprint(None if text is None else text.encode()) == slow_fingerprint(text)


@pytest.mark.parametrize("shard_rows", [simhash.SHARD_ROWS, 12])
def test_links_of_shards_match_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(simhash, "SHARD_ROWS", shard_rows)
    rng = random.Random(3)
    prints = clustered(rng, 250)
    rows = [(i, simhash.signed(p)) for i, p in enumerate(prints)]
    found = simhash.component_of(spark.createDataFrame(rows, "doc_id long, simhash long"), 3).collect()
    got = {r.simhash: r.component_id for r in found}
    assert [got[p] for _, p in rows] == brute_heads(list(range(len(prints))), prints, 3)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (7, 7)], "src long, dst long")
    heads = {r.node: r["head"] for r in connected_components(links).collect()}
    assert heads == {**{i: 0 for i in range(1, 301)}, 1001: 1000}


def test_documents_with_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long), (3, long + " end"), (3, long + " end"), (9, None), (8, ""), (None, "lonely words stand here"),
            (None, "other text of no id at all"), (7, "short one")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, simhash string, head int")
    got = {(r.doc_id, r.component_id) for r in simhash_components(docs).collect()}
    assert got == {(5, 3), (3, 3), (9, 8), (8, 8), (None, None), (7, 7)}
    kept = keep_one_per_component(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, "lonely words stand here"), (0, "other text of no id at all"), (3, long + " end"), (7, "short one"), (8, "")]
    assert simhash_components(docs.limit(0)).count() == 0
