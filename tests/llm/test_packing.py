"""Token ids against the tokenizer itself, and the rules of a packing."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from routeflow.llm.packing import evolve, pack_documents
from routeflow.llm.tokens import TextEncoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(text):
    tokenizer = Tokenizer.from_file(FILE)
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_cached_words_give_the_tokenizers_ids():
    rng, encoder = random.Random(0), TextEncoder(FILE)
    tokenizer = Tokenizer.from_file(FILE)
    parts = [" ", "  ", "\n", "\t", " ", "\x1c", "word", "it's", "Été", "123", "...", "<|endoftext|>", "'", "s", "x" * 300]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["the", "of", "and"]) for _ in range(rng.randint(1, 700)))) for i in range(300)]
    rows += [(900, None), (901, ""), (None, "no id"), (5, rows[5][1]), (902, "of " * 4095 + "of"), (903, "of " * 2046 + "of")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, key int, piece string")
    out = pack_documents(docs, FILE).collect()
    by_sequence, by_document = {}, {}
    for r in out:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_document.setdefault(r.doc_id, []).append(r)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(by_document[5]) == 2 and set(by_document) == {r[0] for r in rows}
    for doc_id, text in rows:
        ids = np.array([*plain_ids(text), 0], "<u4")
        for r in by_document[doc_id]:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
        if doc_id != 5:
            own = sorted(by_document[doc_id], key=lambda r: r.piece)
            assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
            assert all(r.length == 2048 for r in own[1:])
    total = sum(r.length for r in out)
    assert len(by_sequence) <= 1.02 * total / 2048 + 1
    assert pack_documents(docs.limit(0), FILE).count() == 0


def test_evolution_beats_or_meets_best_fit():
    rng = random.Random(2)
    sizes = [rng.choice([30, 35, 42, 27, 55]) for _ in range(200)]
    bins = evolve(sizes, 100, [], 0)
    fill = np.bincount(bins, weights=sizes)
    start = evolve(sizes, 100, [], 0, population=1, generations=0)
    assert fill.max() <= 100 and fill.min() > 0 and max(bins) <= max(start)
