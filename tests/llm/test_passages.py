"""Shared passages planted in random texts."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from routeflow.llm import passages
from routeflow.llm.frames import SLICE_BYTES, packed, unpacked
from routeflow.llm.passages import (
    SHINGLE,
    cells,
    compact_windows,
    meeting_points,
    met_texts,
    narrowed,
    shared_passages,
    shared_stretch,
    shingles,
    split_places,
    split_points,
)


def text(rng, n):
    return " ".join(str(rng.randrange(10 ** 6)) for _ in range(n))


def test_compact_windows_cover_every_passage_once():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    low, high, least = np.array([0, 150, 390]), np.array([200, 390, 400]), 30
    first, centre, end, segment = compact_windows(hashes, low, high, least)
    for s in range(3):
        own = segment == s
        for a in range(low[s], high[s]):
            for b in range(a + least, high[s] + 1, 7):
                at = a + int(hashes[a:b].argmin())
                assert ((first[own] <= a) & (centre[own] == at) & (end[own] >= b)).sum() == 1


def test_cells_of_equal_passages_meet():
    rng = random.Random(1)
    shared = text(rng, 52)
    a, b = (set(cells([t.encode()], 46)[0].tolist())
            for t in (text(rng, 5000) + " " + shared + " " + text(rng, 90), shared + " " + text(rng, 300)))
    assert a & b


def test_similar_passages_have_a_meeting_point(spark):
    rng, rows = random.Random(5), []
    for i in range(0, 1000, 2):
        words = text(rng, 50).split()
        other = [*words[:25], "changed", *words[26:]]  # 41 of 51 shingles are equal
        for n, own in enumerate((words, other)):
            signature, seed, _, *places = cells([" ".join([text(rng, 100), *own, text(rng, 100)]).encode()], 46)
            rows += [(s, f, i + n, *own) for s, f, *own in zip(*(c.tolist() for c in (signature, seed, *places)))]
    frame = spark.createDataFrame(rows, "signature long, seed byte, key long, first int, centre int, end int")
    points = {}
    for point, key, _ in meeting_points(frame, 46).collect():
        points.setdefault(point, set()).add(key)
    met = {tuple(sorted(keys)) for keys in points.values() if len(keys) > 1}
    assert all(b == a + 1 and a % 2 == 0 for a, b in met)
    assert len(met) >= 0.87 * 500  # 0.896 expected at a similarity of 0.8


def test_cells_without_a_common_passage_do_not_meet(spark):
    """The least shingle of one cell lies outside the other: no passage has both as its least."""
    rows = [(1, 0, 7, 0, 5, 80), (2, 1, 7, 20, 60, 100), (1, 0, 8, 0, 40, 80), (2, 1, 8, 20, 60, 100)]
    frame = spark.createDataFrame(rows, "signature long, seed byte, key long, first int, centre int, end int")
    assert [r.key for r in meeting_points(frame, 46).collect()] == [8]


def test_comparisons_grow_with_the_number_of_texts(spark, monkeypatch):
    """Two groups of copies that share a line too short for a passage."""
    rng, sizes, compared = random.Random(10), [], passages.compared

    def counted(texts, pairs, *rest):
        sizes.append(pairs.count())
        return compared(texts, pairs, *rest)

    monkeypatch.setattr(passages, "compared", counted)
    line, rows = text(rng, 40), []
    for group in range(2):
        before, after = text(rng, 60), text(rng, 60)
        rows += [(40 * group + i, f"{before} {line} {after} copy{i}") for i in range(40)]
    got = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i // 40 * 40 for i in range(80)}
    assert 0 < sizes[1] and sum(sizes) <= 4 * len(rows)


def test_a_common_line_does_not_compare_all_texts(spark, monkeypatch):
    """Texts that share a line too short for a passage, and nothing else."""
    rng, sizes, compared = random.Random(12), [], passages.compared

    def counted(texts, pairs, *rest):
        sizes.append(pairs.count())
        return compared(texts, pairs, *rest)

    monkeypatch.setattr(passages, "compared", counted)
    line = text(rng, 40)
    rows = [(i, f"{text(rng, 60)} {line} {text(rng, 60)}") for i in range(80)]
    assert shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    assert len(rows) - 1 <= sum(sizes) <= 4 * len(rows)  # of 3160 pairs


def test_only_texts_that_met_are_sent_for_comparison(spark, monkeypatch):
    rng, sent, compared = random.Random(13), [], passages.compared

    def counted(texts, *rest):
        sent.append(texts.count())
        return compared(texts, *rest)

    monkeypatch.setattr(passages, "compared", counted)
    shared = text(rng, 60)
    rows = [(i, text(rng, 100)) for i in range(60)] + [(100 + i, f"{text(rng, 20)} {shared}") for i in range(2)]
    got = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == {100, 101}
    assert sent == [2, 0]


def test_narrowed_rows_keep_every_key(spark):
    keys = spark.range(0, 3000).selectExpr("xxhash64(id) as key")
    rows = keys.union(spark.range(3000, 6000).selectExpr("xxhash64(id)")).selectExpr("key", "'x' as text")
    got = narrowed(rows, keys)
    assert got.columns == rows.columns
    assert got.join(keys, "key").count() == 3000
    assert got.count() <= 3010


def test_points_of_two_texts_leave_nothing_to_compare(spark):
    points = [(1, 7, 0), (1, 8, 0), (2, 7, 5), (2, 8, 5), (2, 9, 5), (3, 7, 9), (3, 7, 12), (4, 7, 1), (4, 8, 1), (4, 8, 3)]
    got = met_texts(spark.createDataFrame(points, "point long, key long, at int")).collect()
    assert sorted((r.point, r.key, r.head, r.crowded) for r in got) == [
        (1, 8, 7, False), (2, 8, 7, True), (2, 9, 7, True), (4, 8, 7, False), (4, 8, 7, False)]


def test_split_points_keep_changed_passages_and_drop_common_lines(spark):
    """Texts with one point in common: pairs that share a passage around it, with one
    word changed anywhere, and many that share a line of ten words only."""
    rng, texts, points = random.Random(9), [], []
    for at in range(0, 50, 3):  # the changed word
        for middle in (0, 20, 45):  # the point within the passage
            words = text(rng, 50).split()
            if middle <= at < middle + SHINGLE:
                continue  # the point itself would be lost
            for own in (words, [*words[:at], "changed", *words[at + 1:]]):
                points.append((len(texts) // 2, len(texts), 30 + middle))
                texts.append(" ".join([text(rng, 30), *own, text(rng, 30)]))
    pairs, line = len(texts), text(rng, 10)
    for _ in range(100):
        points.append((-1, len(texts), 33))
        texts.append(" ".join([text(rng, 30), line, text(rng, 60)]))
    met = {}
    for point, key in split_points(spark.createDataFrame(list(enumerate(texts)), "key long, text string"),
                                   spark.createDataFrame(points, "point long, key long, at int"), 46).collect():
        met.setdefault(point, set()).add(key)
    assert {tuple(sorted(keys)) for keys in met.values() if len(keys) > 1} == {(i, i + 1) for i in range(0, pairs, 2)}


def test_splitting_many_points_takes_little_memory():
    rng = np.random.default_rng(3)
    own = [rng.integers(0, 1 << 63, 400).astype(np.uint64) for _ in range(100)]
    tracemalloc.start()
    found = sum(len(point) for point, _ in split_places(own, [np.arange(400)] * 100, 46))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 100 * 400 * 100
    assert peak < 64 << 20


def test_packed_texts_come_back_in_bounded_batches(spark):
    rows = [(0, None), (1, ""), (2, "Grüße"), *((i, f"{i} " * (SLICE_BYTES // 6)) for i in range(3, 9))]

    def sizes(batches):
        for batch in unpacked(batches):
            raw = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "text": pa.array(raw, pa.binary()).cast(pa.string()),
                                              "held": pa.array([sum(map(len, raw))] * len(raw), pa.int64())})

    frame = spark.createDataFrame(rows, "key long, text string").coalesce(1)
    got = packed(frame).mapInArrow(sizes, "key long, text string, held long").collect()
    assert sorted((r.key, r.text) for r in got) == [(i, t or "") for i, t in rows]
    assert max(r.held for r in got) <= 1.5 * SLICE_BYTES


def test_stretches_are_verified():
    rng = random.Random(2)
    shared = text(rng, 60)
    a, b = (shingles((text(rng, 40) + " " + shared + " " + text(rng, 30)).encode()) for _ in range(2))
    assert shared_stretch(a, b, 46, 0.8) == (40, 40 + 60 - SHINGLE + 1, 40, 40 + 60 - SHINGLE + 1)
    assert shared_stretch(a, shingles(text(rng, 100).encode()), 46, 0.8) is None


def nearest(a, b, least):
    """The greatest similarity of two runs of ``least`` shingles, by trying all."""
    runs = [[set(x[i:i + least].tolist()) for i in range(len(x) - least + 1)] for x in (a, b)]
    return max(len(p & q) / len(p | q) for p in runs[0] for q in runs[1])


def test_short_passages_with_a_changed_word_are_found():
    rng = random.Random(4)
    for n in range(46, 94, 4):
        for at in (n // 2, n // 3, 3):
            words = text(rng, n).split()
            other = [*words[:at], "changed", *words[at + 1:]]
            a, b = (shingles(" ".join([text(rng, 20), *w, text(rng, 20)]).encode()) for w in (words, other))
            found = shared_stretch(a, b, 46, 0.8)
            assert (found is not None) == (nearest(a, b, 46) >= 0.8), (n, at)
            if n >= 50 and at == n // 2:
                assert found == (20, 20 + n - SHINGLE + 1) * 2


def test_copies_that_drift_are_linked(spark):
    rng = random.Random(6)
    words, rows = text(rng, 60).split(), []
    for i in range(12):
        rows.append((i, " ".join(words)))
        words[(i * 17 + 5) % 60] = f"edit{i}"  # after a few edits, a copy is no longer similar to the first
    got = {r.doc_id: r for r in shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.class_id for i, r in got.items()} == dict.fromkeys(range(12), 0)


def test_every_copy_within_a_document_is_found(spark):
    rng, rows = random.Random(8), []
    for i in range(0, 40, 2):
        words = text(rng, 60).split()
        edited = [*words[:30], "changed", *words[31:]]
        rows += [(i, " ".join([*edited, text(rng, 200), *words, text(rng, 200), *words])), (i + 1, " ".join(words))]
    got = {r.doc_id: r for r in shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in range(0, 40, 2):
        assert [(s.start, s.end) for s in got[i].passages] == [(0, 60), (260, 320), (520, 580)]
        assert [(s.start, s.end) for s in got[i + 1].passages] == [(0, 60)]


def test_recall_against_comparing_all_texts(spark):
    """Made-up texts that share edited passages: at a similarity of at least 0.8,
    nine in ten related texts or more are found, and no others."""
    rng, rows, wanted = random.Random(9), [], {}
    for i in range(150):
        words = text(rng, rng.randint(50, 90)).split()
        for copy in range(3):
            own = list(words)
            for _ in range(rng.randint(0, 2)):
                own[rng.randrange(len(own))] = text(rng, 1)
            rows.append((3 * i + copy, " ".join([text(rng, rng.randint(0, 99)), *own, text(rng, rng.randint(0, 99))])))
    hashed = [shingles(t.encode()) for _, t in rows]
    for i in range(0, 450, 3):
        for a, b in ((i, i + 1), (i, i + 2), (i + 1, i + 2)):
            if nearest(hashed[a], hashed[b], 46) >= 0.8:
                wanted[a] = wanted[b] = i // 3
    got = {r.doc_id: r.class_id for r in shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got.keys() & wanted.keys()) >= 0.9 * len(wanted)
    assert all(found // 3 == i // 3 for i, found in got.items())
    assert len(got.keys() - wanted.keys()) <= 0.02 * len(rows)


def test_planted_passages_are_found_and_clean_texts_left(spark):
    rng = random.Random(3)
    rows, planted = [(i, text(rng, rng.randint(1, 400))) for i in range(150)], {}
    for k in range(12):
        words = text(rng, 130).split()
        for i in range(1000 + 10 * k, 1004 + 10 * k):
            own = list(words)
            own[60] = str(i)  # one word differs in every copy
            before = rng.randint(0, 80)
            rows.append((i, " ".join([text(rng, before), *own, text(rng, rng.randint(0, 80))])))
            planted[i] = (1000 + 10 * k, before)
    own = text(rng, 60)
    rows += [(2000, own + " x " + own), (2001, None), (2002, ""), (2003, rows[0][1]), (None, rows[-1][1]), (2004, own[:40])]
    rows = [r for r in rows if r[0] != 0] + [(0, text(rng, 70))] * 2
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, key string, first int")
    got = {r.doc_id: r for r in shared_passages(frame).collect()}
    assert set(got) == {*planted, 0, None}
    for i, (class_id, before) in planted.items():
        assert got[i].class_id == class_id and got[i].n_links >= 1
        assert any(s.start <= before + 5 and s.end >= before + 120 for s in got[i].passages) or len(got[i].passages) > 1
    assert shared_passages(frame.limit(0)).count() == 0
