"""Commit delays, offset ranges, hot keys and quantiles against plain versions,
on made-up records and with slices small enough to be crossed often."""

import datetime
import math
import random
from collections import Counter, defaultdict

import pytest

from routeflow.operators import commit_delays, exact_quantile, exact_quantiles, hot_keys, hourly_sketches, offset_ranges, reach, state_changes
from tests.helpers import rows_of

T0 = datetime.datetime(2026, 5, 4)


def at(seconds):
    return T0 + datetime.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def offsets():
    rng = random.Random(3)
    return [("t", p, o, at(rng.randint(0, 500))) for p in range(3) for o in sorted(rng.sample(range(100 * p, 100 * p + 70), 40))]


@pytest.mark.parametrize("width", [1, 7, 1 << 18])
def test_delays_with_resets_repeats_and_partitions_without_commits(spark, offsets, width):
    rng = random.Random(width)
    commits = [(g, "t", p, 100 * p + rng.randint(-5, 50), at(rng.randint(0, 9) * 60)) for g in "ab" for p in (0, 1, 9) for _ in range(12)]
    commits += commits[:5] + [("c", "other", 0, 50, T0)]
    found = commit_delays(spark.createDataFrame(offsets + offsets[:9], "topic string, partition int, offset long, timestamp timestamp"),
                          spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_offset long, committed_at timestamp"),
                          slice_offsets=width)
    expected = []
    for group in "abc":
        for partition in range(3):
            own, delays = [r for r in offsets if r[1] == partition], []
            for topic, _, offset, ts in own:
                covering = [c[4] for c in commits if c[:3] == (group, topic, partition) and c[3] > offset]
                delays += [(min(covering) - ts).total_seconds()] if covering else []
            delays.sort()
            told = (sum(delays) / len(delays), delays[math.ceil(len(delays) * 0.95) - 1], delays[-1]) if delays else (None,) * 3
            expected.append((group, "t", partition, len(delays), len(own) - len(delays), *told))
    for row, wanted in zip(sorted(map(tuple, found.collect())), sorted(expected), strict=True):
        assert row[:5] == wanted[:5] and row[5:] == pytest.approx(wanted[5:])


@pytest.mark.parametrize("width", [1, 7, 1 << 18])
def test_ranges_leave_no_offset_out(spark, offsets, width):
    frame = spark.createDataFrame([r[:3] for r in offsets + offsets[:9]], "topic string, partition int, offset long")
    ranges = offset_ranges(frame, slice_offsets=width).orderBy("partition", "first_offset").collect()
    held = defaultdict(set)
    for _, p, o, _ in offsets:
        held[p].add(o)
    for p, own in held.items():
        mine = [r for r in ranges if r.partition == p]
        assert [r.state for r in mine] == ["held", "missing"] * (len(mine) // 2) + ["held"]
        assert (mine[0].first_offset, mine[-1].last_offset) == (min(own), max(own))
        assert all(a.last_offset + 1 == b.first_offset for a, b in zip(mine, mine[1:]))
        assert {o for r in mine if r.state == "held" for o in range(r.first_offset, r.last_offset + 1)} == own
    assert sum(r.records for r in ranges) == len(offsets) + 9
    assert offset_ranges(frame.limit(0)).collect() == []


def test_exactly_one_percent_is_not_hot(spark):
    keys = ["a"] * 2 + ["b"] + [None] * 50 + [f"k{i}" for i in range(47)]
    rows = [("t", 0, i, k) for i, k in enumerate(keys)] * 2 + [("t", 1, 0, "b"), ("t", 2, 0, None)]
    frame = spark.createDataFrame(rows, "topic string, partition int, offset long, key string")
    assert rows_of(hot_keys(frame)) == Counter({("t", 0, "a", 2, 0.02): 1, ("t", 1, "b", 1, 1.0): 1})


@pytest.mark.parametrize("bits", [0, 3, 26])
def test_quantiles_of_any_range_width(spark, bits):
    rng = random.Random(bits)
    values = {g: [rng.randint(-60, 60) for _ in range(rng.randint(1, 80))] for g in range(12)}
    frame = spark.createDataFrame([(g, v) for g, own in values.items() for v in [*own, None]], "g int, v long")
    for percent in (1, 50, 95, 100):
        got = {r.g: (r.n, int(r.total), r.highest, r.quantile) for r in exact_quantile(frame, ["g"], "v", percent, bits).collect()}
        assert got == {g: (len(own), sum(own), max(own), sorted(own)[-(-len(own) * percent // 100) - 1]) for g, own in values.items()}
    assert rows_of(exact_quantiles(frame, ["g"], "v", [1, 99], bits).select("g", "p1", "p99")) == Counter(
        (g, *(sorted(own)[-(-len(own) * p // 100) - 1] for p in (1, 99))) for g, own in values.items())


@pytest.mark.parametrize("width", [1, 7, 1 << 18])
def test_changes_across_slices(spark, width):
    rng, expected = random.Random(width), defaultdict(list)
    rows = [(rng.choice(["hot", "hot", "b", None]), o, rng.choice("xyz")) for o in range(-20, 200)]
    for who in ("hot", "b", None):
        own = [r for r in rows if r[0] == who]
        for (_, _, one), (_, at, other) in zip(own, own[1:]):
            if one != other:
                expected[who, one, other].append(at)
    frame = spark.createDataFrame(rows + rows[:50] + [("b", 3, None), ("b", None, "x")], "who string, offset long, state string")
    assert rows_of(state_changes(frame, ["who"], "state", slice_offsets=width)) == Counter(
        (*k, len(v), max(v)) for k, v in expected.items())
    assert state_changes(frame.limit(0), ["who"], "state").collect() == []


def test_sketches_of_several_runs_count_together(spark):
    rows = [(f"s{i % 40}" if i % 40 else "", at(1800 * i), "ab"[i % 2]) for i in range(200)] + [(None, at(0), "a")]
    parts = [spark.createDataFrame(r, "key string, timestamp timestamp, route string") for r in (rows[:90], rows[60:], rows[200:])]
    stored = hourly_sketches(parts[0]).unionByName(hourly_sketches(parts[1])).unionByName(hourly_sketches(parts[2]))
    got = {(r.span, r.route): r.speakers for r in reach(stored).where("span = 'all'").collect()}
    assert got == {("all", None): 40, ("all", "a"): 20, ("all", "b"): 20}
    assert reach(stored.limit(0)).collect() == []
