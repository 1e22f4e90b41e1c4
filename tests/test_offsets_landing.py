import datetime

from pyspark.sql import functions as F

from routeflow.operators import (
    consumer_lag,
    first_landed_copy,
    latest_commits,
    merge_new_records,
    read_landed_table,
    records_between,
    resume_positions,
)
from routeflow.schemas import DECODED_RECORD_SCHEMA

T0 = datetime.datetime(2026, 5, 4, 0, 0, 0)
COMMITS = "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp, metadata string"
RECORDS = "topic string, partition int, offset bigint"


def t(minutes):
    return T0 + datetime.timedelta(minutes=minutes)


def commit_rows():
    return [
        ("g", "t", 0, 10, t(1), None),
        ("g", "t", 0, 15, t(2), None),
        ("g", "t", 0, 12, t(3), None),      # later reset backwards wins
        ("g", "t", 1, 20, t(5), None),
        ("g", "t", 1, 22, t(5), None),      # tie on time: larger offset
        ("g", "t", 1, 22, t(5), None),      # exact repeat
        ("h", "t", 0, 30, t(1), ""),
        ("h", "t", 9, 5, t(1), None),       # partition without records
    ]


def record_rows():
    return [("t", 0, o) for o in range(5, 40)] + [("t", 1, o) for o in range(18, 25)] + \
        [("t", 2, o) for o in range(100, 103)] + [("t", 2, 101)]


def test_latest_commit_per_group_and_partition(spark):
    commits = spark.createDataFrame(commit_rows(), COMMITS)
    got = {(r[0], r[2]): r[3] for r in latest_commits(commits).collect()}
    assert got == {("g", 0): 12, ("g", 1): 22, ("h", 0): 30, ("h", 9): 5}


def test_consumer_lag_covers_every_group_and_partition(spark):
    commits = spark.createDataFrame(commit_rows(), COMMITS)
    records = spark.createDataFrame(record_rows(), RECORDS)
    got = sorted(tuple(r) for r in consumer_lag(records, commits).collect())
    assert got == [
        ("g", "t", 0, 12, 40, 28), ("g", "t", 1, 22, 25, 3), ("g", "t", 2, None, 103, 3),
        ("h", "t", 0, 30, 40, 10), ("h", "t", 1, None, 25, 7), ("h", "t", 2, None, 103, 3),
    ]


def test_consumer_lag_gives_every_group_every_partition(spark):
    commits = spark.createDataFrame([(f"g{i}", "t", i % 2, 20 + i, t(i), None) for i in range(6)], COMMITS)
    records = spark.createDataFrame(record_rows(), RECORDS)
    wide = sorted(tuple(r) for r in consumer_lag(records, commits).collect())
    assert len(wide) == 6 * 3


def test_resume_reads_from_committed_positions(spark):
    commits = spark.createDataFrame(commit_rows(), COMMITS)
    records = spark.createDataFrame(record_rows(), RECORDS)
    positions = resume_positions(records, commits, "g")
    assert sorted((r[1], r[2]) for r in positions.collect()) == [(0, 12), (1, 22), (2, 100)]
    resumed = records_between(records, positions)
    expected = sorted(r for r in record_rows() if r[2] >= {0: 12, 1: 22, 2: 100}[r[1]])
    assert sorted(tuple(r) for r in resumed.collect()) == expected


def test_first_landed_copy(spark):
    rows = [
        (1, 0, "k", "v", t(0), "b-retry.parquet", t(10)),
        (1, 0, "k", "v", t(0), "a.parquet", t(10)),
        (1, 0, "k", "v", t(0), "0.parquet", t(11)),
        (2, 0, None, None, t(1), "a.parquet", t(10)),
        (2, 1, "x", "y", t(1), "c.parquet", t(9)),
        (2, 1, "x", "y", t(1), "c.parquet", t(9)),
    ]
    df = spark.createDataFrame(rows, "seq bigint, src_partition int, key string, value string, "
                                     "ts timestamp, file_name string, landed_at timestamp")
    got = sorted((r["src_partition"], r["seq"], r["file_name"]) for r in first_landed_copy(df).collect())
    assert got == [(0, 1, "a.parquet"), (0, 2, "a.parquet"), (1, 2, "c.parquet")]


def decoded(spark, offsets):
    rows = [("t", o % 2, o, t(o), f"k{o}", f"BRANCH_1: {o}", []) for o in offsets]
    return spark.createDataFrame(rows, DECODED_RECORD_SCHEMA)


def keys(spark, path):
    return sorted((r["partition"], r["offset"]) for r in
                  read_landed_table(spark, path, DECODED_RECORD_SCHEMA).collect())


def test_merge_inserts_only_new_keys(spark, tmp_path):
    path = str(tmp_path / "table")
    merge_new_records(spark, decoded(spark, [1, 2, 3, 3]), path, "b0", DECODED_RECORD_SCHEMA)
    merge_new_records(spark, decoded(spark, [3, 4, 5, 1]), path, "b1", DECODED_RECORD_SCHEMA)
    expected = sorted((o % 2, o) for o in [1, 2, 3, 4, 5])
    assert keys(spark, path) == expected
    # a retried batch and a rerun under a new label both add nothing
    merge_new_records(spark, decoded(spark, [3, 4, 5, 1]), path, "b1", DECODED_RECORD_SCHEMA)
    merge_new_records(spark, decoded(spark, [1, 2, 3, 4, 5, 5]), path, "b2", DECODED_RECORD_SCHEMA)
    assert keys(spark, path) == expected
    table = read_landed_table(spark, path, DECODED_RECORD_SCHEMA)
    assert table.filter(F.col("value") != F.concat(F.lit("BRANCH_1: "), F.col("offset"))).count() == 0


def test_late_arrivals_match_brute_force_across_buckets(spark):
    import random
    from routeflow.operators import late_arrivals
    rng = random.Random(9)
    rows = []
    for p in range(3):
        for o in rng.sample(range(200), 120):
            ts = t(o + rng.choice([0, 0, 0, -30, -5, 40]))
            rows += [("t", p, o, ts)] * rng.choice([1, 1, 2, 4])
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")
    got = sorted(tuple(r) for r in late_arrivals(df, bucket_width=7).collect())
    distinct = {(r[1], r[2]): (r[3], rows.count(r)) for r in rows}
    expected = []
    for (p, o), (ts, copies) in distinct.items():
        before = [v[0] for (q, k), v in distinct.items() if q == p and k < o]
        if before and ts < max(before):
            latest = max(before)
            expected.append(("t", p, o, ts, latest, int((latest - ts).total_seconds() * 1_000_000), copies))
    assert got == sorted(expected)


def test_merge_after_a_partly_committed_attempt_adds_only_the_rest(spark, tmp_path):
    path = str(tmp_path / "table")
    merge_new_records(spark, decoded(spark, [1, 2]), path, "b0", DECODED_RECORD_SCHEMA)
    # a crashed attempt of batch b1 that committed offsets 3 and 4 only
    merge_new_records(spark, decoded(spark, [3, 4]), path, "b1", DECODED_RECORD_SCHEMA)
    merge_new_records(spark, decoded(spark, [2, 3, 4, 5, 6]), path, "b1", DECODED_RECORD_SCHEMA)
    assert keys(spark, path) == sorted((o % 2, o) for o in [1, 2, 3, 4, 5, 6])


def test_starting_offsets_resume_a_group_and_start_new_partitions_early(spark):
    import json
    from routeflow.operators import starting_offsets_from_commits
    commits = spark.createDataFrame(commit_rows(), COMMITS)
    spec = json.loads(starting_offsets_from_commits(commits, "g", "t", [0, 1, 2]))
    assert spec == {"t": {"0": 12, "1": 22, "2": -2}}
