"""Sessions and alerts on made-up records that arrive late, twice and out of order."""

import datetime
import random

from routeflow.schemas import KAFKA_RECORD_SCHEMA
from routeflow.sources import stream_folder
from routeflow.streaming.alerts import read_unrouted, start_unrouted_check
from routeflow.streaming.sessions import read_sessions, start_session_stream
from routeflow.streaming.stages import StageLayout, TwoStagePipeline
from tests.helpers import rows_of

T0 = datetime.datetime(2026, 5, 4)


def record(offset, key, minutes, value=b"BRANCH_1: x", partition=0):
    return (key.encode(), value, "t", partition, offset, T0 + datetime.timedelta(minutes=minutes), 0, None)


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def plain_sessions(rows):
    times = {}
    for key, _, _, _, _, ts, _, _ in dict.fromkeys(r for r in rows if not r[0].startswith(b"TO_FILTER_")):
        times.setdefault(key.decode(), []).append(ts)
    out = set()
    for key, own in times.items():
        start = 0
        own.sort()
        for i in range(1, len(own) + 1):
            if i == len(own) or own[i] - own[i - 1] >= datetime.timedelta(minutes=30):
                out.add((key, own[start], own[i - 1], i - start))
                start = i
    return out


def test_sessions_whatever_the_order_of_arrival(spark, tmp_path):
    rng = random.Random(1)
    rows = [record(i, rng.choice(["a", "b", "a ", "", "TO_FILTER_c"]), rng.choice([0, 10, 29, 30, 59, 61, 5000]) + rng.randint(0, 40) * 30)
            for i in range(160)]
    rng.shuffle(rows)
    topic, seen = str(tmp_path / "topic"), []
    for n in range(4):  # each delivery repeats records of earlier ones and of its own
        new = rows[n * 40:(n + 1) * 40]
        deliver(spark, topic, new + new[:5] + rng.sample(seen, min(len(seen), 20)))
        seen += new
        for _ in range(2):  # the second run finds nothing new
            start_session_stream(stream_folder(spark, topic, KAFKA_RECORD_SCHEMA), str(tmp_path / "run")).awaitTermination()
            assert rows_of(read_sessions(spark, str(tmp_path / "run"))) == dict.fromkeys(plain_sessions(seen), 1)


def test_records_half_an_hour_apart_are_two_sessions(spark, tmp_path):
    deliver(spark, str(tmp_path / "topic"), [record(0, "a", 0), record(1, "a", 30), record(2, "b", 0), record(3, "b", 29.99)])
    start_session_stream(stream_folder(spark, str(tmp_path / "topic"), KAFKA_RECORD_SCHEMA), str(tmp_path)).awaitTermination()
    assert sorted((r.speaker, r.records) for r in read_sessions(spark, str(tmp_path)).collect()) == [("a", 1), ("a", 1), ("b", 2)]


def test_unrouted_records_are_reported_once_after_an_hour(spark, tmp_path):
    topic, layout = str(tmp_path / "topic"), StageLayout(str(tmp_path / "run"))

    def run_stages():
        TwoStagePipeline(spark, lambda: stream_folder(spark, topic, KAFKA_RECORD_SCHEMA), layout).run_available()

    def check(minutes):
        start_unrouted_check(spark, layout, T0 + datetime.timedelta(minutes=minutes)).awaitTermination()
        return sorted(r.offset for r in read_unrouted(spark, layout).collect())

    assert [start_unrouted_check(spark, layout, T0).awaitTermination() for _ in range(2)]  # empty logs
    deliver(spark, topic, [record(1, "a", 0), record(2, "a", 0, b"BRANCH_3: x"), record(3, "b", 0, None),
                           record(4, "TO_FILTER_a", 0, b"x"), record(2, "a", 0, b"BRANCH_3: x")])
    run_stages()
    assert check(5) == []
    assert check(60) == []
    # later than the hour, days late by its own time, and delivered again
    deliver(spark, topic, [record(5, "a", -9000, b"x"), record(2, "a", 0, b"BRANCH_3: x"), record(1, "a", 0)])
    run_stages()
    assert check(67) == [2, 3]
    assert check(40) == [2, 3]  # a clock set back
    assert check(130) == [2, 3, 5]
    assert check(300) == [2, 3, 5]
    assert spark.read.parquet(f"{layout.root}/unrouted").count() == 3


def test_a_branch_stage_that_lags_within_the_hour_gives_no_alert(spark, tmp_path):
    from routeflow.streaming.stages import start_branch_stage, start_filter_stage
    topic, layout = str(tmp_path / "topic"), StageLayout(str(tmp_path / "run"))
    deliver(spark, topic, [record(1, "a", 0), record(2, "a", 0, b"x")])
    start_filter_stage(stream_folder(spark, topic, KAFKA_RECORD_SCHEMA), layout).awaitTermination()
    start_unrouted_check(spark, layout, T0).awaitTermination()
    start_branch_stage(spark, layout).awaitTermination()
    for minutes in (50, 70, 140):
        start_unrouted_check(spark, layout, T0 + datetime.timedelta(minutes=minutes)).awaitTermination()
    assert [r.offset for r in read_unrouted(spark, layout).collect()] == [2]
