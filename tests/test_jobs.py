"""Every job against the reference SQL that states its result, over the
smallest scale and over the copy with nulls, repeated rows and keys."""

import threading

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import duck_rows, rows_of, tables
from routeflow.schemas import COMMIT_SCHEMA, KAFKA_RECORD_SCHEMA
from routeflow.plans import producer, routing, rules, streams


def test_kafka_form_writes_the_stage_sinks(spark):
    got = streams.kafka_two_stage_stream(spark, tables("sf0.001"))
    _, expected = duck_rows(streams.STAGE_SINKS_SQL, tables("sf0.001"))
    topics = {"filtered": "quotes-filtered", "branch1": "quotes-branch1", "branch2": "quotes-branch2"}
    decoded = got.select("topic", "partition", "offset", "timestamp",
                         F.col("key").cast("string").alias("key"),
                         F.col("value").cast("string").alias("value"))
    assert rows_of(decoded) == {(topics[r[0]],) + r[1:]: n for r, n in expected.items()}


def topic_folder(path):
    """The same table as one file, which DuckDB's view of a table reads."""
    single = path / "single"
    single.mkdir()
    pq.write_table(pq.read_table(path / "topic_records.parquet"), single / "topic_records.parquet")
    return str(single)


def test_resumed_filter_goes_on_where_the_last_run_ended(spark, tmp_path):
    def record(partition, offset, key):
        return (key.encode(), b"BRANCH_1: x", "t", partition, offset, None, 0, None)

    def write(rows):
        spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA).write.mode("append").parquet(f"{folder}/topic_records.parquet")

    folder, root = str(tmp_path / "tables"), str(tmp_path / "run")
    write([record(0, 5, "a"), record(0, 6, "TO_FILTER_a"), record(1, 9, "TO_FILTER_b")])
    spark.createDataFrame([], COMMIT_SCHEMA).write.parquet(f"{folder}/stage_offsets.parquet")
    run = lambda: sorted((r.partition, r.offset) for r in streams.resume_filter_stage(spark, folder, "g", root).collect())
    assert run() == [(0, 5)]
    commits = spark.read.parquet(f"{root}/commits")
    assert sorted((r.partition, r.committed_offset) for r in commits.collect()) == [(0, 7), (1, 10)]
    assert run() == []
    write([record(0, 7, "c"), record(1, 10, "d")])
    assert run() == [(0, 7), (1, 10)]
    assert run() == []


def test_a_resumed_filter_that_is_stopped_adds_nothing_twice(spark, tmp_path, monkeypatch):
    real, calls = streams.write_records, []

    def failing(df, path, *rest):
        calls.append(path)
        if len(calls) == 4:  # the second step is written but not committed
            raise OSError("stopped")
        real(df, path, *rest)

    monkeypatch.setattr(streams, "write_records", failing)
    with pytest.raises(OSError):
        streams.resume_filter_stage(spark, tables("odd"), root=str(tmp_path), step=700)
    first = rows_of(streams.read_resumed_log(spark, str(tmp_path)))
    rest = rows_of(streams.resume_filter_stage(spark, tables("odd"), root=str(tmp_path), step=700))
    _, expected = duck_rows(streams.RESUMED_FILTER_SQL, tables("odd"))
    assert first and rest and first + rest == expected == rows_of(streams.read_resumed_log(spark, str(tmp_path)))
    assert not streams.resume_filter_stage(spark, tables("odd"), root=str(tmp_path)).count()


@pytest.mark.parametrize("job", [ producer.tag_and_publish])
def test_batch_jobs_refuse_a_folder_that_holds_data(spark, tmp_path, job):
    out = str(tmp_path / "out")
    job(spark, tables("sf0.001"), out=out)
    with pytest.raises(FileExistsError):
        job(spark, tables("sf0.001"), out=out)


def test_stage_taps_count_what_their_stage_is_set_to_do(spark, tmp_path):
    from routeflow.sources.tables import stream_table
    from routeflow.streaming.stages import StageLayout, TwoStagePipeline, observed_counts
    pipeline = TwoStagePipeline(spark, lambda: stream_table(spark, tables("sf0.001"), "topic_records"),
                                StageLayout(str(tmp_path)), prefix="ZZZ_", routes=(("r3", "BRANCH_2: "),)).run_available()
    counts = [observed_counts(q, i) for q, i in ((pipeline.filter_query, pipeline.layout.filter_id),
                                                 (pipeline.branch_query, pipeline.layout.branch_id))]
    assert counts[1]["branch_in"] == pipeline.filtered().count() == counts[0]["filter_out"]
    assert counts[1]["r3"] == counts[0]["r3"] == pipeline.branches().count()
    assert "branch1" not in counts[0]


def test_batch_tap_observes_the_stage_counts_without_changing_records(spark):
    from pyspark.sql import Observation
    from routeflow.operators import route_encoded_records, tap_records
    d = tables("odd")
    observation = Observation("filter")
    raw = routing.topic_records(spark, d)
    tapped = tap_records(raw, "filter", observation=observation, encoded=True)
    routed = route_encoded_records(tapped).select("partition", "offset", "timestamp", "key", "value", "route")
    assert rows_of(routed) == rows_of(routing.filter_and_branch(spark, d))
    assert observation.get == dict(tuple(r) for r in routing.stage_counts(spark, d).collect())


def test_streaming_jobs_go_on_from_the_shell(spark, tmp_path, monkeypatch):
    """Two runs on one root, then one after more input has arrived."""
    from routeflow import __main__ as shell
    folder = tmp_path / "tables"
    topic = spark.read.schema(KAFKA_RECORD_SCHEMA).parquet(f"{tables('odd')}/topic_records.parquet")
    monkeypatch.setattr(shell, "build_session", lambda *_: spark)
    for job, key in (("derived_logs_stream", "log"), ("hourly_branch_traffic", "route")):
        path, results = str(folder / job), []
        topic.filter("offset % 2 = 0").write.parquet(f"{path}/topic_records.parquet")
        for n in range(3):
            if n == 2:
                topic.filter("offset % 2 = 1").write.mode("append").parquet(f"{path}/topic_records.parquet")
            out = str(tmp_path / f"{job}{n}")
            shell.main([f"streams.{job}", path, out, "--root", str(tmp_path / job)])
            results.append(rows_of(spark.read.parquet(out)))
        assert results[0] == results[1]
        assert results[2] == rows_of(getattr(streams, job)(spark, tables("odd")))
    with pytest.raises(SystemExit):
        shell.main(["routing.filter_and_branch", "x", "y", "--root", "z"])


def test_a_rebuilt_day_without_rows_is_emptied(spark):
    d = tables("odd")
    before, after = (rows_of(rules.rebuild_days(spark, d, rule_set=s).select("day", "route", "offset")) for s in ("default", "none"))
    chosen = {r for r in before if "2026-05-10" <= str(r[0]) <= "2026-05-12"}
    assert chosen and after == {r: n for r, n in before.items() if r not in chosen}


def test_sketched_speakers_are_near_the_exact_counts(spark):
    for dataset in ("odd", "sf0.1"):
        got = {r[:3]: r[3] for r in rows_of(routing.speaker_reach(spark, tables(dataset)))}
        exact = {r[:3]: r[3] for r in duck_rows(routing.SPEAKER_REACH_SQL, tables(dataset))[1]}
        assert got.keys() == exact.keys()
        assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_compacting_again_changes_nothing(spark):
    from routeflow.operators.compaction import compact_log
    rows = [("t", 0, "a", 1, "x"), ("t", 0, "a", 3, ""), ("t", 0, "a", 3, ""), ("t", 0, "b", 1, "y"), ("t", 0, "b", 2, None),
            ("t", 1, "b", 0, "z"), ("t", 0, "", 9, "w")]
    log = spark.createDataFrame(rows, "topic string, partition int, key string, offset long, value string")
    once = compact_log(log)
    assert rows_of(once) == rows_of(compact_log(once)) == {rows[1]: 1, rows[5]: 1, rows[6]: 1}


def test_repaired_values_stay_repaired(spark):
    from routeflow.functions.text import mend_prefix
    values = {" branch_1:x": "BRANCH_1: x", "BRANCH_1: x": "BRANCH_1: x", "BRANCH_1:   x": "BRANCH_1:   x", "b r_1: x": "b r_1: x",
              "BRANCH _1 :  \t": "BRANCH_1: \t", "BRANCH_1:": "BRANCH_1: ", "$BRANCH_1:": "$BRANCH_1:", None: None}
    frame = spark.createDataFrame([(v,) for v in values], "value string")
    once = frame.select("value", mend_prefix("value", "BRANCH_1: ").alias("mended"))
    rows = once.select("value", "mended", mend_prefix("mended", "BRANCH_1: ").alias("again")).collect()
    assert {r.value: r.mended for r in rows} == values and all(r.mended == r.again for r in rows)
