import datetime
import os

from pyspark.sql import functions as F

from tests.helpers import rows_of
from routeflow.operators import decode_records, filter_and_branch
from routeflow.schemas import KAFKA_RECORD_SCHEMA, LANDED_RECORD_SCHEMA
from routeflow.sources import read_log, stream_folder
from routeflow.streaming import (
    StageLayout,
    TwoStagePipeline,
    read_folder_topics,
    start_folder_stages,
    start_routed_files_stream,
    start_upsert_stream,
)
from routeflow.streaming.landing import read_quarantine, read_quarantine_routed, start_quarantine_stream
from routeflow.operators import read_landed_table
from routeflow.schemas import DECODED_RECORD_SCHEMA

T0 = datetime.datetime(2026, 5, 4)


def raw_rows(start, n):
    # keys and values made up for the test, with the stage-relevant oddities
    keys = [b"alice", b"TO_FILTER_bob", None, b"caf\xc3\xa9", b"bad\xff", b""]
    values = [b"BRANCH_1: hi", b"BRANCH_2: yo", b"BRANCH_3: no", None, b"BRANCH_1:x", b"BRANCH_2: \xfe"]
    return [(keys[i % 6], values[(i // 2) % 6], "quotes-input", i % 3, 1000 + i,
             T0 + datetime.timedelta(seconds=i), 0, [("trace-id", b"x")] if i % 4 else None)
            for i in range(start, start + n)]


def write_file(spark, folder, name, rows):
    spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, name))


def source(spark, folder):
    return lambda: spark.readStream.schema(KAFKA_RECORD_SCHEMA).option("recursiveFileLookup", "true") \
        .parquet(folder)


def expected_sinks(spark, rows):
    decoded = decode_records(spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA))
    kept = decoded.filter(F.col("key").isNotNull() & ~F.col("key").startswith("TO_FILTER_"))
    cols = ["partition", "offset", "timestamp", "key", "value"]
    filtered = kept.select(F.lit("filtered").alias("sink"), *cols)
    routed = filter_and_branch(decoded).select(F.col("route").alias("sink"), *cols)
    return rows_of(filtered.unionByName(routed))


def sink_rows(pipeline):
    return rows_of(pipeline.sinks().select("sink", "partition", "offset", "timestamp", "key", "value"))


def test_two_stage_pipeline_restarts_and_appends_once(spark, tmp_path):
    src, root = str(tmp_path / "input"), str(tmp_path / "deploy")
    first = raw_rows(0, 40)
    write_file(spark, src, "f1", first)
    layout = StageLayout(root)
    p = TwoStagePipeline(spark, source(spark, src), layout).run_available()
    assert sink_rows(p) == expected_sinks(spark, first)

    again = TwoStagePipeline(spark, source(spark, src), layout).run_available()
    assert sink_rows(again) == expected_sinks(spark, first)

    second = raw_rows(40, 25)
    write_file(spark, src, "f2", second)
    resumed = TwoStagePipeline(spark, source(spark, src), layout).run_available()
    assert sink_rows(resumed) == expected_sinks(spark, first + second)


def test_continuous_trigger_processes_appended_input(spark, tmp_path):
    src, root = str(tmp_path / "input"), str(tmp_path / "deploy")
    write_file(spark, src, "f1", raw_rows(0, 12))
    p = TwoStagePipeline(spark, source(spark, src), StageLayout(root), trigger="1 second")
    try:
        p.start()
        p.filter_query.processAllAvailable()
        p.branch_query.processAllAvailable()
        write_file(spark, src, "f2", raw_rows(12, 12))
        p.filter_query.processAllAvailable()
        p.branch_query.processAllAvailable()
    finally:
        p.stop()
    assert sink_rows(p) == expected_sinks(spark, raw_rows(0, 24))


def test_stage_taps_report_counts(spark, tmp_path):
    src, root = str(tmp_path / "input"), str(tmp_path / "deploy")
    rows = raw_rows(0, 30)
    write_file(spark, src, "f1", rows)
    p = TwoStagePipeline(spark, source(spark, src), StageLayout(root)).run_available()
    from routeflow.streaming import observed_counts
    metrics = observed_counts(p.filter_query, "quote-router_filter")
    assert metrics["filter_in"] == len(rows)
    kept = sum(1 for r in rows if r[0] is not None and not r[0].startswith(b"TO_FILTER_"))
    assert metrics["filter_out"] == kept


def test_folder_topics_carry_kafka_rows(spark, tmp_path):
    src, root = str(tmp_path / "input"), str(tmp_path / "deploy")
    rows = raw_rows(0, 30)
    write_file(spark, src, "f1", rows)
    layout = StageLayout(root)
    fq, bq = start_folder_stages(spark, source(spark, src)(), layout)
    bq.awaitTermination()
    got = read_folder_topics(spark, layout)
    expected = expected_sinks(spark, rows)
    topics = {"filtered": "quotes-filtered", "branch1": "quotes-branch1", "branch2": "quotes-branch2"}
    decoded = got.select("topic", "partition", "offset", "timestamp",
                         F.col("key").cast("string").alias("key"),
                         F.col("value").cast("string").alias("value"))
    want = {(topics[r[0]],) + r[1:]: n for r, n in expected.items()}
    assert rows_of(decoded) == want


def test_landed_files_stream_matches_batch(spark, tmp_path):
    src, out = str(tmp_path / "landed"), str(tmp_path / "routed")
    rows = [(i, i % 2, ["a", "TO_FILTER_b", None][i % 3], ["BRANCH_1: x", "BRANCH_2: y", "z", None][i % 4],
             T0, f"f{i % 5}.parquet", T0) for i in range(40)]
    spark.createDataFrame(rows, LANDED_RECORD_SCHEMA).write.parquet(os.path.join(src, "part1"))
    stream = spark.readStream.schema(LANDED_RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
    start_routed_files_stream(stream, out, str(tmp_path / "ck")).awaitTermination()
    schema = LANDED_RECORD_SCHEMA.fieldNames() + ["route"]
    got = read_log(spark, out, spark.createDataFrame([], LANDED_RECORD_SCHEMA).withColumn(
        "route", F.lit("")).schema).select(*schema)
    expected = filter_and_branch(spark.createDataFrame(rows, LANDED_RECORD_SCHEMA)).select(*schema)
    assert rows_of(got) == rows_of(expected)


def test_upsert_stream_lands_each_record_once(spark, tmp_path):
    src, table, ck = str(tmp_path / "input"), str(tmp_path / "table"), str(tmp_path / "ck")
    rows = raw_rows(0, 20)
    write_file(spark, src, "f1", rows + rows[:5])
    write_file(spark, src, "f2", rows[10:])

    def run(checkpoint):
        records = decode_records(source(spark, src)()).select(*DECODED_RECORD_SCHEMA.fieldNames())
        start_upsert_stream(spark, records, table, checkpoint, DECODED_RECORD_SCHEMA).awaitTermination()
        return sorted((r["partition"], r["offset"]) for r in
                      read_landed_table(spark, table, DECODED_RECORD_SCHEMA).collect())

    expected = sorted({(r[3], r[4]) for r in rows})
    assert run(ck) == expected
    assert run(ck) == expected
    assert run(str(tmp_path / "fresh-ck")) == expected


def test_quarantine_stream_sets_aside_and_keeps_routing(spark, tmp_path):
    src, base = str(tmp_path / "input"), str(tmp_path / "q")
    rows = raw_rows(0, 36)
    write_file(spark, src, "f1", rows)
    for _ in range(2):  # a rerun on the same checkpoint adds nothing
        start_quarantine_stream(source(spark, src)(), base, str(tmp_path / "ck")).awaitTermination()
    reasons = sorted((r["offset"], r["reason"]) for r in read_quarantine(spark, base).collect())
    expected = sorted([(r[4], "null_key") for r in rows if r[0] is None] +
                      [(r[4], "null_value") for r in rows
                       if r[0] is not None and r[1] is None and not r[0].startswith(b"TO_FILTER_")])
    assert reasons == expected
    routed = read_quarantine_routed(spark, base)
    batch = filter_and_branch(decode_records(spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)))
    assert rows_of(routed.select("route", "offset")) == rows_of(batch.select("route", "offset"))


def test_stream_folder_reads_declared_schema(spark, tmp_path):
    src = str(tmp_path / "input")
    write_file(spark, src, "f1", raw_rows(0, 3))
    df = stream_folder(spark, os.path.join(src, "f1"), KAFKA_RECORD_SCHEMA)
    assert df.isStreaming and df.schema == KAFKA_RECORD_SCHEMA


def landed_rows(start, n):
    # landed records made up for the test
    return [(i, i % 2, ["a", "TO_FILTER_b", None][i % 3], ["BRANCH_1: x", "BRANCH_2: y", "z", None][i % 4],
             T0, f"f{i % 5}.parquet", T0) for i in range(start, start + n)]


def test_landed_files_stream_restarts_and_appends_once(spark, tmp_path):
    src, out, ck = str(tmp_path / "landed"), str(tmp_path / "routed"), str(tmp_path / "ck")
    cols = LANDED_RECORD_SCHEMA.fieldNames() + ["route"]

    def run():
        stream = spark.readStream.schema(LANDED_RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        start_routed_files_stream(stream, out, ck).awaitTermination()
        schema = spark.createDataFrame([], LANDED_RECORD_SCHEMA).withColumn("route", F.lit("")).schema
        return rows_of(read_log(spark, out, schema).select(*cols))

    def expected(rows):
        return rows_of(filter_and_branch(spark.createDataFrame(rows, LANDED_RECORD_SCHEMA)).select(*cols))

    first = landed_rows(0, 30)
    spark.createDataFrame(first, LANDED_RECORD_SCHEMA).write.parquet(os.path.join(src, "p1"))
    assert run() == expected(first)
    assert run() == expected(first)
    second = landed_rows(30, 30)
    spark.createDataFrame(second, LANDED_RECORD_SCHEMA).write.parquet(os.path.join(src, "p2"))
    assert run() == expected(first + second)


def test_merging_sources_as_streams_equals_the_batch_merge(spark, tmp_path):
    from routeflow.operators import merge_streams
    src, side, out = str(tmp_path / "topic"), str(tmp_path / "side"), str(tmp_path / "merged")
    write_file(spark, src, "f1", raw_rows(0, 20))
    spark.createDataFrame(landed_rows(0, 15), LANDED_RECORD_SCHEMA).write.parquet(os.path.join(side, "p1"))
    cols = ["topic", "partition", "seq", "ts", "key", "value"]

    def shape_topic(df):
        return decode_records(df).select("topic", "partition", F.col("offset").alias("seq"),
                                         F.col("timestamp").alias("ts"), "key", "value")

    def shape_side(df):
        return df.select(F.lit("quotes-side").alias("topic"), F.col("src_partition").alias("partition"),
                         "seq", "ts", "key", "value")

    topic_stream = source(spark, src)()
    side_stream = spark.readStream.schema(LANDED_RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(side)
    merged = merge_streams(shape_topic(topic_stream), shape_side(side_stream))
    (merged.writeStream.format("parquet").option("path", out)
     .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start().awaitTermination())
    batch = merge_streams(shape_topic(spark.createDataFrame(raw_rows(0, 20), KAFKA_RECORD_SCHEMA)),
                          shape_side(spark.createDataFrame(landed_rows(0, 15), LANDED_RECORD_SCHEMA)))
    assert rows_of(spark.read.parquet(out).select(*cols)) == rows_of(batch.select(*cols))


def test_pipeline_audit_side_outputs(spark, tmp_path):
    src, root = str(tmp_path / "input"), str(tmp_path / "deploy")
    rows = raw_rows(0, 30)
    write_file(spark, src, "f1", rows)
    p = TwoStagePipeline(spark, source(spark, src), StageLayout(root), audit=True).run_available()
    decoded = decode_records(spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA))
    from routeflow.operators import audit_rows
    expected = rows_of(audit_rows(decoded))
    assert rows_of(p.audit_rows()) == expected
    assert sink_rows(p) == expected_sinks(spark, rows)


def test_two_deployments_run_side_by_side(spark, tmp_path):
    src = str(tmp_path / "input")
    rows = raw_rows(0, 18)
    write_file(spark, src, "f1", rows)
    first = TwoStagePipeline(spark, source(spark, src), StageLayout(str(tmp_path / "a")), trigger="1 second")
    second = TwoStagePipeline(spark, source(spark, src), StageLayout(str(tmp_path / "b")), trigger="1 second")
    try:
        first.run_available()
        second.run_available()
        assert first.filter_query.isActive and second.filter_query.isActive
    finally:
        second.stop()
        first.stop()
    assert sink_rows(first) == sink_rows(second) == expected_sinks(spark, rows)


def test_write_branches_streams_one_write_per_route(spark, tmp_path):
    from routeflow.schemas import ROUTED_RECORD_SCHEMA
    from routeflow.sources import write_branches
    from routeflow.streaming import filter_stage_frame, branch_stage_frame
    src, out = str(tmp_path / "input"), str(tmp_path / "branches")
    rows = raw_rows(0, 24)
    write_file(spark, src, "f1", rows)
    routed = branch_stage_frame(filter_stage_frame(source(spark, src)()))
    q = write_branches(routed, out, checkpoint=str(tmp_path / "ck"), query_name="branches")
    q.awaitTermination()
    got = read_log(spark, out, ROUTED_RECORD_SCHEMA).select("route", "offset")
    batch = filter_and_branch(decode_records(spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)))
    assert rows_of(got) == rows_of(batch.select("route", "offset"))
    assert sorted(os.listdir(out)) == ["_spark_metadata", "route=branch1", "route=branch2"]
