import json

import pytest

from tests.helpers import rows_of, tables
from routeflow.plans import routing
from routeflow.schemas import KAFKA_RECORD_SCHEMA
from routeflow.sources import (
    RecordTable,
    kafka_options,
    read_records,
    read_table,
    starting_offsets_json,
    stream_table,
)
from routeflow.streaming import stream_pipeline


def test_read_records_from_a_table_folder(spark):
    df = read_records(spark, tables("sf0.001"))
    assert df.schema == KAFKA_RECORD_SCHEMA
    assert df.count() == read_table(spark, tables("sf0.001"), "topic_records").count()
    streamed = read_records(spark, RecordTable(tables("sf0.001")), streaming=True)
    assert streamed.isStreaming and streamed.schema == KAFKA_RECORD_SCHEMA


def test_stream_table_watches_only_its_table(spark):
    df = stream_table(spark, tables("sf0.001"), "landed_records")
    assert df.isStreaming and df.columns[:2] == ["seq", "src_partition"]


def test_stream_pipeline_equals_batch_routing(spark, tmp_path):
    pipeline = stream_pipeline(spark, tables("sf0.001"), str(tmp_path / "deploy"))
    routed = pipeline.branches().select("partition", "offset", "timestamp", "key", "value", "route")
    assert rows_of(routed) == rows_of(routing.filter_and_branch(spark, tables("sf0.001")))


def test_kafka_options_keep_serializers_fixed():
    opts = kafka_options("broker:9092", {"kafka.security.protocol": "SASL_SSL"})
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "kafka.security.protocol": "SASL_SSL"}
    with pytest.raises(ValueError):
        kafka_options("broker:9092", {"kafka.value.serializer": "x"})


def test_starting_offsets_from_positions():
    spec = json.loads(starting_offsets_json([("t", 0, 12), ("t", 1, None), ("u", 3, 0)]))
    assert spec == {"t": {"0": 12, "1": -2}, "u": {"3": 0}}


def test_stream_table_reads_a_folder_table_and_its_new_files(spark, tmp_path):
    root = str(tmp_path / "tables")
    folder = f"{root}/topic_records.parquet"
    part = read_table(spark, tables("sf0.001"), "topic_records")
    part.write.parquet(f"{folder}/batch=1")

    out = str(tmp_path / "out")

    def drain():
        q = (stream_table(spark, root, "topic_records").writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", str(tmp_path / "ck"))
             .trigger(availableNow=True).start())
        q.awaitTermination()
        return spark.read.schema(KAFKA_RECORD_SCHEMA).parquet(out).count()

    n = part.count()
    assert drain() == n
    assert drain() == n
    part.write.parquet(f"{folder}/batch=2")
    assert drain() == 2 * n
