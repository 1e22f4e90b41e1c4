import datetime

from pyspark.sql import functions as F

from routeflow.schemas import KAFKA_RECORD_SCHEMA
from routeflow.sources.kafka import source_options
from routeflow.streaming import kafka_branch_rows, kafka_filter_rows

T0 = datetime.datetime(2026, 5, 4)


def raw(spark, pairs):
    # records made up for the test, one with an ill-formed key byte
    rows = [(k, v, "quotes-input", 0, i, T0, 0, [("h", b"1")]) for i, (k, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)


def test_filter_rows_go_to_the_filtered_topic_as_utf8_bytes(spark):
    df = raw(spark, [(b"a\xff", b"BRANCH_1: x"), (b"TO_FILTER_b", b"BRANCH_2: y"), (None, b"z"), (b"c", None)])
    rows = kafka_filter_rows(df).orderBy("offset").collect()
    assert [(r["topic"], bytes(r["key"]), r["value"] and bytes(r["value"])) for r in rows] == [
        ("quotes-filtered", "a�".encode(), b"BRANCH_1: x"),
        ("quotes-filtered", b"c", None),
    ]
    assert all(r["headers"][0]["key"] == "h" and bytes(r["headers"][0]["value"]) == b"1" for r in rows)


def test_branch_rows_name_their_topic_per_row(spark):
    df = raw(spark, [(b"a", b"BRANCH_1: x"), (b"b", b"BRANCH_2: y"), (b"c", b"BRANCH_3: z"), (b"d", None)])
    rows = kafka_branch_rows(df).orderBy("offset").select("topic", F.col("value").cast("string")).collect()
    assert [tuple(r) for r in rows] == [("quotes-branch1", "BRANCH_1: x"), ("quotes-branch2", "BRANCH_2: y")]


def test_reads_are_split_and_bounded():
    stream = source_options({"kafka.bootstrap.servers": "b:1"}, "t", min_partitions=64, max_offsets_per_trigger=1000)
    assert (stream["minPartitions"], stream["maxOffsetsPerTrigger"], stream["subscribe"]) == ("64", "1000", "t")
    batch = source_options({}, "t", streaming=False, max_offsets_per_trigger=1000)
    assert batch["endingOffsets"] == "latest" and "maxOffsetsPerTrigger" not in batch and "minPartitions" not in batch
