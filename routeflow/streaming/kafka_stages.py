"""The deployed form: both stages between Kafka topics.

The filter stage reads the input topic from its earliest offset and writes
kept records to the filtered topic; the branch stage reads the filtered topic
and writes each routed record to its branch topic, chosen per row by the
``topic`` column, in one write. Keys and values travel as UTF-8 bytes and
headers pass through. Each stage keeps its position in its own checkpoint
named by its stable stage id.

The stage frames are independent of the transport: ``start_kafka_stages``
wires them to Kafka, and ``start_folder_stages`` to Parquet folders holding
the same Kafka-shaped rows, where the connector or a broker is unavailable.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from routeflow.defaults import BRANCH_TOPICS, DEFAULT_ROUTES, FILTER_PREFIX, FILTERED_TOPIC
from routeflow.functions.routing import Routes
from routeflow.operators.stages import decode_records
from routeflow.schemas import HEADERS_TYPE
from routeflow.session import join_path, make_folder
from routeflow.sources.kafka import kafka_stream_writer, read_kafka
from routeflow.sources.sinks import read_log, record_stream_writer, with_trigger
from routeflow.sources.tables import stream_folder
from routeflow.streaming.stages import (
    TwoStagePipeline,
    DECODED_COLUMNS,
    StageLayout,
    branch_stage_frame,
    filter_stage_frame,
)

SINK_COLUMNS = ("topic", "key", "value", "headers")

# Kafka-shaped rows kept in a folder: what a Kafka sink receives, plus the
# source position and time of each record.
FOLDER_TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("headers", HEADERS_TYPE),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()),
])


def topic_of_route(branch_topics: Mapping[str, str]) -> Column:
    expr = None
    for route, topic in branch_topics.items():
        cond = F.col("route") == F.lit(route)
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    return expr


def _sink_rows(df: DataFrame, topic: Column) -> DataFrame:
    return df.select(topic.alias("topic"), F.col("key").cast("binary").alias("key"),
                     F.col("value").cast("binary").alias("value"), "headers",
                     "partition", "offset", "timestamp")


def kafka_filter_rows(raw: DataFrame, filtered_topic: str = FILTERED_TOPIC,
                      prefix: str = FILTER_PREFIX, on_null: str = "drop",
                      stage_id: str | None = None) -> DataFrame:
    """Rows the filter stage sends to the filtered topic."""
    kept = filter_stage_frame(raw, prefix, on_null, stage_id)
    return _sink_rows(kept, F.lit(filtered_topic))


def kafka_branch_rows(raw_filtered: DataFrame, branch_topics: Mapping[str, str] = BRANCH_TOPICS,
                      routes: Routes = DEFAULT_ROUTES, on_null: str = "drop",
                      stage_id: str | None = None) -> DataFrame:
    """Rows the branch stage sends to the branch topics, one write for all."""
    decoded = decode_records(raw_filtered).select(*DECODED_COLUMNS)
    routed = branch_stage_frame(decoded, routes, on_null, stage_id)
    return _sink_rows(routed, topic_of_route(branch_topics))


def start_kafka_stages(spark: SparkSession, options: Mapping[str, str], layout: StageLayout,
                       input_topic: str, filtered_topic: str = FILTERED_TOPIC,
                       branch_topics: Mapping[str, str] = BRANCH_TOPICS,
                       prefix: str = FILTER_PREFIX, routes: Routes = DEFAULT_ROUTES,
                       on_null: str = "drop", trigger: str | None = "10 seconds",
                       input_starting_offsets: str = "earliest",
                       min_partitions: int | None = None, max_offsets_per_trigger: int | None = None
                       ) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both stages against Kafka: filter first, then branch.

    On a first start the filter stage reads the input topic from
    ``input_starting_offsets`` (the earliest offsets, or JSON from
    ``starting_offsets_from_commits`` to resume a consumer group's committed
    positions); after that each stage resumes from its own checkpoint.
    ``min_partitions`` and ``max_offsets_per_trigger`` split and bound what
    each stage reads at once (see ``read_kafka``).
    """
    limits = {"min_partitions": min_partitions, "max_offsets_per_trigger": max_offsets_per_trigger}
    raw = read_kafka(spark, options, input_topic, streaming=True,
                     starting_offsets=input_starting_offsets, **limits)
    rows = kafka_filter_rows(raw, filtered_topic, prefix, on_null, layout.filter_id)
    fq = with_trigger(kafka_stream_writer(rows.select(*SINK_COLUMNS), options,
                                          layout.checkpoint(layout.filter_id), layout.filter_id),
                      trigger).start()
    raw_filtered = read_kafka(spark, options, filtered_topic, streaming=True, **limits)
    rows = kafka_branch_rows(raw_filtered, branch_topics, routes, on_null, layout.branch_id)
    bq = with_trigger(kafka_stream_writer(rows.select(*SINK_COLUMNS), options,
                                          layout.checkpoint(layout.branch_id), layout.branch_id),
                      trigger).start()
    return fq, bq


def folder_topic(layout: StageLayout, stage: str) -> str:
    return join_path(layout.root, "topics", stage)


def start_folder_stages(spark: SparkSession, raw: DataFrame, layout: StageLayout,
                        filtered_topic: str = FILTERED_TOPIC,
                        branch_topics: Mapping[str, str] = BRANCH_TOPICS,
                        prefix: str = FILTER_PREFIX, routes: Routes = DEFAULT_ROUTES,
                        on_null: str = "drop", trigger: str | None = None,
                        timeout_s: float | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Both stages with Kafka-shaped rows kept in Parquet folders.

    ``raw`` is a streaming frame shaped like the Kafka source. The filtered
    topic is a folder the branch stage reads as a stream; branch topics are
    the ``topic=<name>`` folders of one sink, written in one write.
    """
    filtered_dir = folder_topic(layout, "filtered")
    rows = kafka_filter_rows(raw, filtered_topic, prefix, on_null, layout.filter_id)
    fq = with_trigger(record_stream_writer(rows, filtered_dir, layout.checkpoint(layout.filter_id),
                                           layout.filter_id), trigger).start()
    if trigger in (None, "available_now"):
        TwoStagePipeline.await_drained(fq, timeout_s)
    else:
        fq.processAllAvailable()
    make_folder(spark, filtered_dir)
    raw_filtered = stream_folder(spark, filtered_dir, FOLDER_TOPIC_SCHEMA)
    rows = kafka_branch_rows(raw_filtered, branch_topics, routes, on_null, layout.branch_id)
    bq = with_trigger(record_stream_writer(rows, folder_topic(layout, "branches"),
                                           layout.checkpoint(layout.branch_id), layout.branch_id,
                                           partition_by=("topic",)), trigger).start()
    return fq, bq


def read_folder_topics(spark: SparkSession, layout: StageLayout) -> DataFrame:
    """Every row the two stages wrote, filtered and branch topics together."""
    filtered = read_log(spark, folder_topic(layout, "filtered"), FOLDER_TOPIC_SCHEMA)
    branches = read_log(spark, folder_topic(layout, "branches"), FOLDER_TOPIC_SCHEMA)
    return filtered.unionByName(branches)
