"""Kafka source and sink options.

Spark's Kafka connector reads records with binary ``key`` and ``value`` and
the columns of ``KAFKA_RECORD_SCHEMA``; it writes rows with ``topic``,
``key``, ``value`` and optional ``headers`` and ``partition`` columns. The
connector jar must be on the cluster's classpath; without it these readers
fail at ``load()``.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from routeflow.sources.sinks import stream_name


def kafka_options(bootstrap_servers: str, extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Client options: ``kafka.``-prefixed settings pass to the Kafka client,
    e.g. ``kafka.security.protocol`` and ``kafka.sasl.jaas.config``.
    Serializers are fixed to bytes by Spark and cannot be set."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    for key, value in (extra or {}).items():
        if key.endswith(("key.serializer", "value.serializer", "key.deserializer",
                         "value.deserializer")):
            raise ValueError(f"{key} cannot be set: the Kafka connector fixes it to bytes")
        opts[key] = value
    return opts


def starting_offsets_json(positions: Iterable[tuple[str, int, int | None]]) -> str:
    """``startingOffsets`` JSON from (topic, partition, offset) positions.

    A partition without a committed position starts from its earliest record
    (-2 in the connector's notation).
    """
    spec: dict[str, dict[str, int]] = {}
    for topic, partition, offset in positions:
        spec.setdefault(topic, {})[str(partition)] = -2 if offset is None else int(offset)
    return json.dumps(spec, sort_keys=True)


def read_kafka(spark: SparkSession, options: Mapping[str, str], topic: str,
               streaming: bool = True, starting_offsets: str = "earliest",
               min_partitions: int | None = None, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Records of ``topic`` from its earliest offset (or the positions given).

    ``min_partitions`` splits large topic partitions over that many tasks;
    ``max_offsets_per_trigger`` bounds a micro-batch of a stream.

    The streaming default of the connector is ``latest``; a stage that must
    see every record asks for ``earliest``, and its checkpoint then decides
    where a restart resumes.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**source_options(
        options, topic, streaming, starting_offsets, min_partitions, max_offsets_per_trigger)).load()


def source_options(options: Mapping[str, str], topic: str, streaming: bool = True, starting_offsets: str = "earliest",
                   min_partitions: int | None = None, max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """The reader's options for ``read_kafka``; limits not given keep what ``options`` says."""
    out = {**options, "subscribe": topic, "startingOffsets": starting_offsets, "includeHeaders": "true"}
    if min_partitions:
        out["minPartitions"] = str(min_partitions)
    if not streaming:
        out["endingOffsets"] = "latest"
    elif max_offsets_per_trigger:
        out["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return out


def kafka_stream_writer(df: DataFrame, options: Mapping[str, str], checkpoint: str,
                        query_name: str) -> DataStreamWriter:
    """A stream writer that sends each row to the topic in its ``topic`` column.

    The ``topic`` option is left unset on purpose: it would override the
    column and send every branch to one topic.
    """
    return (df.writeStream.format("kafka").options(**options)
            .option("checkpointLocation", checkpoint)
            .queryName(stream_name(query_name, checkpoint))
            .outputMode("append"))
