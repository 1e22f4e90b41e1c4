"""One reader for record sources: a Kafka topic or a table of records."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from routeflow.sources.kafka import read_kafka
from routeflow.sources.tables import TOPIC_RECORDS, read_table, stream_table


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster, with client options from ``kafka_options``."""

    topic: str
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class RecordTable:
    """A Parquet table of Kafka-shaped records: ``<root>/<name>.parquet``."""

    root: str
    name: str = TOPIC_RECORDS


def read_records(spark: SparkSession, source: KafkaTopic | RecordTable | str,
                 streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Kafka-shaped records of ``source`` from its earliest record, as a batch
    frame or, with ``streaming``, as a streaming frame with a fixed schema.

    A plain string names a folder holding ``topic_records.parquet``.
    """
    if isinstance(source, str):
        source = RecordTable(source)
    if isinstance(source, KafkaTopic):
        return read_kafka(spark, source.options, source.topic, streaming=streaming)
    if streaming:
        return stream_table(spark, source.root, source.name, max_files_per_trigger=max_files_per_trigger)
    return read_table(spark, source.root, source.name)
