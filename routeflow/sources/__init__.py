"""Sources and sinks: record tables, Kafka topics and log folders."""

from routeflow.sources.kafka import (
    kafka_options,
    kafka_stream_writer,
    read_kafka,
    starting_offsets_json,
)
from routeflow.sources.records import KafkaTopic, RecordTable, read_records
from routeflow.sources.sinks import (
    read_log,
    record_stream_writer,
    with_trigger,
    write_branches,
    write_records,
)
from routeflow.sources.tables import read_table, stream_folder, stream_table, table_path

__all__ = [
    "read_records", "KafkaTopic", "RecordTable",
    "read_table", "stream_table", "stream_folder", "table_path",
    "kafka_options", "read_kafka", "kafka_stream_writer", "starting_offsets_json",
    "write_records", "write_branches", "record_stream_writer", "with_trigger", "read_log",
]
